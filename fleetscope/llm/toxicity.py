"""Toxicity by the nearest labelled examples.

A text is described by all its words and their beginnings. Each weighs by its
rarity among all documents, and more the clearer the labelled examples show
that it goes with toxic texts: an insult is a small part of a long text, and
would be lost among the other words. The nearest examples by cosine vote; near
ones count far more than distant ones. The search is exact: examples stand in
blocks, each block stores the greatest weight of every common term, and a block
is passed over only when these weights show that it can't hold a nearer example.
What a vote share means is read off the examples themselves, each judged by the others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetscope.llm.common import slices, stored, table, texts_of

MAX_EXAMPLES = 3_000
PREFIXES = (4, 6)
NEIGHBOURS = 10
BLOCK = 64
COMMON = 1 / 16  # terms in this share of the examples are searched by blocks, the others by lists
TOGETHER = 256  # texts searched at once
CLOSENESS = 3  # how fast votes fall off with the similarity relative to the nearest example's
PRIOR_VOTES = 0.5
TOXIC_FROM = 0.7
MAX_CACHED = 2_000_000  # letters of the words whose terms a worker keeps
NO_TERM = -(2**63)
WORDS = re.compile(r"\w+")


def terms_of(words: list[str]) -> np.ndarray:
    """For each lower-case word a row of hashes: of the word and of its beginnings, marked with a hyphen.

    ``NO_TERM`` stands for beginnings longer than the word.
    """
    found = [xxh64_intdigest(term) >> 1 if term else NO_TERM for word in words
             for term in (word, *[word[:n] + "-" if n <= len(word) else "" for n in PREFIXES])]
    return np.array(found, dtype=np.int64).reshape(len(words), 1 + len(PREFIXES))


def words_of(text: str) -> list[str]:
    """A text's words in lower case."""
    return WORDS.findall(text.lower())


def labelled_examples(docs: DataFrame, labels: DataFrame, most: int = MAX_EXAMPLES) -> DataFrame:
    """``(doc_id, text, toxic)`` for up to ``most`` labelled documents, chosen by a hash of the id."""
    chosen = (labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def term_weights(docs: DataFrame, examples: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """The examples' terms in order, the weight of each, and that of a term seen in one document only.

    A weight is the inverse document frequency over all of ``docs``, times one
    plus the evidence (G-squared) that toxic examples have the term more often.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {0: Counter(), 1: Counter()}
        for batch in slices(batches):
            for text, toxic in zip(texts_of(batch), batch.column("toxic").to_pylist()):
                found[toxic].update(np.unique(terms_of(list(set(words_of(text))))).tolist())
        terms = list((found[0] | found[1]).keys() - {NO_TERM})
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.int64()), *[pa.array([found[k][t] for t in terms], pa.int64()) for k in (0, 1)]],
            ["term", "others", "toxic"])

    sizes = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    n0, n1 = sizes.get(0, 0), sizes.get(1, 0)
    if not n0 or not n1:
        return np.empty(0, dtype=np.int64), np.empty(0), 1.0
    counts = (examples.select("text", "toxic").mapInArrow(count, "term long, others long, toxic long")
              .groupBy("term").agg(F.sum("others").alias("others"), F.sum("toxic").alias("toxic")).toArrow()
              .sort_by("term"))
    terms, others, toxic = counts["term"].to_numpy(), counts["others"].to_numpy(), counts["toxic"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(Vectors(terms, np.ones(len(terms))))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = shared.value
        having, n_docs = np.zeros(len(vectors.idf) + 1, dtype=np.int64), 0
        for batch in slices(batches):
            for text in texts_of(batch):
                numbers = np.unique(vectors.rows(list(set(words_of(text)))))
                having[numbers[np.searchsorted(numbers, 0):]] += 1
            n_docs += batch.num_rows
        having[-1] = n_docs
        some = np.flatnonzero(having)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(having[some])], ["term", "n"])

    sums = docs.select("text").mapInArrow(spread, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    having = np.zeros(len(terms) + 1)
    having[sums["term"].to_numpy()] = sums["n"].to_numpy()
    n_docs = max(having[-1], 1)

    def part(seen, expected):
        return np.where(seen > 0, seen * np.log(np.maximum(seen, 1) / np.maximum(expected, 1e-300)), 0.0)

    rate = (others + toxic) / (n0 + n1)
    evidence = 2 * (part(toxic, n1 * rate) + part(others, n0 * rate)
                    + part(n1 - toxic, n1 * (1 - rate)) + part(n0 - others, n0 * (1 - rate)))
    evidence = np.where(toxic > n1 * rate, np.maximum(evidence, 0), 0)
    weights = (1 + np.log(n_docs / np.clip(having[:-1], 1, n_docs))) * (1 + evidence)
    return terms, weights, 1 + float(np.log(n_docs))


class Vectors:
    """Turns texts into unit TF-IDF vectors.

    Terms without a weight of their own lengthen a text's vector by ``other``
    each. No example has them, so they aren't part of the result. The terms of
    words seen before are kept, which a broadcast object does between tasks.
    """

    def __init__(self, terms: np.ndarray, weights: np.ndarray, other: float = 1.0):
        self.terms = terms
        self.idf = weights
        self.other = other
        self.known: dict[str, int] = {}
        self.table = np.empty((0, 1 + len(PREFIXES)), dtype=np.int64)
        self.letters = 0

    def rows(self, words: list[str]) -> np.ndarray:
        """A row for each word: its terms' numbers; terms without a weight are told apart by negative numbers."""
        if self.letters > MAX_CACHED:
            self.known, self.letters = {}, 0
        places = list(map(self.known.get, words))
        if None in places:
            new = [word for word, place in zip(words, places) if place is None]
            hashes, start = terms_of(new), len(self.known)
            numbers = np.searchsorted(self.terms, hashes)
            has_weight = (self.terms.take(numbers, mode="clip") == hashes) if len(self.terms) else np.zeros(hashes.shape, bool)
            if start + len(new) > len(self.table):
                self.table = np.resize(self.table[:start], (2 * (start + len(new)), hashes.shape[1]))
            self.table[start:start + len(new)] = np.where(has_weight, numbers, np.where(hashes == NO_TERM, NO_TERM, -1 - hashes))
            self.known.update(zip(new, range(start, start + len(new))))
            self.letters += sum(map(len, new))
            places = list(map(self.known.get, words))
        return self.table[places]

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Term numbers and weights; both empty if the text has none of the terms."""
        words = Counter(words_of(text))
        if not words:
            return np.empty(0, dtype=np.int64), np.empty(0)
        found = self.rows(list(words))
        counts = np.repeat(np.fromiter(words.values(), np.int64, len(words)), found.shape[1])
        order = np.argsort(found, axis=None)
        found = found.ravel()[order]
        first = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
        terms, weights = found[first], 1 + np.log(np.add.reduceat(counts[order], first))
        others = int(np.searchsorted(terms, 0))
        weights[:others] *= self.other * (terms[:others] != NO_TERM)
        weights[others:] *= self.idf[terms[others:]]
        length = np.sqrt(weights @ weights)
        return terms[others:], weights[others:] / length


def entries(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of several runs in a flat array, given where each begins and its size."""
    return np.repeat((starts - np.cumsum(sizes) + sizes).astype(np.int32), sizes) + np.arange(sizes.sum(), dtype=np.int32)


class BlockMaxIndex:
    """Exact nearest examples by cosine, for many texts at once.

    Rare terms have lists of their examples. Common terms have a table for each
    block of examples, and their greatest weight in it. The lists are read
    first. A block is looked at only for texts to which these weights, added to
    what the lists gave, leave room for a nearer example.
    """

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], toxic: list[int], ids: list, n_terms: int):
        #: The share of toxic examples.
        self.base = (sum(toxic) + 0.01) / (len(toxic) + 1)
        sizes = [len(terms) for terms, _ in vectors]
        terms = np.concatenate([np.empty(0, np.int64), *[v[0] for v in vectors]])
        values = np.concatenate([np.empty(0, np.float32), *[v[1] for v in vectors]]).astype(np.float32)
        common = np.flatnonzero(np.bincount(terms, minlength=n_terms) >= max(1, COMMON * len(vectors)))
        self.column = np.full(n_terms, -1, dtype=np.int32)
        self.column[common] = np.arange(len(common))
        # Examples with the same heaviest common term stand together, which keeps the blocks' bounds low.
        heaviest = [int(t[np.where(self.column[t] >= 0, w, 0).argmax()]) if len(t) else -1 for t, w in vectors]
        order = np.argsort(np.array(heaviest, dtype=np.int64), kind="stable")
        self.toxic = np.array(toxic, dtype=np.int64)[order]
        self.ids = [ids[i] for i in order]
        place = np.empty(len(order), dtype=np.int32)
        place[order] = np.arange(len(order))
        self.place = place
        self.levels, self.rates = np.array([0.0, 1.0]), np.array([0.0, 1.0])
        rows, columns = np.repeat(place, sizes), self.column[terms]
        self.weights = np.zeros((-(-len(order) // BLOCK), len(common), BLOCK), dtype=np.float32)
        dense = columns >= 0
        self.weights[rows[dense] // BLOCK, columns[dense], rows[dense] % BLOCK] = values[dense]
        self.greatest = np.ascontiguousarray(self.weights.max(axis=2).T)
        terms, rows, values = terms[~dense], rows[~dense], values[~dense]
        by_term = np.argsort(terms, kind="stable")
        self.rows, self.values = rows[by_term], values[by_term]
        self.starts = np.append(0, np.cumsum(np.bincount(terms, minlength=n_terms))).astype(np.int32)

    def similarities(self, vectors: list[tuple[np.ndarray, np.ndarray]], most: int) -> np.ndarray:
        """A row for each text: its similarity to every example that may be among the ``most`` nearest, else less."""
        width = len(self.weights) * BLOCK
        texts = np.repeat(np.arange(len(vectors)), [len(terms) for terms, _ in vectors])
        terms = np.concatenate([terms for terms, _ in vectors])
        weights = np.concatenate([weights for _, weights in vectors]).astype(np.float32)
        columns = self.column[terms]
        rare = columns < 0
        sizes = self.starts[terms[rare] + 1] - self.starts[terms[rare]]
        at = entries(self.starts[terms[rare]], sizes)
        found = np.bincount(np.repeat((texts[rare] * width).astype(np.int32), sizes) + self.rows[at],
                            np.repeat(weights[rare], sizes) * self.values[at], len(vectors) * width)
        found = found.astype(np.float32).reshape(len(vectors), len(self.weights), BLOCK)
        common = np.zeros((len(vectors), len(self.greatest)), dtype=np.float32)
        common[texts[~rare], columns[~rare]] = weights[~rare]
        bounds = found.max(axis=2) + common @ self.greatest + 1e-5  # for rounding
        flat = found.reshape(len(vectors), width)
        least = np.partition(flat, -most, axis=1)[:, -most] if most < width else np.zeros(len(vectors))
        for block in range(len(self.weights)):
            some = np.flatnonzero(bounds[:, block] >= least)
            found[some, block] += common[some] @ self.weights[block]
        return flat

    def nearest_of(self, vectors: list[tuple[np.ndarray, np.ndarray]], most: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text the rows of its nearest examples and their similarities, nearest first."""
        if not self.ids or not vectors:
            return [(np.empty(0, dtype=np.int64), np.empty(0))] * len(vectors)
        found, out = self.similarities(vectors, most), []
        least = np.partition(found, -most, axis=1)[:, -most] if most < found.shape[1] else np.zeros(len(found))
        for near, limit in zip(found, least):
            rows = np.flatnonzero((near >= limit) & (near > 0))
            rows = rows[np.lexsort((rows, -near[rows]))][:most]
            out.append((rows, near[rows].astype(float)))
        return out

    def nearest(self, terms: np.ndarray, weights: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows of one text's nearest examples and their similarities, nearest first."""
        return self.nearest_of([(terms, weights)], most)[0]

    def share(self, rows: np.ndarray, near: np.ndarray) -> float:
        """Share of the votes for toxic that a text's nearest examples cast."""
        if not len(rows):
            return self.base
        # The closer the nearest example, the less the general share has to say: a copy is judged as its original.
        prior = PRIOR_VOTES * max(1 - near[0], 1e-6)
        cast = near * (near / near[0]) ** CLOSENESS
        return min(1.0, (prior * self.base + float(cast @ self.toxic[rows])) / (prior + float(cast.sum())))

    def calibrate(self, vectors: list[tuple[np.ndarray, np.ndarray]], most: int) -> None:
        """Learn which share of toxic texts stands behind a share of votes, from the examples judged without themselves.

        The rates rise with the votes: neighbouring levels that don't are merged.
        """
        votes = np.empty(len(vectors))
        for start in range(0, len(vectors), TOGETHER):
            for i, (rows, near) in enumerate(self.nearest_of(vectors[start:start + TOGETHER], most + 1), start):
                others = rows != self.place[i]
                votes[i] = self.share(rows[others][:most], near[others][:most])
        merged: list[list[float]] = []  # sum of votes, toxic examples, examples
        for level, toxic in sorted(zip(votes.tolist(), self.toxic[self.place].tolist())):
            merged.append([level, toxic, 1])
            while len(merged) > 1 and merged[-2][1] * merged[-1][2] >= merged[-1][1] * merged[-2][2]:
                last = merged.pop()
                merged[-1] = [a + b for a, b in zip(merged[-1], last)]
        sums, toxic, n = np.array(merged).T
        self.levels, self.rates = sums / n, np.maximum.accumulate((toxic + PRIOR_VOTES * self.base) / (n + PRIOR_VOTES))

    def score(self, rows: np.ndarray, near: np.ndarray) -> float:
        """How likely a text with these nearest examples is toxic."""
        return float(np.interp(self.share(rows, near), self.levels, self.rates)) if len(rows) else self.base

    def evidence(self, rows: np.ndarray, near: np.ndarray) -> list[dict]:
        """The examples that voted."""
        return [{"doc_id": self.ids[r], "similarity": float(s), "toxic": int(self.toxic[r])} for r, s in zip(rows, near)]


def score_toxicity(docs: DataFrame, examples: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``docs`` with a struct column ``toxicity``: ``score``, ``predicted`` and ``evidence``.

    ``examples(doc_id, text, toxic)`` are the labelled texts, whose caller
    bounds them; see ``labelled_examples``. ``score`` is 0 to 1; ``predicted``
    is 1 from 0.7 on; ``evidence`` lists the nearest examples. A text that
    shares no term with any example, as a null or empty one, gets the share of
    toxic examples. Without labelled examples of both kinds, that is every text.
    An input column named ``toxicity`` is replaced.
    """
    kept = stored(examples.select("doc_id", "text", F.col("toxic").cast("int")), "toxicity-examples")
    weights = term_weights(docs, kept)
    known = docs.sparkSession.sparkContext.broadcast(Vectors(*weights))
    rest = docs.drop("toxicity")
    id_type = kept.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = known.value
        for batch in slices(batches):
            found = [vectors.of(t) for t in texts_of(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.array([f[0].astype(np.int32) for f in found], pa.list_(pa.int32())),
                 pa.array([f[1].astype(np.float32) for f in found], pa.list_(pa.float32()))], ["doc_id", "toxic", "terms", "weights"])

    described = (kept.mapInArrow(describe, f"doc_id {id_type}, toxic int, terms array<int>, weights array<float>")
                 .toArrow().sort_by("doc_id"))
    vectors = [(t.values.to_numpy(), w.values.to_numpy())
               for t, w in zip(described["terms"], described["weights"])]
    examples_index = BlockMaxIndex(vectors, described["toxic"].to_pylist(), described["doc_id"].to_pylist(), len(weights[0]))
    if vectors:
        examples_index.calibrate(vectors, neighbours)
    shared = docs.sparkSession.sparkContext.broadcast(examples_index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, nearest = known.value, shared.value
        for batch in slices(batches, TOGETHER):
            found = [(nearest.score(*near), nearest.evidence(*near))
                     for near in nearest.nearest_of([vectors.of(text) for text in texts_of(batch)], neighbours)]
            rows = [{"score": score, "predicted": int(score >= TOXIC_FROM), "evidence": evidence} for score, evidence in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, arrow_type)],
                                             [*batch.schema.names, "toxicity"])

    one = pa.struct([("doc_id", pa.int64() if id_type == "bigint" else pa.string()), ("similarity", pa.float64()),
                     ("toxic", pa.int32())])
    arrow_type = pa.struct([("score", pa.float64()), ("predicted", pa.int32()), ("evidence", pa.list_(one))])
    result = f"struct<score:double,predicted:int,evidence:array<struct<doc_id:{id_type},similarity:double,toxic:int>>>"
    return rest.mapInArrow(run, rest.withColumn("toxicity", F.lit(None).cast(result)).schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept from training, to measure the scores on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    examples = labelled_examples(docs, table(spark, base, "labels").filter(~held_out()))
    return score_toxicity(docs, examples).select("doc_id", held_out().alias("held_out"), "toxicity.*")
