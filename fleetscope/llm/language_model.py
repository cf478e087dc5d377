"""Language-model scores by hierarchical Pitman-Yor processes.

The model gives a text's words one after another, each from a restaurant of
the Chinese-restaurant process that belongs to the word before. These
restaurants draw new dishes from one restaurant without context, and that one
from even chances for every known word, the end of a text, and one symbol for
all unknown words.

How many tables each dish takes is sampled by Gibbs sweeps. The last sweep
seats the customers several times and keeps the average number of tables, from
which the probabilities follow. A large number of equal customers is seated in
growing groups, within which the chance of a new table is constant.

All words have contexts and are contexts, so the counts of word pairs grow with
the corpus. They lie in buckets by a hash of the pair, many packed into one row.
A bounded number of frequent words have short codes, and their figures go to all
tasks; the figures of all other words stay in Spark tables and are joined. Texts
are split into words once, and packed in blocks. To score them, each block asks
every bucket for its distinct pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from xxhash import xxh64_intdigest

from fleetscope.llm.common import discard, slices, stored, table, texts_of

DISCOUNT, STRENGTH = 0.6, 1.0
BURN_IN, SAMPLES = 3, 5
ALPHA = 0.1
END = b""  # stands before the first word and after the last
FREQUENT = 1 << 17  # most words with short codes
BLOCK = 1 << 20  # tokens after which a block of texts ends
BUCKET = 1 << 20  # training tokens for each bucket of pairs
LONG = 1 << 62  # set in the codes of all other words
COUNT, TABLES, CHANCE = -1, -2, -3  # in place of a pair's second word: figures of the first
ONCE, SHORT, MIXED = 0, 1, 2  # pairs seen once; others of frequent words only; all others


def kept(df: DataFrame, name: str) -> DataFrame:
    """``stored``, after which Spark removes the shuffle files of that step at once, since nothing reads them again."""
    conf, key = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key, "false")
    conf.set(key, "true")
    try:
        return stored(df, name)
    finally:
        conf.set(key, before)


def new_tables(customers: np.ndarray, fresh: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Tables taken by equal customers; ``fresh`` is the weight of a table for a dish from the parent."""
    tables, seated = (customers > 0).astype(np.int64), 1
    active = np.flatnonzero(customers > 1)
    while len(active):
        group = max(1, seated // 8)
        size = np.minimum(group, customers[active] - seated)
        chance = fresh[active] / (fresh[active] + np.maximum(seated - DISCOUNT * tables[active], 1e-9))
        tables[active] += random.binomial(size, np.minimum(chance, 1.0))
        seated += group
        active = active[customers[active] > seated]
    return tables


def mean_tables(n: np.ndarray, fresh: np.ndarray, samples: int, seed: int) -> np.ndarray:
    """The average number of tables over ``samples`` seatings; without any, each dish has one."""
    if not samples:
        return np.ones(len(n))
    random = np.random.default_rng([seed, int(n.sum()), len(n)])
    return np.mean([new_tables(n, fresh, random) for _ in range(samples)], axis=0)


def packed(*columns: np.ndarray) -> bytes:
    """Columns of 64-bit numbers of one length, compressed; small numbers take little room."""
    whole = np.array([c.view(np.int64) for c in columns])
    planes = np.ascontiguousarray(whole.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1))
    return planes.nbytes.to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, columns: int) -> np.ndarray:
    """The ``columns`` given to ``packed``, as whole numbers."""
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True), np.uint8)
    return planes.reshape(columns, 8, size // columns // 8).transpose(0, 2, 1).copy().view(np.int64)[:, :, 0]


def packed_pairs(before: np.ndarray, word: np.ndarray, *others: np.ndarray) -> bytes:
    """Columns as for ``packed``, of which the first rises and the first two hold codes; each code is written once."""
    codes, place = np.unique(np.concatenate([before, word]), return_inverse=True)
    names = packed(np.diff(codes, prepend=0))
    return len(names).to_bytes(8, "little") + names + packed(np.diff(place[:len(before)], prepend=0), place[len(before):], *others)


def unpacked_pairs(data: bytes, columns: int) -> np.ndarray:
    """The ``columns`` given to ``packed_pairs``."""
    end = 8 + int.from_bytes(data[:8], "little")
    codes, whole = np.cumsum(unpacked(data[8:end], 1)[0]), unpacked(data[end:], columns)
    whole[0], whole[1] = codes[np.cumsum(whole[0])], codes[whole[1]]
    return whole


def joined(blobs: list[bytes], columns: int) -> np.ndarray:
    """The columns of all ``blobs``, one after another."""
    return np.concatenate([np.empty((columns, 0), np.int64), *(unpacked_pairs(b, columns) for b in blobs)], axis=1)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows one at a time, for tables whose rows are packed."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def word_id(word: bytes) -> int:
    return xxh64_intdigest(word) >> 2 | LONG


class Places(dict):
    """Numbers words in the order in which they first appear."""

    def __missing__(self, word: bytes) -> int:
        self[word] = place = len(self)
        return place


def blocks_of(docs: DataFrame) -> DataFrame:
    """The words of ``docs(doc_id, text, learn)`` in blocks of whole texts, stored.

    A block has its texts' ids, their lengths with their ends and whether to
    learn from them, the ids of its words, and the texts as places in these.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, number = TaskContext.get().partitionId() << 32, 0
        ids, learn, rows, places = [], [], [], Places({END: 0})

        def block() -> pa.RecordBatch:
            words = np.array([word_id(word) for word in places])
            return pa.RecordBatch.from_arrays(
                [pa.array([first + number]), pa.array([pa.concat_arrays(ids).to_pylist()], pa.list_(ids[0].type)),
                 pa.array([packed(np.array([len(row) for row in rows]), np.array(learn, np.int64))], pa.binary()),
                 pa.array([packed(words)], pa.binary()), pa.array([packed(np.concatenate(rows))], pa.binary())],
                ["block", "ids", "texts", "words", "tokens"])

        size = 0
        for batch in slices(batches):
            ids.append(batch.column("doc_id"))
            learn += batch.column("learn").to_pylist()
            for text in texts_of(batch):
                words = text.encode().lower().split()
                words.append(END)
                rows.append(np.fromiter(map(places.__getitem__, words), np.int64, len(words)))
                size += len(words)
            if size >= BLOCK:
                yield block()
                number, size = number + 1, 0
                ids, learn, rows, places = [], [], [], Places({END: 0})
        if rows:
            yield block()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return kept(docs.select("doc_id", "text", "learn").mapInArrow(
        run, f"block long, ids array<{id_type}>, texts binary, words binary, tokens binary"), "word-blocks")


@dataclass
class Frequent:
    """Figures of the frequent words, by their codes: the most frequent has the least."""

    ids: np.ndarray  # the words' ids, ascending, and below them their codes
    count: np.ndarray
    tables: np.ndarray  # as a context
    chance: np.ndarray  # without context


def codes_of(ids: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Codes of words, from their ids and those of the frequent words."""
    if not frequent.size:
        return ids | LONG
    place = np.minimum(np.searchsorted(frequent[0], ids), frequent.shape[1] - 1)
    return np.where(frequent[0][place] == ids, frequent[1][place], ids | LONG)


@dataclass
class Model:
    """A fitted model."""

    figures: DataFrame  # bucket, kind, data: what pairs and less frequent words have of their own
    frequent: Frequent
    words: DataFrame  # word, count: all known words
    buckets: int
    unknown: float  # chance of an unknown word without context
    total: int  # training tokens with the ends of texts
    distinct: int


def buckets_of(before: np.ndarray, word: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each pair. Pairs with a word that has no short code lie with the figures of that word."""
    most = np.maximum(before, word)
    mixed = np.where(most < LONG, before << 32 | word, most).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def dealt(before: np.ndarray, word: np.ndarray, buckets: int) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order of the pairs by bucket, and each bucket's part of it."""
    bucket = buckets_of(before, word, buckets)
    order = np.argsort(bucket, kind="stable")
    found, start = np.unique(bucket[order], return_index=True)
    return order, [(int(b), slice(i, j)) for b, i, j in zip(found, start, np.append(start[1:], len(order)))]


def distinct_pairs(before: np.ndarray, word: np.ndarray, n: np.ndarray) -> np.ndarray:
    """``(before, word, n)`` with each pair once, in order, and its ``n`` added up."""
    codes, place = np.unique(np.concatenate([before, word]), return_inverse=True)
    key = place[:len(before)] * len(codes) + place[len(before):]
    order = np.argsort(key)
    first = np.flatnonzero(np.diff(key[order], prepend=-1))
    at = order[first]
    return np.array([before[at], word[at], np.add.reduceat(n[order], first) if len(first) else n])


def block_pairs(tokens: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of neighbours, as places in ``codes`` and in order of these, and each token's pair."""
    by_code = np.argsort(codes)
    rank = np.empty_like(by_code)
    rank[by_code] = np.arange(len(codes))
    row = rank[tokens]
    keys, pair = np.unique(np.append(rank[0], row)[:-1] * len(codes) + row, return_inverse=True)
    return by_code[keys // len(codes)], by_code[keys % len(codes)], pair


def learned(row: dict) -> np.ndarray:
    """The tokens of a block's training texts."""
    lengths, learn = unpacked(row["texts"], 2)
    return unpacked(row["tokens"], 1)[0][np.repeat(learn > 0, lengths)]


def word_counts(blocks: DataFrame) -> DataFrame:
    """``(word, count)`` over all training texts, by the words' ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            count = np.bincount(learned(row))
            seen = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays([pa.array(unpacked(row["words"], 1)[0][seen]), pa.array(count[seen])], ["word", "count"])

    return blocks.mapInArrow(run, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def pair_counts(blocks: DataFrame, frequent: np.ndarray, buckets: int) -> DataFrame:
    """``(bucket, kind, data)`` with packed ``(before, word, n)`` over all training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            codes = codes_of(unpacked(row["words"], 1)[0], frequent)
            before, word, pair = block_pairs(learned(row), codes)
            before, word, n = codes[before], codes[word], np.bincount(pair)
            order, parts = dealt(before, word, buckets)
            yield pa.RecordBatch.from_arrays(
                [pa.array([b for b, _ in parts], pa.int64()),
                 pa.array([packed_pairs(before[order[p]], word[order[p]], n[order[p]]) for _, p in parts], pa.binary())], ["bucket", "data"])

    def add(key: tuple, group: pa.Table) -> pa.Table:
        pairs = distinct_pairs(*joined(group.column("data").to_pylist(), 3))
        kind = np.where(pairs[2] == 1, ONCE, np.where(np.maximum(pairs[0], pairs[1]) < LONG, SHORT, MIXED))
        kinds = np.unique(kind).tolist()
        return pa.table({"bucket": pa.array([key[0].as_py()] * len(kinds), pa.int64()), "kind": pa.array(kinds, pa.int64()),
                         "data": pa.array([packed_pairs(*pairs[:, kind == k]) for k in kinds], pa.binary())})

    return (blocks.mapInArrow(count, "bucket long, data binary").groupBy("bucket")
            .applyInArrow(add, "bucket long, kind long, data binary"))


def frequent_words(words: DataFrame, most: int) -> tuple[Frequent, int]:
    """At most ``most`` words, those seen most often, and how often the least of them was seen."""
    left, least = most, None
    for count, alike in sorted(words.groupBy("count").count().collect(), reverse=True):
        left -= alike
        if left < 0:
            break
        least = count
    least = least or (1 << 62)
    rows = words.filter(F.col("count") >= least).toArrow().sort_by([("count", "descending"), ("word", "ascending")])
    ids, count = (rows.column(c).to_numpy() for c in ("word", "count"))
    codes = np.argsort(ids)
    return Frequent(np.array([ids[codes], codes]), count, count.astype(float), np.zeros(len(ids))), least


def seated_pairs(counts: DataFrame, frequent: Frequent, others: DataFrame, samples: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """Pairs seen more than once with their average number of tables.

    The first table holds the pairs of frequent words, ``(bucket, data)`` with
    packed ``(before, word, n, tables)``; the second, of rows with these
    columns, all others, whose words' figures come from ``others``.
    """
    tables_of, chance_of = frequent.tables, frequent.chance

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            before, word, n = unpacked_pairs(row["data"], 3)
            tables = mean_tables(n, (STRENGTH + DISCOUNT * tables_of[before]) * chance_of[word], samples, seed)
            yield pa.RecordBatch.from_arrays([pa.array([row["bucket"]]), pa.array([packed_pairs(before, word, n, tables)], pa.binary())],
                                             ["bucket", "data"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            before, word, n = unpacked_pairs(row["data"], 3)
            tables, chance = np.full(len(n), np.nan), np.full(len(n), np.nan)
            tables[before < LONG], chance[word < LONG] = tables_of[before[before < LONG]], chance_of[word[word < LONG]]
            yield pa.RecordBatch.from_arrays([*map(pa.array, (before, word, n, tables, chance))],
                                             ["before", "word", "n", "context", "alone"])

    def mixed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 65_536):
            n, fresh = (batch.column(c).to_numpy() for c in ("n", "fresh"))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("before", "word", "n")),
                                              pa.array(mean_tables(n, fresh, samples, seed))], ["before", "word", "n", "tables"])

    def known(mine: str, other: str) -> Column:
        return F.when(F.isnan(mine), F.col(other)).otherwise(F.col(mine))

    fresh = (STRENGTH + DISCOUNT * known("context", "tables")) * known("alone", "chance")
    exploded = counts.filter(F.col("kind") == MIXED).mapInArrow(rows, "before long, word long, n long, context double, alone double")
    return (counts.filter(F.col("kind") == SHORT).mapInArrow(short, "bucket long, data binary"),
            exploded.join(others.select(F.col("word").alias("before"), "tables"), "before", "left")
            .join(others.select("word", "chance"), "word", "left")
            .select("before", "word", "n", fresh.alias("fresh"))
            .mapInArrow(mixed, "before long, word long, n long, tables double"))


def shared_tables(short: DataFrame, mixed: DataFrame) -> DataFrame:
    """``(word, context, guest)``: customers less tables, of a word's own restaurant and of the word in all others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            before, word, n, tables = unpacked_pairs(row["data"], 4)
            more = n - tables.view(float)
            size = int(max(before.max(), word.max())) + 1
            context, guest = np.bincount(before, more, size), np.bincount(word, more, size)
            seen = np.flatnonzero(context + guest)
            yield pa.RecordBatch.from_arrays([*map(pa.array, (seen, context[seen], guest[seen]))], ["word", "context", "guest"])

    more = F.col("n") - F.col("tables")
    sides = F.explode(F.array(F.struct(F.col("before").alias("word"), more.alias("context"), F.lit(0.0).alias("guest")),
                              F.struct(F.col("word"), F.lit(0.0).alias("context"), more.alias("guest"))))
    return (short.mapInArrow(run, "word long, context double, guest double").union(mixed.select(sides.alias("side")).select("side.*"))
            .groupBy("word").agg(F.sum("context").alias("context"), F.sum("guest").alias("guest")))


def seated_words(words: DataFrame, fresh: float, samples: int, seed: int) -> DataFrame:
    """``words(word, count, tables, customers)`` with ``own``: customers of the restaurant without context, less the discount."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 65_536):
            customers = batch.column("customers").to_numpy()
            seats = mean_tables(np.rint(customers).astype(np.int64), np.full(len(customers), fresh), samples, seed)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(seats)], [*batch.schema.names, "seats"])

    return words.mapInArrow(run, "word long, count long, tables double, customers double, seats double")


def fit(blocks: DataFrame, most: int = FREQUENT) -> Model:
    """Fit the model to the training texts of ``blocks``, with short codes for at most ``most`` words."""
    words = kept(word_counts(blocks), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    even, buckets = 1 / (max(distinct, 1) + 1), total // BUCKET + 1
    frequent, least = frequent_words(words, most)
    counts = kept(pair_counts(blocks, frequent.ids, buckets), "pair-counts")
    rare = words.filter(F.col("count") < least)
    # A word seen once has one table everywhere, whatever is sampled.
    once, rare = rare.filter("count = 1"), rare.filter("count > 1")
    singles = once.count()
    others = rare.select("word", F.col("count").cast("double").alias("tables"), F.lit(0.0).alias("chance"))
    seats, unknown, guests, finished = float(distinct), 0.0, 0.0, []
    for sweep in range(BURN_IN + 2):
        last = sweep > BURN_IN
        samples = SAMPLES if last else 1
        short, mixed = seated_pairs(counts, frequent, others, samples if sweep else 0, sweep)
        if last:
            short, mixed = kept(short, "seated-pairs"), kept(mixed, "seated-rare-pairs")
        shared = kept(shared_tables(short, mixed), "shared-tables")
        fresh = (STRENGTH + DISCOUNT * seats) * even
        more = shared.filter(F.col("word") < LONG).toArrow()
        context, guest = np.zeros((2, len(frequent.count)))
        for side, name in ((context, "context"), (guest, "guest")):
            side[more.column("word").to_numpy()] = more.column(name).to_numpy()
        customers = frequent.count - guest
        taken = mean_tables(np.rint(customers).astype(np.int64), np.full(len(customers), fresh), samples, sweep)
        left = [(F.col("count") - F.coalesce(side, F.lit(0.0))).alias(name) for side, name in (("context", "tables"), ("guest", "customers"))]
        seated = kept(seated_words(rare.join(shared, "word", "left").select("word", "count", *left), fresh, samples, sweep), "seated-words")
        sums = seated.agg(*(F.coalesce(F.sum(c), F.lit(0.0)) for c in ("seats", "customers"))).first()
        seats, guests = taken.sum() + sums[0] + singles, customers.sum() + sums[1] + singles
        unknown = float((STRENGTH + DISCOUNT * seats) * even / (STRENGTH + guests))
        frequent = Frequent(frequent.ids, frequent.count, frequent.count - context,
                            (customers - DISCOUNT * taken) / (STRENGTH + guests) + unknown)
        chance = (F.col("customers") - DISCOUNT * F.col("seats")) / float(STRENGTH + guests) + unknown
        others = seated.select("word", "count", "tables", chance.alias("chance"))
        discard(shared, *finished)
        finished = [seated]
    single = once.select("word", "count", F.lit(1.0).alias("tables"), F.lit(float((1 - DISCOUNT) / (STRENGTH + guests) + unknown)).alias("chance"))
    own = kept(figures(counts, short, mixed, others.union(single), buckets), "figures")
    discard(counts, short, mixed, *finished)
    return Model(own, frequent, words, buckets, unknown, int(total), int(distinct))


def figures(counts: DataFrame, short: DataFrame, mixed: DataFrame, others: DataFrame, buckets: int) -> DataFrame:
    """``(bucket, kind, data)`` with packed ``(before, word, value)``: customers less the discount of a pair's tables,
    and the figures of words without short codes."""

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            before, word, n, tables = unpacked_pairs(row["data"], 4)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["bucket"]]), pa.array([SHORT]), pa.array([packed_pairs(before, word, n - DISCOUNT * tables.view(float))], pa.binary())],
                ["bucket", "kind", "data"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def parts() -> pa.RecordBatch:
            before, word, value = (np.concatenate([b.column(i).to_numpy() for b in held]) for i in range(3))
            order, found = dealt(before, word, buckets)
            return pa.RecordBatch.from_arrays(
                [pa.array([b for b, _ in found]), pa.array([MIXED] * len(found)),
                 pa.array([packed_pairs(before[order[p]], word[order[p]], value[order[p]]) for _, p in found], pa.binary())],
                ["bucket", "kind", "data"])

        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= BLOCK:
                yield parts()
                held, size = [], 0
        if size:
            yield parts()

    schema = "bucket long, kind long, data binary"
    three = F.explode(F.array(*(F.struct(F.col("word").alias("before"), F.lit(mark).cast("long").alias("word"), F.col(c).cast("double").alias("value"))
                                for mark, c in ((COUNT, "count"), (TABLES, "tables"), (CHANCE, "chance")))))
    rows = (mixed.select("before", "word", (F.col("n") - DISCOUNT * F.col("tables")).alias("value"))
            .union(others.select(three.alias("figure")).select("figure.*")))
    return counts.filter(F.col("kind") == ONCE).union(short.mapInArrow(own, schema)).union(rows.mapInArrow(pack, schema))


def train(training: DataFrame, most: int = FREQUENT) -> Model:
    """Fit the model to all texts of ``training(text)``; without texts, all chances are even."""
    return fit(blocks_of(training.select(F.lit(None).cast("long").alias("doc_id"), "text", F.lit(True).alias("learn"))), most)


def asked(row: dict, frequent: np.ndarray, buckets: int) -> tuple:
    """What a block asks the buckets for: its distinct pairs, then the figures of its words without short codes."""
    codes = codes_of(unpacked(row["words"], 1)[0], frequent)
    before, word, pair = block_pairs(unpacked(row["tokens"], 1)[0], codes)
    long = np.flatnonzero(codes >= LONG)
    first = np.concatenate([codes[before], np.repeat(codes[long], 3)])
    second = np.concatenate([codes[word], np.tile([COUNT, TABLES, CHANCE], len(long))])
    return codes, before, word, pair, long, first, second, *dealt(first, second, buckets)


def answered(blocks: DataFrame, model: Model, finish: Callable[[dict, np.ndarray, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """``finish(block, chance, count)`` for each block, with each token's chance after the one before and its count in training."""
    frequent, ids, buckets, unknown = model.frequent, model.frequent.ids, model.buckets, model.unknown

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            *_, first, second, order, parts = asked(row, ids, buckets)
            yield pa.RecordBatch.from_arrays(
                [pa.array([b for b, _ in parts], pa.int64()), pa.array([row["block"]] * len(parts), pa.int64()),
                 pa.array([packed_pairs(first[order[p]], second[order[p]]) for _, p in parts], pa.binary())], ["bucket", "block", "data"])

    def answer(key: tuple, group: pa.Table) -> pa.Table:
        rows, bucket = group.to_pylist(), key[0].as_py()
        once = joined([r["data"] for r in rows if r["kind"] == ONCE], 3)
        more = joined([r["data"] for r in rows if r["kind"] in (SHORT, MIXED)], 3)
        value = np.concatenate([np.full(once.shape[1], 1 - DISCOUNT), more[2].view(float), [0.0]])
        before, word = np.concatenate([once[:2], more[:2]], axis=1)
        left, right = np.unique(before), np.unique(word)
        keys = np.searchsorted(left, before) * len(right) + np.searchsorted(right, word)
        order = np.append(np.argsort(keys), len(keys))  # the last stands for all that training lacks
        keys = np.append(keys[order[:-1]], -1)
        blocks, values = [], []
        for row in rows:
            if row["kind"] is None:
                first, second = unpacked_pairs(row["data"], 2)
                i, j = np.searchsorted(left, first), np.searchsorted(right, second)
                known = (np.append(left, 0)[i] == first) & (i < len(left)) & (np.append(right, 0)[j] == second) & (j < len(right))
                wanted = np.where(known, i * len(right) + j, -2)
                at = np.searchsorted(keys[:-1], wanted)
                blocks.append(row["block"])
                found, place = np.unique(value[order[np.where(keys[at] == wanted, at, len(keys) - 1)]], return_inverse=True)
                values.append((packed(found), packed(place)))
        return pa.table({"block": pa.array(blocks, pa.int64()), "bucket": pa.array([bucket] * len(blocks), pa.int64()),
                         "found": pa.array([v[0] for v in values], pa.binary()),
                         "data": pa.array([v[1] for v in values], pa.binary())})

    def combine(key: tuple, group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        block = next(r for r in rows if r["tokens"] is not None)
        data = {r["bucket"]: (r["found"], r["data"]) for r in rows if r["tokens"] is None}
        codes, before, word, pair, long, first, _, order, parts = asked(block, ids, buckets)
        value = np.empty(len(first))
        for bucket, part in parts:
            found, place = (unpacked(d, 1)[0] for d in data[bucket])
            value[order[part]] = found.view(float)[place]
        own, others = value[:len(before)], value[len(before):].reshape(-1, 3)
        count, tables, alone = np.empty((3, len(codes)))
        short = np.flatnonzero(codes < LONG)
        for side, mine, rest in zip((count, tables, alone), (frequent.count, frequent.tables, frequent.chance), others.T):
            side[short], side[long] = mine[codes[short]], rest
        alone[count == 0] = unknown
        chance = (own + (STRENGTH + DISCOUNT * tables[before]) * alone[word]) / (STRENGTH + count[before])
        return finish(block, chance[pair], count[word][pair])

    requests = blocks.mapInArrow(ask, "bucket long, block long, data binary")
    answers = kept(model.figures.unionByName(requests, allowMissingColumns=True).groupBy("bucket")
                     .applyInArrow(answer, "block long, bucket long, found binary, data binary"), "pair-figures")
    return blocks.unionByName(answers, allowMissingColumns=True).groupBy("block").applyInArrow(combine, schema)


def pair_chances(pairs: DataFrame, model: Model) -> DataFrame:
    """``pairs(before, word)`` of words' ids with ``chance``, that of the word after the one before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches, BLOCK)):
            ids, places = np.unique(np.array([batch.column(c).to_numpy() for c in ("before", "word")]).T, return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array([first + number]), pa.array([packed(ids)], pa.binary()),
                                              pa.array([packed(places.ravel())], pa.binary())], ["block", "words", "tokens"])

    def finish(block: dict, chance: np.ndarray, count: np.ndarray) -> pa.Table:
        row = unpacked(block["words"], 1)[0][unpacked(block["tokens"], 1)[0]]
        return pa.table({"before": row[::2], "word": row[1::2], "chance": chance[1::2]})

    blocks = kept(pairs.select("before", "word").mapInArrow(run, "block long, words binary, tokens binary"), "pair-blocks")
    return answered(blocks, model, finish, "before long, word long, chance double")


def scored(blocks: DataFrame, model: Model) -> DataFrame:
    """The result of ``score_texts`` for the texts of ``blocks``."""
    total, distinct = model.total, model.distinct

    def finish(block: dict, chance: np.ndarray, count: np.ndarray) -> pa.Table:
        lengths = unpacked(block["texts"], 2)[0]
        starts = np.cumsum(lengths) - lengths
        base = np.log10((count + ALPHA) / (total + ALPHA * (distinct + 1)))
        return pa.table([pa.array(block["ids"], id_type), pa.array(lengths), pa.array(np.add.reduceat((count > 0).astype(np.int64), starts)),
                         pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(np.log10(chance), starts))],
                        ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    spark_type = blocks.schema["ids"].dataType.elementType
    id_type = to_arrow_type(spark_type)
    rows = answered(blocks, model, finish, f"doc_id {spark_type.simpleString()}, n_tokens long, n_known long, base_score double, score double")
    return rows.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """log10 probabilities of every whole text under ``model``, and under smoothed word counts alone.

    Returns ``(doc_id, n_tokens, n_known, base_score, score)``, one row for
    each ``doc_id`` of ``docs(doc_id, text)``. The end of a text is a token;
    it is all that a null, empty or blank text has. Rows with the same id add up.
    Other columns are ignored.
    """
    return scored(blocks_of(docs.select("doc_id", "text", F.lit(False).alias("learn"))), model)


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores of every document by a model of nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    blocks = blocks_of(table(spark, base, "documents").select("doc_id", "text", F.coalesce(~held_out, F.lit(False)).alias("learn")))
    model = fit(blocks)
    return (scored(blocks, model).withColumn("held_out", held_out)
            .withColumn("train_tokens", F.lit(model.total).cast("long")))
