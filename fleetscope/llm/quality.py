"""Quality rules: simple counts, and likeness to trusted text.

A document passes if it isn't too short or repetitive, and if it reads more
like trusted text than like the raw corpus. Likeness is a log-likelihood ratio
between two multinomials over hashed byte n-grams, one learned from trusted
documents and one from all, divided by the number of n-grams. Every document
is held against the same threshold; nothing is drawn at random.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetscope.llm.common import slices, table, texts_of

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
WINDOW = 5
BUCKETS = 1 << 16
# The raw corpus makes up this share of the trusted n-grams. An n-gram foreign to trusted text has the log ratio of this
# share, however much trusted text there is; that text should hold every language and kind of document to be kept.
PRIOR_SHARE = 0.05
# Documents with fewer n-grams are pulled towards a ratio of zero.
PRIOR_LENGTH = 50
MIN_RATIO = -0.5
MAX_TRUSTED = 20_000


def gram_buckets(text: bytes) -> np.ndarray:
    """The bucket of each run of three bytes."""
    b = np.frombuffer(text, dtype=np.uint8).astype(np.uint32)
    grams = b[:-2] << 16 | b[1:-1] << 8 | b[2:]
    return (grams * np.uint32(2654435761)) >> np.uint32(16)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words stand in a window of words that the text holds twice or more."""
    if len(words) <= window:
        return 0
    hashes = np.array([xxh64_intdigest(w) for w in words], dtype=np.uint64)
    grams = np.zeros(len(words) - window + 1, dtype=np.uint64)
    for i in range(window):
        grams = (grams ^ hashes[i:i + len(grams)]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    _, which, counts = np.unique(grams, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[which] > 1)
    edge = np.zeros(len(words) + 1, dtype=np.int64)
    edge[starts] += 1
    edge[starts + window] -= 1
    return int((np.cumsum(edge) > 0).sum())


def rule_counts(text: str, coded: bytes) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated windows."""
    words = coded.split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def trusted_ids(labels: DataFrame, most: int = MAX_TRUSTED) -> DataFrame:
    """Up to ``most`` ids of documents labelled as good, chosen by a hash of the id."""
    return (labels.filter("quality = 1 and doc_id is not null").select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))


def gram_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log ratio of each n-gram bucket's share in trusted documents to its share in all.

    The raw counts cover every document. Without trusted documents all ratios are zero.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in slices(batches):
            found = [gram_buckets(t.encode()) if len(t) > 2 else np.empty(0, np.uint32) for t in texts_of(batch)]
            good = [g for g, is_good in zip(found, batch.column("good").to_pylist()) if is_good]
            for row, grams in enumerate((found, good)):
                if grams:
                    counts[row] += np.bincount(np.concatenate(grams), minlength=BUCKETS)
        some = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(counts[0][some]),
                                          pa.array(counts[1][some])], ["bucket", "raw", "trusted"])

    marked = (docs.select("doc_id", "text")
              .join(F.broadcast(trusted.select("doc_id", F.lit(True).alias("good"))), "doc_id", "left"))
    sums = (marked.select("text", "good").mapInArrow(count, "bucket int, raw long, trusted long")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted")).toPandas())
    counts = np.zeros((2, BUCKETS))
    counts[:, sums["bucket"]] = sums["raw"], sums["trusted"]
    raw = np.maximum(counts[0], 1) / max(counts[0].sum(), 1)
    if not counts[1].any():
        return np.zeros(BUCKETS)
    return np.log((1 - PRIOR_SHARE) * counts[1] / counts[1].sum() / raw + PRIOR_SHARE)


def likeness(coded: bytes, ratios: np.ndarray) -> float:
    """A text's log-likelihood ratio by length."""
    if len(coded) < 3:
        return 0.0
    found = ratios[gram_buckets(coded)]
    return float(found.sum() / (len(found) + PRIOR_LENGTH))


def score_quality(docs: DataFrame, trusted: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """``docs`` with the rules' counts and verdict in a struct column ``quality_rules``.

    ``trusted(doc_id)`` names documents of known quality; it is broadcast, so
    its caller bounds it. The struct holds ``n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, likeness, kept``. Null, empty and
    blank texts have no words and fail. Repeated rows get equal verdicts; an
    input column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(gram_ratios(docs, trusted))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios = shared.value
        for batch in slices(batches):
            rows = []
            for text in texts_of(batch):
                coded = text.encode()
                row = dict(zip(names, rule_counts(text, coded)))
                failed = row["n_words"] < 10 or 100 * row["n_repeat_words"] > 20 * row["n_words"]
                ratio = likeness(coded, ratios)
                rows.append(row | {"base_failed": failed, "likeness": ratio,
                                   "kept": not failed and ratio >= min_ratio})
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, rules_type)],
                                             [*batch.schema.names, "quality_rules"])

    rules_type = pa.struct([(n, pa.int64()) for n in names] + [
        ("base_failed", pa.bool_()), ("likeness", pa.float64()), ("kept", pa.bool_())])
    rules = "struct<" + ",".join(f"{n}:long" for n in names) + ",base_failed:boolean,likeness:double,kept:boolean>"
    rest = docs.drop("quality_rules")
    return rest.mapInArrow(run, rest.withColumn("quality_rules", F.lit(None).cast(rules)).schema)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality rules' counts and verdict for every document."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    scored = score_quality(docs, trusted_ids(table(spark, base, "labels")))
    return scored.select("doc_id", "quality_rules.*")
