"""Token counts of whole texts, kept in a cache by content and tokenizer."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.byte_tokens import byte_tokenizer
from fleetscope.llm.common import slices, table, texts_of, tokenizer_file
from fleetscope.session import checkpoint_dir

CACHE = "content binary, tokenizer string, n_tokens long"


def cached_counts(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """Counts stored for one tokenizer version: one row for each content digest."""
    return (spark.read.schema(CACHE).parquet(cache).filter(F.col("tokenizer") == tokenizer)
            .groupBy("content").agg(F.max("n_tokens").alias("n_tokens")))


def count_tokens(docs: DataFrame, vocabulary: str, cache: str | None = None) -> DataFrame:
    """Number of tokens of every whole text.

    ``docs(doc_id, text)`` is joined to the counts stored in the folder
    ``cache`` by the digests of its texts and of the vocabulary file. Each
    distinct text without a stored count is encoded once and appended to the
    cache. Without ``cache``, a new one is begun in the cluster's checkpoint
    folder.

    Returns ``(doc_id, n_bytes, n_tokens)``, one row for each row of ``docs``;
    a null text counts as an empty one, with 0 bytes and 0 tokens. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    with open(vocabulary, encoding="utf-8") as file:
        text = file.read()
    version = hashlib.sha256(text.encode()).hexdigest()
    definition = spark.sparkContext.broadcast(text)
    cache = cache or f"{checkpoint_dir(spark).rstrip('/')}/token-counts-{uuid.uuid4().hex}"
    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache)

    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(text.cast("binary"), 256))
    missing = (docs.select(digest.alias("content"), text.alias("text"))
               .join(cached_counts(spark, cache, version), "content", "left_anti")
               .groupBy("content").agg(F.first("text").alias("text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(definition.value)
        for batch in slices(batches):
            counts = [len(tokenizer.ids(t)) for t in texts_of(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("content"), pa.array([version] * len(counts)), pa.array(counts, pa.int64())],
                ["content", "tokenizer", "n_tokens"])

    missing.mapInArrow(run, CACHE).write.mode("append").parquet(cache)
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), digest.alias("content"))
            .join(cached_counts(spark, cache, version), "content").drop("content"))


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a 1,024-token context."""
    return (count_tokens(table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"))
            .withColumn("over_limit", F.col("n_tokens") > 1024))
