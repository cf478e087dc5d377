"""Small helpers the corpus operators share: tables, stored results, batches."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetscope.session import checkpoint_dir


written: dict[str, str] = {}  # folders that this run wrote, by name


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table ``name`` in the data folder ``base``."""
    return spark.read.parquet(f"{base}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder in the cluster's checkpoint folder, and read back.

    What follows starts from the written rows, so a lost executor costs a
    reread and never a second run of the expensive step before.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    written[os.path.basename(path)] = path
    return spark.read.schema(df.schema).parquet(path)


def discard(*tables: DataFrame) -> None:
    """Remove the folders of tables that ``stored`` wrote in this run; nothing may read these tables again."""
    for df in tables:
        for name in {file.split("/")[-2] for file in df.inputFiles()} & written.keys():
            path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(written.pop(name))
            path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, which bounds what a step holds in Python."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The column's texts; a null text counts as an empty one."""
    return [text or "" for text in batch.column(column).to_pylist()]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
