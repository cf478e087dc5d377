"""A document corpus made ready for training: good, harmless, distinct, packed.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the stage
before it kept. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import uuid

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.common import table, tokenizer_file
from fleetscope.llm.packing import pack, token_pieces
from fleetscope.llm.quality import score_quality, trusted_ids
from fleetscope.llm.simhash import without_near_duplicates
from fleetscope.llm.toxicity import held_out, labelled_examples, score_toxicity
from fleetscope.session import checkpoint_dir


def passing(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], verdict: str, condition: str) -> DataFrame:
    """The rows of ``docs`` whose ``verdict``, the column that ``judge`` adds, meets a condition.

    A column of that name in ``docs`` steps aside meanwhile.
    """
    aside = f"{verdict} of the input"
    judged = judge(docs.withColumnRenamed(verdict, aside)).filter(condition)
    return judged.select(*[F.col(f"`{aside}`").alias(c) if c == verdict else F.col(f"`{c}`") for c in docs.columns])


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    trusted = trusted_ids(table(spark, sf_dir, "labels"))
    return passing(docs, lambda rows: score_quality(rows, trusted), "quality_rules", "quality_rules.kept")


def harmless_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents not predicted to be toxic."""
    examples = labelled_examples(docs, table(spark, sf_dir, "labels").filter(~held_out()))
    return passing(docs, lambda rows: score_toxicity(rows, examples), "toxicity", "toxicity.predicted = 0")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids as pieces in sequences of up to 1,024."""
    return pack(token_pieces(docs, tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("quality rules", good_documents),
    ("toxicity", harmless_documents),
    ("near duplicates", distinct_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents table; every stage is written and read again."""
    docs, folder = table(spark, sf_dir, "documents"), f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
