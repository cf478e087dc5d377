"""Licence notices found by diagonal voting.

Every run of three words of a text is hashed and joined to the positions where
the notices' texts have the same three words. A match votes for its diagonal,
the difference of the two positions: a notice copied word for word gathers all
its votes on one. An added or missing word moves the rest of a notice to a
diagonal nearby, so neighbouring diagonals are merged before a span is held
against its notice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.llm.common import table

# Short phrases that name a licence: only places with all their words count.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Passages of notices, found in altered copies too.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with "
    "the license": "apache-2",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed "
    "on an as is basis": "apache-2",
    "licensed under the gnu general public license": "gpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer": "bsd",
    "licensed under a creative commons attribution noncommercial": "cc-by-nc",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
}
RUN = 3
DRIFT = 2  # how far apart merged diagonals may be
MIN_COVERAGE = 0.75
SEPARATORS = r"[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def word_runs(words: str) -> str:
    """SQL for the hashes of all runs of words in the array ``words``."""
    run = ", ".join(f"{words}[i + {k}]" for k in range(RUN))
    return (f"if(size({words}) < {RUN}, array(), transform(sequence(0, size({words}) - {RUN}), "
            f"i -> xxhash64({run})))")


def template_positions(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """``(template, label, is_phrase, n_runs, at, run)`` for each run of words of each template."""
    rows = [(text, label, text in phrases, len(text.split()) - RUN + 1)
            for text, label in [*phrases.items(), *notices.items()]]
    return (spark.createDataFrame(rows, "template string, label string, is_phrase boolean, n_runs int")
            .withColumn("words", F.split("template", " "))
            .select("template", "label", "is_phrase", "n_runs", F.posexplode(F.expr(word_runs("words"))).alias("at", "run")))


def find_licenses(docs: DataFrame, phrases: dict[str, str] | None = None,
                  notices: dict[str, str] | None = None) -> DataFrame:
    """Spans of licence phrases and notices in every whole text.

    Returns one row for each ``doc_id`` of ``docs(doc_id, text)`` with
    ``n_words``, ``spans`` and ``coverage``. ``spans`` lists
    ``(label, is_phrase, first_word, coverage)`` by place; words count from 0.
    ``coverage`` is the greatest share of a template found, 0 if none is. A
    null or empty text has no words; repeated rows count once.
    """
    at = template_positions(docs.sparkSession, phrases or PHRASES, notices or NOTICES)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    runs = (docs.selectExpr("doc_id", f"array_remove(split(translate(coalesce(text, ''), '{upper}', '{lower}'), "
                                      f"'{SEPARATORS}'), '') as words")
            .select("doc_id", F.size("words").cast("long").alias("n_words"),
                    F.posexplode_outer(F.expr(word_runs("words"))).alias("place", "run")))
    votes = (runs.join(F.broadcast(at), "run", "left")
             .withColumn("diagonal", F.col("place") - F.col("at"))
             .groupBy("doc_id", "template", "label", "is_phrase", "n_runs", "diagonal", "at")
             .agg(F.max("n_words").alias("n_words")))
    diagonals = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    alone, merged = (F.size(F.collect_set("at").over(diagonals.rangeBetween(-d, d))) for d in (0, DRIFT))
    found = F.when(F.col("is_phrase"), alone).otherwise(merged)
    span = F.struct("diagonal", "label", "is_phrase", "coverage", "template")
    verified = F.when(F.col("coverage") >= F.when(F.col("is_phrase"), 1.0).otherwise(MIN_COVERAGE), span)
    return (votes.withColumn("coverage", found / F.col("n_runs"))
            .groupBy("doc_id")
            .agg(F.max("n_words").alias("n_words"), F.sort_array(F.collect_set(verified)).alias("spans"),
                 F.coalesce(F.max("coverage"), F.lit(0.0)).alias("coverage"))
            .withColumn("spans", F.expr("transform(spans, s -> named_struct('label', s.label, 'is_phrase', "
                                        "s.is_phrase, 'first_word', cast(s.diagonal as long), "
                                        "'coverage', s.coverage))")))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licence labels of every document, and where its licence phrases stand."""
    found = find_licenses(table(spark, base, "documents"))
    joined = "array_join(array_sort(array_distinct({0}.label)), ',')"
    return (found.withColumn("phrases", F.expr("filter(spans, s -> s.is_phrase)"))
            .selectExpr("doc_id", "n_words", "cast(size(phrases) as long) as n_base",
                        "try_element_at(phrases, 1).first_word as first_word", "try_element_at(phrases, -1).first_word as last_word",
                        joined.format("phrases") + " as base_labels", joined.format("spans") + " as labels",
                        "coverage as score"))
