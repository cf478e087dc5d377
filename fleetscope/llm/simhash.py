"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Two fingerprints that differ in up to ``radius`` bits are found by meeting in
the middle: each emits every variant of itself within half that distance, and
fingerprints with a common variant collide. Over all 64 bits that would be
thousands of variants for a distance of three. So the bits are cut into three
blocks, and one block at a time is left out of the variants. Of at most three
differing bits, leaving out the block with most of them leaves two at most,
which meet at variants with one bit flipped. Every colliding pair is then
verified on all 64 bits.

Copies share a fingerprint and count once. A variant shared by very many
fingerprints is not compared pair by pair: its members are hashed again by the
bits that were left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetscope.llm.common import slices, stored, table, texts_of
from fleetscope.operators.graph import connected_components

SHINGLE = 3
RADIUS = 3
SEED = 42
# The bits left out of the variants, by block: 0-21, 22-42 and 43-63.
BLOCKS = ((0, 22), (22, 43), (43, 64))


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words."""
    words = text.encode().lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined, stops, at = b" ".join(words), [], -1
    for word in words:
        at += len(word) + 1
        stops.append(at)
    starts = [0, *[stop + 1 for stop in stops]]
    last = stops[shingle - 1:] or stops[-1:]
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, last)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[start:start + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``(doc_id, bits)`` for each row of ``docs(doc_id, text)``: the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bits = np.array([fingerprint(t, shingle) for t in texts_of(batch)], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits)], ["doc_id", "bits"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, bits long")


def bit(position: str) -> Column:
    """The value with one bit set at ``position``; none at 64."""
    return F.expr(f"if({position} < 64, shiftleft(1L, {position}), 0L)")


def star_edges(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Edges that connect the same members as all pairs up to ``radius`` bits apart would."""
    unsigned = members.view(np.uint64)
    near = np.bitwise_count(unsigned[:, None] ^ unsigned[None, :]) <= radius
    label = np.arange(len(members))
    while True:
        least = np.where(near, label[None, :], len(members)).min(axis=1)
        if (least == label).all():
            break
        label = least
    return [(int(members[i]), int(members[k])) for i, k in enumerate(label) if i != k]


def links(distinct: DataFrame, radius: int = RADIUS, large: int = 512) -> DataFrame:
    """Edges ``(src, dst)`` between the fingerprints of ``distinct(bits)`` up to ``radius`` bits apart.

    ``radius`` is 0 to 3. The edges connect exactly the fingerprints that
    linking every such pair would. Variants with more than ``large`` members
    take the second way, which needs no comparison of pairs.
    """
    if not 0 <= radius <= 3:
        raise ValueError("the radius must be 0 to 3 bits")
    left_out = F.expr("case block " + " ".join(
        f"when {n} then {(1 << high) - (1 << low)}L" if high < 64 else f"else {-(1 << low)}L end"
        for n, (low, high) in enumerate(BLOCKS)))
    variants = (distinct.select("bits", F.explode(F.sequence(F.lit(0), F.lit(2))).alias("block"))
                .withColumn("left_out", left_out)
                .select("bits", "block", "left_out", F.explode(F.sequence(F.lit(0), F.lit(64))).alias("i"))
                .withColumn("flip", bit("i")).filter("(flip & left_out) = 0")
                .selectExpr("bits", "block", "(bits & ~left_out) ^ flip as variant"))
    met = stored(variants.withColumn("members", F.count(F.lit(1)).over(Window.partitionBy("block", "variant")))
                 .filter("members > 1"), "colliding-fingerprints")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            edges = [e for group in batch.column("group") for e in star_edges(group.values.to_numpy(), radius)]
            yield pa.RecordBatch.from_arrays([pa.array([e[0] for e in edges], pa.int64()),
                                              pa.array([e[1] for e in edges], pa.int64())], ["src", "dst"])

    small = (met.filter(F.col("members") <= large).groupBy("block", "variant")
             .agg(F.collect_list("bits").alias("group")).select("group")
             .mapInArrow(compare, "src long, dst long"))
    # A centre one bit from some and up to two bits from others links them all to each of the
    # first: these pairs differ in at most three bits. For a smaller radius, one or both less.
    inner, outer = radius // 2, radius - radius // 2
    hub = F.min(F.when(F.col("flipped") <= inner, F.col("bits"))).over(Window.partitionBy("centre"))
    crowded = (met.filter(F.col("members") > large).select("bits").distinct()
               .select("bits", F.explode(F.sequence(F.lit(0), F.lit(64))).alias("i"))
               .select("bits", "i", F.explode(F.expr("sequence(least(i + 1, 64), 64)")).alias("j"))
               .withColumn("flip", bit("i").bitwiseOR(bit("j"))).withColumn("flipped", F.bit_count("flip"))
               .filter(F.col("flipped") <= outer).selectExpr("bits", "flipped", "bits ^ flip as centre")
               .select("bits", hub.alias("hub")).filter("hub is not null and hub <> bits")
               .select(F.col("bits").alias("src"), F.col("hub").alias("dst")))
    return small.unionByName(crowded).distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """Fingerprint and group of every document.

    Returns ``(doc_id, fingerprint, component_id)`` for each row of
    ``docs(doc_id, text)``. Documents are linked when their fingerprints differ
    in at most ``radius`` bits; ``component_id`` is the smallest id reachable
    over links. Null, empty and blank texts have the fingerprint zero and are
    linked like any other. Other columns are ignored.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first"))
    groups = connected_components(links(distinct.select("bits"), radius))
    rooted = (distinct.join(groups.withColumnRenamed("vertex", "bits"), "bits", "left")
              .select("bits", "first", F.coalesce("component", "bits").alias("root")))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return (marked.join(named.select("bits", "component_id"), "bits")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))


def without_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``docs`` with exactly one row of each near-duplicate group: the first by id; all columns stay.

    Rows without an id come last in their group, and rows with the same id
    count one by one, so a group of only such rows keeps one too.
    """
    # Numbers of rows are stored: a second run of the plan could give a row another one.
    rows = stored(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")),
                  "numbered-documents")
    place = F.struct(F.col("document.doc_id").isNull().alias("no_id"), "document.doc_id", "row")
    first = (near_duplicates(rows.select(place.alias("doc_id"), "document.text"), shingle, radius)
             .filter("doc_id.row = component_id.row").select("doc_id.row"))
    return rows.join(first, "row", "left_semi").select("document.*")


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicates(table(spark, base, "documents"))
