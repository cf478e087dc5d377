"""Packing of token pieces into sequences of a fixed capacity.

What is left to pack after cutting is known by its lengths alone, and there
are fewer lengths than the capacity. So the plan is made on a table with one
count per length: take the longest piece, look its gap up among single
lengths and sums of two and three, and consume as many such exact fillings as
there are pieces for. Pieces without an exact filling are packed best-fit:
the longest piece that still fits, again and again. The plan says which ranks
of each length go where, and every piece finds its place by its own rank.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.llm.byte_tokens import byte_tokenizer
from fleetscope.llm.common import slices, stored, table, texts_of, tokenizer_file

CAPACITY = 1024
END_ID = 2  # closes every document


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """The ids of every whole text with a closing id, cut where they exceed ``capacity``.

    Returns ``(doc_id, piece, start, length, token_ids)``. All pieces of a cut
    document are full but its first. A null or empty text gives one piece with
    the closing id only. ``token_ids`` holds little-endian unsigned 32-bit ids.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(definition.value)
        for batch in slices(batches):
            of, piece, start, length, ids = [], [], [], [], []
            for row, text in enumerate(texts_of(batch)):
                coded = np.append(tokenizer.ids(text), END_ID).astype("<u4")
                cuts = [0, *range(len(coded) % capacity or capacity, len(coded), capacity), len(coded)]
                for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    of.append(row)
                    piece.append(number)
                    start.append(a)
                    length.append(b - a)
                    ids.append(coded[a:b].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(of, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "length", "token_ids"])

    rows = docs.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, piece int, start long, length long, token_ids binary")


class Stock:
    """How many pieces of each length are left, with an index of the sums of two lengths."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = np.zeros(capacity + 1, dtype=np.int64)
        for length, count in counts.items():
            self.left[length] = count
        self._index()

    def _index(self) -> None:
        self.have = self.left > 0
        one = self.have.astype(np.float64)
        self.pairs = np.convolve(one, one)[:len(one)] > 0.5

    def longest(self, most: int) -> int:
        """The greatest length up to ``most`` that is left, or 0."""
        found = np.flatnonzero(self.have[:most + 1])
        return int(found[-1]) if len(found) else 0

    def times(self, lengths: tuple[int, ...]) -> int:
        """How many sequences of exactly these lengths can be made."""
        return min(int(self.left[length]) // n for length, n in Counter(lengths).items())

    def take(self, lengths: tuple[int, ...], times: int) -> None:
        for length, n in Counter(lengths).items():
            self.left[length] -= times * n
        if any(self.left[length] == 0 for length in lengths):
            self._index()

    def filling(self, first: int, most: int) -> tuple[int, ...] | None:
        """Up to ``most`` lengths that fill the gap beside ``first`` exactly, as near each other as can be."""
        gap = len(self.left) - 1 - first
        if not gap:
            return ()
        if self.have[gap] and self.times((first, gap)):
            return (gap,)
        if most >= 2:
            down = np.arange(gap // 2, 0, -1)
            for a in down[self.have[down] & self.have[gap - down]].tolist():
                if self.times((first, gap - a, a)):
                    return gap - a, a
        if most >= 3:
            down = np.arange(gap // 3, 0, -1)
            for a in down[self.have[down] & self.pairs[gap - down]].tolist():
                rest = np.arange((gap - a) // 2, a - 1, -1)
                for b in rest[self.have[rest] & self.have[gap - a - rest]].tolist():
                    if self.times((first, gap - a - b, b, a)):
                        return gap - a - b, b, a
        return None


def exact_then_best_fit(counts: dict[int, int], capacity: int, most: int) -> list[tuple[tuple[int, ...], int]]:
    """Exact fillings of one length first, then of up to ``most``, then best-fit for the rest."""
    stock, made = Stock(counts, capacity), []
    for size in range(1, most + 1):
        for first in sorted(counts, reverse=True):
            while stock.left[first] and (filling := stock.filling(first, size)) is not None:
                made.append(((first, *filling), stock.times((first, *filling))))
                stock.take(*made[-1])
    while first := stock.longest(capacity):
        lengths, gap, left = [first], capacity - first, stock.left.copy()
        left[first] -= 1
        while len(fits := np.flatnonzero(left[:gap + 1])):
            fit = int(fits[-1])
            n = int(min(gap // fit, left[fit]))
            left[fit] -= n
            lengths += [fit] * n
            gap -= fit * n
        made.append((tuple(lengths), stock.times(tuple(lengths))))
        stock.take(*made[-1])
    return made


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as ``(lengths, times)``; every piece of ``counts`` (length to number) is used once.

    Filling many gaps with two or three short pieces can leave too few of them
    for best-fit. So the plan is made with fillings of up to one, two and three
    lengths, and the one with the fewest sequences is kept.
    """
    made = [exact_then_best_fit(counts, capacity, most) for most in (1, 2, 3)]
    return min(made, key=lambda sequences: sum(times for _, times in sequences))


def places(made: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """The plan by length: ``(length, from_rank, to_rank, copies, first_sequence, offset)``.

    Of each length, the ranks from ``from_rank`` up to ``to_rank`` go to the
    sequences from ``first_sequence`` on, ``copies`` to each, from ``offset`` on.
    """
    rows, used, sequence = [], Counter(), 0
    for lengths, times in made:
        offset = 0
        for length, copies in Counter(lengths).items():
            rows.append((length, used[length], used[length] + copies * times, copies, sequence, offset))
            used[length] += copies * times
            offset += copies * length
        sequence += times
    return rows


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the sequence each is packed into, and its offset there.

    ``pieces`` needs a column ``length`` from 1 to ``capacity``; its other
    columns are kept, and ``sequence_id`` and ``offset`` are added. Repeated
    rows are pieces of their own; an empty table gives an empty table.
    """
    spark = pieces.sparkSession
    kept = pieces.columns
    rows = stored(pieces.select(F.struct(*kept).alias("_piece"), F.col("length").alias("_length"),
                                F.monotonically_increasing_id().alias("_row")), "pieces")
    part = F.shiftright("_row", 33)
    open_rows = rows.filter(F.col("_length") < capacity).withColumn("_part", part)
    # Ranks within a length: those before in the same part, and all rows of earlier parts.
    by_part = open_rows.groupBy("_length", "_part").agg(F.count(F.lit(1)).alias("_count"))
    by_part = stored(by_part, "piece-lengths")
    counts = {r["_length"]: r["n"] for r in by_part.groupBy("_length").agg(F.sum("_count").alias("n")).collect()}
    made = plan(counts, capacity)
    n_open = sum(times for _, times in made)
    places_schema = "_length long, _from long, _to long, _copies long, _sequence long, _offset long"
    where = F.broadcast(spark.createDataFrame(places(made), places_schema))
    before = by_part.select("_length", "_part", (F.sum("_count").over(
        Window.partitionBy("_length").orderBy("_part")) - F.col("_count")).alias("_before"))
    in_part = F.row_number().over(Window.partitionBy("_length", "_part").orderBy("_row")) - 1
    ranked = (open_rows.withColumn("_in_part", in_part).join(before, ["_length", "_part"])
              .withColumn("_rank", F.col("_before") + F.col("_in_part")))
    nth = F.col("_rank") - F.col("_from")
    packed = (ranked.join(where, "_length").filter("_rank >= _from and _rank < _to")
              .select("_piece.*", (F.col("_sequence") + F.floor(nth / F.col("_copies"))).alias("sequence_id"),
                      (F.col("_offset") + nth % F.col("_copies") * F.col("_length")).alias("offset")))
    full = (rows.filter(F.col("_length") == capacity)
            .select("_piece.*", (F.col("_row") + n_open).alias("sequence_id"), F.lit(0).cast("long").alias("offset")))
    return packed.unionByName(full)


def pack_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """All documents as pieces in sequences of up to 1,024 tokens, with a checksum of each piece's ids."""
    pieces = token_pieces(docs, vocabulary)
    return pack(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The documents table packed for training."""
    return pack_documents(table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"))
