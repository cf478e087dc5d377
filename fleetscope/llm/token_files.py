"""Token ids of a corpus in binary files with small indexes.

A file holds the ids of its documents one after another, then an index, then a
fixed footer that says where the index is. The index has the documents' ends and
their ids, both ascending, as Elias-Fano lists: each number's low bits stand in a
packed table and its high bits in unary, so that a document costs a few bits
more than the logarithm of its length instead of 64. Every 512th position in the
unary part is stored, which lets a reader find any document without decoding the
ones before it.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.byte_tokens import byte_tokenizer
from fleetscope.llm.common import slices, table, texts_of, tokenizer_file
from fleetscope.session import checkpoint_dir

SAMPLED = 512
MAGIC = b"TOKENS01"
#: Magic, bytes per id, documents, documents without an id, least id, and where the two lists begin.
FOOTER = "<8sQQQqQQ"
LIST = "<QQQ"  # count, width of the low bits, bytes of the unary part
SCAN = 64  # bytes of the unary part looked at together
END_ID = 0  # closes every document


class AscendingList:
    """Ascending unsigned 64-bit numbers in Elias-Fano form."""

    def __init__(self, data: bytes):
        self.count, self.width, size = struct.unpack_from(LIST, data)
        at, low = struct.calcsize(LIST), -(-self.count * self.width // 8)
        self.low = np.frombuffer(data, np.uint8, low, at)
        self.high = np.frombuffer(data, np.uint8, size, at + low)
        self.samples = np.frombuffer(data, "<u4", -(-self.count // SAMPLED), at + low + size)

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        """The bytes that an ``AscendingList`` is read from."""
        values = values.astype(np.uint64)
        count = len(values)
        width = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        bits = np.empty((count, width), dtype=np.uint8)
        for bit in range(width):
            bits[:, bit] = (values >> np.uint64(bit)) & np.uint64(1)
        places = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
        unary = np.zeros(int(places[-1]) + 1 if count else 0, dtype=np.uint8)
        unary[places] = 1
        low, high = (np.packbits(b, bitorder="little").tobytes() for b in (bits.ravel(), unary))
        return struct.pack(LIST, count, width, len(high)) + low + high + places[::SAMPLED].astype("<u4").tobytes()

    def _low(self, start: int, stop: int) -> np.ndarray:
        first, last = start * self.width, stop * self.width
        bits = np.unpackbits(self.low[first // 8:-(-last // 8)], bitorder="little")[first % 8:][:last - first]
        return bits.reshape(stop - start, self.width).astype(np.uint64) @ (np.uint64(1) << np.arange(self.width, dtype=np.uint64))

    def __getitem__(self, i: int) -> int:
        """The ``i``-th number, found from the stored position before it."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        at = int(self.samples[i // SAMPLED])
        byte, skip, left = at // 8, at % 8, i % SAMPLED
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte:byte + SCAN], bitorder="little")[skip:]) + skip
            if left < len(ones):
                break
            byte, skip, left = byte + SCAN, 0, left - len(ones)
        return ((byte * 8 + int(ones[left]) - i) << self.width) + int(self._low(i, i + 1)[0])

    def numbers(self) -> np.ndarray:
        """All numbers, decoded together."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little")).astype(np.uint64) - np.arange(self.count, dtype=np.uint64)
        return (high << np.uint64(self.width)) + self._low(0, self.count)


class TokenFile:
    """Reads documents of one file by their place in it."""

    def __init__(self, path: str):
        files, name = FileSystem.from_uri(path)
        self.file = files.open_input_file(name)
        end = self.file.size() - struct.calcsize(FOOTER)
        magic, self.bytes, self.count, self.unnamed, self.least, ends, names = struct.unpack(FOOTER, self._at(end, struct.calcsize(FOOTER)))
        if magic != MAGIC:
            raise ValueError(f"{path} is no token file")
        self.ends = AscendingList(self._at(ends, names - ends))
        self.names = AscendingList(self._at(names, end - names))

    def _at(self, start: int, size: int) -> bytes:
        self.file.seek(start)
        return self.file.read(size)

    def doc_id(self, i: int) -> int | None:
        return None if i < self.unnamed else self.names[i - self.unnamed] + self.least

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Unsigned 32-bit ids from one place in the file to another."""
        return np.frombuffer(self._at(start * self.bytes, (stop - start) * self.bytes), f"<u{self.bytes}").astype("<u4")

    def document(self, i: int) -> np.ndarray:
        """The ids of the ``i``-th document."""
        return self.ids(self.ends[i - 1] if i else 0, self.ends[i])

    def close(self) -> None:
        self.file.close()


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Write the ids of every whole text of ``docs(doc_id, text)`` to new files in ``folder``.

    Documents stand in ascending order of their integer ids, those without one
    first; equal ids are told apart by a hash of the text. A null text counts as
    empty and has ``end_id`` only. Other columns are ignored. Rows are dealt by
    ranges of the order, so that repeated rows too are spread over tasks, and
    each task writes one file. ``folder`` is a path or URI that all executors
    reach. Its table ``files`` names the valid files: what a lost task had
    written stays unnamed.

    Returns ``files(file, n_documents, start, n_ids)``, where ``start`` counts the ids of
    all files before. The driver holds one such row for each file.
    """
    spark = docs.sparkSession
    with open(vocabulary, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    order = ["doc_id", "_text_hash", "_row"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(definition.value)
        width = 2 if max(tokenizer.fast.max_token_value, end_id) < 2**16 else 4
        files, path = FileSystem.from_uri(folder)
        name, out, lengths, doc_ids = f"{uuid.uuid4().hex}.tokens", None, [], []
        for batch in slices(batches):
            if out is None:
                files.create_dir(path, recursive=True)
                out = files.open_output_stream(f"{path}/{name}")
            for text in texts_of(batch):
                ids = np.append(tokenizer.ids(text), end_id)
                out.write(ids.astype(f"<u{width}").tobytes())
                lengths.append(len(ids))
            doc_ids.append(batch.column("doc_id"))
        if out is None:
            return
        column = pa.chunked_array(doc_ids).cast(pa.int64())
        named = column.drop_null().to_numpy()
        least = int(named[0]) if len(named) else 0
        ends = AscendingList.encode(np.cumsum(lengths))
        names = AscendingList.encode(named.astype(np.uint64) - np.uint64(least % 2**64))
        with out:
            at = out.tell()
            out.write(ends + names)
            out.write(struct.pack(FOOTER, MAGIC, width, len(lengths), column.null_count, least, at, at + len(ends)))
        yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "file": name,
                                           "n_documents": len(lengths), "n_ids": sum(lengths)}])

    written = (docs.select("doc_id", "text", F.xxhash64("text").alias("_text_hash"), F.monotonically_increasing_id().alias("_row"))
               .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
               .mapInArrow(write, "part long, file string, n_documents long, n_ids long").collect())
    written.sort(key=lambda r: r["part"])
    starts = accumulate((r["n_ids"] for r in written), initial=0)
    rows = [(r["file"], r["n_documents"], start, r["n_ids"]) for r, start in zip(written, starts)]
    schema = "file string, n_documents long, start long, n_ids long"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/files")
    return spark.read.schema(schema).parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, token_ids)`` of every document in the files that ``write_token_files`` named.

    ``start`` counts the ids of all documents before it; ``token_ids`` are
    little-endian unsigned 32-bit numbers.
    """
    files = spark.read.parquet(f"{folder}/files")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            file = TokenFile(f"{folder}/{row['file']}")
            ends = np.append(0, file.ends.numbers().astype(np.int64))
            doc_ids = [None] * file.unnamed + (file.names.numbers().astype(np.int64) + file.least).tolist()
            for first in range(0, file.count, 512):
                places = ends[first:first + 513]
                ids = file.ids(int(places[0]), int(places[-1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids[first:first + 512], pa.int64()), pa.array(places[:-1] + row["start"]),
                     pa.array([part.tobytes() for part in np.split(ids, places[1:-1] - places[0])], pa.binary())],
                    ["doc_id", "start", "token_ids"])
            file.close()

    return (files.repartition(max(1, files.count()))
            .mapInArrow(read, "doc_id long, start long, token_ids binary"))


def stored_documents(spark: SparkSession, base: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from the files written for them."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/token-files-{uuid.uuid4().hex}"
    write_token_files(table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"), folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))
