"""Token files are read back as they were written; their lists give any number."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetscope.llm.common import tokenizer_file
from fleetscope.llm.token_files import AscendingList, TokenFile, read_token_files, stored_documents, write_token_files

# Made up for the tests: repeated rows and ids, nulls, negative ids, blank and very long texts.
ROWS = [(5, "one two"), (5, "one two"), (5, "three"), (None, "no id"), (None, None), (-7, ""), (2**62, "z" * 4000),
        (-2**63, "word " * 9000), (8, "<|endoftext|>"), (9, None)]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 50), st.integers(0, 2**64 - 1)), max_size=1500))
def test_ascending_list_gives_every_number(numbers):
    numbers.sort()
    found = AscendingList(AscendingList.encode(np.array(numbers, dtype=np.uint64)))
    assert found.numbers().tolist() == numbers
    assert [found[i] for i in range(0, len(numbers), 7)] == numbers[::7]
    with pytest.raises(IndexError):
        found[len(numbers)]


def test_ascending_list_is_small():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 2000, 20_000))
    assert len(AscendingList.encode(ends)) * 8 < 20_000 * 13


def test_files_hold_the_tokenizers_ids(spark, tmp_path):
    path, folder = tokenizer_file("byte_bpe_50k.json"), f"file://{tmp_path}/tokens"
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, "") for i, t in ROWS], "doc_id long, text string, _row string")
    files = write_token_files(docs, path, folder).collect()
    expected = sorted(((i is not None, i or 0), [*library.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in ROWS)
    found = [(r["start"], r["doc_id"], np.frombuffer(r["token_ids"], "<u4").tolist())
             for r in read_token_files(spark, folder).collect()]
    assert sorted(((i is not None, i or 0), ids) for _, i, ids in found) == expected
    place = 0
    for start, _, ids in sorted(found, key=lambda r: r[0]):
        assert start == place
        place += len(ids)
    assert [i for _, i, _ in sorted(found, key=lambda r: r[0])] == [None, None, -2**63, -7, 5, 5, 5, 8, 9, 2**62]
    by_start = {start: ids for start, _, ids in found}
    for row in files:
        file = TokenFile(f"{folder}/{row['file']}")
        for i in reversed(range(file.count)):
            ids = file.document(i).tolist()
            assert by_start[row["start"] + file.ends[i] - len(ids)] == ids
        file.close()


def test_stored_documents(spark, tmp_path):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    rows = [(3, "b c"), (1, None), (2, "a")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "docs" / "documents.parquet"))
    expected, start = [], 0
    for doc_id, text in sorted(rows):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, stored_documents(spark, str(tmp_path / "docs")).collect())) == expected
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert stored_documents(spark, str(tmp_path / "none")).collect() == []
