"""Whitening against a plain computation on small vectors made up for these tests."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from fleetscope.llm.whitening import rounded, whiten, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, x string"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    vectors = [[draw.gauss(0, 1 + i) for i in range(6)] for _ in range(60)]
    odd = [None, [], [1.0] * 5, [None] * 6, [math.nan] * 6, [math.inf] + [0.0] * 5]
    return [(i, v, "clash") for i, v in enumerate(vectors + vectors[:20] * 3 + odd)]


def plain(rows):
    """Each usable row's entries in steps of 1/256."""
    usable = {i: np.float32(v) for i, v, _ in rows if v and len(v) == 6 and None not in v and all(map(math.isfinite, v))}
    return {i: tuple(math.floor(256 * float(c)) for c in v) for i, v in usable.items()}


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_whitening_equals_a_plain_computation(spark, rows, weigh_copies):
    by_row = plain(rows)
    fitted = list(by_row.values()) if weigh_copies else sorted(set(by_row.values()))
    fit = whiten(rounded(spark.createDataFrame(rows, SCHEMA)), 4, weigh_copies)
    found = {tuple(r["x"]): r for r in fit.vectors.collect()}
    assert set(found) == set(by_row.values()) and fit.n == len(fitted)
    sums = [sum(c) for c in zip(*fitted)]
    for x, row in found.items():
        assert row["copies"] == list(by_row.values()).count(x)
        assert row["deviation"] == sum((fit.n * c - s) ** 2 for c, s in zip(x, sums))
    values, axes = np.linalg.eigh(np.cov(np.array(fitted, dtype=float).T, bias=True))
    for k in range(4):
        expected = (np.array(fitted) - np.array(sums) / fit.n) @ axes[:, -1 - k] / math.sqrt(values[-1 - k])
        got = np.array([found[x]["whitened"][k] for x in fitted])
        assert np.allclose(got, expected * np.sign(got @ expected), atol=1e-9)
        assert fit.explained[k] == pytest.approx(values[-1 - k] / values.sum())
    assert fit.identity_error < 1e-9


def test_large_entries_stay_exact(spark):
    rows = [(1, [1e15, 0.5], ""), (2, [-1e15, 0.25], ""), (3, [1e30, 0.0], "")]
    fit = whiten(rounded(spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string")))
    found = [list(r["x"]) for r in fit.vectors.collect()]
    assert sorted(found)[-1] == [2**63 - 1, 0]
    mean = [Fraction(sum(c), 3) for c in zip(*found)]
    # 38 digits are enough for none of these.
    assert all(sum((3 * (c - m)) ** 2 for c, m in zip(x, mean)) > 10**35 for x in found)


@pytest.mark.parametrize("rows,expected", [([], 0), ([(1, [0.5, 0.5], 0), (1, [0.5, 0.5], 0)], 4), ([(1, None, 0)], 0)])
def test_tables_without_variance(spark, tmp_path, rows, expected):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(found) == expected
    assert {(r["whitened"], r["explained"], r["deviation"]) for r in found} <= {(None, 0.0, 0)}
