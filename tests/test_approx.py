"""Approximate jobs stay within their stated error against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from fleetscope.plans import costing, current
from fleetscope.sources import logs
from tests.conftest import sf_dir


def _rank_ok(values, v, q):
    """Some rank of ``v`` among the sorted values lies within 0.01 n of q n."""
    n = len(values)
    s = sorted(values)
    lo = sum(1 for x in s if x < v) + 1
    hi = sum(1 for x in s if x <= v)
    return hi >= lo and not (hi < q * n - 0.01 * n - 1 or lo > q * n + 0.01 * n + 1)


def test_cost_quantiles(spark, data_root):
    base = sf_dir(data_root, "0.01")
    exact = {}
    for r in costing.vm_details(spark, base).select("project_id", "total_monthly_cost").collect():
        exact.setdefault(r[0], []).append(r[1])
    for r in costing.approx_cost_quantiles(spark, base).collect():
        vals = exact[r["project_id"]]
        assert r["vms"] == len(vals)
        assert math.isclose(r["total"], sum(vals), rel_tol=1e-9)
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(vals, r[col], q), (r["project_id"], col)


def test_disk_size_quantiles(spark, data_root):
    base = sf_dir(data_root, "0.01")
    exact = {}
    for r in current.current(spark, base, logs.DISKS).filter(F.col("size_gb").isNotNull()).collect():
        exact.setdefault((r["project_id"], r["type"]), []).append(r["size_gb"])
    for r in costing.approx_disk_size_quantiles(spark, base).collect():
        vals = exact[(r["project_id"], r["type"])]
        assert r["disks"] == len(vals) and r["p50"] <= r["p90"] <= r["p99"]
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(vals, r[col], q)
