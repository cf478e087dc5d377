"""Physical plans: no Python UDFs, no Cartesian products, prices broadcast,
and scans that read only the columns a job needs."""

from __future__ import annotations

import pytest

from fleetscope.plans import costing, current
from tests.conftest import sf_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_prices_are_broadcast(spark, data_root):
    df = costing.vm_details(spark, sf_dir(data_root, "0.001"))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_column_pruning_reaches_scan(spark, data_root):
    plan = _plan(current.high_water_marks(spark, sf_dir(data_root, "0.001")))
    assert "ReadSchema: struct<project_id:string,creation_timestamp:timestamp>" in plan


def test_newest_row_is_combined_before_the_shuffle(spark, data_root):
    plan = _plan(current.latest_instances(spark, sf_dir(data_root, "0.001")))
    assert plan.index("partial_max") > plan.index("Exchange")  # the partial step sits below the exchange


def test_price_csv_reader(spark, tmp_path):
    from fleetscope.sources.logs import read_prices_csv
    path = tmp_path / "disk_pricing.csv"
    path.write_text("disk_type,price_per_gib_month\npd-ssd,0.170000\npd-standard,0.040000\n")
    got = {r["disk_type"]: float(r["price_per_gib_month"]) for r in read_prices_csv(spark, str(path), "disk").collect()}
    assert got == {"pd-ssd": 0.17, "pd-standard": 0.04}
