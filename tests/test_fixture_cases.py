"""Hand-worked results on the small inventory of tests/fixtures.py."""

from __future__ import annotations

import pytest

from fleetscope.plans import costing, current
from tests import fixtures as fx
from tests.conftest import write_tables


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("inventory"))
    return write_tables(spark, folder, fx.tables(spark, fx.instance_rows(fx.T0), fx.disk_rows(fx.T0),
                                                 fx.snapshot_rows(fx.T0)))


def by_id(df):
    return {r["instance_id"]: r for r in df.collect()}


# (disks, disk GiB, snapshots, snapshot GiB, VM cost, disk cost, snapshot cost, total, label_issue)
DEFAULT = {
    1: (2, 200, 2, 20.0, 73.0, 40.0, 0.60, 113.60, True),
    2: (1, 200, 1, 5.0, 365.0, 10.0, 0.15, 375.15, False),
    3: (0, None, 0, None, 0.0, 0.0, 0.0, 0.0, False),
    4: (0, None, 0, None, 73.0, 0.0, 0.0, 73.0, False),
}
COMPAT = {
    1: (2, 100, 2, 10.0, 73.0, 20.0, 0.30, 93.30, True),
    2: (1, 200, 1, 5.0, 365.0, 10.0, 0.15, 375.15, False),
    3: (0, None, 0, None, 0.0, 0.0, 0.0, 0.0, False),
    4: (1, 200, 1, 5.0, 73.0, 10.0, 0.15, 83.15, True),
}
COLS = ["attached_disk_count", "total_disk_size_gib", "snapshot_count", "snapshots_size_gib",
        "instance_cost_monthly", "disk_cost_monthly", "snapshot_cost_monthly", "total_monthly_cost", "label_issue"]


def _round(v):
    return round(v, 6) if isinstance(v, float) else v


@pytest.mark.parametrize("job,expected", [(costing.vm_details, DEFAULT), (costing.vm_details_compat, COMPAT)],
                         ids=["default", "compat"])
def test_vm_costs(spark, base, job, expected):
    got = by_id(job(spark, base))
    assert set(got) == set(expected)
    for iid, want in expected.items():
        row = got[iid]
        assert tuple(_round(row[c]) for c in COLS) == tuple(_round(v) for v in want), iid
        assert row["total_monthly_cost"] == pytest.approx(
            row["instance_cost_monthly"] + row["disk_cost_monthly"] + row["snapshot_cost_monthly"])


def test_label_audit_verdicts(spark, base):
    got = by_id(costing.label_audit(spark, base))
    assert got[1]["snapshot_usage_label_match"] == "mismatch"
    assert got[1]["disk_usage_label_match"] == "match"
    assert got[2]["label_issue"] is False
    assert got[3]["disk_usage_label_match"] == "match"


def test_disk_rollup_lists(spark, base):
    got = by_id(costing.disk_rollup(spark, base))
    assert got[1]["attached_disk_names"] == "web-a,web-b"
    assert got[1]["disk_types"] == "pd-ssd"
    assert got[1]["ssd_disk_size_gb"] == 200
    assert got[3]["attached_disk_names"] is None and got[3]["count_disk_types"] == 0


@pytest.mark.parametrize("job,expected", [
    (costing.fleet_summary, {"p1": (3, 3, 3, 1.0), "p2": (1, 0, 0, 0.0)}),
    (costing.fleet_summary_compat, {"p1": (3, 3, 3, 1.4), "p2": (1, 1, 1, 1.0)}),
], ids=["default", "compat"])
def test_fleet_summary(spark, base, job, expected):
    got = {r["project_id"]: (r["total_instances"], r["total_disks"], r["total_snapshots"],
                             round(r["avg_disks_per_instance"], 6)) for r in job(spark, base).collect()}
    assert got == expected


def test_unattached_and_unpriced(spark, base):
    assert [r["disk_id"] for r in current.unattached_disks(spark, base).collect()] == [14]
    assert [r["instance_id"] for r in costing.unpriced_vms(spark, base).collect()] == [3]


def test_row_order_and_partitioning_do_not_matter(spark, base, tmp_path):
    shuffled = {name: spark.read.parquet(f"{base}/{name}.parquet").repartition(3).orderBy("ingested_at")
                if name.endswith("import") else spark.read.parquet(f"{base}/{name}.parquet")
                for name in ["instance_data_import", "disk_data_import", "snapshot_data_import",
                             "instance_pricing", "disk_pricing", "snapshot_pricing"]}
    other = write_tables(spark, str(tmp_path), shuffled)
    a = sorted(map(repr, costing.vm_details(spark, base).collect()))
    b = sorted(map(repr, costing.vm_details(spark, other).collect()))
    assert a == b
