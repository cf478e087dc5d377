"""Quality checks on the small inventory with planted faults."""

from __future__ import annotations

from decimal import Decimal

import pytest

from fleetscope import schemas
from fleetscope.plans import quality
from tests import fixtures as fx
from tests.conftest import write_tables


@pytest.fixture(scope="module")
def faulty(spark, tmp_path_factory):
    inst = fx.instance_rows(fx.T0)
    inst.append((None, 5, "orphan-vm", "RUNNING", "m-small", "z1", fx.T0, None, None, "None", None, None, fx.T0))
    tables = fx.tables(spark, inst, fx.disk_rows(fx.T0), fx.snapshot_rows(fx.T0))
    # Made-up faults: m-small priced twice, a negative disk rate.
    tables["instance_pricing"] = spark.createDataFrame(
        [("m-small", 2, 8.0, Decimal("0.10")), ("m-small", 2, 8.0, Decimal("0.11")), ("m-large", 8, 32.0, Decimal("0.50"))],
        schemas.INSTANCE_PRICING)
    tables["disk_pricing"] = spark.createDataFrame(
        [("pd-standard", Decimal("0.05")), ("pd-balanced", Decimal("0.10")), ("pd-ssd", Decimal("-0.20"))],
        schemas.DISK_PRICING)
    return write_tables(spark, str(tmp_path_factory.mktemp("faulty")), tables)


def test_cost_summary_rejects_null_costs(spark):
    from pyspark.errors import PySparkException
    from fleetscope.plans.history import cost_summary_from
    import datetime as dt
    cols = ("recorded_at timestamp, project_id string, instance_id bigint, instance_name string, status string, "
            "machine_type string, zone string, instance_usage_label string, instance_function_label string, "
            "attached_disk_count bigint, total_disk_size_gib bigint, snapshot_count bigint, snapshots_size_gib double, "
            "instance_cost_monthly double, disk_cost_monthly double, snapshot_cost_monthly double, "
            "total_monthly_cost double, label_issue boolean, has_no_disks boolean, has_no_snapshots boolean, "
            "last_data_update timestamp")
    t = dt.datetime(2024, 1, 1)
    bad = spark.createDataFrame([(t, "p", 1, "vm", "RUNNING", "m", "z", None, None, 0, None, 0, None,
                                  1.0, 0.0, 0.0, None, False, True, True, t)], cols)
    with pytest.raises(PySparkException):
        cost_summary_from(bad).collect()


def test_a_vm_costed_twice_is_counted(spark):
    rows = [(1, "p", 1.0, 0.0, 0.0, 1.0), (1, "p", 1.0, 0.0, 0.0, 1.0), (2, None, -1.0, 0.0, 0.0, -1.0),
            (None, "p", 1.0, 0.0, 0.0, None)]
    details = spark.createDataFrame(rows, "instance_id long, project_id string, instance_cost_monthly double, "
                                          "disk_cost_monthly double, snapshot_cost_monthly double, total_monthly_cost double")
    found = {r["check"]: r["violations"] for r in quality.cost_violations(details).collect()}
    assert found == {"check_not_null": 2, "check_unique": 1, "check_predicate": 1, "check_non_negative": 2}
    nothing = quality.cost_violations(details.filter("instance_id > 5")).collect()
    assert len(nothing) == 4 and not any(r["violations"] for r in nothing)


def test_log_checks_shuffle_no_wide_columns(spark, faulty):
    for check in (quality.log_key_conflicts, quality.log_duplicate_rows):
        plan = check(spark, faulty)._jdf.queryExecution().executedPlan().toString()
        shuffled = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
        assert shuffled and not any("source_disk" in line for line in shuffled)
