"""Replays work on changes of state, not on every row of the logs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.operators import links, replay, state
from fleetscope.plans import history
from fleetscope.sources import logs
from tests import fixtures as fx
from tests.conftest import write_tables

POLLS = [fx.T0 + dt.timedelta(hours=h) for h in range(70)]


@pytest.fixture(scope="module")
def steady(spark, tmp_path_factory):
    """Seventy polls of a fleet in which only VM 2's usage label changes, at the last poll."""
    inst = [row for t in POLLS for row in fx.instance_rows(t, {2: "dev"} if t == POLLS[-1] else None)]
    return write_tables(spark, str(tmp_path_factory.mktemp("steady")), fx.tables(
        spark, inst, [r for t in POLLS for r in fx.disk_rows(t)], [r for t in POLLS for r in fx.snapshot_rows(t)]))


def _inputs(spark, base):
    return [logs.read_instances(spark, base), logs.read_disks(spark, base), logs.read_snapshots(spark, base),
            logs.read_instance_pricing(spark, base), logs.read_disk_pricing(spark, base),
            logs.read_snapshot_pricing(spark, base)]


@pytest.mark.parametrize("compat", [False, True], ids=["default", "compat"])
def test_unchanged_runs_are_not_costed(spark, steady, compat):
    wide = history.replay_changes_of(*_inputs(spark, steady), history.snapshot_runs(spark, steady), compat)
    # VM 4 shares VM 2's name, which is all that compat links look at.
    again = [(2, 69), (4, 69)] if compat else [(2, 69)]
    assert sorted((r["instance_id"], r["run_idx"]) for r in wide.collect()) == sorted([(i, 0) for i in range(1, 5)] + again)


def test_versions_carry_the_newest_poll_until_their_run(spark, steady):
    rows = history.vm_change_log(spark, steady).filter("instance_id = 2").collect()
    assert sorted((r["recorded_at"], r["last_data_update"]) for r in rows) == [(t, t) for t in (POLLS[0], POLLS[-1])]


def test_spans_follow_the_tie_rule_returns_and_gaps(spark):
    # Made-up sightings of one disk: size 1, 1, then 1 and 2 in one poll, 1, none, 1, 3.
    sizes = {0: [1], 1: [1], 2: [2, 1], 3: [1], 5: [1, 1], 64: [3]}
    rows = [("p", 7, "d", s, "t", "z", None, None, None, None, POLLS[h]) for h, found in sizes.items() for s in found]
    grid = replay.run_grid(spark.createDataFrame([(t,) for t in POLLS], "run timestamp"))
    spans = replay.spans(spark.createDataFrame(rows, schemas.disk_log_schema()), "disk_id", grid).collect()
    assert sorted((r["first_run"], r["last_run"], r["size_gb"]) for r in spans) == [
        (0, 1, 1), (2, 2, 2), (3, 63, 1), (64, 69, 3)]


def test_versions_of_a_log_shuffle_no_unchanged_sightings(spark, monkeypatch):
    # Made-up sightings of one disk: a tie, a gap, a return to an earlier size, and one without a size.
    sizes = {**{h: [1] for h in range(30)}, 30: [2, 1], 31: [1], 35: [1, 1], 64: [None], 66: [3]}
    rows = [("p", 7, "d", s, "t", "z", None, None, None, None, POLLS[h]) for h, found in sizes.items() for s in found]
    log = spark.createDataFrame(rows, schemas.disk_log_schema())
    kept, materialize = [], replay.materialize
    monkeypatch.setattr(replay, "materialize", lambda df: kept.append(materialize(df)) or kept[-1])
    found = replay.versions(log, "disk_id")
    expected = state.versions(log, "disk_id").drop("valid_to")
    assert found.orderBy("valid_from").collect() == expected.orderBy("valid_from").collect()
    assert max(df.count() for df in kept if "disk_id" in df.columns) == 4  # a row for each state


def test_vms_without_a_zone_are_costed(spark, tmp_path):
    inst = [(*row[:5], None, *row[6:]) for t in POLLS[:2] for row in fx.instance_rows(t)]
    base = write_tables(spark, str(tmp_path / "no-zone"), fx.tables(
        spark, inst, fx.disk_rows(POLLS[0]), fx.snapshot_rows(POLLS[0])))
    rows = history.vm_change_log(spark, base).collect()
    assert sorted((r["instance_id"], r["attached_disk_count"]) for r in rows) == [(i, 0) for i in range(1, 5)]


def test_a_value_that_moves_to_another_column_is_a_change(spark):
    # Made-up label of one disk, first for its usage and then for its function.
    rows = [("p", 7, "d", 1, "t", "z", None, None, usage, function, t)
            for t, usage, function in [(POLLS[0], "db", None), (POLLS[1], None, "db")]]
    grid = replay.run_grid(spark.createDataFrame([(t,) for t in POLLS[:2]], "run timestamp"))
    spans = replay.spans(spark.createDataFrame(rows, schemas.disk_log_schema()), "disk_id", grid).collect()
    assert sorted((r["first_run"], r["usage_label"], r["function_label"]) for r in spans) == [(0, "db", None), (1, None, "db")]


def test_run_times_of_a_large_log_are_broadcast(spark):
    # Three polls whose size is estimated from a log of 160 MB.
    log = spark.range(20_000_000).filter("id < 3").select(F.timestamp_seconds("id").alias("ingested_at"))
    grid = replay.runs_from_log(log)
    rows = spark.range(20_000_000).withColumn("run_idx", F.col("id").cast("int") % 3)
    plan = replay.attach_run_time(rows, grid)._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_snapshots_find_their_disks_in_one_join(spark):
    # Made-up disks of one name in two zones, and snapshots that name a zone, another zone and none.
    disks = [("p", i, "d", 1, "t", zone, "vm", None, None, None, POLLS[0]) for i, zone in enumerate(["a", "b", None])]
    paths = ["projects/p/zones/a/disks/d", "projects/p/zones/c/disks/d", "disks/d"]
    snapshots = spark.createDataFrame(list(enumerate(paths)), "snapshot_id int, source_disk string")
    linked = links.snapshots_by_owner(spark.createDataFrame(disks, schemas.disk_log_schema()),
                                      snapshots.withColumn("project_id", F.lit("p")))
    assert sorted((r["snapshot_id"], str(r["zone"])) for r in linked.collect()) == [(0, "a"), (2, "None"), (2, "a"), (2, "b")]
    assert linked._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1


def test_states_at_day_ends_come_from_the_spans_over_all_runs(spark):
    # Made-up sizes of one disk over three days: it changes within the first and at the end of the second.
    sizes = {h: 1 if h < 5 else 2 if h < 47 else 3 for h in range(70)}
    log = spark.createDataFrame([("p", 7, "d", size, "t", "z", None, None, None, None, POLLS[h]) for h, size in sizes.items()],
                                schemas.disk_log_schema())
    runs, ends = replay.runs_from_log(log), replay.day_end_runs(log)
    found, expected = ([(r["run"], r["size_gb"]) for r in replay.attach_run_time(states, grid).orderBy("run").collect()]
                       for states, grid in ((replay.at_day_ends(replay.spans(log, "disk_id", runs), runs), runs),
                                            (replay.state_by_run(log, "disk_id", ends), ends)))
    assert found == expected == [(t, sizes[POLLS.index(t)]) for t, _ in expected]
    assert len(found) >= 3
