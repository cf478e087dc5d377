"""Multi-run cases over three polls T0, T1 (same UTC day) and T2 (next day)."""

from __future__ import annotations

import pytest

from fleetscope.plans import history
from tests import fixtures as fx
from tests.conftest import write_tables


def _base(spark, folder, usage_of_run=None, skip_run=None, owner_of=None):
    inst, disks, snaps = [], [], []
    for i, t in enumerate([fx.T0, fx.T1, fx.T2]):
        inst += fx.instance_rows(t, (usage_of_run or {}).get(i), (skip_run or {}).get(i, ()))
        disks += fx.disk_rows(t, owner_of)
        snaps += fx.snapshot_rows(t)
    return write_tables(spark, folder, fx.tables(spark, inst, disks, snaps))


@pytest.fixture(scope="module")
def flip(spark, tmp_path_factory):
    """VM 2's usage goes prod -> dev -> prod; VM 3 is absent from T1 on."""
    return _base(spark, str(tmp_path_factory.mktemp("flip")), usage_of_run={1: {2: "dev"}},
                 skip_run={1: (3,), 2: (3,)})


def test_change_log_records_return_to_earlier_state(spark, flip):
    rows = [r for r in history.vm_change_log(spark, flip).collect() if r["instance_id"] == 2]
    assert [r["instance_usage_label"] for r in sorted(rows, key=lambda r: r["recorded_at"])] == ["prod", "dev", "prod"]
    summary = {r["instance_id"]: r for r in history.cost_summary(spark, flip).collect()}
    assert summary[2]["instance_usage_label"] == "prod"
    assert summary[2]["last_data_update"] == fx.T2


def test_compat_change_log_misses_return(spark, flip):
    rows = [r for r in history.vm_change_log_compat(spark, flip).collect() if r["instance_id"] == 2]
    assert len(rows) == 2
    summary = {r["instance_id"]: r for r in history.cost_summary_compat(spark, flip).collect()}
    assert summary[2]["instance_usage_label"] == "dev"


def test_scd2_versions_and_open_intervals(spark, flip):
    v = history.scd2_instances(spark, flip).collect()
    vm2 = sorted([r for r in v if r["instance_id"] == 2], key=lambda r: r["valid_from"])
    assert [r["usage_label"] for r in vm2] == ["prod", "dev", "prod"]
    assert [r["valid_to"] for r in vm2] == [fx.T1, fx.T2, None]
    vm3 = [r for r in v if r["instance_id"] == 3]
    assert len(vm3) == 1 and vm3[0]["valid_to"] is None
    for iid in {r["instance_id"] for r in v}:
        assert sum(1 for r in v if r["instance_id"] == iid and r["valid_to"] is None) == 1


def test_cost_summary_equals_last_run_details(spark, flip):
    from fleetscope.plans.costing import vm_details
    cols = [c for c in history.SUMMARY_COLUMNS if c != "last_data_update"]
    a = sorted(repr(tuple(r[c] for c in cols)) for r in history.cost_summary(spark, flip).collect())
    b = sorted(repr(tuple(r[c] for c in cols)) for r in vm_details(spark, flip).collect())
    assert a == b


def test_vanished_vm_keeps_its_last_state(spark, flip):
    from fleetscope.plans.current import latest_instances, vanished_resources
    assert 3 in {r["instance_id"] for r in latest_instances(spark, flip).collect()}
    gone = {(r["kind"], r["resource_id"]) for r in vanished_resources(spark, flip).collect()}
    assert ("instances", 3) in gone


def test_orphan_log_once_per_day(spark, tmp_path):
    base = _base(spark, str(tmp_path / "null"))
    rows = [(r["disk_id"], r["insert_timestamp"]) for r in history.orphan_log(spark, base).collect()]
    assert sorted(rows) == [(14, fx.T0), (14, fx.T2)]
    compat = [(r["disk_id"], r["insert_timestamp"]) for r in history.orphan_log_compat(spark, base).collect()]
    assert sorted(compat) == [(14, fx.T0), (14, fx.T2)]


def test_orphan_log_compat_ignores_stored_none(spark, tmp_path):
    base = _base(spark, str(tmp_path / "none"), owner_of={14: "None"})
    assert sorted(r["disk_id"] for r in history.orphan_log(spark, base).collect()) == [14, 14]
    assert history.orphan_log_compat(spark, base).count() == 0


def test_status_events_and_sessions(spark, tmp_path):
    from tests.conftest import write_tables as wt
    import datetime as dt
    from fleetscope import schemas
    # Made-up polls of one VM: running, running, stopped, running after a 3-hour gap, running.
    times = [dt.datetime(2024, 1, 1, h) for h in (0, 1, 2, 5, 6)]
    status = ["RUNNING", "RUNNING", "TERMINATED", "RUNNING", "RUNNING"]
    rows = [("p", 7, "vm", s, "m", "z", None, None, None, "None", None, None, t) for t, s in zip(times, status)]
    rows.append(rows[0])  # a repeated row
    base = wt(spark, str(tmp_path), {"instance_data_import": spark.createDataFrame(rows, schemas.instance_log_schema())})
    tr = sorted((r["changed_at"].hour, r["from_status"], r["to_status"])
                for r in history.status_transitions(spark, base).collect())
    assert tr == [(2, "RUNNING", "TERMINATED"), (5, "TERMINATED", "RUNNING")]
    sess = sorted((r["session_start"].hour, r["session_end"].hour, r["observations"])
                  for r in history.vm_running_sessions(spark, base).collect())
    assert sess == [(0, 1, 2), (5, 6, 2)]


def test_replay_sees_rows_added_after_an_earlier_replay(spark, tmp_path):
    import os
    folder = str(tmp_path / "grow")
    base = _base(spark, folder)
    first = history.vm_change_log(spark, base).count()
    # A fourth poll lands as one more file of each log.
    t3 = fx.T2.replace(hour=5)
    extra = fx.tables(spark, fx.instance_rows(t3, {2: "dev"}), fx.disk_rows(t3), fx.snapshot_rows(t3))
    for name in ["instance_data_import", "disk_data_import", "snapshot_data_import"]:
        stage = str(tmp_path / f"stage-{name}")
        extra[name].coalesce(1).write.parquet(stage)
        f = [x for x in os.listdir(stage) if x.endswith(".parquet")][0]
        target = os.path.join(folder, f"{name}.parquet")
        os.link(os.path.join(stage, f), os.path.join(target, "part-extra.parquet"))
    assert history.vm_change_log(spark, base).count() == first + 1
