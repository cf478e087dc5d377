"""Backup gaps of disks with hand-worked sightings and snapshots."""

from __future__ import annotations

from datetime import timedelta

from fleetscope.plans.backups import backup_gaps
from tests import fixtures as fx
from tests.conftest import write_tables

HOUR = timedelta(hours=1)


def test_gaps_before_between_and_after_backups(spark, tmp_path):
    def disk(disk_id, name, at):
        return ("p1", disk_id, name, 10, "pd-ssd", "z1", None, fx.T0, None, None, fx.T0 + at * HOUR)

    def snapshot(snapshot_id, source, made, status="READY"):
        return ("p1", snapshot_id, f"s{snapshot_id}", status, 10, fx.T0 + made * HOUR, source, 1, "None", None, None,
                fx.T0 + 200 * HOUR)

    disks = [disk(1, "data", 0), disk(1, "data", 100), disk(2, "bare", 0), disk(2, "bare", 10), disk(3, "once", 5),
             disk(4, "safe", 30), disk(4, "safe", 40)]
    snapshots = [snapshot(1, "projects/p1/zones/z1/disks/data", 5), snapshot(2, "disks/data", 20),
                 snapshot(3, "projects/p1/zones/z1/disks/data", 60), snapshot(4, "projects/p1/zones/z1/disks/data", 50, "FAILED"),
                 snapshot(5, "projects/p1/zones/z2/disks/bare", 1), snapshot(6, "disks/safe", 20)]
    base = write_tables(spark, str(tmp_path), fx.tables(spark, fx.instance_rows(fx.T0), disks, snapshots))

    def hours(time):
        return time and (time - fx.T0) / HOUR

    found = sorted((r["disk_id"], hours(r["gap_start"]), hours(r["gap_end"]), r["gap_hours"], hours(r["last_backup"]) or 0)
                   for r in backup_gaps(spark, base).collect())
    assert found == [(1, 0, 5, 5, 0), (1, 45, 60, 15, 20), (1, 85, 100, 15, 60), (2, 0, 10, 10, 0)]
