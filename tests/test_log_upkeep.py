"""Replacing and shortening the observation logs, on a small inventory."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetscope import schemas
from fleetscope.operators import state
from fleetscope.plans import log_upkeep
from tests.conftest import rows_of
from tests.fixtures import T0, T1, T2, instance_rows


def test_expired_rows_never_change_the_current_state(spark):
    days = [T0 + dt.timedelta(days=n) for n in range(5)]
    # VM 1 is last listed on the first day, twice in the same poll
    rows = [r for day in days for r in instance_rows(day, skip=() if day == T0 else (1,))] + instance_rows(T0)[:1]
    log = spark.createDataFrame(rows, schemas.instance_log_schema())
    kept = log_upkeep.without_expired(log, "instance_id", keep_days=2)
    assert sorted((r.instance_id, r.ingested_at) for r in kept.collect()) == sorted(
        [(1, T0)] * 2 + [(vm, day) for vm in (2, 3, 4) for day in days[2:]])
    assert rows_of(state.latest(kept, "instance_id").collect()) == rows_of(state.latest(log, "instance_id").collect())
    assert log_upkeep.without_expired(kept, "instance_id", keep_days=2).count() == kept.count()
