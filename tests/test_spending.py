"""Costs at the prices of each run, on a small inventory with a price change."""

from __future__ import annotations

from decimal import Decimal

from fleetscope import schemas
from fleetscope.plans import history, spending
from tests.conftest import rows_of, write_tables
from tests.fixtures import T0, T1, T2, disk_rows, instance_rows, snapshot_rows, tables


def inventory(spark, folder, later):
    """The inventory at three polls, with its usual prices from the start and ``later`` changes."""
    rows = tables(spark, *[[row for t in (T0, T1, T2) for row in make(t)]
                           for make in (instance_rows, disk_rows, snapshot_rows)])
    prices = [("machine", "m-small", "0.10"), ("machine", "m-large", "0.50"), ("disk", "pd-standard", "0.05"),
              ("disk", "pd-balanced", "0.10"), ("disk", "pd-ssd", "0.20"), ("disk", "local-ssd", "0.25"),
              ("snapshot", "snapshot", "0.03")]
    changes = [(kind, item, Decimal(price), T0) for kind, item, price in prices] + later
    return write_tables(spark, str(folder), rows | {
        "price_changes": spark.createDataFrame(changes, schemas.PRICE_CHANGES)})


def test_constant_prices_give_the_plain_change_log(spark, tmp_path):
    base = inventory(spark, tmp_path, [("machine", "m-small", Decimal("9"), T2.replace(year=2030))])
    assert rows_of(spending.price_history(spark, base).collect()) == rows_of(
        history.vm_change_log(spark, base).collect())
