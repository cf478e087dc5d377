"""Spending over time: cost at the prices of the day, daily spend, cost jumps
and a forecast for the next month."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.functions import HOURS_PER_MONTH, gib, is_unattached
from fleetscope.operators import replay, state
from fleetscope.operators.sizing import broadcast_if_small
from fleetscope.plans import history
from fleetscope.plans.operations import POLL_GAPS_SQL, poll_gaps
from fleetscope.plans.sql_common import DISK_COLS, INSTANCE_COLS, SNAPSHOT_COLS, UNATTACHED
from fleetscope.session import checkpoint_dir
from fleetscope.sources import logs, sinks
from fleetscope.sources.logs import DISKS, INSTANCES, SNAPSHOTS, LogKind


def cost_anomalies(spark: SparkSession, base: str, min_increase: float = 50.0) -> DataFrame:
    """Change-log versions that cost over ``min_increase`` USD a month more than the VM's version before."""
    w = Window.partitionBy("instance_id").orderBy("recorded_at")
    log = history.vm_change_log(spark, base).select(
        "instance_id", "recorded_at", "project_id", "instance_name",
        F.lag("total_monthly_cost").over(w).alias("previous_cost"), F.col("total_monthly_cost").alias("new_cost"))
    return (log.withColumn("increase", F.round(F.col("new_cost") - F.col("previous_cost"), 6))
            .filter(F.col("increase") > min_increase))


def project_cost_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Each project's monthly cost in the month after the newest day, by its straight trend line.

    A project with a single day keeps its cost; a negative forecast counts as 0.
    """
    # A VM keeps its last state, so the trend ends on the snapshot log's last day.
    newest = logs.read_snapshots(spark, base).agg(F.max(F.to_date("ingested_at"))).scalar()
    day = F.unix_date("day")
    lines = history.daily_cost_trend(spark, base).groupBy("project_id").agg(
        F.count("day").alias("days"), F.max_by("total_cost", "day").alias("current_cost"),
        F.avg("total_cost").alias("_cost"), F.avg(day).alias("_day"), F.regr_slope("total_cost", day).alias("_slope"))
    month = F.add_months(F.trunc(newest, "month"), 1)
    middle = (F.unix_date("month") + F.unix_date(F.last_day("month"))) / 2
    forecast = F.col("_cost") + F.coalesce("_slope", F.lit(0.0)) * (middle - F.col("_day"))
    return lines.withColumn("month", month).select(
        "project_id", "month", "days", "current_cost", F.greatest(forecast, F.lit(0.0)).alias("forecast_cost"))


# ---------------------------------------------------------------- prices over time

def prices_by_run(changes: DataFrame, grid: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The machine, disk and snapshot price tables in effect at each run (column ``run_idx``)."""
    dated = changes.select(F.struct("kind", "item").alias("priced"), "price", F.col("valid_from").alias("ingested_at"))
    # One row per item and run: neither grows with the fleet.
    prices = replay.materialize(replay.state_by_run(dated, "priced", grid)
                                .select("run_idx", "priced.kind", "priced.item", "price"))

    def of(kind: str, item: str, price: str) -> DataFrame:
        return prices.filter(F.col("kind") == kind).select(
            "run_idx", F.col("item").alias(item), F.col("price").alias(price))

    return (of("machine", "machine_type", "price_per_hour_usd").withColumn("vcpu", F.lit(None).cast("int")),
            of("disk", "disk_type", "price_per_gib_month"), of("snapshot", "resource_type", "price_per_gib_month"))


def write_price_history(spark: SparkSession, base: str, target: str) -> None:
    """Append the change log and the daily cost trend, at the prices of each run, to two tables in ``target``.

    ``vm_change_log`` is partitioned by the day of ``recorded_at`` and
    ``daily_cost_trend`` by its day. Rows that are stored already are not
    appended again.
    """
    inputs = [logs.read_log(spark, base, kind) for kind in (INSTANCES, DISKS, SNAPSHOTS)]
    changes = logs.read_price_changes(spark, base)
    runs = replay.runs_from_log(inputs[2])
    # The trend's runs are among those of the change log, so both use the same states and prices.
    spans, prices = history.spans_of(*inputs, runs), prices_by_run(changes, runs)
    versions = history.dated_versions(history.change_versions(history.costed_changes(spans, prices)), inputs[0], runs)
    sinks.append_new(spark, versions, f"{target}/vm_change_log", "recorded_day", "recorded_at",
                     ["instance_id", "recorded_at"])
    trend = history.cost_trend([replay.at_day_ends(s, runs) for s in spans], prices, runs)
    sinks.append_new(spark, trend, f"{target}/daily_cost_trend", "day", "as_of", ["project_id", "as_of"])


def price_history(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The VM change log at the prices that were valid at each run.

    Writes it and the daily cost trend to ``target`` (default: a new folder in
    the checkpoint folder) and returns the stored change log.
    """
    target = target or f"{checkpoint_dir(spark).rstrip('/')}/price-history-{uuid.uuid4().hex}"
    write_price_history(spark, base, target)
    stored = sinks.read_table(spark, f"{target}/vm_change_log")
    if stored is None:
        return history.vm_change_log(spark, base).limit(0)
    return stored.drop("recorded_day")


# ---------------------------------------------------------------- daily spend

def _price_at(time: str) -> Column:
    """The price in effect at ``time`` among ``_prices``, an item's (valid_from, price) pairs."""
    return F.array_max(F.filter("_prices", lambda p: p["valid_from"] <= F.col(time)))["price"].cast("double")


def hourly_charges(log: DataFrame, kind: LogKind, changes: DataFrame) -> DataFrame:
    """What each project's resources cost in each poll hour: ``(kind, project_id, hour, cost, unattached)``.

    A resource is charged once an hour, by its newest row in it and to that
    row's project.
    """
    hourly = log.withColumn("hour", F.date_trunc("hour", "ingested_at"))
    seen = hourly.select("project_id", "hour").distinct()
    ranked = F.struct("ingested_at", *[F.col(c).alias(f"_{c}") for c in log.columns])
    newest = hourly.groupBy(kind.id_col, "hour").agg(F.max(ranked).alias("_n")).select(
        "hour", *[F.col(f"_n._{c}").alias(c) for c in log.columns])
    item, priced, amount = {
        "instances": (F.col("machine_type"), "machine", F.when(F.col("status") == "RUNNING", 1.0)),
        "disks": (F.col("type"), "disk", F.col("size_gb") / F.lit(HOURS_PER_MONTH)),
        "snapshots": (F.lit("snapshot"), "snapshot", gib("storage_bytes") / F.lit(HOURS_PER_MONTH)),
    }[kind.kind]
    prices = changes.filter(F.col("kind") == priced).groupBy(F.col("item").alias("_item")).agg(
        F.collect_list(F.struct("valid_from", "price")).alias("_prices"))
    if kind is SNAPSHOTS:  # all have one price item, which would make no join key
        priced_rows = newest.withColumn("_prices", prices.filter(F.col("_item") == item).select("_prices").scalar())
    else:
        priced_rows = newest.withColumn("_item", item).join(broadcast_if_small(prices), "_item", "left")
    charged = priced_rows.withColumn("_cost", F.coalesce(amount * _price_at("ingested_at"), F.lit(0.0)))
    loose = is_unattached("attached_instance") if kind is DISKS else F.lit(False)
    sums = charged.groupBy("project_id", "hour").agg(
        F.sum("_cost").alias("cost"), F.sum(F.when(loose, F.col("_cost")).otherwise(0.0)).alias("unattached"))
    return seen.join(sums, ["project_id", "hour"], "left").select(
        F.lit(kind.kind).alias("kind"), "project_id", "hour", F.coalesce("cost", F.lit(0.0)).alias("cost"),
        F.coalesce("unattached", F.lit(0.0)).alias("unattached"))


def daily_spend(spark: SparkSession, base: str) -> DataFrame:
    """What each project spent per UTC day on running VMs, disks and snapshots, at the prices of each hour.

    An hour in which a project's listing failed costs what the hour before it did.
    """
    changes = logs.read_price_changes(spark, base)
    charges = reduce(DataFrame.unionByName, [hourly_charges(logs.read_log(spark, base, kind), kind, changes)
                                             for kind in (INSTANCES, DISKS, SNAPSHOTS)])
    gaps = poll_gaps(spark, base).withColumnRenamed("poll_hour", "hour")
    # One row per project and hour, so a window holds at most as many rows as there are poll hours.
    before = Window.partitionBy("kind", "project_id").orderBy("hour")
    filled = charges.unionByName(gaps, allowMissingColumns=True).select(
        "kind", "project_id", F.to_date("hour").alias("day"),
        *[F.last(c, ignorenulls=True).over(before).alias(c) for c in ("cost", "unattached")])

    def total(kind: str, column: str = "cost") -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col(column))), F.lit(0.0))

    days = filled.groupBy("day", "project_id").agg(
        total("instances").alias("machine_cost"), total("disks").alias("disk_cost"),
        total("disks", "unattached").alias("unattached_disk_cost"), total("snapshots").alias("snapshot_cost"))
    return days.withColumn("total_cost", F.col("machine_cost") + F.col("disk_cost") + F.col("snapshot_cost"))


# Reference SQL (DuckDB, over the raw tables) stating what each job returns.
COST_ANOMALIES_SQL = f"""WITH cl AS ({history.VM_CHANGE_LOG_SQL}),
x AS (SELECT *, lag(total_monthly_cost) OVER (PARTITION BY instance_id ORDER BY recorded_at) AS p FROM cl)
SELECT instance_id, recorded_at, project_id, instance_name, p AS previous_cost, total_monthly_cost AS new_cost,
  round(total_monthly_cost - p, 6) AS increase FROM x WHERE round(total_monthly_cost - p, 6) > 50"""

PROJECT_COST_FORECAST_SQL = f"""WITH t AS ({history.DAILY_COST_TREND_SQL}),
m AS (SELECT CAST(date_trunc('month', max(day)) + INTERVAL 1 MONTH AS DATE) AS month FROM t),
d AS (SELECT month, CAST(unnest(generate_series(month, month + INTERVAL 1 MONTH - INTERVAL 1 DAY, INTERVAL 1 DAY))
  AS DATE) AS f FROM m),
l AS (SELECT project_id, COUNT(*) AS days, arg_max(total_cost, day) AS current_cost, avg(total_cost) AS c,
  avg(day - DATE '2020-01-01') AS x, CASE WHEN COUNT(*) > 1 THEN regr_slope(total_cost, day - DATE '2020-01-01')
  ELSE 0 END AS s FROM t GROUP BY 1)
SELECT project_id, month, days, current_cost, greatest(avg(c + s * ((f - DATE '2020-01-01') - x)), 0) AS forecast_cost
FROM l, d GROUP BY ALL"""


def _charges_sql(kind: LogKind, cols: str, priced: str, item: str, amount: str, loose: str) -> str:
    order = ", ".join(f"{c.strip()} DESC NULLS LAST" for c in cols.split(","))
    return f"""SELECT '{kind.kind}' AS kind, s.project_id, s.h, COALESCE(sum(c.cost), 0) AS cost,
  COALESCE(sum(c.cost) FILTER (WHERE c.loose), 0) AS loose
FROM (SELECT DISTINCT project_id, date_trunc('hour', ingested_at) AS h FROM {kind.table}) s
LEFT JOIN (SELECT project_id, h, {loose} AS loose, {amount} * (SELECT CAST(price AS DOUBLE) FROM price_changes p
    WHERE p.kind = '{priced}' AND p.item = {item} AND p.valid_from <= n.ingested_at
    ORDER BY valid_from DESC, price DESC LIMIT 1) AS cost
  FROM (SELECT *, date_trunc('hour', ingested_at) AS h, row_number() OVER (PARTITION BY {kind.id_col},
    date_trunc('hour', ingested_at) ORDER BY ingested_at DESC, {order}) AS rn FROM {kind.table}) n WHERE rn = 1) c
  ON c.project_id = s.project_id AND c.h = s.h GROUP BY ALL"""


_CHARGES = " UNION ALL ".join([
    _charges_sql(INSTANCES, INSTANCE_COLS, "machine", "n.machine_type", "CASE WHEN status = 'RUNNING' THEN 1 END",
                 "FALSE"),
    _charges_sql(DISKS, DISK_COLS, "disk", "n.type", "size_gb / 730.0", UNATTACHED),
    _charges_sql(SNAPSHOTS, SNAPSHOT_COLS, "snapshot", "'snapshot'", "storage_bytes / 1073741824.0 / 730", "FALSE")])

DAILY_SPEND_SQL = f"""WITH c AS ({_CHARGES}), g AS ({POLL_GAPS_SQL}),
a AS (SELECT * FROM c UNION ALL SELECT g.kind, g.project_id, g.poll_hour, c.cost, c.loose FROM g JOIN c
  ON c.kind = g.kind AND c.project_id = g.project_id AND c.h = (SELECT max(h) FROM c e WHERE e.kind = g.kind
    AND e.project_id = g.project_id AND e.h < g.poll_hour))
SELECT CAST(timezone('UTC', h) AS DATE) AS day, project_id,
  COALESCE(sum(cost) FILTER (WHERE kind = 'instances'), 0) AS machine_cost,
  COALESCE(sum(cost) FILTER (WHERE kind = 'disks'), 0) AS disk_cost,
  COALESCE(sum(loose) FILTER (WHERE kind = 'disks'), 0) AS unattached_disk_cost,
  COALESCE(sum(cost) FILTER (WHERE kind = 'snapshots'), 0) AS snapshot_cost, sum(cost) AS total_cost
FROM a GROUP BY ALL"""
