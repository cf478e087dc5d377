"""Upkeep of the observation logs: replacing them in full, removing old rows,
and the daily report of what changed between a project's listings."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.operators.sizing import broadcast_if_small
from fleetscope.plans.ingest import INGEST_DISKS_SQL, INGEST_INSTANCES_SQL, INGEST_SNAPSHOTS_SQL
from fleetscope.plans.sql_common import DISK_COLS, INSTANCE_COLS, SNAPSHOT_COLS
from fleetscope.session import checkpoint_dir
from fleetscope.sources import logs, pages, sinks
from fleetscope.sources.logs import DISKS, INSTANCES, LOG_KINDS, SNAPSHOTS, LogKind


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def reload_logs(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Replace each log in full with the landed observations of its kind.

    The new logs are versions in ``target`` (default: a new folder in the
    checkpoint folder); readers keep the old log until a version is complete.
    A log without landed observations stays as it was. Returns what readers
    find afterwards: the observations of every log, project and poll.
    """
    target, landed = target or _new_folder(spark, "reloaded-logs"), logs.read_landed_pages(spark, base)
    found = []
    for log in LOG_KINDS:
        path = f"{target}/{log.table}"
        sinks.load_log(spark, pages.ingest(landed, log.kind), path, "replace")
        now = sinks.read_newest_version(spark, path)
        now = logs.read_log(spark, base, log) if now is None else now
        found.append(now.groupBy(F.lit(log.kind).alias("log"), "project_id", "ingested_at")
                     .agg(F.count(F.lit(1)).alias("observations")))
    return reduce(DataFrame.unionByName, found)


def without_expired(log: DataFrame, key: str, keep_days: int) -> DataFrame:
    """The log without rows over ``keep_days`` days older than its newest day.

    A resource's newest rows always stay, so its current state is the same.
    """
    first = F.date_sub(log.agg(F.max(F.to_date("ingested_at"))).scalar(), keep_days)
    recent = F.to_date("ingested_at") >= first
    last_seen = log.groupBy(key).agg(F.max("ingested_at").alias("ingested_at")).filter(~recent)
    return log.filter(recent).unionByName(log.filter(~recent).join(last_seen, [key, "ingested_at"], "left_semi"))


def expire_logs(spark: SparkSession, base: str, keep_days: int = 2, target: str | None = None) -> DataFrame:
    """Remove old observations from the three logs; no resource's current state changes.

    The shortened logs are new versions in ``target`` (default: a new folder in
    the checkpoint folder); the old ones are only read. Returns the rows of
    every log and day before and after.
    """
    target, counts = target or _new_folder(spark, "shortened-logs"), []
    for log in LOG_KINDS:
        rows, path = logs.read_log(spark, base, log), f"{target}/{log.table}"
        sinks.load_log(spark, without_expired(rows, log.id_col, keep_days), path, "replace")
        kept = sinks.read_newest_version(spark, path)
        for column, side in (("rows_before", rows), ("rows_kept", rows.limit(0) if kept is None else kept)):
            counts.append(side.groupBy(F.lit(log.kind).alias("log"), F.to_date("ingested_at").alias("day"))
                          .agg(F.count(F.lit(1)).alias(column)))
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts)
    return both.groupBy("log", "day").agg(F.sum("rows_before").alias("rows_before"),
                                          F.coalesce(F.sum("rows_kept"), F.lit(0)).alias("rows_kept"))


def listing_changes(log: DataFrame, kind: LogKind) -> DataFrame:
    """What differs between a project's last listing of a day and that of its previous day with one."""
    days = log.groupBy("project_id", F.to_date("ingested_at").alias("day")).agg(F.max("ingested_at").alias("ingested_at"))
    by_day = Window.partitionBy("project_id").orderBy("day")
    days = days.select("project_id", "ingested_at", "day", F.lag("day").over(by_day).alias("day_before"),
                       F.lead("day").over(by_day).alias("day_after"))
    content = [c for c in log.columns if c not in ("project_id", "ingested_at", kind.id_col)]
    # The last listings alone; repeated rows of a resource leave the greatest one.
    listed = (log.join(broadcast_if_small(days), ["project_id", "ingested_at"])
              .groupBy("project_id", F.col(kind.id_col).alias("resource_id"), "day", "day_before", "day_after")
              .agg(F.max(F.struct(*content)).alias("now")))
    w = Window.partitionBy("project_id", "resource_id").orderBy("day")
    near = listed.select("*", F.lag("day").over(w).alias("seen_before"), F.lag("now").over(w).alias("before"),
                         F.lead("day").over(w).alias("seen_after"))
    differing = F.concat_ws(",", *[F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c))
                                   for c in sorted(content)])
    known = F.col("seen_before").eqNullSafe(F.col("day_before"))
    change = F.when(~known, "added").when(differing != "", "changed")
    here = F.struct(F.col("day"), F.col("day_before").alias("compared_with"), change.alias("change"),
                    F.when(known, differing).alias("changed_columns"))
    gone = F.struct(F.col("day_after").alias("day"), F.col("day").alias("compared_with"),
                    F.when(~F.col("seen_after").eqNullSafe(F.col("day_after")), "removed").alias("change"),
                    F.lit(None).cast("string").alias("changed_columns"))
    return (near.select("project_id", "resource_id", "now.name", F.inline(F.array(here, gone)))
            .filter("change is not null and day is not null and compared_with is not null")
            .select("day", F.lit(kind.kind).alias("kind"), "project_id", "resource_id", "name", "compared_with",
                    "change", "changed_columns"))


def daily_inventory_diff(spark: SparkSession, base: str) -> DataFrame:
    """VMs, disks and snapshots each project gained, lost or changed since its previous day's last poll."""
    return reduce(DataFrame.unionByName,
                  [listing_changes(logs.read_log(spark, base, kind), kind) for kind in LOG_KINDS])


# Reference SQL (DuckDB, over the raw tables) stating what each job returns.
RELOAD_LOGS_SQL = " UNION ALL ".join(
    f"""SELECT '{log.kind}' AS log, project_id, ingested_at, COUNT(*) AS observations
FROM (WITH n AS ({landed}) SELECT project_id, ingested_at FROM n
  UNION ALL SELECT project_id, ingested_at FROM {log.table} WHERE NOT EXISTS (SELECT 1 FROM n)) GROUP BY ALL"""
    for log, landed in [(INSTANCES, INGEST_INSTANCES_SQL), (DISKS, INGEST_DISKS_SQL),
                        (SNAPSHOTS, INGEST_SNAPSHOTS_SQL)])

EXPIRE_LOGS_SQL = " UNION ALL ".join(
    f"""SELECT '{log.kind}' AS log, day, COUNT(*) AS rows_before, COUNT(*) FILTER (WHERE day >= newest - 2 OR last) AS rows_kept
FROM (SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS day,
  CAST(timezone('UTC', max(ingested_at) OVER ()) AS DATE) AS newest,
  ingested_at = max(ingested_at) OVER (PARTITION BY {log.id_col}) AS last FROM {log.table}) GROUP BY ALL""" for log in LOG_KINDS)


def _diff_sql(log: LogKind, cols: str) -> str:
    names = sorted({c.strip() for c in cols.split(",")} - {"project_id", "ingested_at", log.id_col})
    order = ", ".join(f"{c.strip()} DESC NULLS LAST" for c in cols.split(","))
    changed = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in names)
    return f"""SELECT * FROM (WITH p AS (SELECT project_id, CAST(timezone('UTC', ingested_at) AS DATE) AS day,
  max(ingested_at) AS ingested_at FROM {log.table} GROUP BY ALL),
q AS (SELECT *, lag(day) OVER (PARTITION BY project_id ORDER BY day) AS prev FROM p),
r AS (SELECT * FROM (SELECT t.*, q.day, q.prev, row_number() OVER (PARTITION BY t.project_id, {log.id_col}, q.day
  ORDER BY {order}) AS rn FROM {log.table} t JOIN q USING (project_id, ingested_at)) WHERE rn = 1),
b AS (SELECT r.*, q.day AS next FROM r JOIN q ON q.project_id = r.project_id AND q.prev = r.day),
a AS (SELECT * FROM r WHERE prev IS NOT NULL),
j AS (SELECT COALESCE(a.day, b.next) AS day, '{log.kind}' AS kind, COALESCE(a.project_id, b.project_id) AS project_id,
  COALESCE(a.{log.id_col}, b.{log.id_col}) AS resource_id, CASE WHEN a.day IS NULL THEN b.name ELSE a.name END AS name,
  COALESCE(a.prev, b.day) AS compared_with,
  CASE WHEN b.day IS NULL THEN 'added' WHEN a.day IS NULL THEN 'removed' ELSE 'changed' END AS change,
  CASE WHEN a.day IS NOT NULL AND b.day IS NOT NULL THEN concat_ws(',', {changed}) END AS changed_columns
  FROM a FULL JOIN b ON a.project_id = b.project_id AND a.{log.id_col} = b.{log.id_col} AND a.day = b.next)
SELECT * FROM j WHERE changed_columns IS DISTINCT FROM '')"""


DAILY_INVENTORY_DIFF_SQL = " UNION ALL ".join(
    _diff_sql(log, cols) for log, cols in [(INSTANCES, INSTANCE_COLS), (DISKS, DISK_COLS), (SNAPSHOTS, SNAPSHOT_COLS)])
