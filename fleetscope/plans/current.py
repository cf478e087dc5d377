"""Current state of the fleet and simple inventory reports over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions import gib, is_unattached
from fleetscope.operators import state
from fleetscope.operators.links import OWNER_KEY, attached_disks, vm_keys
from fleetscope.plans.sql_common import (
    DISK_COLS, INSTANCE_COLS, LATEST_CTES, SNAPSHOT_COLS, UNATTACHED, latest_sql,
)
from fleetscope.sources import logs
from fleetscope.sources.logs import DISKS, INSTANCES, LOG_KINDS, SNAPSHOTS, LogKind


def current(spark: SparkSession, base: str, log: LogKind) -> DataFrame:
    """Newest observation of every resource of one log (see ``state.latest``)."""
    return state.latest(logs.read_log(spark, base, log), log.id_col)


def latest_instances(spark: SparkSession, base: str) -> DataFrame:
    """Current state of every VM, published as the view ``latest_instances``."""
    df = current(spark, base, INSTANCES)
    df.createOrReplaceTempView("latest_instances")
    return df


def latest_disks(spark: SparkSession, base: str) -> DataFrame:
    """Current state of every disk, published as the view ``latest_disks``."""
    df = current(spark, base, DISKS)
    df.createOrReplaceTempView("latest_disks")
    return df


def latest_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Current state of every snapshot, published as the view ``latest_snapshots``."""
    df = current(spark, base, SNAPSHOTS)
    df.createOrReplaceTempView("latest_snapshots")
    return df


def unattached_disks(spark: SparkSession, base: str) -> DataFrame:
    """Current disks no VM uses (owner NULL, blank or 'None'): deletion candidates."""
    d = current(spark, base, DISKS)
    return d.filter(is_unattached("attached_instance")).select(
        "project_id", "disk_id", F.col("name").alias("disk_name"), "zone", "type", "size_gb",
        F.col("ingested_at").alias("last_seen"))


def disks_per_instance(spark: SparkSession, base: str) -> DataFrame:
    """Number of current disks attached to each current VM (same project, zone, name)."""
    vms = vm_keys(current(spark, base, INSTANCES))
    counts = (attached_disks(current(spark, base, DISKS))
              .groupBy(*OWNER_KEY).agg(F.count("disk_id").alias("disk_count")))
    return (vms.join(counts, OWNER_KEY, "left")
            .select("instance_id", "project_id", "zone", "name",
                    F.coalesce("disk_count", F.lit(0)).cast("bigint").alias("disk_count")))


def name_collisions(spark: SparkSession, base: str) -> DataFrame:
    """VM names carried by current VMs in two or more (project, zone) places."""
    vms = current(spark, base, INSTANCES)
    return (vms.groupBy("name")
            .agg(F.count_distinct("instance_id").alias("vms"),
                 F.count_distinct(F.struct("project_id", "zone")).alias("places"),
                 F.count_distinct("project_id").alias("projects"))
            .filter(F.col("places") >= 2))


def dangling_owners(spark: SparkSession, base: str) -> DataFrame:
    """Current disks whose named owner VM does not exist in their project and zone."""
    vms = vm_keys(current(spark, base, INSTANCES)).select(*OWNER_KEY)
    disks = attached_disks(current(spark, base, DISKS))
    missing = disks.join(vms, OWNER_KEY, "left_anti")
    names = vms.select("owner_name").distinct().withColumn("elsewhere", F.lit(True))
    return (missing.join(names, "owner_name", "left")
            .select("disk_id", "project_id", "zone", "attached_instance",
                    F.coalesce("elsewhere", F.lit(False)).alias("elsewhere")))


def with_last_poll(spark: SparkSession, base: str, log: LogKind) -> DataFrame:
    """Current rows of one log with ``project_last_poll``, the time of their project's newest poll."""
    newest = current(spark, base, log)
    last_poll = logs.read_log(spark, base, log).groupBy(F.col("project_id").alias("_p")).agg(
        F.max("ingested_at").alias("project_last_poll"))
    return newest.join(last_poll, newest["project_id"].eqNullSafe(last_poll["_p"]), "inner").drop("_p")


def vanished(spark: SparkSession, base: str, log: LogKind) -> DataFrame:
    """Resources of one log that their project's newest poll no longer lists."""
    return (with_last_poll(spark, base, log).filter(F.col("ingested_at") < F.col("project_last_poll"))
            .select(F.lit(log.kind).alias("kind"), F.col(log.id_col).alias("resource_id"),
                    "project_id", "name", F.col("ingested_at").alias("last_seen"),
                    "project_last_poll"))


def vanished_resources(spark: SparkSession, base: str) -> DataFrame:
    """VMs, disks and snapshots no longer listed by their project's newest poll."""
    out = None
    for log in LOG_KINDS:
        part = vanished(spark, base, log)
        out = part if out is None else out.unionByName(part)
    return out


def live(spark: SparkSession, base: str, log: LogKind) -> DataFrame:
    """Current rows of resources that are not vanished."""
    return (with_last_poll(spark, base, log).filter(F.col("ingested_at") >= F.col("project_last_poll"))
            .drop("project_last_poll"))


def resource_lifetimes(spark: SparkSession, base: str) -> DataFrame:
    """First and last sighting and number of polls of every observed resource."""
    out = None
    for log in LOG_KINDS:
        polls = state.per_poll(logs.read_log(spark, base, log), log.id_col)
        newest = F.max(F.struct("ingested_at", "project_id")).getField("project_id")
        part = polls.groupBy(log.id_col).agg(
            newest.alias("project_id"), F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"), F.count(F.lit(1)).alias("polls_seen"))
        part = part.select(F.lit(log.kind).alias("kind"), F.col(log.id_col).alias("resource_id"),
                           "project_id", "first_seen", "last_seen", "polls_seen")
        out = part if out is None else out.unionByName(part)
    return out


def high_water_marks(spark: SparkSession, base: str) -> DataFrame:
    """Newest stored creation time and row count per log and project."""
    out = None
    for log in LOG_KINDS:
        part = (logs.read_log(spark, base, log).groupBy("project_id")
                .agg(F.max("creation_timestamp").alias("mark"), F.count(F.lit(1)).alias("rows"))
                .select(F.lit(log.kind).alias("kind"), "project_id", "mark", "rows"))
        out = part if out is None else out.unionByName(part)
    return out


def snapshot_growth(spark: SparkSession, base: str) -> DataFrame:
    """Snapshots created and GiB stored per UTC creation day and project."""
    s = current(spark, base, SNAPSHOTS).filter(F.col("creation_timestamp").isNotNull())
    return (s.groupBy(F.to_date("creation_timestamp").alias("day"), "project_id")
            .agg(F.count(F.lit(1)).alias("created"),
                 F.count(F.when(F.col("status") == "READY", 1)).alias("ready"),
                 gib(F.sum("storage_bytes")).alias("stored_gib")))


# Reference SQL (DuckDB, over the raw tables) stating what each job returns.

LATEST_INSTANCES_SQL = latest_sql("instance_data_import", "instance_id", INSTANCE_COLS)
LATEST_DISKS_SQL = latest_sql("disk_data_import", "disk_id", DISK_COLS)
LATEST_SNAPSHOTS_SQL = latest_sql("snapshot_data_import", "snapshot_id", SNAPSHOT_COLS)

UNATTACHED_DISKS_SQL = f"""WITH {LATEST_CTES}
SELECT project_id, disk_id, name AS disk_name, zone, type, size_gb, ingested_at AS last_seen
FROM ld WHERE {UNATTACHED}"""

DISKS_PER_INSTANCE_SQL = f"""WITH {LATEST_CTES}
SELECT i.instance_id, i.project_id, i.zone, i.name, COUNT(DISTINCT d.disk_id) AS disk_count
FROM li i LEFT JOIN ld d ON d.project_id = i.project_id AND d.zone = i.zone
  AND d.attached_instance = i.name AND NOT {UNATTACHED.replace('attached_instance', 'd.attached_instance')}
GROUP BY ALL"""

NAME_COLLISIONS_SQL = f"""WITH {LATEST_CTES}
SELECT name, COUNT(DISTINCT instance_id) AS vms,
  COUNT(DISTINCT (project_id, zone)) AS places, COUNT(DISTINCT project_id) AS projects
FROM li GROUP BY name HAVING COUNT(DISTINCT (project_id, zone)) >= 2"""

DANGLING_OWNERS_SQL = f"""WITH {LATEST_CTES}
SELECT d.disk_id, d.project_id, d.zone, d.attached_instance,
  EXISTS (SELECT 1 FROM li i WHERE i.name = d.attached_instance) AS elsewhere
FROM ld d WHERE NOT {UNATTACHED.replace('attached_instance', 'd.attached_instance')}
  AND NOT EXISTS (SELECT 1 FROM li i WHERE i.project_id = d.project_id AND i.zone = d.zone
                  AND i.name = d.attached_instance)"""


def _vanished_sql(kind: str, table: str, key: str, cols: str) -> str:
    return (f"SELECT '{kind}' AS kind, n.{key} AS resource_id, n.project_id, n.name, "
            f"n.ingested_at AS last_seen, p.lp AS project_last_poll "
            f"FROM ({latest_sql(table, key, cols)}) n JOIN (SELECT project_id, max(ingested_at) AS lp "
            f"FROM {table} GROUP BY project_id) p ON p.project_id IS NOT DISTINCT FROM n.project_id "
            f"WHERE n.ingested_at < p.lp")


VANISHED_RESOURCES_SQL = " UNION ALL ".join([
    _vanished_sql("instances", "instance_data_import", "instance_id", INSTANCE_COLS),
    _vanished_sql("disks", "disk_data_import", "disk_id", DISK_COLS),
    _vanished_sql("snapshots", "snapshot_data_import", "snapshot_id", SNAPSHOT_COLS),
])


def _lifetimes_sql(kind: str, table: str, key: str, cols: str) -> str:
    return (f"SELECT '{kind}' AS kind, a.{key} AS resource_id, n.project_id, a.first_seen, a.last_seen, "
            f"a.polls_seen FROM (SELECT {key}, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen, "
            f"COUNT(DISTINCT ingested_at) AS polls_seen FROM {table} GROUP BY {key}) a "
            f"JOIN ({latest_sql(table, key, cols)}) n ON n.{key} IS NOT DISTINCT FROM a.{key}")


RESOURCE_LIFETIMES_SQL = " UNION ALL ".join([
    _lifetimes_sql("instances", "instance_data_import", "instance_id", INSTANCE_COLS),
    _lifetimes_sql("disks", "disk_data_import", "disk_id", DISK_COLS),
    _lifetimes_sql("snapshots", "snapshot_data_import", "snapshot_id", SNAPSHOT_COLS),
])

HIGH_WATER_MARKS_SQL = " UNION ALL ".join(
    f"SELECT '{k}' AS kind, project_id, max(creation_timestamp) AS mark, COUNT(*) AS rows FROM {t} GROUP BY project_id"
    for k, t in [("instances", "instance_data_import"), ("disks", "disk_data_import"),
                 ("snapshots", "snapshot_data_import")])

SNAPSHOT_GROWTH_SQL = f"""WITH {LATEST_CTES}
SELECT CAST(timezone('UTC', creation_timestamp) AS DATE) AS day, project_id, COUNT(*) AS created,
  COUNT(*) FILTER (WHERE status = 'READY') AS ready, SUM(storage_bytes) / 1073741824.0 AS stored_gib
FROM ls WHERE creation_timestamp IS NOT NULL GROUP BY ALL"""
