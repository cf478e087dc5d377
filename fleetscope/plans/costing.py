"""Costed VM rows and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.functions import HOURS_PER_MONTH, gib, is_unattached
from fleetscope.operators import costs
from fleetscope.plans.current import current, live
from fleetscope.plans.sql_common import (
    DISK_COLS, LATEST_CTES, PRICE_DP, PRICE_IP, SNAPSHOT_COLS, SNAPSHOT_RATE, TAIL, UNATTACHED, VM_COMPAT_CTES,
    VM_DETAILS_SELECT, VM_WIDE_CTES, latest_sql, seg,
)
from fleetscope.sources import logs
from fleetscope.sources.logs import DISKS, INSTANCES, SNAPSHOTS


def wide(spark: SparkSession, base: str, compat: bool = False) -> DataFrame:
    """Every rollup, cost and verdict column per current VM."""
    return costs.vm_wide(
        current(spark, base, INSTANCES), current(spark, base, DISKS), current(spark, base, SNAPSHOTS),
        logs.read_instance_pricing(spark, base), logs.read_disk_pricing(spark, base),
        logs.read_snapshot_pricing(spark, base), compat=compat)


def vm_details(spark: SparkSession, base: str) -> DataFrame:
    """One costed and audited row per current VM (children linked by project, zone, name)."""
    return costs.vm_details(wide(spark, base))


def vm_details_compat(spark: SparkSession, base: str) -> DataFrame:
    """The costed VM row with name-only links and sums over distinct values."""
    return costs.vm_details(wide(spark, base, compat=True))


def typed_capacity_compat(spark: SparkSession, base: str) -> DataFrame:
    """Disk capacity per VM and disk type, with name-only links and equal sizes counted once."""
    return costs.compat_typed_capacity(current(spark, base, INSTANCES), current(spark, base, DISKS))


def disk_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Per current VM: attached disk types, names, count, capacity by type and cost."""
    return wide(spark, base).select(*costs.DISK_ROLLUP_COLUMNS)


def snapshot_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Per current VM: snapshots of its disks, their count, stored GiB and cost."""
    return wide(spark, base).select(*costs.SNAPSHOT_ROLLUP_COLUMNS)


def label_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per current VM: do its disks and their snapshots carry the VM's labels?"""
    return wide(spark, base).select(*costs.LABEL_AUDIT_COLUMNS)


def cost_by_project(spark: SparkSession, base: str) -> DataFrame:
    """Monthly cost of the current fleet per project and zone."""
    d = vm_details(spark, base)
    return d.groupBy("project_id", "zone").agg(
        F.count(F.lit(1)).alias("vms"),
        F.count(F.when(F.col("status") == "RUNNING", 1)).alias("running_vms"),
        F.sum("instance_cost_monthly").alias("instance_cost"),
        F.sum("disk_cost_monthly").alias("disk_cost"),
        F.sum("snapshot_cost_monthly").alias("snapshot_cost"),
        F.sum("total_monthly_cost").alias("total_cost"))


def cost_by_label(spark: SparkSession, base: str) -> DataFrame:
    """Monthly cost of current VMs per (usage, function) label pair, for chargeback."""
    d = vm_details(spark, base)
    return (d.groupBy(F.col("instance_usage_label").alias("usage_label"),
                      F.col("instance_function_label").alias("function_label"))
            .agg(F.count(F.lit(1)).alias("vms"),
                 F.count(F.when(F.col("label_issue"), 1)).alias("issues"),
                 F.sum("total_monthly_cost").alias("total_cost")))


def cost_by_machine_type(spark: SparkSession, base: str) -> DataFrame:
    """Current VMs and machine cost per machine type, unpriced types included."""
    vms = current(spark, base, INSTANCES)
    per_type = vms.groupBy("machine_type").agg(
        F.count(F.lit(1)).alias("vms"),
        F.count(F.when(F.col("status") == "RUNNING", 1)).alias("running_vms"))
    prices = costs.machine_prices(logs.read_instance_pricing(spark, base))
    j = per_type.join(prices, "machine_type", "left")
    return j.select(
        "machine_type", "vms", "running_vms", F.col("_hourly").isNotNull().alias("priced"),
        (F.col("vms") * F.col("_vcpu")).cast("bigint").alias("vcpus"),
        F.coalesce(F.col("vms") * F.col("_hourly") * F.lit(HOURS_PER_MONTH), F.lit(0))
        .cast("double").alias("instance_cost"))


def unpriced_vms(spark: SparkSession, base: str) -> DataFrame:
    """Current VMs whose machine type has no price (and so cost nothing)."""
    vms = current(spark, base, INSTANCES)
    prices = costs.machine_prices(logs.read_instance_pricing(spark, base)).select("machine_type")
    return (vms.join(prices, "machine_type", "left_anti")
            .select("instance_id", "project_id", "name", "zone", "machine_type", "status"))


def top_cost_vms(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The k most expensive current VMs of each project."""
    d = vm_details(spark, base)
    w = Window.partitionBy("project_id").orderBy(F.desc("total_monthly_cost"), F.asc("instance_id"))
    return (d.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("project_id", F.col("rank").cast("int"), "instance_id", "instance_name",
                    "total_monthly_cost"))


def label_hygiene_by_project(spark: SparkSession, base: str) -> DataFrame:
    """Per project: current VMs lacking labels or disagreeing with their children."""
    w = wide(spark, base)

    def blank(c: str):
        return F.col(c).isNull() | F.col(c).rlike(r"^\s*$")

    return (w.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("vms"),
        F.count(F.when(blank("instance_usage_label"), 1)).alias("missing_usage"),
        F.count(F.when(blank("instance_function_label"), 1)).alias("missing_function"),
        F.count(F.when(F.col("label_issue"), 1)).alias("label_issues"))
        .withColumn("share_with_issue", F.col("label_issues") / F.col("vms")))


def backup_age(spark: SparkSession, base: str, max_age_hours: float = 24.0) -> DataFrame:
    """Age of each current VM's newest READY snapshot; stale when missing or too old."""
    from fleetscope.operators.links import OWNER_KEY, snapshots_by_owner, vm_keys
    vms = vm_keys(current(spark, base, INSTANCES))
    snaps = snapshots_by_owner(current(spark, base, DISKS), current(spark, base, SNAPSHOTS))
    newest = (snaps.filter(F.col("status") == "READY").groupBy(*OWNER_KEY)
              .agg(F.max("creation_timestamp").alias("newest_backup")))
    as_of = logs.read_snapshots(spark, base).agg(F.max("ingested_at")).scalar()
    j = vms.join(newest, OWNER_KEY, "left").withColumn("as_of", as_of)
    age = (F.unix_micros("as_of") - F.unix_micros("newest_backup")) / F.lit(3.6e9)
    return j.select(
        "instance_id", "project_id", "name", "newest_backup", age.alias("backup_age_hours"), "as_of",
        (F.col("newest_backup").isNull() | (age > F.lit(max_age_hours))).alias("stale"))


def stopped_vm_costs(spark: SparkSession, base: str) -> DataFrame:
    """Current VMs that are not running, with what they keep costing.

    Storage (disks and snapshots) bills whatever the machine does; the machine
    charge is shown as configured (730 hours). ``stopped_hours`` runs from the
    last stop time to the newest instance poll, NULL when the stop time is
    unknown.
    """
    d = vm_details(spark, base).filter(F.coalesce(F.col("status") != "RUNNING", F.lit(True)))
    vms = current(spark, base, INSTANCES).select("instance_id", "last_stop_timestamp")
    as_of = logs.read_instances(spark, base).agg(F.max("ingested_at")).scalar()
    hours = (F.unix_micros(F.col("as_of")) - F.unix_micros("last_stop_timestamp")) / F.lit(3.6e9)
    return (d.join(vms, "instance_id").withColumn("as_of", as_of)
            .select("instance_id", "project_id", "instance_name", "status", "machine_type",
                    F.col("last_stop_timestamp").alias("stopped_since"), "as_of", hours.alias("stopped_hours"),
                    "instance_cost_monthly", "disk_cost_monthly", "snapshot_cost_monthly",
                    (F.col("disk_cost_monthly") + F.col("snapshot_cost_monthly")).alias("storage_cost_monthly")))


def stale_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Live snapshots whose source disk no longer exists, with their monthly cost."""
    from fleetscope.operators.links import snapshot_disk_key
    snaps = snapshot_disk_key(live(spark, base, SNAPSHOTS))
    disks = live(spark, base, DISKS).select(
        F.col("project_id").alias("_d_project"), F.col("zone").alias("_d_zone"),
        F.col("name").alias("_d_name"))
    # Split by whether the path names a zone, so each side is a plain equi-join.
    zoned = snaps.filter(F.col("_src_zone").isNotNull())
    unzoned = snaps.filter(F.col("_src_zone").isNull())
    keep_z = zoned.join(disks, (F.col("_src_project") == F.col("_d_project"))
                        & (F.col("_src_zone") == F.col("_d_zone"))
                        & (F.col("_src_disk") == F.col("_d_name")), "left_anti")
    keep_u = unzoned.join(disks, (F.col("_src_project") == F.col("_d_project"))
                          & (F.col("_src_disk") == F.col("_d_name")), "left_anti")
    orphaned = keep_z.unionByName(keep_u)
    j = orphaned.withColumn("_snap_rate", costs.snapshot_rate(logs.read_snapshot_pricing(spark, base)))
    return j.select(
        "snapshot_id", "project_id", "name", "source_disk", "creation_timestamp",
        gib("storage_bytes").alias("storage_gib"),
        F.coalesce(gib("storage_bytes") * F.col("_snap_rate").cast("double"), F.lit(0.0)).alias("monthly_cost"))


def zone_capacity(spark: SparkSession, base: str) -> DataFrame:
    """Provisioned disk capacity and cost per project, zone and type, attached vs unattached."""
    d = live(spark, base, DISKS).join(costs.disk_rates(logs.read_disk_pricing(spark, base)), "type", "left")
    un = is_unattached("attached_instance")
    agg = d.groupBy("project_id", "zone", "type").agg(
        F.count(F.lit(1)).alias("disks"),
        F.count(F.when(un, 1)).alias("unattached"),
        F.coalesce(F.sum("size_gb"), F.lit(0)).cast("bigint").alias("total_gb"),
        F.coalesce(F.sum(F.when(un, F.col("size_gb"))), F.lit(0)).cast("bigint").alias("unattached_gb"),
        F.first("_rate", ignorenulls=True).alias("_rate"))
    return agg.select("project_id", "zone", "type", "disks", "unattached", "total_gb", "unattached_gb",
                      F.coalesce(F.col("total_gb") * F.col("_rate"), F.lit(0)).cast("double")
                      .alias("monthly_cost"))


def join_groups(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Left join on group columns where NULL matches NULL (a NULL zone is a group)."""
    renamed = right.select(*[F.col(c).alias("_g_" + c) if c in cols else F.col(c) for c in right.columns])
    on = [F.col(c).eqNullSafe(F.col("_g_" + c)) for c in cols]
    return left.join(renamed, on, "left").drop(*["_g_" + c for c in cols])


def fleet_summary(spark: SparkSession, base: str) -> DataFrame:
    """Fleet size per project and zone: VMs, their disks and those disks' snapshots."""
    return fleet_summary_of(*[current(spark, base, kind) for kind in (INSTANCES, DISKS, SNAPSHOTS)])


def fleet_summary_of(instances: DataFrame, disks: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Fleet size per project and zone from the current state of the three resources.

    Disks and snapshots are counted once per id through the default links;
    the average weighs each VM once. A NULL zone is its own group.
    """
    from fleetscope.operators.links import OWNER_KEY, attached_disks, snapshots_by_owner, vm_keys
    vms = vm_keys(instances)
    keys = vms.select(*OWNER_KEY).distinct()
    per_key = attached_disks(disks).groupBy(*OWNER_KEY).agg(F.count("disk_id").alias("_n"))
    per_vm = (vms.join(per_key, OWNER_KEY, "left")
              .groupBy("project_id", "zone")
              .agg(F.count_distinct("instance_id").alias("total_instances"),
                   F.avg(F.coalesce("_n", F.lit(0)).cast("double")).alias("avg_disks_per_instance")))
    disk_totals = (keys.join(per_key, OWNER_KEY).groupBy("project_id", "zone")
                   .agg(F.sum("_n").alias("total_disks")))
    snap_totals = (snapshots_by_owner(disks, snapshots)
                   .join(keys, OWNER_KEY, "left_semi").groupBy("project_id", "zone")
                   .agg(F.count_distinct("snapshot_id").alias("total_snapshots")))
    out = per_vm
    for extra in (disk_totals, snap_totals):
        out = join_groups(out, extra, ["project_id", "zone"])
    return out.select("project_id", "zone", "total_instances",
                      F.coalesce("total_disks", F.lit(0)).cast("bigint").alias("total_disks"),
                      F.coalesce("total_snapshots", F.lit(0)).cast("bigint").alias("total_snapshots"),
                      "avg_disks_per_instance")


def fleet_summary_compat(spark: SparkSession, base: str) -> DataFrame:
    """Fleet size per project and zone with name-only links and a row-weighted average.

    Reproduces the legacy warehouse reports: a VM's row weight in the average is
    max(1, sum over its name-linked disks of max(1, snapshots of that disk)).
    The weight is computed from per-name counts, without materialising the
    VM x disk x snapshot join.
    """
    from fleetscope.functions import url_tail
    vms = current(spark, base, INSTANCES)
    disks = current(spark, base, DISKS).filter(F.col("attached_instance").isNotNull())
    snaps = current(spark, base, SNAPSHOTS).withColumn("_tail", url_tail("source_disk"))
    snaps_per_name = snaps.groupBy(F.col("_tail").alias("name")).agg(F.count(F.lit(1)).alias("_m"))
    per_owner = (disks.join(snaps_per_name, "name", "left")
                 .groupBy(F.col("attached_instance").alias("name"))
                 .agg(F.count(F.lit(1)).alias("_dc"),
                      F.sum(F.greatest(F.coalesce("_m", F.lit(0)), F.lit(1))).alias("_w")))
    weighted = (vms.join(per_owner, "name", "left")
                .withColumn("_dc", F.coalesce("_dc", F.lit(0)))
                .withColumn("_w", F.greatest(F.coalesce("_w", F.lit(0)), F.lit(1))))
    per_group = weighted.groupBy("project_id", "zone").agg(
        F.count_distinct("instance_id").alias("total_instances"),
        (F.sum(F.col("_w") * F.col("_dc")) / F.sum("_w")).alias("avg_disks_per_instance"))
    group_names = vms.select("project_id", "zone", "name").distinct()
    group_disks = (group_names.join(disks.select(F.col("attached_instance").alias("name"), "disk_id",
                                                 F.col("name").alias("_disk_name")), "name")
                   .select("project_id", "zone", "disk_id", "_disk_name"))
    disk_totals = group_disks.groupBy("project_id", "zone").agg(
        F.count_distinct("disk_id").alias("total_disks"))
    group_disk_names = group_disks.select("project_id", "zone", "_disk_name").distinct()
    snap_totals = (group_disk_names.join(snaps.select(F.col("_tail").alias("_disk_name"), "snapshot_id"),
                                         "_disk_name")
                   .groupBy("project_id", "zone").agg(F.count_distinct("snapshot_id").alias("total_snapshots")))
    out = per_group
    for extra in (disk_totals, snap_totals):
        out = join_groups(out, extra, ["project_id", "zone"])
    return out.select("project_id", "zone", "total_instances",
                      F.coalesce("total_disks", F.lit(0)).cast("bigint").alias("total_disks"),
                      F.coalesce("total_snapshots", F.lit(0)).cast("bigint").alias("total_snapshots"),
                      "avg_disks_per_instance")


def approx_cost_quantiles(spark: SparkSession, base: str, accuracy: int = 1000) -> DataFrame:
    """Approximate p50/p90/p99 of VM monthly cost per project.

    The rank error of ``percentile_approx`` is at most n / accuracy; the default
    keeps it ten times below 1% of n while the per-project summary stays small.
    """
    d = vm_details(spark, base)
    q = F.percentile_approx("total_monthly_cost", [0.5, 0.9, 0.99], accuracy)
    return (d.groupBy("project_id").agg(F.count(F.lit(1)).alias("vms"), q.alias("_q"),
                                        F.sum("total_monthly_cost").alias("total"))
            .select("project_id", "vms", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"), "total"))


def approx_disk_size_quantiles(spark: SparkSession, base: str, accuracy: int = 1000) -> DataFrame:
    """Approximate p50/p90/p99 disk size per project and disk type among current disks."""
    d = current(spark, base, DISKS).filter(F.col("size_gb").isNotNull())
    q = F.percentile_approx("size_gb", [0.5, 0.9, 0.99], accuracy)
    return (d.groupBy("project_id", "type").agg(F.count(F.lit(1)).alias("disks"), q.alias("_q"))
            .select("project_id", "type", "disks", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"), F.col("_q")[2].cast("bigint").alias("p99")))


# Reference SQL (DuckDB, over the raw tables) stating what each job returns.
VM_DETAILS_SQL = f"WITH {VM_WIDE_CTES}\nSELECT {VM_DETAILS_SELECT} FROM vwide"
VM_DETAILS_COMPAT_SQL = f"WITH {VM_COMPAT_CTES}\nSELECT {VM_DETAILS_SELECT} FROM vwide"
TYPED_CAPACITY_COMPAT_SQL = f"WITH {LATEST_CTES}\nSELECT i.instance_id, " + ", ".join(
    f"CAST(SUM(DISTINCT CASE WHEN d.type = '{t}' THEN d.size_gb ELSE 0 END) AS BIGINT) AS {name}"
    for t, name in costs.TYPED_CAPACITY) + " FROM li i LEFT JOIN ld d ON d.attached_instance = i.name GROUP BY 1"
DISK_ROLLUP_SQL = f"WITH {VM_WIDE_CTES}\nSELECT {', '.join(costs.DISK_ROLLUP_COLUMNS)} FROM vwide"
SNAPSHOT_ROLLUP_SQL = f"WITH {VM_WIDE_CTES}\nSELECT {', '.join(costs.SNAPSHOT_ROLLUP_COLUMNS)} FROM vwide"
LABEL_AUDIT_SQL = f"WITH {VM_WIDE_CTES}\nSELECT {', '.join(costs.LABEL_AUDIT_COLUMNS)} FROM vwide"

COST_BY_PROJECT_SQL = f"""WITH {VM_WIDE_CTES}
SELECT project_id, zone, COUNT(*) AS vms, COUNT(*) FILTER (WHERE status = 'RUNNING') AS running_vms,
  SUM(instance_cost_monthly) AS instance_cost, SUM(disk_cost_monthly) AS disk_cost,
  SUM(snapshot_cost_monthly) AS snapshot_cost, SUM(total_monthly_cost) AS total_cost
FROM vwide GROUP BY ALL"""

COST_BY_LABEL_SQL = f"""WITH {VM_WIDE_CTES}
SELECT instance_usage_label AS usage_label, instance_function_label AS function_label, COUNT(*) AS vms,
  COUNT(*) FILTER (WHERE label_issue) AS issues, SUM(total_monthly_cost) AS total_cost
FROM vwide GROUP BY ALL"""

COST_BY_MACHINE_TYPE_SQL = f"""WITH {LATEST_CTES}
SELECT i.machine_type, COUNT(*) AS vms, COUNT(*) FILTER (WHERE i.status = 'RUNNING') AS running_vms,
  max(p.machine_type) IS NOT NULL AS priced, CAST(COUNT(*) * max(p.vcpu) AS BIGINT) AS vcpus,
  CAST(COALESCE(COUNT(*) * max(p.price_per_hour_usd) * 730, 0) AS DOUBLE) AS instance_cost
FROM li i LEFT JOIN {PRICE_IP} p ON p.machine_type = i.machine_type GROUP BY i.machine_type"""

UNPRICED_VMS_SQL = f"""WITH {LATEST_CTES}
SELECT instance_id, project_id, name, zone, machine_type, status FROM li
WHERE machine_type IS NULL OR machine_type NOT IN (SELECT machine_type FROM instance_pricing
                                                   WHERE machine_type IS NOT NULL)"""

TOP_COST_VMS_SQL = f"""WITH {VM_WIDE_CTES}
SELECT project_id, CAST(rank AS INTEGER) AS rank, instance_id, instance_name, total_monthly_cost FROM (
  SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY total_monthly_cost DESC, instance_id) AS rank
  FROM vwide) WHERE rank <= 5"""

LABEL_HYGIENE_BY_PROJECT_SQL = f"""WITH {VM_WIDE_CTES}
SELECT project_id, COUNT(*) AS vms,
  COUNT(*) FILTER (WHERE instance_usage_label IS NULL OR regexp_matches(instance_usage_label, '^\\s*$')) AS missing_usage,
  COUNT(*) FILTER (WHERE instance_function_label IS NULL OR regexp_matches(instance_function_label, '^\\s*$')) AS missing_function,
  COUNT(*) FILTER (WHERE label_issue) AS label_issues,
  COUNT(*) FILTER (WHERE label_issue) / COUNT(*) AS share_with_issue
FROM vwide GROUP BY project_id"""

BACKUP_AGE_SQL = f"""WITH {VM_WIDE_CTES},
nb AS (SELECT instance_id, max(creation_timestamp) AS newest_backup FROM vs WHERE status = 'READY' GROUP BY 1),
ao AS (SELECT max(ingested_at) AS as_of FROM snapshot_data_import)
SELECT i.instance_id, i.project_id, i.name, nb.newest_backup,
  (epoch_us(ao.as_of) - epoch_us(nb.newest_backup)) / 3.6e9 AS backup_age_hours, ao.as_of,
  (nb.newest_backup IS NULL OR (epoch_us(ao.as_of) - epoch_us(nb.newest_backup)) / 3.6e9 > 24) AS stale
FROM li i LEFT JOIN nb USING (instance_id) CROSS JOIN ao"""


def _live_sql(table: str, key: str, cols: str) -> str:
    return (f"SELECT n.* FROM ({latest_sql(table, key, cols)}) n JOIN (SELECT project_id, max(ingested_at) AS lp "
            f"FROM {table} GROUP BY project_id) p ON p.project_id IS NOT DISTINCT FROM n.project_id "
            f"WHERE n.ingested_at >= p.lp")


STALE_SNAPSHOTS_SQL = f"""WITH lvd AS ({_live_sql('disk_data_import', 'disk_id', DISK_COLS)}),
lvs AS (SELECT s.*, COALESCE({seg('source_disk', 'projects')}, project_id) AS sp,
  {seg('source_disk', 'zones')} AS sz, {seg('source_disk', 'disks')} AS sd
  FROM ({_live_sql('snapshot_data_import', 'snapshot_id', SNAPSHOT_COLS)}) s)
SELECT snapshot_id, project_id, name, source_disk, creation_timestamp,
  storage_bytes / 1073741824.0 AS storage_gib,
  CAST(COALESCE(storage_bytes / 1073741824.0 * {SNAPSHOT_RATE}, 0) AS DOUBLE) AS monthly_cost
FROM lvs s WHERE NOT EXISTS (SELECT 1 FROM lvd d WHERE d.project_id = s.sp AND d.name = s.sd
                             AND (s.sz IS NULL OR d.zone = s.sz))"""

ZONE_CAPACITY_SQL = f"""WITH lvd AS ({_live_sql('disk_data_import', 'disk_id', DISK_COLS)})
SELECT project_id, zone, type, COUNT(*) AS disks, COUNT(*) FILTER (WHERE {UNATTACHED}) AS unattached,
  CAST(COALESCE(SUM(size_gb), 0) AS BIGINT) AS total_gb,
  CAST(COALESCE(SUM(size_gb) FILTER (WHERE {UNATTACHED}), 0) AS BIGINT) AS unattached_gb,
  CAST(COALESCE(COALESCE(SUM(size_gb), 0) * max(p.price_per_gib_month), 0) AS DOUBLE) AS monthly_cost
FROM lvd d LEFT JOIN {PRICE_DP} p ON p.disk_type = d.type GROUP BY ALL"""

FLEET_SUMMARY_SQL = f"""WITH {VM_WIDE_CTES},
gi AS (SELECT project_id, zone, COUNT(DISTINCT instance_id) AS total_instances,
  AVG(attached_disk_count) AS avg_disks_per_instance FROM vwide GROUP BY ALL),
gd AS (SELECT project_id, zone, COUNT(DISTINCT disk_id) AS n FROM vd GROUP BY ALL),
gs AS (SELECT v.project_id, v.zone, COUNT(DISTINCT s.snapshot_id) AS n FROM vs s JOIN li v USING (instance_id)
  GROUP BY ALL)
SELECT gi.project_id, gi.zone, gi.total_instances, COALESCE(gd.n, 0) AS total_disks,
  COALESCE(gs.n, 0) AS total_snapshots, gi.avg_disks_per_instance
FROM gi LEFT JOIN gd ON gd.project_id IS NOT DISTINCT FROM gi.project_id AND gd.zone IS NOT DISTINCT FROM gi.zone
LEFT JOIN gs ON gs.project_id IS NOT DISTINCT FROM gi.project_id AND gs.zone IS NOT DISTINCT FROM gi.zone"""

FLEET_SUMMARY_COMPAT_SQL = f"""WITH {LATEST_CTES},
c AS (SELECT attached_instance, COUNT(*) AS n FROM ld GROUP BY 1)
SELECT i.project_id, i.zone, COUNT(DISTINCT i.instance_id) AS total_instances,
  COUNT(DISTINCT d.disk_id) AS total_disks, COUNT(DISTINCT s.snapshot_id) AS total_snapshots,
  AVG(COALESCE(c.n, 0)) AS avg_disks_per_instance
FROM li i LEFT JOIN ld d ON d.attached_instance = i.name
LEFT JOIN ls s ON {TAIL} = d.name
LEFT JOIN c ON c.attached_instance = i.name
GROUP BY ALL"""

STOPPED_VM_COSTS_SQL = f"""WITH {VM_WIDE_CTES},
ao AS (SELECT max(ingested_at) AS as_of FROM instance_data_import)
SELECT instance_id, project_id, instance_name, status, machine_type, last_stop_timestamp AS stopped_since, ao.as_of,
  (epoch_us(ao.as_of) - epoch_us(last_stop_timestamp)) / 3.6e9 AS stopped_hours,
  instance_cost_monthly, disk_cost_monthly, snapshot_cost_monthly,
  disk_cost_monthly + snapshot_cost_monthly AS storage_cost_monthly
FROM vwide CROSS JOIN ao WHERE status IS DISTINCT FROM 'RUNNING'"""
