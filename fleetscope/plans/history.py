"""Histories replayed from the observation logs: type-2 versions, change
events, running sessions, the VM change log, the daily orphan log and the
daily cost trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.functions import is_unattached, owner
from fleetscope.operators import changes, costs, replay, state
from fleetscope.plans.current import current
from fleetscope.plans.sql_common import (
    DISK_COLS, INSTANCE_COLS, LATEST_CTES, PRICE_IP, SNAPSHOT_COLS, UNATTACHED, VM_DETAILS_SELECT,
    latest_by_run_sql, vm_compat_ctes, vm_wide_ctes,
)
from fleetscope.sources import logs
from fleetscope.sources.logs import DISKS, INSTANCES, SNAPSHOTS, LogKind


def _scd2(spark: SparkSession, base: str, log: LogKind) -> DataFrame:
    return state.scd2(logs.read_log(spark, base, log), log.id_col)


def scd2_instances(spark: SparkSession, base: str) -> DataFrame:
    """Type-2 history of every VM: one version per distinct state."""
    return _scd2(spark, base, INSTANCES)


def scd2_disks(spark: SparkSession, base: str) -> DataFrame:
    """Type-2 history of every disk: resizes, attaches, detaches and relabels."""
    return _scd2(spark, base, DISKS)


def scd2_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Type-2 history of every disk snapshot."""
    return _scd2(spark, base, SNAPSHOTS)


def status_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Every change of a VM's status between consecutive observed polls."""
    return status_transitions_from(logs.read_instances(spark, base))


def status_transitions_from(log: DataFrame) -> DataFrame:
    """Status transitions of an instance log (any rows, repeated or late)."""
    ch = state.changes(log, "instance_id", F.col("status"))
    return ch.select("instance_id", "project_id", F.col("ingested_at").alias("changed_at"),
                     F.col("_prev_time").alias("previous_seen"), F.col("_prev_value").alias("from_status"),
                     F.col("_value").alias("to_status"))


def label_changes(spark: SparkSession, base: str) -> DataFrame:
    """Every change of a VM's usage or function label between consecutive polls."""
    labels = F.struct(F.col("usage_label").alias("u"), F.col("function_label").alias("f"))
    ch = state.changes(logs.read_instances(spark, base), "instance_id", labels)
    return ch.select("instance_id", "project_id", F.col("ingested_at").alias("changed_at"),
                     F.col("_prev_time").alias("previous_seen"),
                     F.col("_prev_value.u").alias("from_usage"), F.col("_value.u").alias("to_usage"),
                     F.col("_prev_value.f").alias("from_function"), F.col("_value.f").alias("to_function"))


def disk_resize_events(spark: SparkSession, base: str) -> DataFrame:
    """Every observed change of a disk's provisioned size."""
    ch = state.changes(logs.read_disks(spark, base), "disk_id", F.col("size_gb"), skip_null_values=True)
    return ch.select("disk_id", "project_id", "name", F.col("ingested_at").alias("changed_at"),
                     F.col("_prev_value").alias("old_size_gb"), F.col("_value").alias("new_size_gb"),
                     (F.col("_value") - F.col("_prev_value")).alias("delta_gb"))


def disk_attachment_events(spark: SparkSession, base: str) -> DataFrame:
    """Every observed attach, detach or move of a disk between VMs."""
    ch = state.changes(logs.read_disks(spark, base), "disk_id", owner("attached_instance"))
    event = (F.when(F.col("_prev_value").isNull(), "attach")
             .when(F.col("_value").isNull(), "detach").otherwise("move"))
    return ch.select("disk_id", "project_id", F.col("ingested_at").alias("changed_at"),
                     F.col("_prev_value").alias("from_instance"), F.col("_value").alias("to_instance"),
                     event.alias("event"))


def vm_running_sessions(spark: SparkSession, base: str, max_gap_hours: float = 2.0) -> DataFrame:
    """Running periods of each VM, split at other statuses and at polling gaps over ``max_gap_hours``."""
    polls = state.per_poll(logs.read_instances(spark, base), "instance_id")
    w = Window.partitionBy("instance_id").orderBy("ingested_at")
    running = F.col("status") == "RUNNING"
    gap_ok = ((F.unix_micros("ingested_at") - F.unix_micros(F.lag("ingested_at").over(w)))
              <= F.lit(int(max_gap_hours * 3600 * 1_000_000)))
    prev_running = F.coalesce(F.lag(running).over(w), F.lit(False))
    starts = running & ~(prev_running & F.coalesce(gap_ok, F.lit(False)))
    marked = polls.select("instance_id", "ingested_at", running.alias("_run"),
                          starts.cast("int").alias("_start"))
    numbered = marked.withColumn(
        "_session", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.filter("_run").groupBy("instance_id", "_session")
            .agg(F.min("ingested_at").alias("session_start"), F.max("ingested_at").alias("session_end"),
                 F.count(F.lit(1)).alias("observations"))
            .drop("_session"))


def vm_running_hours_cost(spark: SparkSession, base: str) -> DataFrame:
    """Hours each VM was seen running times its hourly price, beside the flat monthly charge."""
    log = logs.read_instances(spark, base).withColumn("_hour", F.date_trunc("hour", "ingested_at"))
    observed = log.groupBy("instance_id").agg(F.count_distinct("_hour").alias("observed_hours"))
    run_rows = log.filter(F.col("status") == "RUNNING").drop("_hour")
    ranked = F.struct(F.col("ingested_at").alias("_t"), *[F.col(c).alias(f"_c{i}")
                                                          for i, c in enumerate(run_rows.columns)])
    mt_index = run_rows.columns.index("machine_type")
    per_hour = (run_rows.groupBy("instance_id", F.date_trunc("hour", "ingested_at").alias("_hour"))
                .agg(F.max(ranked).getField(f"_c{mt_index}").alias("machine_type")))
    prices = costs.machine_prices(logs.read_instance_pricing(spark, base))
    usage = (per_hour.join(prices, "machine_type", "left").groupBy("instance_id")
             .agg(F.count(F.lit(1)).alias("running_hours"),
                  F.coalesce(F.sum("_hourly"), F.lit(0)).cast("double").alias("usage_cost")))
    vms = current(spark, base, INSTANCES).select("instance_id", "machine_type").join(prices, "machine_type", "left")
    return (vms.join(observed, "instance_id", "left").join(usage, "instance_id", "left")
            .select("instance_id", "machine_type",
                    F.coalesce("observed_hours", F.lit(0)).cast("bigint").alias("observed_hours"),
                    F.coalesce("running_hours", F.lit(0)).cast("bigint").alias("running_hours"),
                    F.coalesce("usage_cost", F.lit(0.0)).alias("usage_cost"),
                    F.coalesce(F.col("_hourly") * F.lit(730), F.lit(0)).cast("double").alias("flat_cost")))


# ---------------------------------------------------------------- replays

def spans_of(instance_log: DataFrame, disk_log: DataFrame, snapshot_log: DataFrame, grid: DataFrame) -> list[DataFrame]:
    """The stored states of VMs, disks and snapshots with the runs of ``grid`` over which each was kept."""
    return [replay.materialize(replay.spans(log, key, grid)) for log, key in (
        (instance_log, "instance_id"), (disk_log, "disk_id"), (snapshot_log, "snapshot_id"))]


def replay_changes_of(instance_log: DataFrame, disk_log: DataFrame, snapshot_log: DataFrame,
                      instance_pricing: DataFrame, disk_pricing: DataFrame, snapshot_pricing: DataFrame,
                      grid: DataFrame, compat: bool = False) -> DataFrame:
    """Every VM's wide costed row at those runs of ``grid`` (column ``run_idx``) at which it may have changed.

    ``last_data_update`` is the poll that began the VM's state; :func:`dated_versions` gives the newest one.
    """
    return costed_changes(spans_of(instance_log, disk_log, snapshot_log, grid),
                          [instance_pricing, disk_pricing, snapshot_pricing], compat)


def costed_changes(spans: list[DataFrame], pricing: list[DataFrame], compat: bool = False) -> DataFrame:
    """The rows of :func:`replay_changes_of` from the logs' spans and the machine, disk and snapshot prices."""
    states = changes.states_at_changes(*spans, [p for p in pricing if "run_idx" in p.columns], compat)
    return costs.vm_wide(*states, *pricing, by=["run_idx"], compat=compat)


def dated_versions(versions: DataFrame, instance_log: DataFrame, grid: DataFrame) -> DataFrame:
    """Versions as the change log stores them, with their run's time and the VM's newest poll until then."""
    seen = replay.with_last_sighting(versions, instance_log, "instance_id", grid, "last_data_update")
    return replay.attach_run_time(seen, grid, "recorded_at").select("recorded_at", *costs.VM_DETAILS_COLUMNS)


def snapshot_runs(spark: SparkSession, base: str) -> DataFrame:
    """Runs of the refresh: the distinct ingest times of the snapshot log."""
    return replay.runs_from_log(logs.read_snapshots(spark, base))


COMPARED = [c for c in costs.VM_DETAILS_COLUMNS if c != "last_data_update"]
_DOUBLES = {"snapshots_size_gib", "instance_cost_monthly", "disk_cost_monthly", "snapshot_cost_monthly",
            "total_monthly_cost"}


def _compared_value(c: str):
    return F.round(F.col(c), 6) if c in _DOUBLES else F.col(c)


def change_versions(wide_by_run: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Keep a VM's row at a run when it differs from its newest version.

    A VM is present at every run after its first sighting at which its row may
    have changed (a VM that stops being listed keeps its last row), so its newest
    version always equals its previous row: comparing neighbours is comparing
    with the newest version. Doubles compare after rounding to 6 decimals; NULLs are equal.
    ``prior`` (one row per VM, the newest stored version) seeds the comparison
    of the first run when the log is extended by later runs.
    """
    if prior is not None:
        seed = prior.select(F.lit(-1).cast(wide_by_run.schema["run_idx"].dataType).alias("run_idx"),
                            *costs.VM_DETAILS_COLUMNS)
        rows = wide_by_run.select("run_idx", *costs.VM_DETAILS_COLUMNS).unionByName(seed)
        return change_versions(rows).filter(F.col("run_idx") >= 0)
    w = Window.partitionBy("instance_id").orderBy("run_idx")
    prev = [F.lag(_compared_value(c)).over(w).alias("_prev_" + c) for c in COMPARED]
    first = F.row_number().over(w) == 1
    rows = wide_by_run.select("*", first.alias("_first"), *prev)
    cond = F.col("_first")
    for c in COMPARED:
        cond = cond | ~_compared_value(c).eqNullSafe(F.col("_prev_" + c))
    return rows.filter(cond)


def vm_change_log(spark: SparkSession, base: str) -> DataFrame:
    """Every costed VM state, one row each time a VM's costed row changes, over all runs."""
    return vm_change_log_of(logs.read_instances(spark, base), logs.read_disks(spark, base),
                            logs.read_snapshots(spark, base), logs.read_instance_pricing(spark, base),
                            logs.read_disk_pricing(spark, base), logs.read_snapshot_pricing(spark, base))


def vm_change_log_of(instance_log: DataFrame, disk_log: DataFrame, snapshot_log: DataFrame,
                     instance_pricing: DataFrame, disk_pricing: DataFrame, snapshot_pricing: DataFrame,
                     grid: DataFrame | None = None, prior: DataFrame | None = None) -> DataFrame:
    """The change log replayed over the runs of ``grid`` (default: every
    distinct snapshot-log ingest time), after the newest versions ``prior``."""
    grid = replay.runs_from_log(snapshot_log) if grid is None else grid
    wide = replay_changes_of(instance_log, disk_log, snapshot_log, instance_pricing, disk_pricing,
                             snapshot_pricing, grid)
    return dated_versions(change_versions(wide, prior), instance_log, grid)


COMPAT_FINGERPRINT = [
    "project_id", "instance_name", "status", "machine_type", "zone", "creation_timestamp",
    "last_start_timestamp", "last_stop_timestamp", "instance_usage_label", "instance_function_label",
    "disk_types", "attached_disk_names", "attached_disk_count", "total_disk_size_gib", "snapshot_names",
    "snapshot_count", "snapshots_size_gib",
]


def vm_change_log_compat(spark: SparkSession, base: str) -> DataFrame:
    """The change log with the legacy rule: log a state only if no earlier version had it.

    The earlier versions' fingerprints are exactly the fingerprints of all
    earlier runs, so a row is a version when its run is the first with that
    (VM, fingerprint) pair. Costs and verdicts are outside the fingerprint.
    """
    grid, instances = snapshot_runs(spark, base), logs.read_instances(spark, base)
    wide = replay_changes_of(instances, logs.read_disks(spark, base), logs.read_snapshots(spark, base),
                             logs.read_instance_pricing(spark, base), logs.read_disk_pricing(spark, base),
                             logs.read_snapshot_pricing(spark, base), grid, compat=True)
    fp = F.struct(*[F.col(c) for c in COMPAT_FINGERPRINT])
    first_seen = F.min("run_idx").over(Window.partitionBy("instance_id", fp))
    versions = wide.withColumn("_first", first_seen).filter(F.col("run_idx") == F.col("_first"))
    return dated_versions(versions, instances, grid)


SUMMARY_COLUMNS = [
    "project_id", "instance_id", "instance_name", "status", "machine_type", "zone", "instance_usage_label",
    "instance_function_label", "label_issue", "attached_disk_count", "total_disk_size_gib", "snapshot_count",
    "snapshots_size_gib", "instance_cost_monthly", "disk_cost_monthly", "snapshot_cost_monthly",
    "total_monthly_cost", "has_no_disks", "has_no_snapshots", "last_data_update",
]


COST_COLUMNS = ["instance_cost_monthly", "disk_cost_monthly", "snapshot_cost_monthly", "total_monthly_cost"]


def _checked_costs(df: DataFrame) -> DataFrame:
    """Fail the job if any cost is NULL (checked row by row inside the plan)."""
    return df.select(*[
        F.when(F.col(c).isNull(), F.raise_error(F.lit(f"cost_summary: NULL {c}"))).otherwise(F.col(c)).alias(c)
        if c in COST_COLUMNS else F.col(c) for c in df.columns])


def cost_summary_from(change_log: DataFrame) -> DataFrame:
    """Newest version of each VM from a change log, stamped with its recorded_at.

    One group per ``instance_id`` makes it unique; NULL costs fail the job.
    """
    cols = [c for c in change_log.columns]
    ranked = F.struct(F.col("recorded_at").alias("_t"), *[F.col(c).alias(c) for c in cols])
    newest = change_log.groupBy("instance_id").agg(F.max(ranked).alias("_b")).select("_b.*")
    return _checked_costs(newest.withColumn("last_data_update", F.col("recorded_at")).select(*SUMMARY_COLUMNS))


def cost_summary(spark: SparkSession, base: str) -> DataFrame:
    """Current cost and hygiene flags per VM from the newest change-log version; view ``cost_summary``."""
    df = cost_summary_from(vm_change_log(spark, base))
    df.createOrReplaceTempView("cost_summary")
    return df


def cost_summary_compat(spark: SparkSession, base: str) -> DataFrame:
    """Current cost per VM as the legacy change detection reports it (can lag the real state)."""
    log = vm_change_log_compat(spark, base)
    ranked = F.struct(F.col("last_data_update").alias("_u"), F.col("recorded_at").alias("_r"),
                      *[F.col(c).alias(c) for c in log.columns])
    newest = log.groupBy("instance_id").agg(F.max(ranked).alias("_b")).select("_b.*")
    return newest.select(*SUMMARY_COLUMNS)


def _orphans(spark: SparkSession, base: str, compat: bool) -> DataFrame:
    return orphan_log_of(logs.read_disks(spark, base), logs.read_snapshots(spark, base), compat)


def orphan_log_of(disk_log: DataFrame, snapshot_log: DataFrame, compat: bool = False,
                  grid: DataFrame | None = None) -> DataFrame:
    """The daily orphan log replayed over the runs of ``grid`` (default: every
    distinct snapshot-log ingest time)."""
    grid = replay.runs_from_log(snapshot_log) if grid is None else grid
    disks = replay.state_by_run(disk_log, "disk_id", grid)
    unattached = F.col("attached_instance").isNull() if compat else is_unattached("attached_instance")
    found = replay.attach_run_time(disks.filter(unattached), grid, "insert_timestamp")
    first = F.min(F.struct("insert_timestamp", "project_id", "name", "zone"))
    per_day = (found.groupBy("disk_id", F.to_date("insert_timestamp").alias("_day"))
               .agg(first.alias("_f")))
    return per_day.select("_f.project_id", "disk_id", F.col("_f.name").alias("disk_name"), "_f.zone",
                          F.lit(True).alias("orphaned"), "_f.insert_timestamp")


def orphan_log(spark: SparkSession, base: str) -> DataFrame:
    """Unattached disks, each at most once per UTC day on which a run found it unattached."""
    return _orphans(spark, base, compat=False)


def orphan_log_compat(spark: SparkSession, base: str) -> DataFrame:
    """The orphan log counting only a NULL owner as unattached (the stored 'None' does not count)."""
    return _orphans(spark, base, compat=True)


def daily_cost_trend(spark: SparkSession, base: str) -> DataFrame:
    """Monthly run-rate cost per project as it stood at the last run of each UTC day."""
    return daily_cost_trend_of(logs.read_instances(spark, base), logs.read_disks(spark, base),
                               logs.read_snapshots(spark, base), logs.read_instance_pricing(spark, base),
                               logs.read_disk_pricing(spark, base), logs.read_snapshot_pricing(spark, base))


def daily_cost_trend_of(instance_log: DataFrame, disk_log: DataFrame, snapshot_log: DataFrame,
                        instance_pricing: DataFrame, disk_pricing: DataFrame, snapshot_pricing: DataFrame,
                        grid: DataFrame | None = None) -> DataFrame:
    """The daily cost trend at the runs of ``grid`` (default: the snapshot log's last run of each day)."""
    grid = replay.day_end_runs(snapshot_log) if grid is None else grid
    states = [replay.state_by_run(log, key, grid) for log, key in (
        (instance_log, "instance_id"), (disk_log, "disk_id"), (snapshot_log, "snapshot_id"))]
    return cost_trend(states, [instance_pricing, disk_pricing, snapshot_pricing], grid)


def cost_trend(states: list[DataFrame], pricing: list[DataFrame], grid: DataFrame) -> DataFrame:
    """Cost per project at each run of the ``states`` of VMs, disks and snapshots; ``grid`` has the runs' times."""
    wide = costs.vm_wide(*states, *pricing, by=["run_idx"])
    per = wide.groupBy("run_idx", "project_id").agg(
        F.count(F.lit(1)).alias("vms"),
        F.count(F.when(F.col("status") == "RUNNING", 1)).alias("running_vms"),
        F.sum("total_monthly_cost").alias("total_cost"))
    return (replay.attach_run_time(per, grid, "as_of")
            .select(F.to_date("as_of").alias("day"), "project_id", "as_of", "vms", "running_vms", "total_cost"))


def vm_cost_changes(spark: SparkSession, base: str) -> DataFrame:
    """Each change of a VM's total monthly cost between consecutive change-log
    versions, split into machine, disk and snapshot deltas, for cost alerts."""
    log = vm_change_log(spark, base)
    w = Window.partitionBy("instance_id").orderBy("recorded_at")
    parts = ["instance_cost_monthly", "disk_cost_monthly", "snapshot_cost_monthly", "total_monthly_cost"]
    prev = log.select("instance_id", "project_id", "recorded_at", *parts,
                      *[F.lag(c).over(w).alias("_p_" + c) for c in parts])
    changed = prev.filter(F.col("_p_total_monthly_cost").isNotNull()
                          & (F.round("total_monthly_cost", 6) != F.round("_p_total_monthly_cost", 6)))
    return changed.select(
        "instance_id", "project_id", F.col("recorded_at").alias("changed_at"),
        F.col("_p_total_monthly_cost").alias("old_total"), F.col("total_monthly_cost").alias("new_total"),
        (F.col("total_monthly_cost") - F.col("_p_total_monthly_cost")).alias("delta"),
        (F.col("instance_cost_monthly") - F.col("_p_instance_cost_monthly")).alias("instance_delta"),
        (F.col("disk_cost_monthly") - F.col("_p_disk_cost_monthly")).alias("disk_delta"),
        (F.col("snapshot_cost_monthly") - F.col("_p_snapshot_cost_monthly")).alias("snapshot_delta"))


def project_cost_changes(spark: SparkSession, base: str) -> DataFrame:
    """Day-over-day change of each project's end-of-day monthly run rate."""
    trend = daily_cost_trend(spark, base)
    w = Window.partitionBy("project_id").orderBy("day")
    return (trend.select("day", "project_id", "total_cost", F.lag("total_cost").over(w).alias("previous_cost"),
                         F.lag("day").over(w).alias("previous_day"))
            .withColumn("delta", F.col("total_cost") - F.col("previous_cost")))


# Reference SQL (DuckDB, over the raw tables) stating what each job returns.
def _scd2_sql(table: str, key: str, cols: str) -> str:
    checked = [c.strip() for c in cols.split(",") if c.strip() not in (key, "ingested_at")]
    prev = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in checked)
    differ = " OR ".join(f"{c} IS DISTINCT FROM p_{c}" for c in checked)
    rest = ", ".join(c.strip() for c in cols.split(",") if c.strip() != key)
    return (f"WITH pp AS (SELECT {cols} FROM (SELECT {cols}, row_number() OVER (PARTITION BY {key}, ingested_at "
            f"ORDER BY {_ties(cols)}) AS rn FROM {table}) WHERE rn = 1),\n"
            f"x AS (SELECT *, row_number() OVER w AS n, {prev} FROM pp WINDOW w AS (PARTITION BY {key} "
            f"ORDER BY ingested_at))\n"
            f"SELECT {key}, {rest}, ingested_at AS valid_from, lead(ingested_at) OVER (PARTITION BY {key} "
            f"ORDER BY ingested_at) AS valid_to FROM x WHERE n = 1 OR {differ}")


def _ties(cols: str) -> str:
    return ", ".join(f"{c.strip()} DESC NULLS LAST" for c in cols.split(","))


SCD2_INSTANCES_SQL = _scd2_sql("instance_data_import", "instance_id", INSTANCE_COLS)
SCD2_DISKS_SQL = _scd2_sql("disk_data_import", "disk_id", DISK_COLS)
SCD2_SNAPSHOTS_SQL = _scd2_sql("snapshot_data_import", "snapshot_id", SNAPSHOT_COLS)


def _per_poll_sql(table: str, key: str, cols: str) -> str:
    return (f"SELECT {cols} FROM (SELECT {cols}, row_number() OVER (PARTITION BY {key}, ingested_at "
            f"ORDER BY {_ties(cols)}) AS rn FROM {table}) WHERE rn = 1")


STATUS_TRANSITIONS_SQL = f"""WITH pp AS ({_per_poll_sql('instance_data_import', 'instance_id', INSTANCE_COLS)}),
x AS (SELECT *, lag(status) OVER w AS ps, lag(ingested_at) OVER w AS pt FROM pp
      WINDOW w AS (PARTITION BY instance_id ORDER BY ingested_at))
SELECT instance_id, project_id, ingested_at AS changed_at, pt AS previous_seen, ps AS from_status,
  status AS to_status FROM x WHERE pt IS NOT NULL AND status IS DISTINCT FROM ps"""

LABEL_CHANGES_SQL = f"""WITH pp AS ({_per_poll_sql('instance_data_import', 'instance_id', INSTANCE_COLS)}),
x AS (SELECT *, lag(usage_label) OVER w AS pu, lag(function_label) OVER w AS pf, lag(ingested_at) OVER w AS pt
      FROM pp WINDOW w AS (PARTITION BY instance_id ORDER BY ingested_at))
SELECT instance_id, project_id, ingested_at AS changed_at, pt AS previous_seen, pu AS from_usage,
  usage_label AS to_usage, pf AS from_function, function_label AS to_function
FROM x WHERE pt IS NOT NULL AND (usage_label IS DISTINCT FROM pu OR function_label IS DISTINCT FROM pf)"""

DISK_RESIZE_EVENTS_SQL = f"""WITH pp AS ({_per_poll_sql('disk_data_import', 'disk_id', DISK_COLS)}),
x AS (SELECT *, lag(size_gb) OVER w AS ps FROM pp WHERE size_gb IS NOT NULL
      WINDOW w AS (PARTITION BY disk_id ORDER BY ingested_at))
SELECT disk_id, project_id, name, ingested_at AS changed_at, ps AS old_size_gb, size_gb AS new_size_gb,
  size_gb - ps AS delta_gb FROM x WHERE ps IS NOT NULL AND size_gb <> ps"""

DISK_ATTACHMENT_EVENTS_SQL = f"""WITH pp AS (SELECT *, CASE WHEN {UNATTACHED} THEN NULL ELSE attached_instance END AS o
  FROM ({_per_poll_sql('disk_data_import', 'disk_id', DISK_COLS)})),
x AS (SELECT *, lag(o) OVER w AS po, row_number() OVER w AS n FROM pp
      WINDOW w AS (PARTITION BY disk_id ORDER BY ingested_at))
SELECT disk_id, project_id, ingested_at AS changed_at, po AS from_instance, o AS to_instance,
  CASE WHEN po IS NULL THEN 'attach' WHEN o IS NULL THEN 'detach' ELSE 'move' END AS event
FROM x WHERE n > 1 AND o IS DISTINCT FROM po"""

VM_RUNNING_SESSIONS_SQL = f"""WITH pp AS ({_per_poll_sql('instance_data_import', 'instance_id', INSTANCE_COLS)}),
x AS (SELECT instance_id, ingested_at, status = 'RUNNING' AS r,
  CASE WHEN status = 'RUNNING' AND NOT COALESCE(lag(status = 'RUNNING') OVER w
    AND epoch_us(ingested_at) - epoch_us(lag(ingested_at) OVER w) <= 7200000000, FALSE) THEN 1 ELSE 0 END AS st
  FROM pp WINDOW w AS (PARTITION BY instance_id ORDER BY ingested_at)),
y AS (SELECT *, SUM(st) OVER (PARTITION BY instance_id ORDER BY ingested_at ROWS UNBOUNDED PRECEDING) AS sid FROM x)
SELECT instance_id, min(ingested_at) AS session_start, max(ingested_at) AS session_end, COUNT(*) AS observations
FROM y WHERE r GROUP BY instance_id, sid"""

VM_RUNNING_HOURS_COST_SQL = f"""WITH {LATEST_CTES},
h AS (SELECT *, date_trunc('hour', timezone('UTC', ingested_at)) AS hr FROM instance_data_import),
ob AS (SELECT instance_id, COUNT(DISTINCT hr) AS observed_hours FROM h GROUP BY 1),
rh AS (SELECT instance_id, hr, machine_type FROM (SELECT *, row_number() OVER (PARTITION BY instance_id, hr
  ORDER BY ingested_at DESC, {_ties(INSTANCE_COLS)}) AS rn FROM h WHERE status = 'RUNNING') WHERE rn = 1),
ru AS (SELECT rh.instance_id, COUNT(*) AS running_hours, CAST(COALESCE(SUM(p.price_per_hour_usd), 0) AS DOUBLE) AS usage_cost
  FROM rh LEFT JOIN {PRICE_IP} p ON p.machine_type = rh.machine_type GROUP BY 1)
SELECT i.instance_id, i.machine_type, COALESCE(ob.observed_hours, 0) AS observed_hours,
  COALESCE(ru.running_hours, 0) AS running_hours, COALESCE(ru.usage_cost, 0) AS usage_cost,
  CAST(COALESCE(p.price_per_hour_usd * 730, 0) AS DOUBLE) AS flat_cost
FROM li i LEFT JOIN ob USING (instance_id) LEFT JOIN ru USING (instance_id)
LEFT JOIN {PRICE_IP} p ON p.machine_type = i.machine_type"""

_RUNS = "runs AS (SELECT DISTINCT ingested_at AS run FROM snapshot_data_import)"
_DAY_END_RUNS = ("runs AS (SELECT max(ingested_at) AS run FROM snapshot_data_import "
                 "GROUP BY CAST(timezone('UTC', ingested_at) AS DATE))")
_CMP = ", ".join(f"round({c}, 6)" if c in _DOUBLES else c for c in COMPARED)

VM_CHANGE_LOG_SQL = f"""WITH {_RUNS}, {vm_wide_ctes(True)},
x AS (SELECT *, row_number() OVER w AS n, lag(row({_CMP})) OVER w AS p,
  row({_CMP}) AS c FROM vwide
  WINDOW w AS (PARTITION BY instance_id ORDER BY run))
SELECT run AS recorded_at, {VM_DETAILS_SELECT} FROM x WHERE n = 1 OR c IS DISTINCT FROM p"""

COST_SUMMARY_SQL = f"""WITH cl AS ({VM_CHANGE_LOG_SQL}),
nv AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY instance_id ORDER BY recorded_at DESC) AS rn
  FROM cl) WHERE rn = 1)
SELECT {', '.join(SUMMARY_COLUMNS[:-1])}, recorded_at AS last_data_update FROM nv"""

_FP = ", ".join(["project_id", "instance_name", "status", "machine_type", "zone", "creation_timestamp",
                 "last_start_timestamp", "last_stop_timestamp", "instance_usage_label", "instance_function_label",
                 "disk_types", "attached_disk_names", "attached_disk_count", "total_disk_size_gib",
                 "snapshot_names", "snapshot_count", "snapshots_size_gib"])

VM_CHANGE_LOG_COMPAT_SQL = f"""WITH {_RUNS}, {vm_compat_ctes(True)},
x AS (SELECT *, row_number() OVER (PARTITION BY instance_id, row({_FP}) ORDER BY run) AS n FROM vwide)
SELECT run AS recorded_at, {VM_DETAILS_SELECT} FROM x WHERE n = 1"""

COST_SUMMARY_COMPAT_SQL = f"""WITH cl AS ({VM_CHANGE_LOG_COMPAT_SQL}),
nv AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY instance_id
  ORDER BY last_data_update DESC, recorded_at DESC) AS rn FROM cl) WHERE rn = 1)
SELECT {', '.join(SUMMARY_COLUMNS)} FROM nv"""


def _orphan_sql(cond: str) -> str:
    return f"""WITH {_RUNS}, ld AS ({latest_by_run_sql('disk_data_import', 'disk_id', DISK_COLS)}),
u AS (SELECT *, row_number() OVER (PARTITION BY disk_id, CAST(timezone('UTC', run) AS DATE) ORDER BY run) AS n
  FROM ld WHERE {cond})
SELECT project_id, disk_id, name AS disk_name, zone, TRUE AS orphaned, run AS insert_timestamp FROM u WHERE n = 1"""


ORPHAN_LOG_SQL = _orphan_sql(UNATTACHED)
ORPHAN_LOG_COMPAT_SQL = _orphan_sql("attached_instance IS NULL")

DAILY_COST_TREND_SQL = f"""WITH {_DAY_END_RUNS}, {vm_wide_ctes(True)}
SELECT CAST(timezone('UTC', run) AS DATE) AS day, project_id, run AS as_of, COUNT(*) AS vms,
  COUNT(*) FILTER (WHERE status = 'RUNNING') AS running_vms, SUM(total_monthly_cost) AS total_cost
FROM vwide GROUP BY ALL"""

VM_COST_CHANGES_SQL = f"""WITH cl AS ({VM_CHANGE_LOG_SQL}),
x AS (SELECT *, lag(total_monthly_cost) OVER w AS pt, lag(instance_cost_monthly) OVER w AS pi,
  lag(disk_cost_monthly) OVER w AS pd, lag(snapshot_cost_monthly) OVER w AS ps FROM cl
  WINDOW w AS (PARTITION BY instance_id ORDER BY recorded_at))
SELECT instance_id, project_id, recorded_at AS changed_at, pt AS old_total, total_monthly_cost AS new_total,
  total_monthly_cost - pt AS delta, instance_cost_monthly - pi AS instance_delta, disk_cost_monthly - pd AS disk_delta,
  snapshot_cost_monthly - ps AS snapshot_delta
FROM x WHERE pt IS NOT NULL AND round(total_monthly_cost, 6) <> round(pt, 6)"""

PROJECT_COST_CHANGES_SQL = f"""WITH t AS ({DAILY_COST_TREND_SQL})
SELECT day, project_id, total_cost, lag(total_cost) OVER w AS previous_cost, lag(day) OVER w AS previous_day,
  total_cost - lag(total_cost) OVER w AS delta
FROM t WINDOW w AS (PARTITION BY project_id ORDER BY day)"""
