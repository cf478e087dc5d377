"""Monthly cost, capacity and label audit per current VM.

``vm_wide`` builds one row per VM with every rollup column; the reports
select from it. Two link modes exist:

* default: children link by project, zone and name, and every child counts
  once per resource id (see :mod:`fleetscope.operators.links`);
* compat: children link by name alone, in any project or zone, and sums run
  over distinct *values* (two equal-sized disks count once). This is how the
  legacy warehouse reports computed it and is kept to reproduce their numbers.

Prices are fixed-size tables and are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions import HOURS_PER_MONTH, gib, url_tail
from fleetscope.operators.links import OWNER_KEY, attached_disks, snapshots_by_owner, vm_keys
from fleetscope.operators.sizing import broadcast_if_small

# Disk types with their own capacity column, as (type, column).
TYPED_CAPACITY = [
    ("pd-standard", "standard_disk_size_gb"),
    ("pd-balanced", "balanced_disk_size_gb"),
    ("pd-ssd", "ssd_disk_size_gb"),
    ("local-ssd", "local_disk_size_gb"),
]

VM_DETAILS_COLUMNS = [
    "project_id", "instance_id", "instance_name", "status", "machine_type", "zone",
    "instance_usage_label", "instance_function_label", "attached_disk_count",
    "total_disk_size_gib", "snapshot_count", "snapshots_size_gib", "instance_cost_monthly",
    "disk_cost_monthly", "snapshot_cost_monthly", "total_monthly_cost", "label_issue",
    "has_no_disks", "has_no_snapshots", "last_data_update",
]

DISK_ROLLUP_COLUMNS = [
    "instance_id", "disk_types", "count_disk_types", "attached_disk_names", "attached_disk_count",
    "total_disk_size_gib", "standard_disk_size_gb", "balanced_disk_size_gb", "ssd_disk_size_gb",
    "local_disk_size_gb", "disk_cost_monthly",
]

SNAPSHOT_ROLLUP_COLUMNS = [
    "instance_id", "snapshot_names", "snapshot_count", "snapshots_size_gib", "snapshot_cost_monthly",
]

LABEL_AUDIT_COLUMNS = [
    "instance_id", "disk_usage_label_match", "disk_function_label_match",
    "snapshot_usage_label_match", "snapshot_function_label_match", "label_issue",
]


def price_keys(pricing: DataFrame, by: list[str]) -> list[str]:
    """Those of the keys ``by`` that the price table has too, for prices that differ between runs."""
    return [c for c in by if c in pricing.columns]


def machine_prices(instance_pricing: DataFrame, by: list[str] = ()) -> DataFrame:
    """One price row per machine type (a duplicated type, which the uniqueness
    check reports, costs its highest price), so joining never repeats a VM."""
    prices = instance_pricing.groupBy(*by, "machine_type").agg(
        F.max("price_per_hour_usd").alias("_hourly"), F.max("vcpu").alias("_vcpu"))
    return broadcast_if_small(prices)


def disk_rates(disk_pricing: DataFrame, by: list[str] = ()) -> DataFrame:
    """One rate per disk type (highest if duplicated, as for machine prices)."""
    rates = disk_pricing.groupBy(*by, F.col("disk_type").alias("type")).agg(
        F.max("price_per_gib_month").alias("_rate"))
    return broadcast_if_small(rates)


def snapshot_rate(snapshot_pricing: DataFrame) -> Column:
    """The per-GiB-month snapshot rate as a scalar subquery (NULL if there is none).

    The rate table holds one row per resource type; duplicates are reported
    by the uniqueness check, not silently multiplied into VM rows.
    """
    return (snapshot_pricing.filter(F.col("resource_type") == "snapshot")
            .agg(F.max("price_per_gib_month")).scalar())


def with_snapshot_rate(vms: DataFrame, snapshot_pricing: DataFrame, by: list[str]) -> DataFrame:
    """``vms`` with the snapshot rate as ``_snap_rate``: one for all rows, or one for each value of ``by``."""
    if not by:
        return vms.withColumn("_snap_rate", snapshot_rate(snapshot_pricing))
    rates = (snapshot_pricing.filter(F.col("resource_type") == "snapshot").groupBy(*by)
             .agg(F.max("price_per_gib_month").alias("_snap_rate")))
    return vms.join(broadcast_if_small(rates), by, "left")


def sorted_list(values: Column) -> Column:
    """Distinct values sorted by code point and joined by ',', NULL if none."""
    return F.when(F.size(values) > 0, F.array_join(F.sort_array(values), ","))


def verdict(vm_label: Column, child_min: Column, child_max: Column) -> Column:
    """'mismatch' when the VM has a label and some labelled child differs.

    The linked children's non-NULL labels are summarised by their least and
    greatest value: all of them equal the VM's label exactly when both do.
    """
    differs = child_min.isNotNull() & ((child_min != vm_label) | (child_max != vm_label))
    return F.when(vm_label.isNotNull() & differs, F.lit("mismatch")).otherwise(F.lit("match"))


def _label_bounds(prefix: str) -> list[Column]:
    return [F.min("usage_label").alias(f"_{prefix}_u_min"), F.max("usage_label").alias(f"_{prefix}_u_max"),
            F.min("function_label").alias(f"_{prefix}_f_min"), F.max("function_label").alias(f"_{prefix}_f_max")]


def disk_aggregates(disks: DataFrame, disk_pricing: DataFrame, by: list[str] = ()) -> DataFrame:
    """Per owner key: disk types, names, count, capacity, cost and label bounds."""
    keys = price_keys(disk_pricing, by)
    d = attached_disks(disks).join(disk_rates(disk_pricing, keys), [*keys, "type"], "left")
    typed = [F.coalesce(F.sum(F.when(F.col("type") == t, F.col("size_gb")).otherwise(F.lit(0))),
                        F.lit(0)).alias(name) for t, name in TYPED_CAPACITY]
    return d.groupBy(*by, *OWNER_KEY).agg(
        F.collect_set("type").alias("_types"),
        F.collect_set("name").alias("_names"),
        F.count("disk_id").alias("_disk_count"),
        F.sum("size_gb").alias("_disk_gib"),
        *typed,
        F.sum(F.col("size_gb") * F.col("_rate")).alias("_disk_cost"),
        *_label_bounds("d"),
    )


def snapshot_aggregates(disks: DataFrame, snapshots: DataFrame, by: list[str] = ()) -> DataFrame:
    """Per owner key: snapshot names, count, stored bytes and label bounds."""
    s = snapshots_by_owner(disks, snapshots, by)
    return s.groupBy(*by, *OWNER_KEY).agg(
        F.collect_set("name").alias("_snap_names"),
        F.count("snapshot_id").alias("_snap_count"),
        F.sum("storage_bytes").alias("_snap_bytes"),
        *_label_bounds("s"),
    )


def compat_owned_disks(disks: DataFrame, vm_names: DataFrame, by: list[str] = ()) -> DataFrame:
    """Disks whose owner text names some current VM, keyed by that name.

    Owners that name no VM (notably the stored text 'None' of every unattached
    disk, possibly a large share of all disks) are dropped before any
    per-name aggregation, so no such group is ever collected.
    """
    return (disks.filter(F.col("attached_instance").isNotNull())
            .withColumn("owner_name", F.col("attached_instance"))
            .join(vm_names, [*by, "owner_name"], "left_semi"))


def compat_disk_aggregates(disks: DataFrame, disk_pricing: DataFrame, by: list[str] = ()) -> DataFrame:
    """Per owner name (any project or zone), sums over distinct values.

    ``disks`` are the output of :func:`compat_owned_disks`.
    """
    d = disks.join(disk_rates(disk_pricing), "type", "left")
    return d.groupBy(*by, "owner_name").agg(
        F.collect_set("type").alias("_types"),
        F.collect_set("name").alias("_names"),
        F.count_distinct("name").alias("_disk_count"),
        F.sum_distinct("size_gb").alias("_disk_gib"),
        F.sum_distinct(F.col("size_gb") * F.col("_rate")).alias("_disk_cost"),
        *_label_bounds("d"),
    )


def compat_snapshot_aggregates(disks: DataFrame, snapshots: DataFrame, by: list[str] = ()) -> DataFrame:
    """Per owner name: snapshots whose source_disk tail names one of its disks.

    ``disks`` are the output of :func:`compat_owned_disks`.
    """
    by = list(by)
    owner_disks = (disks.select(*[F.col(c).alias("_o_" + c) for c in by], "owner_name",
                                F.col("name").alias("_disk_name"))
                   .dropDuplicates())
    snaps = snapshots.withColumn("_tail", url_tail("source_disk"))
    on = [*[F.col(c) == F.col("_o_" + c) for c in by], F.col("_tail") == F.col("_disk_name")]
    linked = snaps.join(owner_disks, on=on, how="inner")
    return linked.groupBy(*by, "owner_name").agg(
        F.collect_set("name").alias("_snap_names"),
        F.count_distinct("name").alias("_snap_count"),
        F.sum_distinct("storage_bytes").alias("_snap_bytes"),
        *_label_bounds("s"),
    )


def compat_typed_capacity(instances: DataFrame, disks: DataFrame) -> DataFrame:
    """Per VM, the distinct disk sizes of each type added up, with disks linked by name alone.

    NULL where all linked disks are of the type and none has a size.
    """
    vms = vm_keys(instances).select("instance_id", "owner_name")
    sizes = (compat_owned_disks(disks, vms.select("owner_name").distinct())
             .select("owner_name", "type", "size_gb").distinct())
    typed = [F.coalesce(F.sum(F.when(F.col("type") == t, F.col("size_gb"))),
                        F.max(F.when(~F.col("type").eqNullSafe(F.lit(t)), F.lit(0)))).alias(name)
             for t, name in TYPED_CAPACITY]
    per_name = sizes.groupBy("owner_name").agg(F.lit(True).alias("_linked"), *typed)
    return vms.join(per_name, "owner_name", "left").select("instance_id", *[
        F.when(F.col("_linked"), F.col(name)).otherwise(F.lit(0)).cast("bigint").alias(name)
        for _, name in TYPED_CAPACITY])


def vm_wide(instances: DataFrame, disks: DataFrame, snapshots: DataFrame,
            instance_pricing: DataFrame, disk_pricing: DataFrame, snapshot_pricing: DataFrame,
            by: list[str] = (), compat: bool = False) -> DataFrame:
    """One row per VM (per ``by`` key) with every rollup, cost and verdict column.

    ``instances``, ``disks`` and ``snapshots`` are current-state frames: one
    row per resource id (per ``by`` key).
    """
    by = list(by)
    vms = vm_keys(instances)
    if compat:
        names = vms.select(*by, "owner_name").distinct()
        owned = compat_owned_disks(disks, names, by)
        dagg = compat_disk_aggregates(owned, disk_pricing, by)
        sagg = compat_snapshot_aggregates(owned, snapshots, by)
        key = [*by, "owner_name"]
    else:
        dagg = disk_aggregates(disks, disk_pricing, by)
        sagg = snapshot_aggregates(disks, snapshots, by)
        key = [*by, *OWNER_KEY]
    # Owner keys hold NULL parts only for children that link to nothing, so
    # plain equality (NULL never matches) is the link rule.
    keys = price_keys(instance_pricing, by)
    joined = (vms.join(dagg, on=key, how="left")
              .join(sagg, on=key, how="left")
              .join(machine_prices(instance_pricing, keys), [*keys, "machine_type"], "left"))
    joined = with_snapshot_rate(joined, snapshot_pricing, price_keys(snapshot_pricing, by))
    snap_gib = gib("_snap_bytes")
    d_u = verdict(F.col("usage_label"), F.col("_d_u_min"), F.col("_d_u_max"))
    d_f = verdict(F.col("function_label"), F.col("_d_f_min"), F.col("_d_f_max"))
    s_u = verdict(F.col("usage_label"), F.col("_s_u_min"), F.col("_s_u_max"))
    s_f = verdict(F.col("function_label"), F.col("_s_f_min"), F.col("_s_f_max"))
    instance_cost = F.coalesce(F.col("_hourly") * F.lit(HOURS_PER_MONTH), F.lit(0)).cast("double")
    disk_cost = F.coalesce(F.col("_disk_cost"), F.lit(0)).cast("double")
    snap_cost = F.coalesce(snap_gib * F.col("_snap_rate").cast("double"), F.lit(0.0))
    typed = [] if compat else [F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
                               for _, name in TYPED_CAPACITY]
    wide = joined.select(
        *by,
        "project_id", "instance_id", F.col("name").alias("instance_name"), "status", "machine_type",
        "zone", F.col("usage_label").alias("instance_usage_label"),
        F.col("function_label").alias("instance_function_label"),
        "creation_timestamp", "last_start_timestamp", "last_stop_timestamp", "internal_ip",
        F.col("ingested_at").alias("last_data_update"),
        sorted_list(F.col("_types")).alias("disk_types"),
        F.coalesce(F.size("_types"), F.lit(0)).cast("bigint").alias("count_disk_types"),
        sorted_list(F.col("_names")).alias("attached_disk_names"),
        F.coalesce(F.col("_disk_count"), F.lit(0)).cast("bigint").alias("attached_disk_count"),
        F.col("_disk_gib").cast("bigint").alias("total_disk_size_gib"),
        *typed,
        sorted_list(F.col("_snap_names")).alias("snapshot_names"),
        F.coalesce(F.col("_snap_count"), F.lit(0)).cast("bigint").alias("snapshot_count"),
        snap_gib.alias("snapshots_size_gib"),
        instance_cost.alias("instance_cost_monthly"),
        disk_cost.alias("disk_cost_monthly"),
        snap_cost.alias("snapshot_cost_monthly"),
        d_u.alias("disk_usage_label_match"), d_f.alias("disk_function_label_match"),
        s_u.alias("snapshot_usage_label_match"), s_f.alias("snapshot_function_label_match"),
        F.col("_vcpu"),
    )
    verdicts = ["disk_usage_label_match", "disk_function_label_match",
                "snapshot_usage_label_match", "snapshot_function_label_match"]
    return (wide
            .withColumn("total_monthly_cost", F.col("instance_cost_monthly") + F.col("disk_cost_monthly")
                        + F.col("snapshot_cost_monthly"))
            .withColumn("label_issue", F.array_contains(F.array(*[F.col(v) for v in verdicts]), "mismatch"))
            .withColumn("has_no_disks", F.col("attached_disk_count") == 0)
            .withColumn("has_no_snapshots", F.col("snapshot_count") == 0))


def vm_details(wide: DataFrame, by: list[str] = ()) -> DataFrame:
    return wide.select(*by, *VM_DETAILS_COLUMNS)
