"""Data-quality jobs over the logs, the price tables and the costed VM rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import quality
from fleetscope.plans import costing, current, history
from fleetscope.sources import logs
from fleetscope.sources.logs import LOG_KINDS

COST_COLUMNS = ["instance_cost_monthly", "disk_cost_monthly", "snapshot_cost_monthly", "total_monthly_cost"]


def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    """Costed VM rows must have an instance id and a total monthly cost."""
    return quality.not_null(costing.vm_details(spark, base), ["instance_id", "total_monthly_cost"],
                            ["instance_id", "project_id"])


def repeated_prices(spark: SparkSession, base: str) -> DataFrame:
    """Machine types, disk types and rates with more than one price row."""
    return reduce(DataFrame.unionByName, [
        quality.unique(logs.read_instance_pricing(spark, base), "machine_type", "instance_pricing"),
        quality.unique(logs.read_disk_pricing(spark, base), "disk_type", "disk_pricing"),
        quality.unique(logs.read_snapshot_pricing(spark, base), "resource_type", "snapshot_pricing"),
    ])


def check_unique(spark: SparkSession, base: str) -> DataFrame:
    """One cost-summary row per VM and one price row per machine type, disk type and rate.

    The cost summary has a VM's newest costed row, so the costed rows are
    tested: a VM costed twice, say by a repeated link or price, shows here.
    """
    costed = quality.unique(costing.vm_details(spark, base), "instance_id", "cost_summary")
    return costed.unionByName(repeated_prices(spark, base))


def check_predicate(spark: SparkSession, base: str) -> DataFrame:
    """No costed VM row may lack its project."""
    return quality.violations(costing.vm_details(spark, base), F.col("project_id").isNull(),
                              ["instance_id", "instance_name"])


def check_non_negative(spark: SparkSession, base: str) -> DataFrame:
    """No cost of a costed VM row may be negative."""
    return quality.non_negative(costing.vm_details(spark, base), COST_COLUMNS, "instance_id")


def log_key_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Resources listed more than once in one poll with different values."""
    return reduce(DataFrame.unionByName,
                  [quality.row_variants(logs.read_log(spark, base, k), k.id_col, k.kind) for k in LOG_KINDS])


def log_duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows loaded more than once, per log, poll and project."""
    return reduce(DataFrame.unionByName,
                  [quality.repeated_rows(logs.read_log(spark, base, k), k.id_col, k.kind) for k in LOG_KINDS])


def timestamp_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Observations whose creation, start, stop and poll times contradict each other."""
    return reduce(DataFrame.unionByName,
                  [quality.time_rules(logs.read_log(spark, base, k), k.id_col, k.kind) for k in LOG_KINDS])


BLOCKING = ["check_not_null", "check_unique", "check_predicate", "check_non_negative"]
LOG_CHECKS = {
    "log_key_conflicts": log_key_conflicts,
    "log_duplicate_rows": log_duplicate_rows,
    "timestamp_anomalies": timestamp_anomalies,
    "dangling_owners": current.dangling_owners,
}


def cost_violations(details: DataFrame) -> DataFrame:
    """``(check, violations)`` of the four blocking checks on costed VM rows, counted in one pass."""
    def hits(conditions: list[Column]) -> Column:
        return F.sum(reduce(Column.__add__, [F.coalesce(c, F.lit(False)).cast("bigint") for c in conditions]))

    per_vm = details.groupBy("instance_id").agg(
        hits([F.col("instance_id").isNull(), F.col("total_monthly_cost").isNull()]).alias("check_not_null"),
        (F.count(F.lit(1)) > 1).cast("bigint").alias("check_unique"),
        hits([F.col("project_id").isNull()]).alias("check_predicate"),
        hits([F.col(c) < 0 for c in COST_COLUMNS]).alias("check_non_negative"))
    totals = per_vm.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in BLOCKING])
    return totals.unpivot([], BLOCKING, "check", "violations")


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """One pass/fail line per check; the first four block a run."""
    def counted(result: DataFrame, name: str) -> DataFrame:
        return result.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check"), "violations")

    counts = [cost_violations(costing.vm_details(spark, base)), counted(repeated_prices(spark, base), "check_unique"),
              *[counted(check(spark, base), name) for name, check in LOG_CHECKS.items()]]
    return (reduce(DataFrame.unionByName, counts).groupBy("check").agg(F.sum("violations").alias("violations"))
            .select("check", "violations", (F.col("violations") == 0).alias("passed"),
                    F.col("check").isin(BLOCKING).alias("blocking")))


def run_gate(spark: SparkSession, base: str) -> DataFrame:
    """Compute the quality report and raise if a blocking check failed."""
    report = quality_report(spark, base)
    quality.gate_report(report)
    return report


# Reference SQL (DuckDB, over the raw tables) stating what each job returns.
def _row(cols: str) -> str:
    return f"({cols})"


def _conflicts_sql(kind: str, table: str, key: str, cols: str) -> str:
    return (f"SELECT '{kind}' AS kind, CAST({key} AS BIGINT) AS resource_id, ingested_at, "
            f"COUNT(DISTINCT {_row(cols)}) AS variants, COUNT(*) AS rows FROM {table} "
            f"GROUP BY {key}, ingested_at HAVING COUNT(DISTINCT {_row(cols)}) > 1")


def _dups_sql(kind: str, table: str, cols: str) -> str:
    return (f"SELECT '{kind}' AS kind, ingested_at, project_id, COUNT(*) AS rows, "
            f"COUNT(*) - COUNT(DISTINCT {_row(cols)}) AS surplus_rows FROM {table} "
            f"GROUP BY ingested_at, project_id HAVING COUNT(*) - COUNT(DISTINCT {_row(cols)}) > 0")


_KINDS = [("instances", "instance_data_import", "instance_id", current.INSTANCE_COLS),
          ("disks", "disk_data_import", "disk_id", current.DISK_COLS),
          ("snapshots", "snapshot_data_import", "snapshot_id", current.SNAPSHOT_COLS)]

LOG_KEY_CONFLICTS_SQL = " UNION ALL ".join(_conflicts_sql(*k) for k in _KINDS)
LOG_DUPLICATE_ROWS_SQL = " UNION ALL ".join(_dups_sql(k, t, c) for k, t, _, c in _KINDS)

TIMESTAMP_ANOMALIES_SQL = " UNION ".join([
    *[f"SELECT '{k}' AS kind, CAST({key} AS BIGINT) AS resource_id, ingested_at, 'created_after_poll' AS rule "
      f"FROM {t} WHERE creation_timestamp > ingested_at" for k, t, key, _ in _KINDS],
    "SELECT 'instances', CAST(instance_id AS BIGINT), ingested_at, 'start_before_creation' FROM instance_data_import "
    "WHERE last_start_timestamp < creation_timestamp",
    "SELECT 'instances', CAST(instance_id AS BIGINT), ingested_at, 'stop_before_creation' FROM instance_data_import "
    "WHERE last_stop_timestamp < creation_timestamp",
    "SELECT 'instances', CAST(instance_id AS BIGINT), ingested_at, 'event_after_poll' FROM instance_data_import "
    "WHERE last_start_timestamp > ingested_at OR last_stop_timestamp > ingested_at",
])

CHECK_NOT_NULL_SQL = f"""WITH {costing.VM_WIDE_CTES}
SELECT 'instance_id' AS column_name, instance_id, project_id FROM vwide WHERE instance_id IS NULL
UNION ALL SELECT 'total_monthly_cost', instance_id, project_id FROM vwide WHERE total_monthly_cost IS NULL"""

CHECK_PREDICATE_SQL = f"""WITH {costing.VM_WIDE_CTES}
SELECT instance_id, instance_name FROM vwide WHERE project_id IS NULL"""

CHECK_NON_NEGATIVE_SQL = f"""WITH {costing.VM_WIDE_CTES}
""" + " UNION ALL ".join(f"SELECT instance_id, '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM vwide "
                         f"WHERE {c} < 0" for c in COST_COLUMNS)

CHECK_UNIQUE_SQL = f"""WITH cs AS ({history.COST_SUMMARY_SQL})
SELECT 'cost_summary' AS target, CAST(instance_id AS VARCHAR) AS key_value, COUNT(*) AS occurrences
  FROM cs GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'instance_pricing', machine_type, COUNT(*) FROM instance_pricing GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'disk_pricing', disk_type, COUNT(*) FROM disk_pricing GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'snapshot_pricing', resource_type, COUNT(*) FROM snapshot_pricing GROUP BY 2 HAVING COUNT(*) > 1"""

_REPORT_PARTS = [
    ("check_not_null", CHECK_NOT_NULL_SQL, True), ("check_unique", CHECK_UNIQUE_SQL, True),
    ("check_predicate", CHECK_PREDICATE_SQL, True), ("check_non_negative", CHECK_NON_NEGATIVE_SQL, True),
    ("log_key_conflicts", LOG_KEY_CONFLICTS_SQL, False), ("log_duplicate_rows", LOG_DUPLICATE_ROWS_SQL, False),
    ("timestamp_anomalies", TIMESTAMP_ANOMALIES_SQL, False), ("dangling_owners", current.DANGLING_OWNERS_SQL, False),
]

QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS \"check\", COUNT(*) AS violations, COUNT(*) = 0 AS passed, {str(b).upper()} AS blocking "
    f"FROM ({sql})" for name, sql, b in _REPORT_PARTS)
