"""How well snapshots have protected the disks over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.operators.links import snapshot_disk_key
from fleetscope.plans.current import current
from fleetscope.plans.sql_common import LATEST_CTES, seg
from fleetscope.sources import logs
from fleetscope.sources.logs import DISKS, SNAPSHOTS


def backup_gaps(spark: SparkSession, base: str, max_age_hours: float = 25.0) -> DataFrame:
    """Every period in which a disk had no completed snapshot younger than ``max_age_hours``.

    A disk is judged from its first to its last sighting. Snapshots deleted
    since count too: they protected the disk while they were kept.
    """
    seen = logs.read_disks(spark, base).groupBy("disk_id").agg(
        F.min("ingested_at").alias("first_seen"), F.max("ingested_at").alias("last_seen"))
    disks = (current(spark, base, DISKS).select("disk_id", "project_id", "zone", F.col("name").alias("disk_name"))
             .join(seen, "disk_id"))
    ready = snapshot_disk_key(current(spark, base, SNAPSHOTS).filter("status = 'READY' and creation_timestamp is not null"))
    taken = ready.select("_src_project", "_src_zone", "_src_disk", F.col("creation_timestamp").alias("backup")).distinct()
    source = ((F.col("_src_project") == F.col("project_id")) & (F.col("_src_disk") == F.col("disk_name"))
              & (F.col("_src_zone").isNull() | (F.col("_src_zone") == F.col("zone"))))
    # The row without a backup stands for the time before the first one.
    marks = disks.withColumn("backup", F.lit(None).cast("timestamp")).unionByName(
        disks.join(taken, source).select(*disks.columns, "backup"))
    following = F.lead("backup").over(Window.partitionBy("disk_id").orderBy(F.col("backup").asc_nulls_first()))
    expiry = F.timestamp_micros(F.unix_micros("backup") + F.lit(round(max_age_hours * 3_600_000_000)))
    return (marks.withColumn("following", following)
            .withColumn("gap_start", F.greatest("first_seen", expiry))
            .withColumn("gap_end", F.least("last_seen", "following"))
            .filter("gap_start < gap_end")
            .select("disk_id", "gap_start", "gap_end",
                    ((F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(3.6e9)).alias("gap_hours"),
                    F.col("backup").alias("last_backup"), "project_id", "disk_name"))


# Reference SQL (DuckDB, over the raw tables): a gap starts where cover ends and lasts until the next backup.
BACKUP_GAPS_SQL = f"""WITH {LATEST_CTES},
d AS (SELECT disk_id, project_id, zone, name, a, z FROM ld
  JOIN (SELECT disk_id, min(ingested_at) AS a, max(ingested_at) AS z FROM disk_data_import GROUP BY 1) USING (disk_id)),
b AS (SELECT d.disk_id, s.creation_timestamp AS c FROM ls s JOIN d
  ON d.project_id = COALESCE({seg('source_disk', 'projects')}, s.project_id) AND d.name = {seg('source_disk', 'disks')}
  AND COALESCE({seg('source_disk', 'zones')}, d.zone) = d.zone WHERE s.status = 'READY'),
starts AS (SELECT disk_id, a AS t FROM d UNION SELECT disk_id, c + INTERVAL 25 HOUR FROM b),
bare AS (SELECT s.disk_id, s.t, d.* EXCLUDE (disk_id) FROM starts s JOIN d USING (disk_id) WHERE s.t >= d.a AND s.t < d.z
  AND NOT EXISTS (SELECT 1 FROM b WHERE b.disk_id = s.disk_id AND b.c <= s.t AND b.c + INTERVAL 25 HOUR > s.t)),
g AS (SELECT *, least(z, COALESCE((SELECT min(c) FROM b WHERE b.disk_id = bare.disk_id AND c > t), z)) AS e FROM bare)
SELECT disk_id, t AS gap_start, e AS gap_end, (epoch_us(e) - epoch_us(t)) / 3.6e9 AS gap_hours,
  (SELECT max(c) FROM b WHERE b.disk_id = g.disk_id AND c < t) AS last_backup, project_id, name AS disk_name FROM g"""
