"""How children link to VMs.

Default links (used by the costed reports):

* a disk belongs to every current VM with the same ``project_id`` and
  ``zone`` whose name equals ``attached_instance`` exactly; unattached disks
  (owner NULL, blank or 'None') belong to none;
* a snapshot belongs to every disk whose project, zone and name equal the
  ``projects/``, ``zones/`` and ``disks/`` segments of ``source_disk``; a
  missing project segment means the snapshot's own project, a missing zone
  segment matches any zone.

Since every VM with a given (project, zone, name) receives exactly the same
children, child aggregates are computed once per *owner key* and joined to
the VMs afterwards. Aggregation happens before the join, so the join never
fans out and a hot owner key is combined map-side.

``by`` lists extra key columns (a run index when replaying history) that
every join and grouping carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions import is_unattached, path_segment

OWNER_KEY = ["project_id", "zone", "owner_name"]


def vm_keys(vms: DataFrame) -> DataFrame:
    """VMs with their owner key."""
    return vms.withColumn("owner_name", F.col("name"))


def attached_disks(disks: DataFrame) -> DataFrame:
    """Current disks that name an owner, keyed by that owner."""
    return (disks.filter(~is_unattached("attached_instance"))
            .withColumn("owner_name", F.col("attached_instance")))


def snapshot_disk_key(snapshots: DataFrame) -> DataFrame:
    """Snapshots with the disk key parsed from ``source_disk``."""
    return snapshots.select(
        "*",
        F.coalesce(path_segment("source_disk", "projects"), F.col("project_id")).alias("_src_project"),
        path_segment("source_disk", "zones").alias("_src_zone"),
        path_segment("source_disk", "disks").alias("_src_disk"),
    )


def snapshots_by_owner(disks: DataFrame, snapshots: DataFrame, by: list[str] = ()) -> DataFrame:
    """Distinct (owner key, snapshot) pairs: snapshots of each owner's attached disks.

    One join by project and disk name, which also compares the zone where the
    snapshot's path names one (else any zone matches), then one row per owner
    key and snapshot id. The output carries the owner key as ``project_id``, ``zone``,
    ``owner_name`` and the snapshot's other columns unchanged.
    """
    by = list(by)
    owned = attached_disks(disks).select(
        *[F.col(c).alias("_o_" + c) for c in by],
        F.col("project_id").alias("_o_project"), F.col("zone").alias("_o_zone"),
        F.col("owner_name").alias("_o_owner"), F.col("name").alias("_o_disk"))
    snaps = snapshot_disk_key(snapshots).filter(F.col("_src_disk").isNotNull())
    same_by = [F.col(c) == F.col("_o_" + c) for c in by]
    on = [*same_by, F.col("_src_project") == F.col("_o_project"), F.col("_src_disk") == F.col("_o_disk"),
          F.col("_src_zone").isNull() | (F.col("_src_zone") == F.col("_o_zone"))]
    snap_cols = [c for c in snapshots.columns if c not in by and c != "project_id"]
    id_col = [c for c in snap_cols if c.endswith("_id")][0]
    pick = [*by, F.col("_o_project").alias("project_id"), F.col("_o_zone").alias("zone"),
            F.col("_o_owner").alias("owner_name"), *snap_cols]
    return snaps.join(owned, on=on).select(*pick).dropDuplicates([*by, *OWNER_KEY, id_col])
