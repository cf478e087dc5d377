"""A small hand-built inventory with worked-out expected results.

Prices: m-small 0.10 and m-large 0.50 per hour; per GiB-month pd-standard
0.05, pd-balanced 0.10, pd-ssd 0.20, local-ssd 0.25 and snapshot 0.03. Every
zone is z1. All names, ids and labels are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fleetscope import schemas

T0 = dt.datetime(2024, 1, 1, 0, 0)
T1 = dt.datetime(2024, 1, 1, 1, 0)
T2 = dt.datetime(2024, 1, 2, 0, 0)
GIB = 1073741824

VMS = [  # instance_id, project, name, status, machine_type, usage
    (1, "p1", "web", "RUNNING", "m-small", "prod"),
    (2, "p1", "db", "TERMINATED", "m-large", "prod"),
    (3, "p1", "bare", "RUNNING", "m-unknown", None),
    (4, "p2", "db", "RUNNING", "m-small", "dev"),
]
DISKS = [  # disk_id, name, size_gb, type, attached_instance, usage
    (11, "web-a", 100, "pd-ssd", "web", "prod"),
    (12, "web-b", 100, "pd-ssd", "web", "prod"),
    (13, "db-a", 200, "pd-standard", "db", "prod"),
    (14, "spare", 50, "pd-balanced", None, None),
]
SNAPSHOTS = [  # snapshot_id, name, disk name, GiB, usage
    (21, "s-a1", "web-a", 10, "prod"),
    (22, "s-a2", "web-a", 10, "dev"),
    (23, "s-db", "db-a", 5, None),
    (24, "s-spare", "spare", 1, None),
]


def instance_rows(t, usage_of=None, skip=()):
    out = []
    for iid, proj, name, status, mt, usage in VMS:
        if iid in skip:
            continue
        u = usage_of.get(iid, usage) if usage_of else usage
        out.append((proj, iid, name, status, mt, "z1", T0, None, None, "10.0.0.1", u, None, t))
    return out


def disk_rows(t, owner_of=None):
    out = []
    for did, name, size, typ, owner, usage in DISKS:
        o = owner_of.get(did, owner) if owner_of else owner
        out.append(("p1", did, name, size, typ, "z1", o, T0, usage, None, t))
    return out


def snapshot_rows(t):
    return [("p1", sid, name, "READY", 10, T0, f"projects/p1/zones/z1/disks/{disk}", gib * GIB, "None", usage,
             None, t) for sid, name, disk, gib, usage in SNAPSHOTS]


def tables(spark, instances, disks, snapshots):
    return {
        "instance_data_import": spark.createDataFrame(instances, schemas.instance_log_schema()),
        "disk_data_import": spark.createDataFrame(disks, schemas.disk_log_schema()),
        "snapshot_data_import": spark.createDataFrame(snapshots, schemas.snapshot_log_schema()),
        "instance_pricing": spark.createDataFrame(
            [("m-small", 2, 8.0, Decimal("0.10")), ("m-large", 8, 32.0, Decimal("0.50"))],
            schemas.INSTANCE_PRICING),
        "disk_pricing": spark.createDataFrame(
            [("pd-standard", Decimal("0.05")), ("pd-balanced", Decimal("0.10")), ("pd-ssd", Decimal("0.20")),
             ("local-ssd", Decimal("0.25"))], schemas.DISK_PRICING),
        "snapshot_pricing": spark.createDataFrame([("snapshot", Decimal("0.03"))], schemas.SNAPSHOT_PRICING),
    }
