"""Declared schemas of the observation logs, price tables and landed pages."""

from __future__ import annotations

from pyspark.sql import types as T

# Resource ids from the cloud API are unsigned 64-bit; ingest keeps them as
# decimal(20,0). Stored logs may hold them as bigint; operators accept both.
INGEST_ID = T.DecimalType(20, 0)
PRICE = T.DecimalType(12, 6)


def instance_log_schema(id_type: T.DataType = T.LongType()) -> T.StructType:
    return T.StructType([
        T.StructField("project_id", T.StringType()),
        T.StructField("instance_id", id_type),
        T.StructField("name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("machine_type", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("creation_timestamp", T.TimestampType()),
        T.StructField("last_start_timestamp", T.TimestampType()),
        T.StructField("last_stop_timestamp", T.TimestampType()),
        T.StructField("internal_ip", T.StringType()),
        T.StructField("usage_label", T.StringType()),
        T.StructField("function_label", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ])


def disk_log_schema(id_type: T.DataType = T.LongType()) -> T.StructType:
    return T.StructType([
        T.StructField("project_id", T.StringType()),
        T.StructField("disk_id", id_type),
        T.StructField("name", T.StringType()),
        T.StructField("size_gb", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("attached_instance", T.StringType()),
        T.StructField("creation_timestamp", T.TimestampType()),
        T.StructField("usage_label", T.StringType()),
        T.StructField("function_label", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ])


def snapshot_log_schema(id_type: T.DataType = T.LongType()) -> T.StructType:
    return T.StructType([
        T.StructField("project_id", T.StringType()),
        T.StructField("snapshot_id", id_type),
        T.StructField("name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("disk_size_gb", T.LongType()),
        T.StructField("creation_timestamp", T.TimestampType()),
        T.StructField("source_disk", T.StringType()),
        T.StructField("storage_bytes", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("usage_label", T.StringType()),
        T.StructField("function_label", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ])


INSTANCE_PRICING = T.StructType([
    T.StructField("machine_type", T.StringType()),
    T.StructField("vcpu", T.IntegerType()),
    T.StructField("ram_gb", T.DoubleType()),
    T.StructField("price_per_hour_usd", PRICE),
])

DISK_PRICING = T.StructType([
    T.StructField("disk_type", T.StringType()),
    T.StructField("price_per_gib_month", PRICE),
])

SNAPSHOT_PRICING = T.StructType([
    T.StructField("resource_type", T.StringType()),
    T.StructField("price_per_gib_month", PRICE),
])

PRICE_CHANGES = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("price", PRICE),
    T.StructField("valid_from", T.TimestampType()),
])

LANDED_PAGES = T.StructType([
    T.StructField("project_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

# Page bodies: only the fields the ingest reads are declared, so from_json
# materialises nothing else.
_LABELS = T.MapType(T.StringType(), T.StringType())

PROJECTS_BODY = T.StructType([
    T.StructField("projects", T.ArrayType(T.StructType([
        T.StructField("projectId", T.StringType()),
        T.StructField("lifecycleState", T.StringType()),
    ]))),
])

INSTANCE_ITEM = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("machineType", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("creationTimestamp", T.StringType()),
    T.StructField("lastStartTimestamp", T.StringType()),
    T.StructField("lastStopTimestamp", T.StringType()),
    T.StructField("labels", _LABELS),
    T.StructField("networkInterfaces", T.ArrayType(T.StructType([
        T.StructField("networkIP", T.StringType()),
    ]))),
])

DISK_ITEM = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sizeGb", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("users", T.ArrayType(T.StringType())),
    T.StructField("creationTimestamp", T.StringType()),
    T.StructField("labels", _LABELS),
])

SNAPSHOT_ITEM = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("diskSizeGb", T.StringType()),
    T.StructField("creationTimestamp", T.StringType()),
    T.StructField("sourceDisk", T.StringType()),
    T.StructField("storageBytes", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("labels", _LABELS),
])

INSTANCES_BODY = T.StructType([
    T.StructField("items", T.MapType(T.StringType(), T.StructType([
        T.StructField("instances", T.ArrayType(INSTANCE_ITEM)),
    ]))),
])

DISKS_BODY = T.StructType([
    T.StructField("items", T.MapType(T.StringType(), T.StructType([
        T.StructField("disks", T.ArrayType(DISK_ITEM)),
    ]))),
])

SNAPSHOTS_BODY = T.StructType([
    T.StructField("items", T.ArrayType(SNAPSHOT_ITEM)),
])
