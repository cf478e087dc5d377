"""Read the observation logs and price tables.

A table is addressed as ``{base}/{name}.parquet`` (a file or a folder of
files, for example one partitioned by ingest day).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope import schemas
from fleetscope.session import apply_required_conf


@dataclass(frozen=True)
class LogKind:
    """One of the three observation logs."""

    kind: str
    table: str
    id_col: str
    schema: T.StructType


INSTANCES = LogKind("instances", "instance_data_import", "instance_id", schemas.instance_log_schema())
DISKS = LogKind("disks", "disk_data_import", "disk_id", schemas.disk_log_schema())
SNAPSHOTS = LogKind("snapshots", "snapshot_data_import", "snapshot_id", schemas.snapshot_log_schema())
LOG_KINDS = (INSTANCES, DISKS, SNAPSHOTS)


def wide_schema(kind: LogKind) -> T.StructType:
    """A log's columns with ids wide enough for those of landed pages."""
    return T.StructType([T.StructField(f.name, schemas.INGEST_ID if f.name == kind.id_col else f.dataType)
                         for f in kind.schema.fields])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def _reader(spark: SparkSession):
    # Day boundaries and hour buckets are UTC; fix the session zone before
    # any time expression of a job is analysed.
    apply_required_conf(spark)
    return spark.read


def conform(df: DataFrame, schema: T.StructType, keep_id_type: str | None = None) -> DataFrame:
    """Select the declared columns in declared order.

    Columns a batch lacks (added to the log later) read as typed NULLs; the id
    column keeps its stored integer type so that decimal(20,0) ids survive.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif field.name == keep_id_type:
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_log(spark: SparkSession, base: str, log: LogKind) -> DataFrame:
    """The whole of one observation log, with its declared columns."""
    raw = _reader(spark).parquet(table_path(base, log.table))
    return conform(raw, log.schema, keep_id_type=log.id_col)


def read_instances(spark: SparkSession, base: str) -> DataFrame:
    return read_log(spark, base, INSTANCES)


def read_disks(spark: SparkSession, base: str) -> DataFrame:
    return read_log(spark, base, DISKS)


def read_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return read_log(spark, base, SNAPSHOTS)


def read_instance_pricing(spark: SparkSession, base: str) -> DataFrame:
    return _reader(spark).schema(schemas.INSTANCE_PRICING).parquet(table_path(base, "instance_pricing"))


def read_disk_pricing(spark: SparkSession, base: str) -> DataFrame:
    return _reader(spark).schema(schemas.DISK_PRICING).parquet(table_path(base, "disk_pricing"))


def read_snapshot_pricing(spark: SparkSession, base: str) -> DataFrame:
    return _reader(spark).schema(schemas.SNAPSHOT_PRICING).parquet(table_path(base, "snapshot_pricing"))


def read_price_changes(spark: SparkSession, base: str) -> DataFrame:
    return _reader(spark).schema(schemas.PRICE_CHANGES).parquet(table_path(base, "price_changes"))


def read_prices_csv(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Price tables kept as header CSV files, read with declared types.

    ``kind`` is 'machine', 'disk' or 'snapshot'. A malformed row fails the read.
    """
    schema = {"machine": schemas.INSTANCE_PRICING, "disk": schemas.DISK_PRICING,
              "snapshot": schemas.SNAPSHOT_PRICING}[kind]
    return _reader(spark).csv(path, schema=schema, header=True, mode="FAILFAST")


def read_landed_pages(spark: SparkSession, base: str) -> DataFrame:
    return _reader(spark).schema(schemas.LANDED_PAGES).parquet(table_path(base, "landed_pages"))
