"""Current state and per-poll ordering of observation logs.

The tie rule used everywhere: among rows of one resource with the same
``ingested_at``, the row that is greatest when compared column by column in
table order wins (strings by code point, NULL lowest). Spark's ordering of
structs is exactly that, so "newest row" is a ``max`` over a struct whose first
field is ``ingested_at`` followed by every column. As an aggregate it is
combined map-side before the shuffle, so a resource (or project) holding a
large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ranked_struct(df: DataFrame, order_first: list[str]) -> Column:
    fields = [F.col(c).alias(f"_k{i}") for i, c in enumerate(order_first)]
    fields += [F.col(c).alias(f"_c{i}") for i, c in enumerate(df.columns)]
    return F.struct(*fields)


def _unpack(df: DataFrame, columns: list[str], keys: list[str], struct_col: str) -> DataFrame:
    return df.select(*[F.col(f"{struct_col}._c{i}").alias(c) for i, c in enumerate(columns)])


def latest(log: DataFrame, key: str, time_col: str = "ingested_at") -> DataFrame:
    """Newest row per ``key`` (greatest ``time_col``, ties by the whole row).

    Rows are never dropped for their content: a resource no longer listed
    keeps its last row. Repeated identical rows collapse to one.
    """
    columns = log.columns
    best = log.groupBy(key).agg(F.max(_ranked_struct(log, [time_col])).alias("_best"))
    return _unpack(best, columns, [key], "_best")


def per_poll(log: DataFrame, key: str, time_col: str = "ingested_at") -> DataFrame:
    """One row per (key, time_col): the greatest row of that poll.

    After this step a resource has at most one row per poll, so any per-key
    window that follows holds at most as many rows as there are polls.
    """
    columns = log.columns
    best = log.groupBy(key, time_col).agg(F.max(_ranked_struct(log, [])).alias("_best"))
    return _unpack(best, columns, [key, time_col], "_best")


def differs(cols: list[str], prev_prefix: str = "_prev_") -> Column:
    """NULL-safe 'any column differs from its previous value'."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(c).eqNullSafe(F.col(prev_prefix + c))
    return cond


def versions(log: DataFrame, key: str, time_col: str = "ingested_at",
             ignore: tuple[str, ...] = ()) -> DataFrame:
    """Type-2 versions of each resource from its per-poll rows.

    A version opens at the first poll of a key and at every poll whose checked
    columns (all but the key, ``time_col`` and ``ignore``) differ NULL-safely
    from the previous poll's. ``valid_from`` is the opening poll's time and
    ``valid_to`` the next version's ``valid_from`` (NULL while open).
    """
    polls = per_poll(log, key, time_col)
    checked = [c for c in log.columns if c not in (key, time_col, *ignore)]
    w = Window.partitionBy(key).orderBy(time_col)
    prev = polls.select(
        "*", *[F.lag(c).over(w).alias("_prev_" + c) for c in checked],
        F.row_number().over(w).alias("_n"))
    starts = prev.filter((F.col("_n") == 1) | differs(checked)).select(*log.columns)
    return (starts
            .withColumn("valid_from", F.col(time_col))
            .withColumn("valid_to", F.lead("valid_from").over(w)))


def scd2(log: DataFrame, key: str) -> DataFrame:
    """Versions with the key first, as the history tables store them."""
    v = versions(log, key)
    rest = [c for c in v.columns if c != key]
    return v.select(key, *rest)


def changes(log: DataFrame, key: str, value: Column, time_col: str = "ingested_at",
            skip_null_values: bool = False) -> DataFrame:
    """Rows whose ``value`` differs (NULL-safely) from the previous poll's.

    Adds ``_value`` and ``_prev_value``/``_prev_time`` for the caller. The
    first poll of a key gives no change. With ``skip_null_values``, polls whose
    value is NULL are left out before comparing.
    """
    polls = per_poll(log, key, time_col).withColumn("_value", value)
    if skip_null_values:
        polls = polls.filter(F.col("_value").isNotNull())
    w = Window.partitionBy(key).orderBy(time_col)
    with_prev = polls.select(
        "*", F.lag("_value").over(w).alias("_prev_value"),
        F.lag(time_col).over(w).alias("_prev_time"))
    return with_prev.filter(F.col("_prev_time").isNotNull()
                            & ~F.col("_value").eqNullSafe(F.col("_prev_value")))
