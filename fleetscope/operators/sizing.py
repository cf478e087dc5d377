"""Size-checked broadcasting.

A side is broadcast only when the optimizer's size estimate for it is below
a bound. For a table scan the estimate is the size of the files; for filters
and aggregates over it Spark's estimate is an upper bound, so the check never
broadcasts something larger than the bound. Sides whose estimate is too large
keep a shuffle join, and adaptive execution may still turn that into a
broadcast once the real size of the shuffled side is known.

Taking the estimate runs no Spark job. A stored frame keeps the estimate of
the tables it was derived from, which can be far too large; its rows are counted
instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast sides up to 64 MiB; price tables are a few KiB.
DEFAULT_MAX_BYTES = 64 * 1024 * 1024


UNKNOWN_SIZE = 2**63 - 1


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` in bytes (no job is run).

    Sessions without access to the JVM plan (Spark Connect) report an unknown
    size, so no hint is given and adaptive execution decides at runtime.
    """
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
    except AttributeError:
        return UNKNOWN_SIZE
    return int(str(stats.sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_MAX_BYTES) -> DataFrame:
    """``F.broadcast(df)`` when its estimated size is at most ``max_bytes``, else ``df``."""
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def broadcast_if_few(stored: DataFrame, row_bytes: int, max_bytes: int = DEFAULT_MAX_BYTES) -> DataFrame:
    """``F.broadcast(stored)`` when its counted rows of ``row_bytes`` take at most ``max_bytes``, else ``stored``."""
    return F.broadcast(stored) if stored.count() * row_bytes <= max_bytes else stored
