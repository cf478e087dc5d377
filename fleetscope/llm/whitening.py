"""Whitening of embeddings on the distinct vectors they round to.

Entries are rounded down to steps of 1/256, so that equal vectors can be grouped
exactly. Statistics are taken over the groups, each weighing one or as many as it
has rows, and each distinct vector is whitened once however many rows share it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.common import slices, stored, table

STEPS = 256
COMPONENTS = 4
ROWS = 4096  # vectors multiplied at once
WIDEST = 10**38  # a decimal(38, 0) stays below


def rounded(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vectors`` with ``x``, the entries as whole steps; rows without a usable vector are left out.

    A vector is unusable if it is null, empty, or holds a null or non-finite
    entry, or if its length isn't the table's most frequent one (the longest of
    these). Entries beyond 64 bits take the outermost value. An input column
    named ``x`` is replaced.
    """
    finite = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(c))
    usable = vectors.filter(F.col(column).isNotNull() & (F.size(column) > 0) & finite)
    length = (usable.groupBy(F.size(column).alias("length")).count()
              .orderBy(F.desc("count"), F.desc("length")).first())
    return (usable.filter(F.size(column) == (length["length"] if length else 0))
            .withColumn("x", F.transform(column, lambda c: F.floor(c.cast("double") * STEPS))))


@dataclass
class Moments:
    """Total weight, weighted sums of each dimension and covariance (divisor: the total weight)."""

    n: int
    sums: list
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums], dtype=float)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of lists of one length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def moments(vectors: DataFrame, column: str, weight: str) -> Moments:
    """Exact sums first, then products of the centred vectors, each task adding up its own.

    Only one number for each pair of dimensions reaches the driver.
    """
    exact = F.col("entry").cast("decimal(38,0)") if "bigint" in dict(vectors.dtypes)[column] else F.col("entry")
    n = vectors.agg(F.sum(weight)).first()[0] or 0
    sums = [r["sum"] for r in vectors.select(weight, F.posexplode(column).alias("dimension", "entry"))
            .groupBy("dimension").agg(F.sum(exact * F.col(weight)).alias("sum")).orderBy("dimension").collect()]
    sums = [s if isinstance(s, float) else int(s) for s in sums]
    found = Moments(n, sums, np.zeros((len(sums), len(sums))))
    if not sums:
        return found
    mean = found.mean

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in slices(batches, ROWS):
            centred = matrix(batch.column(column), len(mean)) - mean
            total += (centred * batch.column(weight).to_numpy()[:, None]).T @ centred
        i, j = np.triu_indices(len(mean))
        yield pa.RecordBatch.from_arrays([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(total[i, j])],
                                         ["i", "j", "product"])

    cells = (vectors.select(column, weight).mapInArrow(multiply, "i int, j int, product double")
             .groupBy("i", "j").agg(F.sum("product").alias("product")).toArrow())
    i, j, product = (cells[name].to_numpy() for name in ("i", "j", "product"))
    found.covariance[i, j] = found.covariance[j, i] = product / n
    return found


@dataclass
class Whitening:
    """``vectors(x, copies, deviation, whitened)`` has one row for each distinct vector.

    ``whitened`` has a value for each component that varies, at most as many as
    asked for; ``explained`` is each such component's share of all variance.
    ``identity_error`` is how far the covariance of the whitened vectors is from
    the identity at most (null without components).
    """

    vectors: DataFrame
    n: int
    width: int
    explained: list[float]
    identity_error: float | None


def whiten(rows: DataFrame, components: int = COMPONENTS, weigh_copies: bool = False) -> Whitening:
    """Fit on the distinct vectors of column ``x`` and whiten each of them.

    Each distinct vector weighs one, or its number of rows with
    ``weigh_copies``. ``deviation`` is the exact sum over dimensions of
    ``(n * x - sum) ** 2``, null if it has more than 38 digits. Without rows
    everything is empty; where all vectors are equal no component varies.
    """
    distinct = stored(rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies"))
                      .withColumn("weight", F.col("copies") if weigh_copies else F.lit(1).cast("long")), "distinct-vectors")
    fit = moments(distinct, "x", "weight")
    values, axes = np.linalg.eigh(fit.covariance)
    values, axes = values[::-1], axes[:, ::-1]
    varying = values > values.max(initial=0) * len(values) * np.finfo(float).eps
    kept = np.flatnonzero(varying)[:components]
    scaled = axes[:, kept] / np.sqrt(values[kept])
    n, sums, mean = fit.n, fit.sums, fit.mean if fit.n else np.zeros(0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, ROWS):
            x = matrix(batch.column("x"), len(sums))
            furthest = n * max(abs(int(x.max())), abs(int(x.min()))) + max(map(abs, sums))
            exact = np.int64 if furthest**2 * len(sums) < 2**63 else object
            away = n * x.astype(exact) - np.array(sums, dtype=exact)
            deviation = [int(d) if d < WIDEST else None for d in (away * away).sum(axis=1)]
            whitened = (x - mean) @ scaled
            offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("x"), batch.column("copies"), batch.column("weight"), pa.array(deviation, pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(offsets, pa.array(whitened.ravel()))],
                ["x", "copies", "weight", "deviation", "whitened"])

    out = stored(distinct.mapInArrow(project, "x array<bigint>, copies long, weight long, deviation decimal(38,0), "
                                              "whitened array<double>"), "whitened-vectors")
    error = float(np.abs(moments(out, "whitened", "weight").covariance - np.eye(len(kept))).max()) if len(kept) else None
    trace = float(np.trace(fit.covariance))
    return Whitening(out.drop("weight"), n, len(sums), [float(values[k]) / trace for k in kept], error)


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Up to four whitened components of every embedding, with the fit's measures.

    A component without variance has no ``whitened`` value and explains 0.
    ``deviation`` is null where it exceeds 64 bits.
    """
    rows = rounded(table(spark, base, "embeddings").select("vec_id", "embedding")).select("vec_id", "x")
    fit = whiten(rows)
    shares = fit.explained + [0.0] * (min(COMPONENTS, fit.width) - len(fit.explained))
    explained = F.array(*map(F.lit, shares)) if shares else F.array().cast("array<double>")
    return (rows.join(fit.vectors, "x")
            .select("vec_id", "deviation", "whitened", F.posexplode(explained).alias("at", "explained"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"),
                    F.expr("try_cast(deviation as bigint)").alias("deviation"), F.get("whitened", "at").alias("whitened"),
                    "explained", F.lit(fit.identity_error).cast("double").alias("identity_error")))
