"""Replay of the observation logs over a grid of runs.

A *run* is a point in time at which the jobs were (or would have been)
executed; at run ``r`` the current state of a resource is its newest row with
``ingested_at <= r``. Instead of recomputing every report once per run, the
reports are computed with the run index as an extra grouping and join key. The
whole replay is therefore one Spark plan.

A resource is listed by every poll but seldom changes. So a log is first reduced
to *spans*: the runs over which a resource kept its state. Reports on every run
lay the spans out once per run; those on changes only at the runs at which
something about a VM, its disks or their snapshots changed.

Sizes: the grid has one row per run (bounded by the number of polls, not by
the fleet); it is broadcast after its rows are counted, so the logs are not
shuffled to find their runs. There are as many spans as changes of
state, at most one for each row of the log.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.operators.sizing import broadcast_if_few
from fleetscope.session import checkpoint_dir

# Bytes of a row of a grid or time map: two times and three numbers at most.
GRID_ROW_BYTES = 40


def run_grid(run_times: DataFrame) -> DataFrame:
    """Index distinct run times 0..n-1 in time order: ``run``, ``run_idx``, ``n_runs``.

    The input holds one row per poll, so the single ordered window here sorts a
    bounded, tiny frame.
    """
    runs = run_times.select(F.col(run_times.columns[0]).alias("run")).filter(F.col("run").isNotNull()).distinct()
    return runs.select("run", (F.row_number().over(Window.orderBy("run")) - 1).alias("run_idx"),
                       F.count(F.lit(1)).over(Window.partitionBy()).alias("n_runs"))


def materialize(derived: DataFrame) -> DataFrame:
    """Write a derived frame (grids, spans) to the shared checkpoint folder, so
    the plans that use it several times compute it once.

    A checkpoint fixes the frame as of this call. A cache would not: it is
    matched by plan, so a later replay over a log that has grown since would
    reuse the old grid.
    """
    checkpoint_dir(derived.sparkSession)
    return derived.checkpoint(eager=True)


def runs_from_log(log: DataFrame, time_col: str = "ingested_at") -> DataFrame:
    """Every distinct ``ingested_at`` of a log is a run."""
    return materialize(run_grid(log.select(time_col)))


def day_end_runs(log: DataFrame, time_col: str = "ingested_at") -> DataFrame:
    """The last ``ingested_at`` of each UTC day of a log, as a run grid."""
    ends = log.groupBy(F.to_date(time_col).alias("_day")).agg(F.max(time_col).alias("run"))
    return materialize(run_grid(ends.select("run")))


def _polls(times: DataFrame, grid: DataFrame) -> DataFrame:
    """Number each distinct time in order (``poll``) and map it to the index of the first run at or after it."""
    marks = (times.select(F.col("ingested_at").alias("_t"), F.lit(None).cast("int").alias("_idx"),
                          F.lit(None).cast("bigint").alias("_n"))
             .unionByName(grid.select(F.col("run").alias("_t"), F.col("run_idx").cast("int").alias("_idx"),
                                      F.col("n_runs").alias("_n"))))
    w = Window.orderBy(F.col("_t"), F.col("_idx").isNotNull()).rowsBetween(Window.currentRow,
                                                                            Window.unboundedFollowing)
    mapped = marks.select("_t", "_idx", F.min("_idx").over(w).alias("run_idx"),
                          F.max("_n").over(Window.partitionBy()).alias("n_runs"))
    return (mapped.filter(F.col("_idx").isNull() & F.col("run_idx").isNotNull() & F.col("_t").isNotNull())
            .select(F.col("_t").alias("ingested_at"), "run_idx", "n_runs").distinct()
            .withColumn("poll", F.row_number().over(Window.orderBy("ingested_at")) - 1))


# Polls whose sightings share one number, a bit for each.
POLLS_PER_BLOCK = 62


def spans(log: DataFrame, key: str, grid: DataFrame) -> DataFrame:
    """The states of each resource with the runs over which it kept them.

    Within the polls up to a run the newest row wins by the usual tie rule. A
    state holds until the resource's next one. Output: the log's columns, with
    the poll that began the state as ``ingested_at``, plus ``first_run`` and
    ``last_run``.

    Only a 64-bit hash of each row's state is shuffled, with a bit for each poll
    that found it; one row of each state then gives its columns.
    """
    polls = broadcast_if_few(materialize(_polls(log.select("ingested_at").distinct(), grid)), GRID_ROW_BYTES)
    content = [c for c in log.columns if c != "ingested_at"]
    # The hash skips NULLs, so without their places a value that moves to the next column would go unnoticed.
    hashed = log.withColumn("_state", F.xxhash64(*content, *[F.col(c).isNull() for c in content]))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("poll") % POLLS_PER_BLOCK).cast("int"))
    seen = materialize(
        hashed.select(key, "_state", "ingested_at").join(polls.select("ingested_at", "poll"), "ingested_at")
        .groupBy(key, "_state", F.floor(F.col("poll") / POLLS_PER_BLOCK).alias("_block"))
        .agg(F.bit_or(bit).alias("_seen"), F.min("ingested_at").alias("ingested_at")))
    row = F.xxhash64("_state", "ingested_at").alias("_row")
    first = broadcast_if_few(
        materialize(seen.groupBy(key, "_state").agg(F.min("ingested_at").alias("ingested_at")).select(row)), 8)
    states = (hashed.withColumn("_row", row).join(first, "_row", "left_semi")
              .select(F.col(key).alias("_key"), F.col("_state").alias("_hash"), F.struct(*content).alias("state"))
              .dropDuplicates(["_key", "_hash"]))
    # A resource's state can change only where one of its rows begins or ends.
    edges = F.bit_or(F.col("_seen").bitwiseXOR(F.shiftleft("_seen", 1))).over(Window.partitionBy(key, "_block"))
    places = seen.withColumn("_edges", F.col("_seen").bitwiseAND(edges)).withColumn("_place", F.explode(F.filter(
        F.sequence(F.lit(0), F.lit(POLLS_PER_BLOCK - 1)), lambda i: F.getbit("_edges", i) == 1)))
    timed = (places.select(key, "_state", (F.col("_block") * POLLS_PER_BLOCK + F.col("_place")).cast("int").alias("poll"))
             .join(polls, "poll")
             .join(states, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_state") == F.col("_hash"))))
    newest = F.max(F.struct("poll", "state", "ingested_at"))
    w = Window.partitionBy(key).orderBy("run_idx")
    kept = (timed.groupBy(key, "run_idx", "n_runs").agg(newest.alias("_b"))
            .withColumn("_before", F.lag("_b.state").over(w))
            .filter(~F.col("_b.state").eqNullSafe(F.col("_before"))))
    return kept.select(
        *[F.col("_b.ingested_at" if c == "ingested_at" else f"_b.state.{c}").alias(c) for c in log.columns],
        F.col("run_idx").alias("first_run"),
        F.coalesce(F.lead("run_idx").over(w) - 1, F.col("n_runs") - 1).cast("int").alias("last_run"))


def versions(log: DataFrame, key: str) -> DataFrame:
    """Type-2 versions of each resource of a whole log, as :func:`fleetscope.operators.state.versions` but without ``valid_to``.

    They come from the spans over all of the log's polls, so what is shuffled
    follows the changes of state, not the sightings.
    """
    return (spans(log, key, runs_from_log(log)).drop("first_run", "last_run")
            .withColumn("valid_from", F.col("ingested_at")))


def state_by_run(log: DataFrame, key: str, grid: DataFrame) -> DataFrame:
    """The state of each resource at each run after its first sighting.

    Output: the log's columns, with the poll that began the state as
    ``ingested_at``, plus ``run_idx``; one row per (key, run_idx).
    """
    return (materialize(spans(log, key, grid)).withColumn("run_idx", F.explode(F.sequence("first_run", "last_run")))
            .drop("first_run", "last_run"))


def at_day_ends(spans: DataFrame, grid: DataFrame) -> DataFrame:
    """The spans' states at the last run of each UTC day of ``grid``, as :func:`state_by_run` gives them."""
    ends = grid.groupBy(F.to_date("run")).agg(F.max("run_idx").alias("run_idx")).agg(F.collect_list("run_idx")).scalar()
    covered = F.array_intersect(F.sequence("first_run", "last_run"), ends)
    return spans.withColumn("run_idx", F.explode(covered)).drop("first_run", "last_run")


def at_runs(spans: DataFrame, runs: DataFrame, on: list[str]) -> DataFrame:
    """The spans' states at those of ``runs(*on, run_idx)`` that they cover, as rows with ``run_idx``; NULLs are equal."""
    named = runs.select(*[F.col(c).alias(f"_at_{c}") for c in on], "run_idx")
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_at_{c}")) for c in on])
    return (spans.join(named, same & F.col("run_idx").between(F.col("first_run"), F.col("last_run")))
            .drop("first_run", "last_run", *[f"_at_{c}" for c in on]))


def with_last_sighting(rows: DataFrame, log: DataFrame, key: str, grid: DataFrame, name: str) -> DataFrame:
    """``rows(key, run_idx, ..)`` with the time of the resource's newest row at each run as ``name``."""
    polls = broadcast_if_few(materialize(_polls(log.select("ingested_at").distinct(), grid)), GRID_ROW_BYTES)
    seen = (log.select(key, "ingested_at").join(polls.select("ingested_at", "run_idx"), "ingested_at")
            .groupBy(key, "run_idx").agg(F.max("ingested_at").alias("time"))
            .groupBy(F.col(key).alias("_id")).agg(F.collect_list(F.struct("run_idx", "time")).alias("_seen")))
    until = F.filter("_seen", lambda s: s["run_idx"] <= F.col("run_idx"))
    return (rows.join(seen, F.col(key).eqNullSafe(F.col("_id")))
            .withColumn(name, F.array_max(until)["time"]).drop("_id", "_seen"))


def attach_run_time(df: DataFrame, grid: DataFrame, name: str = "run") -> DataFrame:
    """Add the run timestamp for ``run_idx`` (the stored grid is broadcast after its rows are counted)."""
    g = broadcast_if_few(grid.select("run_idx", F.col("run").alias(name)), GRID_ROW_BYTES)
    return df.join(g, "run_idx", "inner")
