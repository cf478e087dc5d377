"""Approximate nearest neighbours by inner product, over sharded graphs.

Vectors are dealt over shards. In each shard, greedy searches propose
neighbours for every vector, and relaxed pruning keeps those that no kept
neighbour is much nearer to, so a few edges lead in all directions. These edges
follow the vectors' directions alone. A query walks each shard's graph with a
beam of its best candidates by inner product, so lengths count, and starts at
the longest vectors too.

Shards grow with the square root of the table, and so does their number: the
work of a query grows much slower than the table.

Equal vectors stand in a graph once, with as many of their ids as a result can
hold.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.llm.common import slices, stored, table

NEIGHBOURS = 20
MIN_SHARD = 4096
SHARD_GROWTH = 32  # vectors in a shard for each unit of the square root of their number
QUERY_BLOCK = 512
BATCH = 256
MAX_MARKS = 1 << 26  # points marked as seen at once, over all queries of a batch
DEGREE = 32
BUILD_BEAM = 32
SEARCH_BEAM = 128
STARTS = 16
LONGEST = 32  # one in so many vectors, the longest ones, is a start too
RELAXATION = 1.2
STEP = 4  # candidates whose edges a search follows at once


def beam_search(points: np.ndarray, edges: np.ndarray, starts: np.ndarray, queries: np.ndarray,
                width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` points with the largest inner products found for each query, best first, with those products negated.

    Missing results are -1 at infinity.
    """
    n, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((n, len(points) + 1), dtype=bool)
    seen[:, -1] = True  # stands for a missing edge
    found = np.full((n, width), -1)
    far = np.full((n, width), np.inf, dtype=np.float32)
    followed = np.ones((n, width), dtype=bool)
    fresh = np.broadcast_to(starts, (n, len(starts)))
    while True:
        new = ~seen[rows, fresh]
        seen[rows, fresh] = True
        distance = np.where(new, -(points[fresh] @ queries[:, :, None])[:, :, 0], np.inf).astype(np.float32)
        found, far = np.hstack([found, np.where(new, fresh, -1)]), np.hstack([far, distance])
        followed = np.hstack([followed, ~new])
        order = np.argsort(far, axis=1, kind="stable")[:, :width]
        found, far, followed = found[rows, order], far[rows, order], followed[rows, order]
        if followed.all():
            return found, far
        best = np.argsort(followed, axis=1, kind="stable")[:, :STEP]
        ahead = np.where(followed[rows, best], -1, found[rows, best])
        followed[rows, best] = True
        fresh = np.where(ahead[:, :, None] < 0, -1, edges[ahead]).reshape(n, -1)
        # the same point reached over two edges counts once
        fresh = np.sort(fresh, axis=1)
        fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = -1


def prune(points: np.ndarray, of: np.ndarray, candidates: np.ndarray, relaxation: float) -> np.ndarray:
    """Up to DEGREE diverse neighbours for each of the points ``of``, from rows of candidates (-1: none)."""
    rows = np.arange(len(of))
    near = points[candidates]
    away = near - points[of][:, None, :]
    distance = np.einsum("qkd,qkd->qk", away, away)
    open_ = (candidates >= 0) & (candidates != of[:, None])
    square = np.einsum("qkd,qkd->qk", near, near)
    between = square[:, :, None] + square[:, None, :] - 2 * near @ near.transpose(0, 2, 1)
    kept = np.full((len(of), DEGREE), -1)
    for slot in range(DEGREE):
        pick = np.where(open_, distance, np.inf).argmin(axis=1)
        some = open_[rows, pick]
        if not some.any():
            break
        kept[some, slot] = candidates[some, pick[some]]
        open_ &= relaxation ** 2 * between[rows, pick] > distance
        open_[rows, pick] = False
    return kept


def with_reverse(points: np.ndarray, edges: np.ndarray, relaxation: float) -> np.ndarray:
    """The edges with one back for each of them, pruned again."""
    source, to = np.repeat(np.arange(len(points)), DEGREE), edges.ravel()
    source, to = np.unique(np.stack([np.append(source, to), np.append(to, source)])[:, np.tile(to >= 0, 2)], axis=1)
    away = points[source] - points[to]
    order = np.lexsort((np.einsum("kd,kd->k", away, away), source))
    source, to = source[order], to[order]
    place = np.arange(len(source)) - np.searchsorted(source, source)
    near = place < 2 * DEGREE
    candidates = np.full((len(points), 2 * DEGREE), -1)
    candidates[source[near], place[near]] = to[near]
    return np.vstack([prune(points, np.arange(at, min(at + 256, len(points))), candidates[at:at + 256], relaxation)
                      for at in range(0, len(points), 256)])


def batch_size(points: int) -> int:
    """How many searches over so many points run at once."""
    return max(1, min(BATCH, MAX_MARKS // points))


def build_graph(vectors: np.ndarray) -> dict:
    """The graph of a shard's vectors, none of them zero: edges (-1: none) and where searches start."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    points = (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)
    n, random = len(points), np.random.default_rng(0)
    edges = random.integers(0, n, (n, DEGREE))
    central = (points @ points.mean(axis=0)).argmax()
    starts = np.unique(np.append(central, random.choice(n, min(n, STARTS - 1), replace=False)))
    size = batch_size(n)
    for relaxation in (1.0, RELAXATION):
        order = random.permutation(n)
        for at in range(0, n, size):
            batch = order[at:at + size]
            found, _ = beam_search(points, edges, starts, points[batch], BUILD_BEAM)
            edges[batch] = prune(points, batch, np.hstack([found, edges[batch]]), relaxation)
        edges = with_reverse(points, edges, relaxation)
    longest = np.argsort(-np.linalg.norm(comparable(vectors), axis=1), kind="stable")[:n // LONGEST + 1]
    return {"vectors": vectors, "edges": edges.astype(np.int32), "starts": np.union1d(starts, longest)}


def comparable(vectors: np.ndarray) -> np.ndarray:
    """The vectors on a common scale that 32 bits can hold."""
    return (vectors / np.abs(vectors).max().astype(np.float64)).astype(np.float32)


def walk(graph: dict, queries: np.ndarray, width: int) -> np.ndarray:
    """The places of the ``width`` vectors with the largest inner products found for each query (-1: none)."""
    points, size = comparable(graph["vectors"]), batch_size(len(graph["vectors"]))
    # a query's own length doesn't change the order
    aimed = (queries / np.abs(queries).max(axis=1, keepdims=True).astype(np.float64)).astype(np.float32)
    return np.vstack([beam_search(points, graph["edges"], graph["starts"], aimed[at:at + size], width)[0]
                      for at in range(0, len(aimed), size)])


def usable(column: str) -> str:
    """SQL for vectors that take part: not null or zero, all components finite."""
    return (f"{column} is not null and forall({column}, x -> x is not null and not isnan(x) and "
            f"abs(x) < double('infinity')) and exists({column}, x -> x <> 0)")


def build_index(vectors: DataFrame, most: int = NEIGHBOURS, shard: int | None = None) -> DataFrame:
    """One row ``(dimension, shard, graph)`` for each shard of ``vectors(vec_id, embedding)``.

    Every usable vector with an id is indexed; repeated rows count once. A
    graph serves searches for up to ``most`` neighbours. ``shard`` is about how
    many vectors share a graph; by default it follows their number.
    """
    place = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = stored(vectors.select("vec_id", "embedding").filter(usable("embedding")).filter("vec_id is not null")
                      .withColumn("place", place).filter(F.col("place") <= most + 1)
                      .groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")), "vectors")
    total = distinct.count()
    shards = -(-total // (shard or max(MIN_SHARD, int(SHARD_GROWTH * total ** 0.5)))) or 1

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        graph = build_graph(np.stack(rows["embedding"].to_list())) | {"ids": rows["ids"].to_list()}
        return pd.DataFrame({"dimension": [key[0]], "shard": [key[1]], "graph": [pickle.dumps(graph)]})

    dealt = distinct.withColumn("dimension", F.size("embedding")).withColumn(
        "shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int"))
    # A fixed number of partitions stays as it is: few bytes make much work here.
    dealt = dealt.repartition(2 * shards, "dimension", "shard")
    return stored(dealt.groupBy("dimension", "shard").applyInPandas(build, "dimension int, shard int, graph binary"),
                  "graphs")


def search(index: DataFrame, queries: DataFrame, most: int = NEIGHBOURS) -> DataFrame:
    """The ``most`` vectors with the largest inner products found for each of ``queries(vec_id, embedding)``.

    Returns ``(query_id, rank, vec_id, score)`` with ranks from 1, ties to the
    smaller id. A query doesn't find the vector with its own id, nor vectors
    of another dimension; unusable queries find nothing. Of queries with the
    same id, the one with the least vector is asked; an id that has several
    vectors is found once, by its best. Without queries or vectors the result
    is empty.
    """
    asked = (queries.select("vec_id", "embedding").filter(usable("embedding")).groupBy("vec_id")
             .agg(F.min("embedding").alias("embedding")).withColumn("dimension", F.size("embedding")))
    blocks = -(-asked.count() // QUERY_BLOCK) or 1
    asked = (asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
             .groupBy("dimension", "block").agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries")))
    # Every block of queries goes to every shard of its dimension.
    pairs = (asked.join(index.groupBy("dimension").agg(F.collect_list("shard").alias("shards")), "dimension")
             .select("dimension", "queries", F.explode("shards").alias("shard")).join(index, ["dimension", "shard"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            graph = pickle.loads(batch.column("graph")[0].as_py())
            asked_here = batch.column("queries")[0].values
            own = asked_here.field("vec_id").to_pylist()
            vectors = np.stack(asked_here.field("embedding").to_numpy(zero_copy_only=False)).astype(np.float64)
            query_ids, vec_ids, scores = [], [], []
            for query, vector, found in zip(own, vectors, walk(graph, vectors, max(SEARCH_BEAM, 2 * most))):
                hits, best = found[found >= 0], {}
                for product, hit in zip((graph["vectors"][hits].astype(np.float64) * vector).sum(axis=1), hits):
                    for i in graph["ids"][hit]:
                        if i != query:
                            best[int(i)] = max(float(product), best.get(int(i), -np.inf))
                results = sorted((-product, i) for i, product in best.items())[:most]
                query_ids += [query] * len(results)
                scores += [-p for p, _ in results]
                vec_ids += [i for _, i in results]
            yield pa.RecordBatch.from_arrays([pa.array(query_ids, pa.int64()), pa.array(vec_ids, pa.int64()),
                                              pa.array(scores, pa.float64())], ["query_id", "vec_id", "score"])

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (pairs.select("queries", "graph").mapInArrow(run, "query_id long, vec_id long, score double")
            .groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", rank).filter(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = table(spark, base, "embeddings")
    return search(build_index(vectors), vectors.filter("vec_id % 20 = 0"))
