"""Approximate nearest neighbours by inner product on pruned proximity graphs.

Vectors are dealt to shards of bounded size, and each shard gets a directed graph.  To
place a vector, a greedy search through the graph proposes neighbours, and pruning keeps
those that no kept neighbour is much closer to, so edges point in different directions.
A query runs a beam search in every shard, and the best of all shards are its answer.

Equal vectors are one point of a graph: copies would link to each other alone, at distance
0, and hide what lies around them.  A point found stands for the ids of all its copies.

Inner products become distances by one more component, which gives all vectors of a
shard the same length and is zero in queries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailpipe.llm.hamming import usable
from tailpipe.sources.workdir import shared_dir

SHARD_VECTORS, QUERY_BLOCK = 4_096, 8_192
DEGREE, BUILD_BEAM, SEARCH_BEAM, RELAX = 32, 64, 128, 1.2
#: Vectors placed or searched for at once, and beam entries followed in each step.
BATCH, STRIDE = 256, 4
NEIGHBOURS, QUERY_EVERY = 20, 20


def beam_search(points: np.ndarray, edges: np.ndarray, entry: int, queries: np.ndarray, beam: int) -> np.ndarray:
    """The ``beam`` nearest points found for each query, nearest first; -1 where fewer were reached."""
    count, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((count, len(points) + 1), bool)
    seen[:, [entry, -1]] = True
    found = np.full((count, beam), -1)
    found[:, 0] = entry
    square = (points**2).sum(1)
    far = np.full((count, beam), np.inf, np.float32)
    far[:, 0] = square[entry] - 2 * queries @ points[entry]
    done = found < 0
    while not done.all():
        # the nearest entries not followed yet; a row without any follows its last one again, to no effect
        follow = np.argsort(done, axis=1, kind="stable")[:, :STRIDE]
        fresh = ~done[rows, follow]
        done[rows, follow] = True
        near = np.where(fresh[:, :, None], edges[found[rows, follow]], -1).reshape(count, -1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[rows, near]] = -1
        seen[rows, near] = True
        away = np.where(near >= 0, square[near] - 2 * np.einsum("qnd,qd->qn", points[near], queries), np.inf).astype(np.float32)
        found, far = np.concatenate([found, near], 1), np.concatenate([far, away], 1)
        done = np.concatenate([done, near < 0], 1)
        best = np.argsort(far, axis=1, kind="stable")[:, :beam]
        found, far, done = found[rows, best], far[rows, best], done[rows, best]
    return found


def prune(points: np.ndarray, of: np.ndarray, proposed: np.ndarray, relax: float = RELAX) -> np.ndarray:
    """Up to DEGREE of the ``proposed`` neighbours of each point, -1 for none."""
    rows = np.arange(len(of))[:, None]
    proposed = np.sort(np.where(proposed == of[:, None], -1, proposed), axis=1)
    proposed[:, 1:][proposed[:, 1:] == proposed[:, :-1]] = -1
    far = np.where(proposed >= 0, ((points[proposed] - points[of][:, None]) ** 2).sum(2), np.inf)
    order = np.argsort(far, axis=1, kind="stable")
    proposed, far = proposed[rows, order], far[rows, order]
    own = points[proposed]
    square = (own**2).sum(2)
    between = square[:, :, None] + square[:, None, :] - 2 * own @ own.transpose(0, 2, 1)
    open_, kept = proposed >= 0, np.full((len(of), DEGREE), -1)
    for place in range(DEGREE):
        some = open_.any(1)
        if not some.any():
            break
        next_ = np.argmax(open_, axis=1)
        kept[some, place] = proposed[np.arange(len(of)), next_][some]
        open_ &= relax**2 * between[np.arange(len(of)), next_] > far
        open_[np.arange(len(of)), next_] = False
    return kept


def build(points: np.ndarray, seed: int = 5) -> tuple[np.ndarray, int]:
    """Edges of the graph over ``points``, one row each, and the point where searches enter."""
    rng = np.random.default_rng(seed)
    entry = int(np.argmin(((points - points.mean(0)) ** 2).sum(1)))
    edges = np.full((len(points), DEGREE), -1)
    some = min(DEGREE // 2, len(points) - 1)
    edges[:, :some] = (np.arange(len(points))[:, None] + rng.integers(1, max(len(points), 2), (len(points), some))) % len(points)
    order = rng.permutation(len(points))
    for begin in range(0, len(order), BATCH):
        batch = order[begin : begin + BATCH]
        edges[batch] = prune(points, batch, np.concatenate([beam_search(points, edges, entry, points[batch], BUILD_BEAM), edges[batch]], 1))
        to, back = edges[batch].ravel(), np.repeat(batch, DEGREE)
        to, back = to[to >= 0], back[to >= 0]
        by = np.argsort(to, kind="stable")
        to, back = to[by], back[by]
        target, first, size = np.unique(to, return_index=True, return_counts=True)
        new = np.full((len(target), min(int(size.max(initial=0)), 2 * DEGREE)), -1)
        place = np.arange(len(to)) - np.repeat(first, size)
        fits = place < new.shape[1]
        new[np.repeat(np.arange(len(target)), size)[fits], place[fits]] = back[fits]
        for part in range(0, len(target), BATCH):
            own = target[part : part + BATCH]
            edges[own] = prune(points, own, np.concatenate([edges[own], new[part : part + BATCH]], 1))
    return edges, entry


def distinct(vectors: DataFrame, most: int) -> DataFrame:
    """Every different embedding once, with ``ids``, the rows' vec_ids in order up to the ``most``-th different one."""
    place = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    first = vectors.withColumn("place", place).where(F.col("place") <= most)
    return first.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))


def _best(query_ids: np.ndarray, found: np.ndarray, score: np.ndarray, ids: np.ndarray, ends: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """(query_id, vec_id, score) of the ``most`` best ids behind the points found for each query, without its own."""
    q, n = np.nonzero(found >= 0)
    point = found[q, n]
    size = np.diff(ends, prepend=0)[point]
    q, value = np.repeat(q, size), np.repeat(score[q, n], size)
    vec_id = ids[np.arange(len(q)) + np.repeat(ends[point] - np.cumsum(size), size)]
    other = vec_id != query_ids[q]
    q, value, vec_id = q[other], value[other], vec_id[other]
    order = np.lexsort((vec_id, -value, q))
    q = q[order]
    best = np.arange(len(q)) - np.searchsorted(q, q) < most
    return query_ids[q[best]], vec_id[order][best], value[order][best]


def _rows(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The vectors with the largest inner product with each query: query_id, rank from 1, vec_id, score.

    Both tables have vec_id and embedding.  A query does not find its own vec_id.  Equal scores go by
    vec_id.  Null and zero vectors and those with null or non-finite components take no part; all
    others have one length.  Queries get fewer rows when there are fewer vectors.
    """
    shared_dir(vectors.sparkSession)
    good = vectors.where(usable()).select(F.col("vec_id").cast("long"), "embedding")
    asked = queries.where(usable()).select(F.col("vec_id").cast("long").alias("query_id"), F.col("embedding").alias("query"))
    shards = max(1, -(-good.count() // SHARD_VECTORS))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))

    def index(table: pa.Table) -> pa.Table:
        rows = _rows(table["embedding"])
        square = (rows**2).sum(1)
        points = np.concatenate([rows, np.sqrt(np.maximum(square.max() - square, 0))[:, None]], 1).astype(np.float32)
        edges, entry = build(points)
        ids = table["ids"].combine_chunks()
        packed = [ids.flatten().to_numpy().tobytes(), np.cumsum(ids.value_lengths().to_numpy(), dtype=np.int64).tobytes(), rows.tobytes(), points.tobytes(), edges.astype(np.int32).tobytes()]
        return pa.table({"shard": table["shard"][:1], "entry": pa.array([entry], pa.int32()), "parts": pa.array([packed], pa.list_(pa.binary()))})

    graphs = (
        # a query's own id may be among those of a vector, hence one more
        distinct(good, neighbours + 1)
        .withColumn("shard", F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards)).cast("int"))
        .groupBy("shard")
        .applyInArrow(index, "shard int, entry int, parts array<binary>")
        .checkpoint()
    )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[np.ndarray] = []
        if left.num_rows and right.num_rows:
            ids, ends, rows, points, edges = left["parts"][0].as_py()
            ids, ends = np.frombuffer(ids, np.int64), np.frombuffer(ends, np.int64)
            rows, points = np.frombuffer(rows).reshape(len(ends), -1), np.frombuffer(points, np.float32).reshape(len(ends), -1)
            edges = np.frombuffer(edges, np.int32).reshape(len(ends), -1)
            asked_ids, wanted = right["query_id"].to_numpy(), _rows(right["query"])
            for begin in range(0, len(wanted), BATCH):
                query, own = wanted[begin : begin + BATCH], asked_ids[begin : begin + BATCH]
                found = beam_search(points, edges, left["entry"][0].as_py(), np.pad(query, ((0, 0), (0, 1))).astype(np.float32), SEARCH_BEAM)
                out.append(_best(own, found, np.einsum("qnd,qd->qn", rows[found], query), ids, ends, neighbours))
        columns = [np.concatenate(c) for c in zip(*out)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    dealt = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")).select("*", every)
    found = (
        graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .groupBy("shard", "block")
        .cogroup(dealt.groupBy("shard", "block"))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every one whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
