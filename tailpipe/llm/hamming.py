"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

A rotation is learnt that turns vectors into 64 balanced bits.  Each table groups the
vectors by a few of the bits, and vectors that meet in a table are compared by the
cosine of the original vectors.  A pair is counted in the first table where it meets.

Equal vectors are one point with a number of copies.  Points much closer to the mean than
the others say little by their bits; those few are compared with all that can be near them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailpipe.llm.components import components
from tailpipe.sources.workdir import shared_dir

THRESHOLD = 0.95
#: The rotation is learnt from at most so many vectors, in so many rounds.
SAMPLE_VECTORS, ROUNDS = 4_096, 50
#: Chance that a pair just at the threshold meets in no table.
MISS = 0.005
#: With more tables than this, each uses fewer bits instead; without any bits, all vectors are compared.
MOST_TABLES = 256
#: The tables serve all points but those closer to the mean than this part of what all but one in so many keep.
CENTRAL, ONE_IN = 0.9, 1_000
#: Vectors that a table should put together by chance, and vectors compared with as many in one task.
BUCKET, BLOCK = 256, 2_048


def usable(column: str = "embedding") -> Column:
    """Whether a vector is not null, has only finite components and is not zero."""
    x = F.col(column)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(x, lambda v: v != 0), F.lit(False))


def unit(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def rotation(sample: np.ndarray, bits: int = 64, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection under which the signs of a vector are its bits.

    Alternates between the signs of the rotated principal components and the rotation
    that brings the components closest to them.  Vectors shorter than ``bits`` repeat
    their components under further rotations.
    """
    rng = np.random.default_rng(seed)
    mean = sample.mean(0)
    _, _, axes = np.linalg.svd(sample - mean, full_matrices=False)
    parts, made = [], 0
    while made < bits:
        axis = axes[: bits - made].T
        points = (sample - mean) @ axis
        turn = np.linalg.qr(rng.normal(size=(axis.shape[1],) * 2))[0]
        for _ in range(ROUNDS):
            left, _, right = np.linalg.svd(np.where(points @ turn >= 0, 1.0, -1.0).T @ points)
            turn = (left @ right).T
        parts.append(axis @ turn)
        made += axis.shape[1]
    return mean, np.concatenate(parts, 1)


def widest_angle(threshold: float, shortest: float) -> float:
    """The largest angle, seen from the mean, of two unit vectors with a cosine of ``threshold``.

    Both are at least ``shortest`` away from the mean; the closer they are to it, the wider the angle.
    """
    apart = math.sqrt(max(2 - 2 * threshold, 0))
    return 2 * math.asin(min(1, apart / (2 * shortest))) if shortest > 0 else math.pi


def usual_distance(distances: np.ndarray) -> float:
    """A distance from the mean that only a few outliers fall short of."""
    return CENTRAL * float(np.sort(distances)[min(1 + len(distances) // ONE_IN, len(distances) - 1)])


def tables_for(count: int, angle: float, seed: int = 11) -> np.ndarray:
    """A mask of the bits each table uses: more for more vectors, in as many tables as the miss chance asks for."""
    width = min(48, max(6, round(math.log2(max(count, 2) / BUCKET))))
    same = 1 - angle / math.pi
    while width and (1 - same**width) ** MOST_TABLES > MISS:
        width -= 1
    tables = math.ceil(math.log(MISS) / math.log1p(-(same**width))) if width and same < 1 else 1
    rng = np.random.default_rng(seed)
    return np.array([sum(1 << int(bit) for bit in rng.permutation(64)[:width]) for _ in range(tables)], np.uint64).view(np.int64)


def _compare(ids, copies, vectors, codes, side, earlier: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Vectors linked to each point that met it in no ``earlier`` table, and a label that is equal where those links connect."""
    links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for begin in range(0, len(ids), 256):
        close = vectors[begin : begin + 256] @ vectors.T >= threshold
        i, j = np.nonzero(close)
        i += begin
        keep = ids[i] != ids[j]
        if side is not None:
            keep &= side[i] != side[j]
        i, j = i[keep], j[keep]
        for mask in earlier:
            new = (codes[i] ^ codes[j]) & mask != 0
            i, j = i[new], j[new]
        links += np.bincount(i, copies[j], len(ids)).astype(np.int64)
        for row in np.unique(i):
            mine = np.append(label[j[np.searchsorted(i, row) : np.searchsorted(i, row, "right")]], label[row])
            if mine.min() != mine.max():
                label[np.isin(label, mine)] = mine.min()
    return links, label


def near_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id, kept.

    Vectors whose cosine is at least ``threshold`` are linked; component_id is the smallest
    vec_id that links reach.  Null and zero vectors and those with null or non-finite components
    link with nothing, nor do rows without a vec_id.  Every row is a vector of its own, also where
    vec_ids repeat.  All usable vectors have one length.
    """
    shared_dir(vectors.sparkSession)
    vec_id = F.col("vec_id").cast("long")
    every = vectors.select(vec_id.alias("vec_id"), F.when(vec_id.isNotNull() & usable(), F.col("embedding")).alias("embedding"))
    equal = every.where("embedding IS NOT NULL").groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    points = equal.select(F.monotonically_increasing_id().alias("point"), "vec_id", "copies", "embedding").checkpoint()
    count = points.count()
    if not count:
        return every.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = points.orderBy(F.xxhash64("vec_id"), "vec_id", "embedding").limit(SAMPLE_VECTORS).toArrow()
    some = unit(sample["embedding"].combine_chunks())
    mean, turn = rotation(some)
    usual = usual_distance(np.linalg.norm(some - mean, axis=1))
    masks = tables_for(count, widest_angle(threshold, usual))
    reach = usual + math.sqrt(max(2 - 2 * threshold, 0)) + 1e-6

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                centred = unit(batch.column("embedding")) - mean
                codes = np.packbits(centred @ turn >= 0, axis=1, bitorder="little").view("<i8").ravel()
                distance = np.linalg.norm(centred, axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes), pa.array(distance)], [*batch.schema.names, "code", "distance"])

    kind = points.schema["embedding"].dataType.simpleString()
    coded = points.mapInArrow(encode, f"point long, vec_id long, copies long, embedding {kind}, code long, distance double")
    found = _met_in_tables(coded.where(F.col("distance") >= usual), masks, threshold)
    found = found.union(_near_central(coded.where(F.col("distance") <= reach), usual, threshold)).checkpoint()
    reached = components(found.select("vec_id", "to")).withColumnRenamed("id", "vec_id")
    links = found.groupBy("point").agg(F.sum("links").alias("links"))
    about = (
        points.join(links, "point", "left")
        .join(reached, "vec_id", "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "vec_id").alias("component"))
    )
    component = F.coalesce("component", "vec_id")
    return every.join(about, "embedding", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")
    )


FOUND = "point long, vec_id long, links long, to long"


def _found(rows: pa.Table, side: np.ndarray | None, earlier: np.ndarray, threshold: float, counts: np.ndarray | None = None) -> pa.Table:
    """Rows of FOUND for the links among ``rows``; a row outside ``counts`` connects others but its own links are not counted."""
    ids, points = rows["vec_id"].to_numpy(), rows["point"].to_numpy()
    vectors = unit(rows["embedding"].combine_chunks())
    links, label = _compare(points, rows["copies"].to_numpy(), vectors, rows["code"].to_numpy(), side, earlier, threshold)
    some = links > 0
    if counts is not None:
        links[~counts] = 0
    return pa.table({"point": points[some], "vec_id": ids[some], "links": links[some], "to": ids[label][some]})


def _met_in_tables(coded: DataFrame, masks: np.ndarray, threshold: float) -> DataFrame:
    """Links between points that share the bits of a table."""
    tables = F.posexplode(F.array(*(F.lit(int(m)).cast("long") for m in masks))).alias("table", "mask")
    met = coded.select("*", tables).withColumn("key", F.col("code").bitwiseAND(F.col("mask"))).drop("mask", "distance")
    sizes = met.groupBy("table", "key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"), F.count("*").alias("size")).where("size > 1")
    dealt = (
        met.join(sizes.drop("size"), ["table", "key"])
        .withColumn("block", F.pmod(F.xxhash64("point"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
    )

    def compare(rows: pa.Table) -> pa.Table:
        side = rows["block"].to_numpy()
        apart = side if side.min() < side.max() else None
        if apart is None and rows["low"][0].as_py() != rows["high"][0].as_py():
            rows = rows.slice(0, 0)
            return pa.table({"point": rows["point"], "vec_id": rows["vec_id"], "links": rows["point"], "to": rows["vec_id"]})
        return _found(rows, apart, masks[: rows["table"][0].as_py()], threshold)

    return dealt.groupBy("table", "key", "low", "high").applyInArrow(compare, FOUND)


def _near_central(coded: DataFrame, usual: float, threshold: float) -> DataFrame:
    """Links of the points closer to the mean than ``usual``, compared block by block with all of ``coded``."""
    central = F.col("distance") < usual
    few, all_ = coded.agg(F.count_if(central), F.count("*")).first()
    blocks, pieces = math.ceil(few / BLOCK), math.ceil(all_ / BLOCK)
    if not few:
        return coded.sparkSession.createDataFrame([], FOUND)
    deal = lambda parts: F.pmod(F.xxhash64("point"), F.lit(parts)).cast("int")
    each = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    asked = coded.where(central).withColumns({"asks": F.lit(True), "block": deal(blocks)}).withColumn("piece", each(pieces))
    others = coded.withColumns({"asks": F.lit(False), "piece": deal(pieces)}).withColumn("block", each(blocks))

    def compare(rows: pa.Table) -> pa.Table:
        asks = rows["asks"].to_numpy()
        # two central points ask for each other, so each counts its links where it asks
        return _found(rows, asks, np.zeros(0, np.int64), threshold, asks | (rows["distance"].to_numpy() >= usual))

    return asked.unionByName(others).groupBy("block", "piece").applyInArrow(compare, FOUND)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.95 or more."""
    return near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding"))
