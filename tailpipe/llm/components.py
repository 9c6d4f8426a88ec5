"""Connected components of a graph given by its edges, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailpipe.sources.workdir import shared_dir


def _hung_on_least(edges: DataFrame) -> DataFrame:
    """For every node, hangs its larger neighbours on the smallest of its neighbours and itself."""
    both = edges.union(edges.select("lo", "hi"))
    least = both.groupBy("hi").agg(F.min("lo").alias("least")).select("hi", F.least("hi", "least").alias("least"))
    return both.where("lo > hi").join(least, "hi").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))


def _smaller_on_least(edges: DataFrame) -> DataFrame:
    """For every node, hangs it and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = edges.join(least, "hi").where("lo > least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return moved.union(least.select("hi", F.col("least").alias("lo")))


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in the two columns of ``edges``: the smallest id reachable.

    Alternates two steps that hang nodes on their smallest neighbour until every
    component is a star around its smallest id; no step gathers a node's neighbours
    in one place.  Loops, repeated edges and edges with a null end are ignored.
    """
    shared_dir(edges.sparkSession)
    a, b = edges.columns
    now = (
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .distinct()
        .checkpoint()
    )
    known = None
    while True:
        # a star forest has every node once as hi, and no centre among them; the two steps leave it as it is
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if seen == known or not seen[0]:
            break
        known = seen
        now = _smaller_on_least(_hung_on_least(now)).distinct().checkpoint()
    centres = now.select(F.col("lo").alias("id")).distinct().withColumn("component", F.col("id"))
    return now.select(F.col("hi").alias("id"), F.col("lo").alias("component")).union(centres)
