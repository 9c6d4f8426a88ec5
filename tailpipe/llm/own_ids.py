"""An id of its own for every document, also where doc_ids repeat or are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailpipe.sources.workdir import shared_dir

#: Bits that monotonically_increasing_id leaves for the place within a partition.
PLACE_BITS = 33


def own_ids(docs: DataFrame) -> DataFrame:
    """``id``, a long that no other row has, and ``row``, all columns of ``docs``.

    Where every doc_id is there once, it is the id.  Otherwise rows are numbered in order of
    doc_id, null last, then the text's digest and the other columns, and stored with their numbers.
    """
    shared_dir(docs.sparkSession)
    packed = docs.select(F.col("doc_id").cast("long").alias("id"), F.struct(*docs.columns).alias("row"))
    if packed.groupBy("id").count().where("id IS NULL OR count > 1").isEmpty():
        return packed
    rest = [F.col("row")[c] for c in docs.columns if c not in ("doc_id", "text")]
    in_order = packed.select("row").orderBy(F.col("row.doc_id").asc_nulls_last(), F.md5("row.text"), *rest)
    stored = in_order.withColumn("at", F.monotonically_increasing_id()).checkpoint().withColumn("part", F.shiftright("at", PLACE_BITS))
    # one row for each partition
    sizes = stored.groupBy("part").agg(F.count("*").alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    place = F.col("at").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return stored.join(F.broadcast(before), "part").select((F.col("before") + place).alias("id"), "row")
