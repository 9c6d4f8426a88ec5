"""Mixing sources to target weights, by DataFrame functions alone.

The words of each source, document after document, are packed into blocks of a
fixed number of words.  The mix has output slots of one block each: a source
gets as many as its target needs, and every slot is dealt to an output shard at
random, so a shard's counts by source are a multinomial draw given the totals.
A source's slots run through its blocks in a pseudorandom order that is a
permutation of the block numbers, so no block comes up again before all others
have.  Slots and documents meet by block number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailpipe.llm.own_ids import own_ids
from tailpipe.sources.workdir import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
#: A word with the white space after it, and for the first one before it: end to end they are the text.
SPACED_WORD = rf"[\x20\x09-\x0D]*{WORD}[\x20\x09-\x0D]*"
#: Weights of the sources in code-point order, repeating; null is the last source.
WEIGHTS = (3, 1, 2)
#: Size of the mix as a share of all words, and how often a source may be repeated.
MIX_SHARE, MAX_REPEATS = 1.5, 2.0
BLOCK_WORDS = 64
SHARD_BLOCKS = 16_384
#: Documents summed in one task when words are numbered along a source.
RUN_DOCUMENTS = 4_096
#: Slots made from one row.
SLOT_RUN = 8_192
#: Larger than any source's number of blocks has as a factor, so multiplying by one of them permutes the numbers.
PRIMES = (2_147_483_647, 2_147_483_629, 2_147_483_587, 2_147_483_579)


def _source_key(source: str) -> Column:
    return F.when(F.col(source).isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), F.col(source).cast("string")))


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = MIX_SHARE, repeats: float = MAX_REPEATS) -> DataFrame:
    """One row per source: ``source_key``, ``source_size`` and ``target``, both in words.

    ``sizes`` has source_key and size.  Targets follow the weights, but none is
    above ``repeats`` times its source's size: what a source cannot take is shared
    among the others by weight, until no target is above.  An empty source gets 0.
    """
    totals = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source_key") == "-", "source_key")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(in_order) - 1) % len(weights) + 1)
    most = F.col("source_size") * F.lit(repeats)
    full = Window.orderBy(F.col("most") / F.col("weight"), "source_key")
    before, everything = full.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    heavy = F.sum("weight").over(full.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # by rising room per unit of weight: once one source has room for its share, so have all after it
    level = (
        totals.withColumn("weight", weight.cast("double"))
        .withColumn("most", most)
        .withColumn("level", left / heavy)
        .withColumn("fits", F.col("level") * F.col("weight") <= F.col("most"))
        .withColumn("level", F.min(F.when(F.col("fits"), F.struct(F.col("most") / F.col("weight"), "source_key", "level"))).over(everything)["level"])
    )
    return level.select(
        "source_key",
        "source_size",
        F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target"),
    )


def numbered(sizes: DataFrame) -> DataFrame:
    """``sizes`` with ``first``: how many words of the same source come before the document's.

    Sums run over short runs of documents and then over runs, so no task gets a whole source.
    """
    runs = max(1, sizes.count() // RUN_DOCUMENTS)
    dealt = sizes.withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(runs)))
    along = Window.partitionBy("source_key", "run").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    starts = dealt.groupBy("source_key", "run").agg(F.sum("size").alias("words")).select(
        "source_key",
        "run",
        (F.sum("words").over(Window.partitionBy("source_key").orderBy("run")) - F.col("words")).alias("run_first"),
    )
    return (
        dealt.withColumn("first", F.sum("size").over(along) - F.col("size"))
        .join(starts, ["source_key", "run"])
        .withColumn("first", F.col("first") + F.col("run_first"))
        .drop("run", "run_first")
    )


def slots(targets: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """Every block of the mix: source_key, block and the output shard it is dealt to."""
    blocks = F.ceil(F.col("source_size") / block_words)
    planned = targets.where("source_size > 0").select(
        "source_key",
        blocks.alias("blocks"),
        F.least(F.round(F.col("target") / F.col("source_size") * blocks), F.floor(F.lit(MAX_REPEATS) * blocks)).cast("long").alias("n"),
        F.sum("target").over(Window.partitionBy(F.lit(0))).alias("mix_size"),
    ).where("n > 0")
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    each = (
        planned.withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / SLOT_RUN))))
        .repartition(tasks, "source_key", "run")
        .withColumn(
            "slot",
            F.explode(F.sequence(F.col("run") * SLOT_RUN, F.least((F.col("run") + 1) * SLOT_RUN, F.col("n")) - 1)),
        )
    )
    by = F.element_at(F.array(*map(F.lit, PRIMES)), F.pmod(F.xxhash64("source_key", F.lit(seed)), F.lit(len(PRIMES))).cast("int") + 1)
    shift = F.pmod(F.xxhash64("source_key", F.lit(seed + 1)), F.col("blocks"))
    turned = (F.col("slot") % F.col("blocks")).cast("decimal(18,0)") * by.cast("decimal(10,0)") + shift.cast("decimal(18,0)")
    shards = F.greatest(F.lit(1), F.ceil(F.col("mix_size") / (block_words * SHARD_BLOCKS)))
    return each.select(
        "source_key",
        (turned % F.col("blocks").cast("decimal(18,0)")).cast("long").alias("block"),
        F.pmod(F.xxhash64("source_key", "slot", F.lit(seed)), shards).alias("shard"),
    )


def draw(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """What the mix takes of every document.

    ``docs`` has doc_id, source and text.  One row each: doc_id, source_key, size
    (words), source_size, target and ``pieces``, the runs of words taken, in order:
    word (from 0), words, shards (one entry for each time the run is taken).  A null
    or empty text has size 0 and no pieces; repeated rows count as documents of their
    own; an empty table gives an empty result.  The same input and seed give the same mix.
    """
    shared_dir(docs.sparkSession)
    sizes = docs.select(
        "doc_id", _source_key("source").alias("source_key"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    ).checkpoint()
    targets = source_targets(sizes).checkpoint()
    taken = slots(targets, block_words, seed).groupBy("source_key", "block").agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    end, start = F.col("first") + F.col("size"), F.col("block") * block_words
    spread = (
        numbered(sizes.where("size > 0"))
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("first") / block_words), F.floor((end - 1) / block_words))))
        .withColumn("word", F.greatest(start, F.col("first")) - F.col("first"))
        .withColumn("words", F.least(start + block_words, end) - F.col("first") - F.col("word"))
    )
    pieces = (
        # the planner's estimate of taken leaves out that slots multiply, so rule out a broadcast
        spread.join(taken.hint("merge"), ["source_key", "block"], "left")
        .groupBy("doc_id", "source_key", "size", "first")
        .agg(F.sort_array(F.collect_list(F.when(F.col("shards").isNotNull(), F.struct("word", "words", "shards")))).alias("pieces"))
        .drop("first")
    )
    empty = sizes.where("size = 0").withColumn("pieces", F.array().cast(pieces.schema["pieces"].dataType))
    return pieces.unionByName(empty).join(targets, "source_key")


def mixed(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The mix as documents: the columns of ``docs``, with text the words taken and the white space around them.

    A document taken whole has its text unchanged.  One with runs taken twice gives a second row holding those; one of
    which nothing is taken gives none.  n_chars, if there, is the new text's length.
    Every row is a document of its own, also where doc_ids repeat or are null.
    """
    # documents stay in one column, so that theirs cannot clash with those made here
    own = own_ids(docs)
    plan = draw(own.select(F.col("id").alias("doc_id"), "row.source", "row.text"), block_words, seed).where(F.size("pieces") > 0)
    rows = (
        own.join(plan.select(F.col("doc_id").alias("id"), "pieces"), "id")
        .withColumn("words", F.regexp_extract_all("row.text", F.lit(SPACED_WORD), F.lit(0)))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.array_max(F.transform("pieces", lambda p: F.size(p["shards"]))))))
    )
    chosen = F.filter("pieces", lambda p: F.size(p["shards"]) >= F.col("copy"))
    text = F.array_join(F.flatten(F.transform(chosen, lambda p: F.slice("words", p["word"].cast("int") + 1, p["words"].cast("int")))), "")
    made = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        made["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return rows.select("row", text.alias("text")).select(*(made.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the mix takes of every document, beside its own size and its source's size and target."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    words_taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["words"] * F.size(p["shards"]))
    return draw(docs).select("doc_id", "size", "source_size", "target", words_taken.alias("taken"))
