"""How far the sources of each language differ in the words they use.

Every term of a language is a column: the number of times each source has it.  Equal columns
are merged and sorted, so that the counts of a source form long runs of equal values.  Each
source is run-length encoded; two sources are compared run by run, where the runs of both
overlap, and what one such piece adds is multiplied by its length.  All arithmetic is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailpipe.sources.workdir import shared_dir

#: Probabilities are whole numbers out of so many.
UNIT = 1_000_000_000
#: A language keeps the terms that so many of its documents have.
LEAST_DOCUMENTS = 3
#: Terms listed for every source.
TOP_TERMS = 200
#: Terms that a task holds before it passes their counts on.
HELD_TERMS = 200_000
#: Numbers in the table of counts that is run-length encoded at once.
BLOCK_CELLS = 2_000_000

#: A-Z become a-z, other bytes below 128 white space; all others belong to letters.
LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, times, documents), a term in several rows if several tasks have it.

    Terms are runs of letters A-Z, lower-cased, and characters beyond ASCII.
    """
    schema = pa.schema([("lang", "string"), ("source", "string"), ("term", "string"), ("times", "int64"), ("documents", "int64")])

    def counted(held: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, documents) in held.items():
            terms = list(times)
            columns = [pa.array(terms, pa.binary()).cast("string"), pa.array(times.values()), pa.array([documents[t] for t in terms])]
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), *columns], schema=schema)
        held.clear()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                if words := text.translate(LETTERS).split():
                    times, documents = held.setdefault((lang, source), (Counter(), Counter()))
                    times.update(words)
                    documents.update(set(words))
            if sum(len(times) for times, _ in held.values()) > HELD_TERMS:
                yield from counted(held)
        yield from counted(held)

    texts = docs.select("lang", "source", F.col("text").cast("binary"))
    return texts.mapInArrow(run, "lang string, source string, term string, times long, documents long")


def kept_terms(docs: DataFrame) -> DataFrame:
    """(lang, term, column): the terms that enough documents of a language have, with the count of every source that has them."""
    counts = term_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source")
    counts = counts.agg(F.sum("times").alias("times"), F.sum("documents").alias("documents"))
    # as many entries as the language has sources
    terms = counts.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "times"))).alias("column"), F.sum("documents").alias("documents"))
    return terms.where(F.col("documents") >= LEAST_DOCUMENTS).drop("documents")


def probability(times: Column | str, total: Column | str, terms: Column | str) -> Column:
    """1 + floor(UNIT * (times + 1) / (total + terms)), exact however large the counts are."""
    whole = lambda c: (F.col(c) if isinstance(c, str) else c).cast("decimal(27,0)")
    return F.call_function("div", (whole(times) + 1).cast("decimal(28,0)") * F.lit(UNIT).cast("decimal(10,0)"), whole(total) + whole(terms)) + 1


def difference(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / q)"""
    return F.call_function("div", (p - q) * (p - q), q)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length code of a series: the value of every run, and where it ends."""
    ends = np.append(np.flatnonzero(values[1:] != values[:-1]) + 1, len(values))
    return values[ends - 1], ends


def compared(p: tuple[np.ndarray, np.ndarray], q: tuple[np.ndarray, np.ndarray], before: np.ndarray) -> int:
    """Sum of the difference of two run-length coded series; ``before`` is the number of terms before each position."""
    ends = np.union1d(p[1], q[1])
    a, b = (values[np.searchsorted(at, ends)] for values, at in (p, q))
    return int(((a - b) * (a - b) // b * np.diff(before[ends], prepend=0)).sum())


def pair_sums(columns: DataFrame, sources: dict[str, dict[str, tuple[int, int]]]) -> DataFrame:
    """(lang, source, item, value) in parts that add up, for every two sources of a language.

    ``columns`` has (lang, column, terms), each partition sorted by lang and column;
    ``sources`` has (total, terms) for every source of every language.
    """

    def block(lang: str, column: pa.Array, terms: np.ndarray) -> Iterator[tuple[str, str, str, int]]:
        names = list(sources[lang])
        place = {name: i for i, name in enumerate(names)}
        p = lambda source, times: 1 + UNIT * (times + 1) // sum(sources[lang][source])
        table = np.tile(np.array([p(name, 0) for name in names]), (len(column), 1))
        flat = column.flatten()
        row = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy())
        known: dict[tuple[str, int], int] = {}
        pairs = list(zip(flat.field(0).to_pylist(), flat.field(1).to_pylist()))
        for pair in set(pairs):
            known[pair] = p(*pair)
        table[row, [place[source] for source, _ in pairs]] = [known[pair] for pair in pairs]
        coded = [runs(table[:, i]) for i in range(len(names))]
        before = np.append(0, np.cumsum(terms))
        for a, x in zip(names, coded):
            yield from ((lang, a, b, compared(x, y, before)) for b, y in zip(names, coded) if a != b)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: Counter = Counter()
        for batch in batches:
            langs = batch.column(0).to_pylist()
            at = 0
            while at < len(langs):
                lang, to = langs[at], at
                most = at + max(1, BLOCK_CELLS // len(sources[lang]))
                while to < min(most, len(langs)) and langs[to] == lang:
                    to += 1
                for *pair, value in block(lang, batch.column(1).slice(at, to - at), batch.column(2).slice(at, to - at).to_numpy()):
                    sums[tuple(pair)] += value
                at = to
        rows = [(*pair, value) for pair, value in sums.items()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, ("string", "string", "string", "int64"))], ["lang", "source", "item", "value"])

    return columns.mapInArrow(run, "lang string, source string, item string, value long")


def audit(docs: DataFrame) -> DataFrame:
    """Compares every source of a language with its other sources (part ``pair``) and with the whole language (part ``term``).

    Returns (lang, source, part, item, value, rank).  A ``pair`` row has another source and the sum
    over all kept terms of (p - q)^2 / q, where p and q are the two sources' probabilities of the term.
    ``term`` rows have the terms that the source uses more than the language does, the 200 largest
    differences.  Rank 1 is the largest value, ties by item.

    Null lang, source and text count as empty strings.  Repeated rows are documents of their own,
    other columns than these are ignored.  A source without any term is there and has its pairs; a language in which no
    term is kept has pairs of value 0.  An empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = kept_terms(docs).checkpoint()
    used = terms.select("lang", "term", F.inline("column"))
    totals = used.groupBy("lang", "source").agg(F.sum("times").alias("total"))
    in_lang = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    # one row for each source of a language; the result has one for every two of them
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(in_lang, "lang", "left").na.fill(0).checkpoint()
    sources: dict[str, dict[str, tuple[int, int]]] = {}
    for row in groups.orderBy("lang", F.desc("total"), "source").collect():
        sources.setdefault(row["lang"], {})[row["source"]] = (row["total"], row["terms"])

    columns = terms.groupBy("lang", "column").agg(F.count("*").alias("terms")).orderBy("lang", "column")
    sums = pair_sums(columns, sources).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    pairs = others.join(sums, ["lang", "source", "item"], "left").na.fill(0, "value")

    whole = groups.groupBy("lang").agg(F.sum("total").alias("all"))
    in_all = F.aggregate("column", F.lit(0).cast("long"), lambda total, x: total + x["times"])
    used = terms.select("lang", "term", in_all.alias("ever"), F.inline("column"))
    p, q = probability("times", "total", "terms"), probability("ever", "all", "terms")
    compared_terms = used.join(groups, ["lang", "source"]).join(whole, "lang").select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
    above = compared_terms.where("p > q").select("lang", "source", "item", difference(F.col("p"), F.col("q")).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))
    return ranked(pairs, "pair").union(ranked(above, "term").where(F.col("rank") <= TOP_TERMS))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all documents."""
    return audit(spark.read.parquet(f"{tables_dir}/documents.parquet"))


# Reference SQL (DuckDB) over the documents table.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
words AS (SELECT id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*)::HUGEINT AS ever FROM words GROUP BY ALL HAVING count(DISTINCT id) >= 3),
counts AS (SELECT lang, source, term, count(*)::HUGEINT AS times FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
langs AS (SELECT lang, count(*)::HUGEINT AS v, sum(ever)::HUGEINT AS n FROM kept GROUP BY ALL),
groups AS (SELECT g.lang, g.source, coalesce(sum(times), 0)::HUGEINT AS n
    FROM (SELECT DISTINCT lang, source FROM docs) g LEFT JOIN counts USING (lang, source) GROUP BY ALL),
p AS (SELECT lang, source, term, times, 1 + 1000000000 * (coalesce(times, 0) + 1) // (groups.n + v) AS p,
    1 + 1000000000 * (ever + 1) // (langs.n + v) AS q
    FROM groups JOIN langs USING (lang) JOIN kept USING (lang) LEFT JOIN counts USING (lang, source, term)),
found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum((x.p - y.p) * (x.p - y.p) // y.p), 0)::BIGINT AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN p x ON x.lang = a.lang AND x.source = a.source LEFT JOIN p y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
  GROUP BY ALL
  UNION ALL SELECT lang, source, 'term', term, ((p - q) * (p - q) // q)::BIGINT FROM p WHERE times > 0 AND p > q)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank FROM found
QUALIFY part = 'pair' OR rank <= 200
"""
