"""The source divergence audit against its reference SQL, on stored documents and on small made-up ones."""

import duckdb
import pytest

from tailpipe.llm import divergence


def expected(documents):
    con = duckdb.connect()
    con.register("documents", documents) if not isinstance(documents, str) else con.execute(
        f"CREATE VIEW documents AS SELECT * FROM read_parquet('{documents}/documents.parquet')")
    return sorted(con.execute(divergence.SOURCE_DIVERGENCE_SQL).fetchall())


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stored_documents(spark, data_dir, name):
    found = divergence.source_divergence(spark, f"{data_dir}/{name}")
    assert sorted(map(tuple, found.collect())) == expected(f"{data_dir}/{name}")


def test_made_up_documents(spark, monkeypatch):
    monkeypatch.setattr(divergence, "HELD_TERMS", 5)
    monkeypatch.setattr(divergence, "BLOCK_CELLS", 8)
    rows = [(i % 4, "en", f"s{i % 3}", f"The cat{'s' * (i % 5)} saw the Ünder-dog " * (i % 4 + 1), 7) for i in range(30)]
    rows += [(None, None, None, None, None), (1, "en", "s9", "", 1), (1, "en", None, "42 ... 43", 1), (2, "de", "s0", "ein wort", 1), (2, "de", "s1", "wort", 1)]
    rows += [(3, "fr", "s0", "été " * 10_000, 1)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string, rank int").repartition(5)
    assert sorted(map(tuple, divergence.audit(docs).collect())) == expected(docs.toPandas())
    assert divergence.audit(docs.limit(0)).count() == 0
