"""Corpus operators against brute force on small made-up documents, odd rows included."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tailpipe.llm import bpe, components, debruijn, hamming, minhash, mixing, neighbours, resampling, rollups, suffixes, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int"


def sample_rows():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5)))
    base = [word() for _ in range(120)]
    rows = [(i, " ".join(base[:60] + [word() for _ in range(i % 4)] + base[60:]), "en", f"s{i % 3}", 1, 1) for i in range(12)]
    rows += [(20 + i, " ".join(word() for _ in range(rng.randint(1, 200))), None, None, None, None) for i in range(12)]
    rows += [(40, None, None, None, None, 1), (41, "", "en", "s1", 0, 1), (42, "a", "en", "s1", 1, 1), (43, " \t\n", "en", "s1", 1, 1)]
    return rows + [(50, "x" * 30_000, "en", "s0", 30_000, 1), (51, "ab " * 9_000, "en", "s0", 27_000, 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(sample_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return (text or "").encode().split()


def test_near_duplicates(docs, empty):
    sets = {}
    for doc_id, text, *_ in sample_rows():
        w = [x.lower() for x in words_of(text)]
        sets[doc_id] = {tuple(w[i : i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set())
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(docs, 3, 85).collect()}
    assert found == {i: (len(sets[i]), component[i], component[i] == i) for i in sets}
    assert minhash.near_duplicates(empty, 3, 85).count() == 0


def test_pairs_are_compared_by_band_and_signature_first(monkeypatch):
    one = np.sort(np.random.default_rng(15).integers(0, 1 << 63, 400).astype(np.uint64))
    pair = [one, one[:390]]
    assert minhash.linked(pair, 85).tolist() == [0, 0]
    with monkeypatch.context() as m:
        m.setattr(minhash, "least_agreement", lambda rows, threshold: rows + 1)
        assert minhash.linked(pair, 85).tolist() == [0, 1]
    monkeypatch.setattr(minhash, "band_keys", lambda signature: np.arange(signature.shape[1])[:, None])
    assert minhash.linked(pair, 85).tolist() == [0, 1]


@pytest.fixture(params=[False, True])
def many_chunks(request, monkeypatch):
    """With it, every document is in a chunk of its own, numbered beyond 16 bits, and names go to many ranges."""
    if request.param:
        for module in (suffixes, debruijn):
            monkeypatch.setattr(module, "CHUNK_BYTES", 0.2)
            monkeypatch.setattr(module, "RANGE_BYTES", 20_000)
    return request.param


def test_repeated_bytes(docs, empty, many_chunks):
    first, expected = {}, {}
    for doc_id, text, *_ in sample_rows():
        data, gone = (text or "").encode(), set()
        for p in range(len(data) - 49):
            if first.setdefault(data[p : p + 50], doc_id) < doc_id:
                gone.update(range(p, p + 50))
        expected[doc_id] = (len(data), len(gone), bytes(x for i, x in enumerate(data) if i not in gone))
    for often in (suffixes.OFTEN, 3, 0)[: 2 if many_chunks else 3]:
        found = suffixes.without_repeats(docs, often=often).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in found} == expected
    assert suffixes.without_repeats(empty).count() == 0


def test_repeated_words(docs, empty, many_chunks):
    texts = {r[0]: words_of(r[1]) for r in sample_rows()}
    counts = {}
    for w in texts.values():
        for p in range(len(w) - 34):
            counts[tuple(w[p : p + 35])] = counts.get(tuple(w[p : p + 35]), 0) + 1
    expected = {}
    for doc_id, w in texts.items():
        gone = {q for p in range(len(w) - 34) if counts[tuple(w[p : p + 35])] > 1 for q in range(p, p + 35)}
        expected[doc_id] = (len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone))
    assert {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept)) for r in debruijn.without_repeated_words(docs).collect()} == expected
    assert debruijn.without_repeated_words(empty).count() == 0


def test_equal_names_of_different_words_remove_nothing(spark, monkeypatch):
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    shared = [word() for _ in range(20)]
    rows = [(i, " ".join([word() for _ in range(40)] + shared + [word() for _ in range(40)])) for i in range(30)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    # every edge gets the same name, as if all hashes collided
    monkeypatch.setattr(debruijn, "windows", lambda names, length: np.full(len(names) - length + 1, 7, np.uint64))
    for chunk_bytes in (debruijn.CHUNK_BYTES, 2_000):
        monkeypatch.setattr(debruijn, "CHUNK_BYTES", chunk_bytes)
        found = debruijn.without_repeated_words(table).collect()
        assert {(r.doc_id, r.n_removed, bytes(r.kept).decode()) for r in found} == {(i, 0, t) for i, t in rows}


def test_tree_encoding_matches_whole_encoding(docs, empty):
    codec, rng = bpe.Codec(bpe.read_ranks()), random.Random(1)
    for _ in range(300):
        text = "".join(rng.choice([" ", "  ", "\n", "a", "'s", "é", "字", "1", "the", "!", "\x1c", "\xa0"]) for _ in range(rng.randint(0, 150)))
        assert codec.encode(text, leaf=rng.randint(1, 20), window=rng.choice([1, 8])).tolist() == codec.encoding.encode_ordinary(text)
    for row in docs.select("text", F.col("text").alias("_was")).transform(lambda d: bpe.encode_and_decode(d, bpe.read_ranks())).collect():
        assert bytes(row.decoded) == (row._was or "").encode()
    assert bpe.encode(empty, bpe.read_ranks()).count() == 0


def test_mix_meets_targets(docs, empty):
    rows = mixing.draw(docs, block_words=8).collect()
    assert len(rows) == len(sample_rows())
    taken = {}
    for row in rows:
        mine = sum(p.words * len(p.shards) for p in row.pieces)
        assert mine <= 2 * row.size
        taken.setdefault((row.source_key, row.target), []).append(mine)
    assert all(abs(sum(t) - target) <= 16 for (_, target), t in taken.items())
    assert mixing.mixed(docs).columns == docs.columns and mixing.mixed(empty).count() == 0


def test_toxic_words_are_found(spark, empty):
    rng = random.Random(2)
    plain = lambda: " ".join(rng.choice(["sun", "tree", "lake", "bird", "stone", "cloud"]) for _ in range(30))
    rows = [(i, plain() + (" you grumbleface" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.where("doc_id < 120"), table.select("doc_id", "toxic"))
    for row in toxicity.score(table, model).join(table, "doc_id").collect():
        assert (row.score >= 0.7) == (row.toxic == 1)
        assert all("grumbleface" in row.text.encode()[s.start : s.end].decode() for s in row.spans)
    assert toxicity.score(empty, model).count() == 0


def test_vectors(spark):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=16)
    points = [*(centre + 0.1 * rng.normal(size=(40, 16))), *rng.normal(size=(300, 16))]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    x = np.array(points, np.float32).astype(float)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    found = {r.vec_id: r.n_links for r in hamming.near_vectors(table).collect()}
    assert len(found) == 343 and found[900] == found[901] == found[902] == 0
    assert sum(found.values()) >= 0.97 * links.sum() and all(found[i] <= n for i, n in enumerate(links))
    near = neighbours.nearest(table, table.where("vec_id < 20"), 10).collect()
    score = x @ x.T
    np.fill_diagonal(score, -np.inf)
    best = {(i, int(j)) for i in range(20) for j in np.argsort(-score[i])[:10]}
    assert len(near) == 200 and len({(r.query_id, r.vec_id) for r in near} & best) >= 180


def test_neighbours_among_equal_vectors(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(600, 16)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[::3], points[1:90:3] = points[0], points[1]
    points[::3, 5], points[::6, 5] = 0.0, -0.0
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<float>").repartition(3)
    found = {}
    for r in neighbours.nearest(table, table.where("vec_id < 60")).collect():
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
    x = points.astype(float)
    for copies in (range(0, 600, 3), range(1, 90, 3)):
        for i in copies[:20]:
            assert [found[i][k] for k in range(1, 21)] == [j for j in copies if j != i][:20]
    others = [i for i in range(60) if i % 3 == 2]
    hits = 0
    for i in others:
        score = np.round(x @ x[i], 12)
        best = [j for j in np.lexsort((np.arange(600), -score)).tolist() if j != i][:20]
        hits += len(set(best) & set(found[i].values()))
    assert hits >= 0.99 * 20 * len(others)


def test_components(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 30)] + [(50, 40), (40, 45), (60, 60)], "a long, b long")
    found = {r.id: r.component for r in components.components(edges).collect()}
    assert found == {**{i: 1 for i in range(1, 31)}, 40: 40, 45: 40, 50: 40}


def test_resampling_prefers_the_target(spark):
    rows = [(i, ("plain honest words " if i % 2 else "|| %% $$ ") * 20) for i in range(100)] + [(100, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    drawn = resampling.resample(table, table.where("doc_id % 2 = 1").select("doc_id"), 0.4).collect()
    assert len(drawn) == 40 and all(r.doc_id % 2 for r in drawn)


def test_rollups_commit_once(spark, scratch):
    change = "source string, lang string, tokenizer string, change string, n_tokens long, old_tokens long"
    one = spark.createDataFrame([("a", None, "v1", "insert", 5, None), ("a", None, "v1", "insert", 7, None)], change)
    two = spark.createDataFrame([("a", None, "v1", "delete", 5, None), ("a", None, "v1", "revise", 9, 7)], change)
    assert rollups.totals(spark, scratch).count() == 0
    assert rollups.commit(scratch, "1", one) and rollups.commit(scratch, "2", two) and not rollups.commit(scratch, "2", two)
    assert [tuple(r) for r in rollups.totals(spark, scratch).collect()] == [("a", None, "v1", 1, 9)]


def test_changed_documents_keep_their_rows_and_columns(spark, docs):
    named = docs
    for name in ("_id", "_row", "row", "id", "copy", "digest", "words", "pieces", "kept", "chunk"):
        named = named.withColumn(name, F.lit(name))
    other = named.where("doc_id = 3").withColumn("text", F.lit("same id, other text"))
    twice = named.union(named).union(other).union(other.withColumn("doc_id", F.lit(None).cast("long")))
    once = {(r.doc_id, r.text) for r in suffixes.with_repeats_removed(named).collect()}
    rows = suffixes.with_repeats_removed(twice).collect()
    assert sorted((r.doc_id or 0, r.text) for r in rows) == sorted(
        [(i or 0, t) for i, t in once] * 2 + [(3, "same id, other text"), (0, "same id, other text")]
    )
    assert all(r.copy == "copy" and r.n_chars == len(r.text) for r in rows if r.doc_id is not None)
    mix = mixing.mixed(named)
    assert mix.columns == named.columns
    assert all(r._id == "_id" and r.words == "words" and r.n_chars == len(r.text) for r in mix.collect())


def test_documents_that_share_an_id_all_count(spark):
    rng = random.Random(8)
    text = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(40))
    rows = [(i, text(), "s") for i in (None, None, None, 1, 1, 2, 3)]
    rows += [(4, rows[3][1], "s"), (None, rows[5][1], "s"), (5, "", "s"), (5, "", "s")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    left = minhash.without_near_duplicates(table).collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == sorted((i or 0, t) for i, t, _ in rows[:7] + rows[9:])
    # the only source is taken one and a half times, so every document is there at least once
    mix = mixing.mixed(table, block_words=8).collect()
    assert {(r.doc_id, r.text) for r in mix} >= {(i, t) for i, t, _ in rows[:9]}


def test_mix_keeps_white_space(spark):
    texts = ["\n  def f(x):\n\treturn  x\r\n\n", "one\n\ntwo   three ", "é\x0b字\u00a0a\n b"]
    table = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    assert {r.text for r in mixing.mixed(table, block_words=64).collect()} == set(texts)


def test_surroundings_of_a_frequent_passage_are_spread(spark):
    rng = random.Random(9)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = text(60)
    table = spark.createDataFrame([(i, text(100) + passage + text(100), i % 4) for i in range(400)], "doc_id long, text string, chunk int")
    repeated = suffixes.repeated_names(suffixes._anchor_names(table, 50, 64), 100)
    sizes = [0] * 64
    for r in suffixes._surroundings(table, repeated, 50, 64).collect():
        sizes[r.range] += len(r.owners or r.strings) // 8
    # the passage alone gives each of its anchors 400 different surroundings
    assert sum(sizes) > 400 and max(sizes) < 400


def test_near_vectors_with_a_common_direction(spark):
    rng = np.random.default_rng(6)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    common = unit(rng.normal(size=(1, 64)))
    points = unit(0.85**0.5 * common + 0.15**0.5 * unit(rng.normal(size=(1_500, 64))))
    aside = rng.normal(size=(500, 64))
    aside = unit(aside - (aside * points[:500]).sum(1, keepdims=True) * points[:500])
    x = np.concatenate([points, 0.952 * points[:500] + (1 - 0.952**2) ** 0.5 * aside]).astype(np.float32)
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(x)], "vec_id long, embedding array<float>")
    exact = unit(x.astype(float))
    links = (exact @ exact.T >= 0.95).sum(1) - 1
    found = {r.vec_id: r.n_links for r in hamming.near_vectors(table).collect()}
    assert all(found[i] <= n for i, n in enumerate(links)) and sum(found.values()) >= 0.99 * links.sum() >= 990


def test_groups_of_vectors(spark, monkeypatch):
    monkeypatch.setattr(hamming, "BLOCK", 64)
    rng = np.random.default_rng(13)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    common = unit(rng.normal(size=(1, 32)))
    x = unit(0.8**0.5 * common + 0.2**0.5 * unit(rng.normal(size=(700, 32))))
    # a third of the rows are one vector, and two lie where all the others have their mean
    x[::3] = x[0]
    x = np.concatenate([x, common, common + 0.001]).astype(np.float32)
    rows = [(1_000 - i, p.tolist()) for i, p in enumerate(x)] + [(None, x[0].tolist()), (2_000, None), (2_001, [0.0] * 32)]
    exact = unit(x.astype(float))
    close = exact @ exact.T >= 0.95
    component = 1_000 - np.arange(len(x))
    for _ in range(20):
        component = np.where(close, component, 9_999).min(1)
    found = {r.vec_id: r for r in hamming.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)).collect()}
    assert len(found) == len(rows)
    mine = [found[1_000 - i] for i in range(len(x))]
    links = close.sum(1) - 1
    assert all(r.n_links <= n for r, n in zip(mine, links)) and sum(r.n_links for r in mine) >= 0.99 * links.sum()
    assert [r.n_links for r in mine[-2:]] == links[-2:].tolist()
    assert np.mean([r.component_id == c for r, c in zip(mine, component)]) >= 0.99
    assert all(r.kept == (r.component_id == r.vec_id) for r in mine)
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in (None, 2_000, 2_001))


def test_one_central_vector_leaves_the_tables(spark):
    distances = np.random.default_rng(14).normal(0.4, 0.01, 4_000)
    tables = lambda d: hamming.tables_for(len(d), hamming.widest_angle(0.95, hamming.usual_distance(d)))
    assert len(tables(distances)) > 1
    assert abs(len(tables(np.append(distances, 0.001))) - len(tables(distances))) <= 0.1 * len(tables(distances))
    no_vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert hamming.near_vectors(no_vectors).count() == 0
