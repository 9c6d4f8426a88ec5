"""The attention model's gradients, and scores of a language model on small made-up documents."""

import math
import subprocess
import sys
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tailpipe.llm import attention, bpe, language_model

BOUNDS = np.array([0, 100, 103, 300])


def loss(model, tokens):
    """Mean negative log probability over windows that do not overlap, in double precision."""
    total = 0.0
    for read, places in attention.batches(tokens, BOUNDS, attention.WINDOW):
        hidden = attention.forward(model, read, attention.WINDOW)[-1][places >= 0]
        group, member = np.divmod(tokens[places[places >= 0]], attention.GROUP)
        members = np.einsum("nd,ndk->nk", hidden, model["member"][group]) + model["member_bias"][group]
        for scores, own in ((hidden @ model["group"] + model["group_bias"], group), (members, member)):
            total -= (scores[np.arange(len(own)), own] - np.log(np.exp(scores).sum(1))).sum()
    return total / len(tokens)


def test_gradients():
    rng = np.random.default_rng(2)
    tokens = rng.integers(0, attention.TOKENS, 300)
    model = {name: rng.normal(0, 0.3, shape) for name, shape in attention.SHAPES.items()}
    ((read, places),) = attention.batches(tokens, BOUNDS, attention.WINDOW)
    for name, slopes in attention.gradients(model, read, places, tokens).items():
        at = np.unravel_index(np.argmax(np.abs(slopes)), slopes.shape)
        values = model[name]
        kept, losses = values[at], []
        for step in (0.01, -0.01):
            values[at] = kept + step
            losses.append(loss(model, tokens))
        values[at] = kept
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(slopes[at], rel=0.01), name


def test_every_token_is_predicted_once_and_learnt():
    tokens = np.tile(np.arange(40), 500)
    bounds = np.array([0, 0, 1, 17, 18, 5000, 20_000])
    for step in (16, 32):
        seen = np.concatenate([places[places >= 0] for part in range(3) for _, places in attention.batches(tokens, bounds, step, part, 3)])
        assert sorted(seen) == list(range(20_000))
    model = attention.new_model(np.full(attention.TOKENS, 1 / attention.TOKENS))
    assert attention.log_probabilities(model, tokens, bounds) == pytest.approx(-math.log(attention.TOKENS), rel=1e-4)
    trainer = attention.Trainer(model)
    for _ in range(30):
        trainer.learn(tokens, bounds)
    assert attention.log_probabilities(model, tokens, bounds)[100:].mean() > -0.5


def test_words_are_encoded_as_on_their_own():
    known = language_model.vocabulary(bpe.read_ranks())
    texts = ["  The cat\tSAT\n", "", None, "été   x   it's 42", "a" * 5000]
    for some in (texts, texts[:2], texts[2:3]):
        ids, sizes = known.encode(pa.array(some, pa.string()))
        for text, part in zip(some, np.split(ids, np.cumsum(sizes)[:-1])):
            words = (text or "").encode().lower().split()
            assert part.tolist() == [i for w in words for i in known.encoding.encode_ordinary(" " + w.decode())] + [known.end]


def test_white_space_beyond_ascii_stays_in_its_word():
    known = language_model.vocabulary(bpe.read_ranks())
    for text in ("one\u00a0 two", "one \u2003two", "one\u00a0two three", "one\x1c two", "\u3000 x"):
        ids, _ = known.encode(pa.array([text]))
        words = [word for word in text.split(" ") if word]
        assert ids.tolist() == [i for w in words for i in known.encoding.encode_ordinary(" " + w)] + [known.end]


def test_training_uses_its_memory_again():
    code = """
import resource
import numpy as np
from tailpipe.llm import attention, bpe, language_model

language_model.vocabulary(bpe.read_ranks())
model = attention.new_model(np.full(attention.TOKENS, 1 / attention.TOKENS))
trainer, tokens, bounds = attention.Trainer(model), np.arange(1 << 17, dtype=np.int16) % attention.TOKENS, np.array([0, 1 << 17])
attention.log_probabilities(model, tokens, bounds)
trainer.learn(tokens, bounds)
before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
trainer.learn(tokens, bounds)
print(resource.getrusage(resource.RUSAGE_SELF).ru_minflt - before)
"""
    done = subprocess.run([sys.executable, "-c", code], cwd=Path(attention.__file__).parents[2], capture_output=True, text=True, check=True)
    # pages that 32 batches newly asked the system for; one batch works on thousands
    assert int(done.stdout) < 1000


def test_a_full_chunk_takes_little_memory():
    known = language_model.vocabulary(bpe.read_ranks())
    text = pa.array(["cat dog " * (language_model.CHUNK_BYTES // 8)])
    tracemalloc.start()
    ids, sizes = known.encode(text)
    begins, names = language_model.Chunk({"chunk": 0, "doc_ids": [1], "learns": [True], "sizes": sizes, "ids": ids.tobytes()}, known).words()
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(begins) == len(names) == language_model.CHUNK_BYTES // 4 + 1 and len(set(names.tolist())) == 3
    assert most < 64 << 20


@pytest.mark.parametrize("small", [False, True])
def test_scores(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr(language_model, "CHUNK_BYTES", 200)
        monkeypatch.setattr(language_model, "RANGE_TOKENS", 100)
    rows = [(i, f"The cat number {i} saw a dog. " * (i % 7), "en") for i in range(60)] + [(7, "the cat", None)] * 2
    rows += [(None, "Unheard-of words", "en"), (100, None, "en"), (101, " \n", "en"), (107, "dog " * 9000, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(4)
    found = language_model.score(docs, F.col("doc_id") % 7 != 2, bpe.read_ranks()).collect()
    tokens = lambda text: [*(text or "").encode().lower().split(), None]
    counts = Counter(t for i, text, _ in rows if i is not None and i % 7 != 2 for t in tokens(text))
    total = sum(counts.values())
    expected = sorted((str(i), i is None or i % 7 == 2, len(tokens(text)), sum(t in counts for t in tokens(text)), total,
                       round(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens(text)), 6)) for i, text, _ in rows)
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    assert all(r.score < 0 for r in found)
    untaught = language_model.score(docs, F.lit(None).cast("boolean"), bpe.read_ranks()).collect()
    assert len(untaught) == len(rows) and all(r.held_out and r.train_tokens == 0 and r.n_known == 0 and r.score < 0 for r in untaught)
    assert language_model.score(docs.limit(0), F.lit(True), bpe.read_ranks()).count() == 0
