import math
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.llm import attention, language_model
from cohortlab.llm.language_model import score_texts
from cohortlab.llm.queries import language_model_scores
from cohortlab.llm.tokens import WordEncoder
from tests.llm.samples import ODD, documents
from tests.llm.test_simhash import lower_ascii


def brute(docs, held_out):
    """Tokens, known tokens and base score of each document."""
    words = {i: [*re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(t)), None] for i, t in docs.items()}
    counts = Counter(w for i, ws in words.items() if not held_out(i) for w in ws)
    n, v = sum(counts.values()), len(counts)
    return {i: (len(ws), sum(w in counts for w in ws), n, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in ws))
            for i, ws in words.items()}


@pytest.mark.parametrize("frequent", [2_000_000, 500])
def test_base_scores_match_brute_force(spark, sf001, tokenizer_json, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    want = brute(docs, lambda i: zlib.crc32(str(i).encode()) % 7 == 2)
    rows = language_model_scores(spark, sf001).collect()
    assert len(rows) == len(docs) and 0 < sum(r.held_out for r in rows) < len(rows) / 4
    for r in rows:
        assert (r.n_tokens, r.n_known, r.train_tokens) == want[r.doc_id][:3]
        assert r.base_score == pytest.approx(want[r.doc_id][3], rel=1e-9)
        assert r.score < 0


def test_odd_and_empty_tables(spark, tokenizer_json):
    got = {r.doc_id: r for r in score_texts(documents(spark), F.col("doc_id") % 3 == 0, tokenizer_json).collect()}
    want = brute({r[0]: r[1] for r in ODD}, lambda i: i % 3 == 0)
    assert {i: (r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for i, r in got.items()} == {
        i: (*w[:3], round(w[3], 6)) for i, w in want.items()}
    assert score_texts(documents(spark, []), F.lit(False), tokenizer_json).count() == 0
    unknown = score_texts(documents(spark), F.lit(True), tokenizer_json).collect()
    assert {r.n_known for r in unknown} == {0} and all(np.isfinite(r.score) for r in unknown)


def test_long_texts_are_learnt_whole(spark, tokenizer_json, monkeypatch):
    with open(tokenizer_json, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    texts = [" ".join(f"word{i} of {i * i}" for i in range(n)) for n in (0, 3, 2000)]
    fitted, fit = [], language_model.fit
    monkeypatch.setattr(language_model, "fit", lambda *a: fitted.append(fit(*a)) or fitted[0])
    docs = documents(spark, [(i, t, "a", 1) for i, t in enumerate(texts)])
    assert score_texts(docs, F.lit(False), tokenizer_json).count() == 3
    ids, lengths = encoder.encode(texts)
    vocabulary = fitted[0][0]
    assert sorted(vocabulary.counts[:-2]) == sorted(Counter(ids.tolist()).values())
    passages = language_model.cut_passages(ids, lengths, encoder.vocabulary_size)
    assert len(passages[2]) > 2
    at = np.concatenate([np.arange(len(p)) for p in passages])
    got, want = vocabulary.passage_windows([p for ps in passages for p in ps], at), vocabulary.windows(ids, lengths)
    assert all(np.array_equal(g, w) for g, w in zip(got, want, strict=True))


def test_passages_score_like_whole_texts(tokenizer_json):
    """Scoring needs no second encoding: the passages that the model learns from give a text's score too."""
    with open(tokenizer_json, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    texts = [" ".join(f"word{i} of {i * i}" for i in range(n)) for n in (0, 3, 1500)]
    ids, lengths = encoder.encode(texts)
    vocabulary = language_model.Vocabulary(Counter(ids[:2000].tolist()), encoder.vocabulary_size)
    model = attention.new_model(vocabulary.counts)
    passages = language_model.cut_passages(ids, lengths, encoder.vocabulary_size)
    at = np.concatenate([np.arange(len(p)) for p in passages])
    got = language_model.score_passages(vocabulary, model, [p for ps in passages for p in ps], at)
    inputs, targets = vocabulary.windows(ids, lengths)
    unseen = (targets == vocabulary.other).sum() * vocabulary.log_other
    want = (attention.log_probabilities(model, inputs, targets).sum() + unseen) / math.log(10)
    assert len(got) == len(at) > 3 and got.sum() == pytest.approx(want, rel=1e-5)


def test_encoding_a_piece_of_text_takes_bounded_memory(tokenizer_json):
    with open(tokenizer_json, encoding="utf-8") as file:
        read = language_model._reader(file.read(), np.zeros(0, np.uint64), np.zeros(0))
    text = " ".join(f"w{i % 5000}" for i in range(2000))
    texts = [text] * (language_model.ENCODED_BYTES // len(text))
    tracemalloc.start()
    read(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 130e6, peak


def small_model():
    rng = np.random.default_rng(1)
    model = attention.new_model(np.array([9.0, 7, 5, 3, 2, 1, 1]))
    return {k: v + rng.normal(0, 0.1, v.shape).astype(np.float32) for k, v in model.items()}


def test_windows_score_each_token_once_with_its_context():
    tokens, lengths = np.arange(1000), np.array([0, 1, 31, 32, 33, 500, 403])
    inputs, targets = attention.windows(tokens, lengths, 5000)
    assert sorted(targets[targets >= 0]) == tokens.tolist()
    begins = {int(x) for x in np.cumsum(lengths) - lengths}
    for row, wanted in zip(inputs, targets, strict=True):
        for j, t in enumerate(wanted):
            assert t < 0 or row[attention.CONTEXT + 1 + j] == (5000 if t in begins else t - 1)


def test_probabilities_sum_to_one_and_ignore_the_future():
    model, inputs = small_model(), np.random.default_rng(2).integers(0, 7, (1, attention.SCORED + attention.CONTEXT + 1))
    each = [attention.log_probabilities(model, inputs, np.full((1, attention.SCORED), t)) for t in range(7)]
    assert np.exp(each).sum(axis=0) == pytest.approx(np.ones((1, attention.SCORED)), rel=1e-4)
    changed = inputs.copy()
    changed[0, -5:] = 0
    targets = np.ones((1, attention.SCORED), dtype=int)
    before, after = (attention.log_probabilities(model, x, targets) for x in (inputs, changed))
    assert before[0, :-5] == pytest.approx(after[0, :-5])


def test_gradients_match_differences():
    model = {k: v.astype(np.float64) for k, v in small_model().items()}
    rng = np.random.default_rng(3)
    inputs, targets = rng.integers(0, 8, (3, attention.SCORED + attention.CONTEXT + 1)), rng.integers(-1, 7, (3, attention.SCORED))
    _, g = attention.gradients(model, inputs, targets)
    for name, value in model.items():
        at = tuple(rng.integers(0, s) for s in value.shape)
        at = (0, 0) if name == "member_bias" else at
        losses = []
        for step in (1e-4, -1e-4):
            moved = {k: v.copy() for k, v in model.items()}
            moved[name][at] += step
            losses.append(attention.gradients(moved, inputs, targets)[0])
        assert g[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-4, abs=2e-4), name


def test_each_pass_shows_every_window_once(monkeypatch):
    seen, gradients = [], attention.gradients
    monkeypatch.setattr(attention, "gradients", lambda m, i, t: seen.extend(t[:, 0].tolist()) or gradients(m, i, t))
    inputs, targets = attention.windows(np.repeat(np.arange(6), attention.SCORED), np.array([attention.SCORED] * 6), 7)
    attention.train(small_model(), inputs, targets, 6, batch=4)
    assert Counter(seen) == dict.fromkeys(range(6), 4)


def test_training_learns_what_depends_on_context():
    """Texts repeat one of two patterns, so a token follows from the ones before it."""
    rng = np.random.default_rng(4)
    texts = [np.tile(rng.permutation([0, 1, 2]), 20) for _ in range(200)]
    inputs, targets = attention.windows(np.concatenate(texts), np.array([60] * 200), 4)
    model = attention.train(attention.new_model(np.array([1.0, 1, 1, 1])), inputs, targets, 300)
    held_out = attention.windows(np.tile([2, 0, 1], 20), np.array([60]), 4)
    assert attention.log_probabilities(model, *held_out)[0, 5:].mean() > -0.1
