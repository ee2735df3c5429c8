"""Language-model scores: exact word frequencies, true probabilities, and learning that carries over to other texts."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from enrollkit.llm import attention, language_model

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_base_scores_equal_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(language_model, "WORDS_AT_HAND", 5)  # all other words are joined
    draw = random.Random(3)
    texts = [" ".join(draw.choice(["The", "the", "é", "É", "x\x85y", "a,b", f"w{draw.randint(0, 40)}"]) for _ in range(draw.randint(1, 60))) for _ in range(40)]
    texts += [None, "", " \n\t", "one\x0btwo\x0cTHREE\r\n", "long " * 30_000]
    docs = list(enumerate(texts)) + [(3, texts[3]), (None, "no name")]
    held = lambda doc: doc is not None and doc % 3 == 0
    train = Counter(word for doc, text in docs if not held(doc) for word in [*words_of(text), None])
    total = sum(train.values())
    expected = sorted((doc is None, doc or 0, held(doc), len(words) + 1, sum(train[w] > 0 for w in [*words, None]), total,
                       round(sum(math.log10((train[w] + 1) / (total + len(train) + 1)) for w in [*words, None]), 5))
                      for doc, text in docs for words in [words_of(text)])
    frame = spark.createDataFrame(docs, SCHEMA).withColumn("row", F.lit("clash")).repartition(3)
    found = language_model.language_scores(frame, F.col("doc_id") % 3 == 0, TOKENIZER).collect()
    got = sorted((r["doc_id"] is None, r["doc_id"] or 0, *r[1:5], round(r["base_score"], 5)) for r in found)
    assert got == expected
    assert all(r["score"] < 0 and math.isfinite(r["score"]) for r in found)


def test_learning_carries_over_to_other_texts(spark):
    draw = random.Random(1)
    follows = {"red": "apple", "blue": "sky", "green": "leaf"}  # each colour is followed by its thing

    def text(right):
        return " ".join(f"{c} {follows[c] if right else draw.choice(list(follows.values()))}" for c in draw.choices(list(follows), k=100))

    docs = [(i, text(i % 7 != 2 or i % 2 == 0)) for i in range(300)]
    found = language_model.language_scores(spark.createDataFrame(docs, SCHEMA).coalesce(2), F.col("doc_id") % 7 == 2, TOKENIZER,
                                           windows_apart=3)
    scores = {r["doc_id"]: r["score"] for r in found.filter("held_out").collect()}
    right, wrong = ([s for d, s in scores.items() if (d % 2 == 0) == side] for side in (True, False))
    assert min(right) > max(wrong)


def test_all_rounds_together_train_on_every_window():
    lengths, rng = [0, 5, 31, 32, 700, 40_000], np.random.default_rng(5)
    texts = [rng.integers(0, 900, n).astype("<u2") for n in lengths]
    batches = [pa.record_batch([pa.array([ids.tobytes() for ids in some])], ["ids"]) for some in (texts[:3], texts[3:], texts[:5])]
    expected = [attention.windows(np.concatenate(some).astype(np.int32), np.array([len(ids) for ids in some]), 999)
                for some in (texts[:3], texts[3:], texts[:5])]
    lots = [lot for round_ in range(language_model.ROUNDS)
            for lot in language_model._lots(batches, 2, 999, round_, language_model.WINDOWS_APART)]
    seen = lambda pairs: sorted((*window, n) for windows, counted, *_ in pairs for window, n in zip(windows.tolist(), counted.tolist()))
    assert seen(lots) == seen(expected)
    assert max(len(windows) for windows, _ in lots) == language_model.BATCH


def test_few_texts_teach_the_model(spark):
    docs = [(i, "salt pepper " * 20 if i else "pepper pepper " * 20) for i in range(40)] + [(40, "salt pepper " * 20)]
    found = language_model.language_scores(spark.createDataFrame(docs, SCHEMA).coalesce(1), F.col("doc_id") % 40 == 0, TOKENIZER)
    scores = {r["doc_id"]: r["score"] for r in found.collect()}
    untaught = language_model.language_scores(spark.createDataFrame(docs, SCHEMA).coalesce(1), F.col("doc_id") % 40 == 0, TOKENIZER,
                                              windows_apart=100_000)
    before = {r["doc_id"]: r["score"] for r in untaught.collect()}
    assert scores[40] > before[40] + 5


def test_texts_are_read_in_small_batches(spark, monkeypatch):
    name, seen = "spark.sql.execution.arrow.maxBytesPerBatch", []
    before = spark.conf.get(name, None)

    def stop(df):
        seen.append(spark.conf.get(name))
        raise InterruptedError

    monkeypatch.setattr(language_model, "written", stop)
    with pytest.raises(InterruptedError):
        language_model.language_scores(spark.createDataFrame([(1, "a text")], SCHEMA), F.lit(False), TOKENIZER)
    assert seen == [language_model.BATCH_BYTES] and spark.conf.get(name, None) == before


@pytest.mark.parametrize("docs", [[], [(2, "only held out")]])
def test_without_training_texts(spark, docs):
    found = language_model.language_scores(spark.createDataFrame(docs, SCHEMA), F.lit(True), TOKENIZER).collect()
    assert [(r["n_known"], r["train_tokens"], r["base_score"]) for r in found] == [(0, 0, 0)] * len(docs)


def _model(tokens=9, classes=5):
    rng = np.random.default_rng(0)
    weights = attention.fresh(tokens, np.full(classes, 1 / classes))
    return weights + rng.normal(0, 0.2, len(weights)).astype(np.float32)


def test_windows_predict_every_token_once():
    lengths = np.array([0, 1, 31, 32, 100])
    texts = np.arange(lengths.sum()) + 1
    windows, counted, firsts = attention.windows(texts, lengths, 0)
    ends = np.cumsum(lengths)
    for i, first in enumerate(firsts):
        last = firsts[i + 1] if i + 1 < len(firsts) else len(windows)
        got = np.concatenate([w[attention.CONTEXT + 1:][:n] for w, n in zip(windows[first:last], counted[first:last])])
        assert got.tolist() == [*texts[ends[i] - lengths[i]:ends[i]], 0]


def test_attention_sees_no_later_token_and_adds_up_to_one():
    rng = np.random.default_rng(1)
    model, read = attention.Attention(_model(), 9, 5), rng.integers(0, 9, (4, attention.WIDTH))
    wanted = rng.integers(0, 5, (4, attention.SPAN))
    every = sum(np.exp(model.log_probabilities(read, np.full_like(wanted, c))) for c in range(5))
    assert np.allclose(every, 1, atol=1e-4)
    changed = read.copy()
    changed[:, attention.CONTEXT + 10:] = 0
    before, after = model.log_probabilities(read, wanted), model.log_probabilities(changed, wanted)
    assert np.allclose(before[:, :10], after[:, :10], atol=1e-5) and not np.allclose(before[:, 10:], after[:, 10:], atol=1e-3)


def test_gradient_agrees_with_small_steps():
    rng, weights = np.random.default_rng(2), _model()
    read, wanted = rng.integers(0, 9, (3, attention.WIDTH)), rng.integers(0, 5, (3, attention.SPAN))
    counted = np.array([32, 5, 1])
    _, change = attention.gradient(weights, 9, 5, read, wanted, counted)
    at = 0
    for shape in attention.shapes(9, 5).values():  # one kind of weights at a time, along its own gradient
        way = np.zeros_like(weights)
        part = slice(at, at + int(np.prod(shape)))
        steepness = np.linalg.norm(change[part])
        way[part], at = change[part] / steepness, part.stop
        ahead, behind = (attention.gradient(weights + step * way, 9, 5, read, wanted, counted)[0] for step in (0.01, -0.01))
        assert (ahead - behind) / 0.02 == pytest.approx(steepness, rel=0.05, abs=1e-3)


def test_ids_share_out_their_class():
    rng = np.random.default_rng(4)
    counts, begins = rng.integers(0, 50, 3000), rng.random(3000) < 0.5
    classes = language_model.classes_of(counts, begins, 2999)
    assert (classes == 0).sum() == 1 and classes.max() < language_model.CLASSES
    assert all(len(set(begins[classes == c])) == 1 for c in range(1, classes.max() + 1))
    rank = np.argsort(np.argsort(-counts))
    neighbours = rng.integers(0, 3, (language_model.COMMON, language_model.COMMON))
    within = language_model.Within(counts, classes, rank, neighbours)
    for before in (0, 7, int(np.argmax(rank))):
        share = np.exp(within.logs(np.arange(3000), np.full(3000, before)))
        assert np.allclose(np.bincount(classes, share), 1, atol=1e-3)
