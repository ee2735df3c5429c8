"""Collocations against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from enrollkit.llm import phrases

SCHEMA = "lang string, text string"


def by_hand(docs: list, top: int, least: int) -> list:
    counts, totals = {}, Counter()
    for lang, text in docs:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                for i in range(len(words) - n + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i:i + n])] += 1
    rows = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                continue
            score, cut = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        rows += [(lang, i, p.decode(), -a, l, r, totals[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


def made_up(seed: int, size: int = 400) -> list:
    draw = random.Random(seed)
    vocabulary = ["the", "The", "cat", "é", "éa", "x1", "on", "mat's", "日本", "a" * 50]
    texts = [(draw.choice(["en", "fr", None]), "".join(draw.choice(vocabulary) + draw.choice([" ", " ", " ", "\t ", ", ", "\n", "."])
                                                       for _ in range(draw.randint(0, 30)))) for _ in range(size)]
    return texts + [("en", "Terms of use apply here today. ")] * 40 + [("en", None), ("xx", ""), ("yy", "..., !"), (None, "once only")]


@pytest.mark.parametrize("seed,top,heavy", [(1, 2000, 10**6), (2, 7, 10**6), (3, 2000, 100)])
def test_equals_plain_counting(spark, monkeypatch, seed, top, heavy):
    monkeypatch.setattr(phrases, "BUCKET_WORDS", heavy)  # small: most pairs are dealt out by all their words
    docs = made_up(seed)
    found = phrases.collocations(spark.createDataFrame(docs, SCHEMA).repartition(3), top, 10)
    assert sorted(map(tuple, found.collect())) == by_hand(docs, top, 10)


def test_empty_table_and_clashing_columns(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([("en", "good day", 1, "q")] * 30, SCHEMA + ", n int, words string")
    assert [tuple(r) for r in phrases.collocations(docs).collect()] == [("en", 1, "good day", 30, 30, 30, 60, 1000000)]
