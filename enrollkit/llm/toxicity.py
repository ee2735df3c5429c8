"""Toxicity scores from a learned lexicon, robust to misspelling and aware of quotation.

The lexicon holds word beginnings that labelled toxic texts use far more often than clean
ones; as beginnings they also stand for inflected forms. They lie in a trie, which is
intersected with Levenshtein automata: one walk over a word follows, at once, every trie
path within the edits that a term of that length allows. The sets of places reached are
memoised, so that the walk becomes a table lookup per letter and ends at the first letter
that no term can explain.

A hit inside quotation marks counts apart from one said outright, and hits that stand close
together count as a cluster. A logistic model turns these counts into a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollkit.llm.tables import read_corpus, text_of

#: The classifier is fitted on at most this many labelled texts, drawn by a hash of their identifiers.
FIT_ROWS = 20_000
#: Shortest and longest word beginning that can be a term.
STEM = range(4, 17)
#: Terms need this log-likelihood ratio, and this ratio of their rates in toxic and clean texts.
EVIDENCE, LIFT = 20.0, 15.0
#: A term allows one edit from this length on, and two from that.
FUZZY_FROM, TWO_EDITS_FROM = 5, 9
#: Words on either side of a hit that decide whether it is quoted or part of a cluster.
WINDOW = 6
THRESHOLD = 0.3

_LETTERS = re.compile(r"[^\W_]+")
_OPENING, _CLOSING = "\"“„«‹‘", "\"”“»›’"


class FuzzyLexicon:
    """A trie of terms, intersected with the Levenshtein automata of words.

    A place is a trie node and the edits spent so far. ``reach`` holds the most edits that any
    term below a node allows; places beyond it are dead.
    """

    def __init__(self, terms: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        self.allowed, self.reach = [-1], [0]
        for term in sorted(terms):
            path, edits = [0], (len(term) >= FUZZY_FROM) + (len(term) >= TWO_EDITS_FROM)
            for letter in term:
                if letter not in self.children[path[-1]]:
                    self.children[path[-1]][letter] = len(self.children)
                    self.children.append({})
                    self.allowed.append(-1)
                    self.reach.append(0)
                path.append(self.children[path[-1]][letter])
            self.allowed[path[-1]] = edits
            for node in path:
                self.reach[node] = max(self.reach[node], edits)
        self.states: dict[frozenset, int] = {}
        self.places: list[dict[int, int]] = []
        self.moves: list[dict[str, int]] = []
        self.ends: list[tuple[bool, int]] = []
        self._state({0: 0})

    def _state(self, places: dict[int, int]) -> int:
        """The number of the state for these places and those reached by leaving out letters of
        a term; -1 if there are none."""
        waiting = list(places.items())
        while waiting:
            node, edits = waiting.pop()
            for child in self.children[node].values():
                if edits < self.reach[child] and edits + 1 < places.get(child, 9):
                    places[child] = edits + 1
                    waiting.append((child, edits + 1))
        key = frozenset(places.items())
        if key and key not in self.states:
            self.states[key] = len(self.places)
            self.places.append(places)
            self.moves.append({})
            ends = [edits for node, edits in key if edits <= self.allowed[node]]
            self.ends.append((0 in ends, min(ends, default=-1)))
        return self.states.get(key, -1)

    def _move(self, state: int, letter: str) -> int:
        places: dict[int, int] = {}
        for node, edits in self.places[state].items():
            for edge, child in self.children[node].items():
                cost = edits + (edge != letter)
                if cost <= self.reach[child] and cost < places.get(child, 9):
                    places[child] = cost
            if edits < self.reach[node] and edits + 1 < places.get(node, 9):
                places[node] = edits + 1
        self.moves[state][letter] = found = self._state(places)
        return found

    def edits(self, word: str) -> int:
        """0 if the word begins with a term, else the fewest edits that turn all of it into one;
        -1 if no term allows so many."""
        state = 0
        for letter in word:
            after = self.moves[state].get(letter)
            state = self._move(state, letter) if after is None else after
            if state < 0:
                return -1
            if self.ends[state][0]:
                return 0
        return self.ends[state][1]


@dataclass(frozen=True)
class ToxicityModel:
    """What the labels taught: the terms, words of clean texts that only look like one, and the
    weights of FEATURES (the last one is the constant)."""

    terms: tuple[str, ...]
    harmless: frozenset[str]
    weights: tuple[float, ...]


FEATURES = ("outright", "misspelled", "quoted", "clustered")


class Scorer:
    """Applies a model; remembers up to ``keep`` words that hold no hit."""

    def __init__(self, model: ToxicityModel, keep: int = 200_000):
        self.model, self.lexicon, self.keep = model, FuzzyLexicon(model.terms), keep
        self.clean: set[str] = set()

    def hit(self, token: str) -> int:
        """The fewest edits over the letter runs of a token; -1 without a hit."""
        found = [self.lexicon.edits(word) for word in _LETTERS.findall(token) if word not in self.model.harmless]
        return min((n for n in found if n >= 0), default=-1)

    def features(self, text: str) -> list[float]:
        tokens = text.lower().split()
        new = set(tokens).difference(self.clean)
        hits = {token: n for token in new if (n := self.hit(token)) >= 0}
        if len(self.clean) < self.keep:
            self.clean.update(new.difference(hits))
        if not hits:
            return [0.0] * len(FEATURES)
        places = [i for i, token in enumerate(tokens) if token in hits]
        counts = Counter()
        for k, i in enumerate(places):
            before, after = tokens[max(0, i - WINDOW):i + 1], tokens[i:i + WINDOW + 1]
            if _open_quote(before) and any(t.rstrip(".,;:!?")[-1:] in _CLOSING for t in after if t.rstrip(".,;:!?")):
                counts["quoted"] += 1
            else:
                counts["misspelled" if hits[tokens[i]] else "outright"] += 1
            counts["clustered"] += k > 0 and i - places[k - 1] <= WINDOW
        return [math.log1p(counts[name]) for name in FEATURES]

    def score(self, text: str) -> float:
        return 1 / (1 + math.exp(-float(np.dot(self.model.weights, [*self.features(text), 1.0]))))


def _open_quote(tokens: list[str]) -> bool:
    """Whether a quotation that begins in these words is still open at the last one."""
    open_ = False
    for token in tokens:
        if token[0] in _OPENING:
            open_ = True
        if token is not tokens[-1] and open_ and token.rstrip(".,;:!?")[-1:] in _CLOSING and len(token) > 1:
            open_ = False
    return open_


def _stem_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts each word beginning occurs."""
    counts = Counter(), Counter()
    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            words = set(_LETTERS.findall(text.lower()))
            counts[toxic].update({word[:n] for word in words for n in STEM if n <= len(word)})
    stems = list(counts[0].keys() | counts[1].keys())
    for at in range(0, len(stems), 100_000):
        some = stems[at:at + 100_000]
        yield pa.record_batch([pa.array(some), pa.array([counts[1][s] for s in some], pa.int64()),
                               pa.array([counts[0][s] for s in some], pa.int64())], ["stem", "toxic", "clean"])


def _families(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds three marks that copies of a text share even after small edits: the smallest hashes
    of its four-word runs."""
    for batch in batches:
        marks = []
        for text in batch["text"].to_pylist():
            words = text.encode().split()
            runs = [crc32(b" ".join(words[i:i + 4])) for i in range(max(1, len(words) - 3))]
            hashes = np.array(runs, np.uint32)
            marks.append([int((hashes * np.uint32(odd)).min()) for odd in (1, 0x9E3779B1, 0x85EBCA6B)])
        kept = [pa.array(column, pa.int64()) for column in np.array(marks, np.int64).reshape(-1, 3).T]
        yield pa.record_batch([batch["text"], batch["toxic"], *kept], ["text", "toxic", "m0", "m1", "m2"])


def _most_telling(found: dict[str, int]) -> list[str]:
    """Of terms that begin alike, the longest that still stands for nearly all their texts."""
    longer: dict[str, list[str]] = {}
    for stem in found:
        longer.setdefault(stem[:-1], []).append(stem)
    terms, passed = set(), set()
    for stem in sorted(found, key=len):
        if stem in passed or any(stem[:n] in terms for n in range(1, len(stem) + 1)):
            continue
        while heirs := [s for s in longer.get(stem, ()) if found[s] >= 0.9 * found[stem]]:
            stem = heirs[0]
            passed.add(stem)
        terms.add(stem)
    return sorted(terms)


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 50) -> np.ndarray:
    """Penalised logistic regression by Newton's method; the last column is the constant.
    Features can only speak for toxicity."""
    x = np.column_stack([x, np.ones(len(x))])
    w, ridge = np.zeros(x.shape[1]), np.diag([*[penalty] * (x.shape[1] - 1), 1e-3])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
        w[:-1] = np.maximum(w[:-1], 0)
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """A model from at most FIT_ROWS labelled texts, those for which ``usable`` (over the labels'
    columns) holds. Rows without identifier or label are left out. Without a toxic and a clean
    text, the model has no terms and scores everything near 0."""
    known = labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
    if usable is not None:
        known = known.filter(usable)
    sample = (known.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS))
    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    marked = texts.join(F.broadcast(sample), "id").select("text", "toxic").mapInArrow(
        _families, "text string, toxic int, m0 long, m1 long, m2 long")
    for mark in ("m0", "m1", "m2"):  # of copies one counts, or their chance words would look telling
        marked = marked.dropDuplicates(["toxic", mark])
    rows = marked.select("text", "toxic").persist()
    try:
        total = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
        if len(total) < 2:
            return ToxicityModel((), frozenset(), (*[0.0] * len(FEATURES), -4.0))
        counts = (rows.mapInArrow(_stem_counts, "stem string, toxic long, clean long")
                  .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
        n = F.col("toxic") + F.col("clean")
        base = total[1] / (total[0] + total[1])
        part = lambda seen, rate: F.when(seen > 0, 2 * seen * F.log(seen / (n * rate))).otherwise(0.0)
        evidence = part(F.col("toxic"), base) + part(F.col("clean"), 1 - base)
        lift = (F.col("toxic") / total[1]) / ((F.col("clean") + 0.5) / total[0])
        strongest = (counts.filter((evidence >= EVIDENCE) & (lift >= LIFT))
                     .orderBy(evidence.desc(), "stem").collect())
        terms = tuple(_most_telling({r["stem"]: r["toxic"] for r in strongest}))

        def near(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lexicon, seen = FuzzyLexicon(terms), set()
            for batch in batches:
                for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                    if not toxic:
                        seen.update(_LETTERS.findall(text.lower()))
            yield pa.record_batch([pa.array([w for w in seen if lexicon.edits(w) > 0], pa.string())], ["word"])

        harmless = frozenset(r["word"] for r in rows.mapInArrow(near, "word string").distinct().collect())
        blank = ToxicityModel(terms, harmless, ())

        def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            scorer = Scorer(blank)
            for batch in batches:
                found = [scorer.features(text) for text in batch["text"].to_pylist()]
                yield pa.record_batch([pa.array(found, pa.list_(pa.float64())), batch["toxic"]], ["x", "toxic"])

        measured = rows.mapInArrow(measure, "x array<double>, toxic int").toPandas()
    finally:
        rows.unpersist()
    weights = _logistic(np.array(measured["x"].tolist()), measured["toxic"].to_numpy(float))
    return ToxicityModel(terms, harmless, tuple(map(float, weights)))


def toxicity_of(text: str, model: ToxicityModel) -> Column:
    """The score (0 to 1) of a text column; null and empty texts score like texts without a hit."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(model)
        for texts in batches:
            yield texts.map(scorer.score)

    return score(text_of(text))


def held_out(id_col: str = "doc_id") -> Column:
    """The quarter of identifiers whose labels are never learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def toxic_documents(spark: SparkSession, location: str) -> DataFrame:
    """A toxicity score for each document of the corpus, learned from its labelled ones."""
    docs = read_corpus(spark, location, "documents")
    model = fit_toxicity(docs, read_corpus(spark, location, "labels"), usable=~held_out())
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_of("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
