"""Quality rules learned as a decision list over text statistics.

Rules are found by sequential covering: a conjunction of thresholds is grown, one condition at a
time, to hold for many poor texts and few good ones; then conditions that don't help on texts set
aside are pruned; then the texts it covers are taken out, and the next rule is sought. The list
becomes one ordered conditional expression in Spark, readable as it is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollkit.llm.hashing import VALUES, chunks, constants, mix, word_hashes
from enrollkit.llm.tables import read_corpus, text_of

#: Rules are learned from at most this many labelled texts, drawn by a hash of their identifiers.
FIT_ROWS = 20_000
#: A rule must be right for this share of the texts it covers, those set aside included, and for so many.
PRECISION, SUPPORT = 0.95, 5
#: Thresholds tried per statistic and step.
CUTS = 64
SYMBOLS = b"#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
#: What rules can test, over the counts of a text.
MEASURES = {
    "n_words": "n_words",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
}


def _repeated_words(words: np.ndarray, bounds: np.ndarray, run: int = 3) -> np.ndarray:
    """Per text, how many words lie in runs of ``run`` words that the text holds more than once."""
    n = len(words)
    covered = np.zeros(n + 1, np.int64)
    if n >= run:
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        starts = np.flatnonzero(text[run - 1:] == text[:n - run + 1])
        keys = mix(text[starts].astype(np.uint64))
        for i, factor in enumerate(constants(run, 47)):
            keys = keys + words[starts + i] * factor
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        again = np.zeros(len(keys), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        for i in range(run):
            covered[starts[again] + i] = 1
    sums = np.concatenate([[0], np.cumsum(covered)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


_INSIDE = np.array([byte not in b" \t\n\r\v\f" and byte & 0xC0 != 0x80 for byte in range(256)])
_SYMBOL = np.array([byte in SYMBOLS for byte in range(256)])


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for _, data, bounds in chunks(batch["text"]):
            words, at = word_hashes(data, bounds, VALUES)
            within = [np.concatenate([[0], np.cumsum(table[data])]) for table in (_INSIDE, _SYMBOL)]
            lines = [[line for line in data[a:b].tobytes().split(b"\n") if line and not line.isspace()]
                     for a, b in zip(bounds[:-1], bounds[1:])]
            found.append(np.column_stack([
                np.diff(at), *(sums[bounds[1:]] - sums[bounds[:-1]] for sums in within),
                [len(some) - len(set(some)) for some in lines], _repeated_words(words, at), [len(some) for some in lines]]))
        counts = np.concatenate(found) if found else np.zeros((0, len(COUNTS)), np.int64)
        yield pa.record_batch([batch["id"], *(pa.array(c, pa.int64()) for c in counts.T)], ["id", *COUNTS])


def text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The identifier and COUNTS of every row's whole text; all are 0 for null and blank texts."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text_of(text_col).alias("text"))
    return texts.mapInArrow(_count, "id long, " + ", ".join(f"{c} long" for c in COUNTS)).withColumnRenamed("id", id_col)


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        found = values[self.measure]
        return found > self.threshold if self.above else found <= self.threshold

    def column(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _covers(rule: Rule, values: dict[str, np.ndarray], n: int) -> np.ndarray:
    mask = np.ones(n, bool)
    for condition in rule:
        mask &= condition.holds(values)
    return mask


def _grow(values: dict[str, np.ndarray], poor: np.ndarray) -> Rule:
    """Adds the condition that gains most information about poor texts, until only those are left."""
    rule: Rule = ()
    inside = np.ones(len(poor), bool)
    while (good := (~poor & inside).sum()) and (bad := (poor & inside).sum()):
        base, best = np.log2(bad / (bad + good)), (1e-9, None)
        for measure, found in values.items():
            seen = np.unique(found[inside])
            below = np.unique(np.searchsorted(seen, np.quantile(found[inside], np.linspace(0, 1, CUTS), method="lower")))
            for cut in (seen[below[:-1]] + seen[below[:-1] + 1]) / 2:
                for above in (True, False):
                    kept = inside & ((found > cut) if above else (found <= cut))
                    if p := (poor & kept).sum():
                        gain = p * (np.log2(p / kept.sum()) - base)
                        if gain > best[0]:
                            best = gain, Condition(measure, above, float(cut))
        if best[1] is None:
            break
        rule += (best[1],)
        inside &= best[1].holds(values)
    return rule


def learn_rules(values: dict[str, np.ndarray], poor: np.ndarray) -> list[Rule]:
    """An ordered list of rules for poor texts; what none covers is good. Every third text is set aside for pruning."""
    rules: list[Rule] = []
    aside = np.arange(len(poor)) % 3 == 2
    left = np.ones(len(poor), bool)
    pick = lambda mask: ({k: v[mask] for k, v in values.items()}, poor[mask])
    while (poor & left & ~aside).any():
        rule = _grow(*pick(left & ~aside))
        tests, truth = pick(left & aside)

        def worth(r: Rule) -> float:
            covered = _covers(r, tests, len(truth))
            return (1 + (truth & covered).sum() - (~truth & covered).sum()) / (2 + covered.sum())

        rule = max((rule[:n] for n in range(len(rule), 0, -1)), key=worth, default=())
        covered = _covers(rule, values, len(poor)) & left
        if not rule or (poor & covered).sum() < max(SUPPORT, PRECISION * covered.sum()):
            break
        rules.append(rule)
        left &= ~covered
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, usable: Column | None = None, id_col: str = "doc_id",
              label_col: str = "quality") -> list[Rule]:
    """Rules from at most FIT_ROWS labelled texts (1: good, 0: poor), those for which ``usable`` holds.
    Rows without identifier or label are left out; without labelled texts there are no rules."""
    known = labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
    if usable is not None:
        known = known.filter(usable)
    sample = (known.groupBy(id_col).agg(F.min(label_col).alias("_good")).orderBy(F.xxhash64(id_col), id_col).limit(FIT_ROWS))
    some = docs.select(id_col, "text").join(F.broadcast(sample.select(id_col)), id_col, "left_semi")
    rows = (text_counts(some, id_col).join(F.broadcast(sample), id_col).orderBy(F.xxhash64(id_col), id_col)
            .select("_good", *(F.expr(how).cast("double").alias(f"_{name}") for name, how in MEASURES.items())).toPandas())
    return learn_rules({name: rows[f"_{name}"].to_numpy(float) for name in MEASURES}, rows["_good"].to_numpy() == 0)


def passes(rules: list[Rule]) -> Column:
    """Whether the first rule that covers a row of counts is none."""
    verdict = None
    for rule in rules:
        test = F.lit(True)
        for condition in rule:
            test &= condition.column()
        verdict = F.when(test, False) if verdict is None else verdict.when(test, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def quality_of_documents(spark: SparkSession, location: str) -> DataFrame:
    """Statistics of the corpus's documents, and which to keep by fixed limits and learned rules."""
    docs = read_corpus(spark, location, "documents")
    rules = fit_rules(docs, read_corpus(spark, location, "labels"))
    counts = text_counts(docs)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counts.select("doc_id", *COUNTS[:-1], failed.alias("base_failed"), (~failed & passes(rules)).alias("kept"))
