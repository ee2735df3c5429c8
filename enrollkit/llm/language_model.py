"""Scores whole texts by a language model that is trained on the corpus itself.

The model reads the subword ids of a text's lower-cased words. Each id belongs to one of a few classes; a
causal self-attention model (see ``attention``) predicts the class of the next id, and counts over all
training texts say which id of the class it is, given the id before. So the costly part stays small, and
the probabilities still add up to 1.

The corpus is tokenised once and kept as ids. Training goes over all windows of all training texts, each
round over another part of them: every task trains on its own, and the mean of their weights is what
the next round begins with.

Beside the model's score stands a plain one, by the words' frequencies alone.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollkit.llm import attention, hashing
from enrollkit.llm.packing import _tokenizer
from enrollkit.llm.tables import portions, read_corpus, setting, text_of, written

CLASSES = 64
ROUNDS = 3
#: Each round trains on one of so many windows, another one each time; so the rounds together train on all.
WINDOWS_APART = ROUNDS
BATCH, RATE = 32, 0.02
#: The model tells so many of the commonest ids apart, and neighbours are counted among them. An id's own frequency weighs as much as so many of them.
COMMON, OWN = 2048, 8.0
#: The counts of so many words, the most frequent ones, are given to every task: 16 bytes each.
WORDS_AT_HAND = 250_000
#: A task counts up to about so many different words before it hands them on.
WORDS_GATHERED = 1_000_000
#: Texts go to Python in batches of at most this size. Each task holds some copies of its batch at once.
BATCH_BYTES = "8m"


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of these texts, by hash, with counts; gathered until there are many."""
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        for _, data, bounds in hashing.chunks(batch["text"]):
            found, times = np.unique(hashing.word_hashes(data, bounds)[0], return_counts=True)
            keys, places = np.unique(np.concatenate([keys, found]), return_inverse=True)
            counts = np.bincount(places, np.concatenate([counts, times]), len(keys)).astype(np.int64)
            if len(keys) > WORDS_GATHERED:
                yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])
                keys, counts = keys[:0], counts[:0]
    yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])


def lower_words(texts: pa.Array) -> pa.Array:
    """The stretches without ASCII white space, with A-Z as a-z, each behind a space."""
    raw = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return pa.array([b" ".join([b"", *text.lower().split()]) for text in raw], pa.large_binary()).cast(pa.large_string())


def _read_texts(texts: DataFrame, tokenizer: str, frequent: pd.DataFrame) -> DataFrame:
    """Per text: its subword ids, and what its words' frequencies say: their number (``n_tokens``, the end included),
    how many are ``frequent`` ones, the sum of those' log10(count + 1), and the hashes of the others."""
    keys = frequent["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    # One more than there are, so that every search finds a place.
    keys, logs = np.append(keys[order], 0), np.append(np.log10(frequent["n"].to_numpy(float)[order] + 1), 0)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, _ = _tokenizer(tokenizer)
        for batch in portions(batches):
            ids = words.of_array(lower_words(batch["text"])).cast(pa.binary())
            for at, data, bounds in hashing.chunks(batch["text"]):
                found, ends = hashing.word_hashes(data, bounds)
                places = np.searchsorted(keys[:-1], found)
                known = keys[places] == found if len(keys) > 1 else np.zeros(len(found), bool)
                sums = np.concatenate([[0], np.cumsum(np.where(known, logs[places], 0))])
                so_far = np.concatenate([[0], np.cumsum(known)])
                rare = pa.ListArray.from_arrays(pa.array(ends - so_far[ends], pa.int32()), pa.array(found[~known].view(np.int64)))
                some = slice(at, at + len(bounds) - 1)
                yield pa.record_batch([batch["id"][some], batch["held_out"][some], pa.array(np.diff(ends) + 1), pa.array(np.diff(so_far[ends])),
                                       pa.array(np.diff(sums[ends])), rare, ids[some]],
                                      ["id", "held_out", "n_tokens", "n_known", "logs", "rare", "ids"])

    return texts.mapInArrow(read, "id long, held_out boolean, n_tokens long, n_known long, logs double, rare array<long>, ids binary")


def _id_counts(tokens: DataFrame, size: int, width: int) -> np.ndarray:
    """How often each subword id occurs in all texts."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                total += np.bincount(np.frombuffer(ids.as_buffer(), f"<u{width}"), minlength=size)
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["id", "n"])

    rows = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(size, np.int64)
    counts[rows["id"]] = rows["n"]
    return counts


def _placed(ids: np.ndarray, lengths: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Each id of texts laid end to end with the one before it; ``end`` stands before and behind every text."""
    laid = np.insert(ids.astype(np.int32), np.cumsum(lengths), end)
    before = np.empty_like(laid)
    before[0], before[1:] = end, laid[:-1]
    return laid, before


def _neighbours(tokens: DataFrame, width: int, rank: np.ndarray) -> np.ndarray:
    """How often each of the COMMON ids (those with a ``rank`` below that) follows each other one."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COMMON * COMMON, np.int32)
        for batch in _portions(batches):
            ids, lengths = _laid_out(batch["ids"], width)
            after, before = (rank[some] for some in _placed(ids, lengths, len(rank) - 1))
            both = (after < COMMON) & (before < COMMON)
            places, times = np.unique(before[both] * COMMON + after[both], return_counts=True)
            total[places] += times.astype(np.int32)
        strips = total.reshape(-1, 32 * COMMON)
        yield pa.record_batch([pa.array(range(len(strips))), pa.array([strip.tobytes() for strip in strips])], ["strip", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(32 * COMMON, np.int64)
        for counts in table["counts"]:
            total += np.frombuffer(counts.as_buffer(), np.int32)
        return pa.table([table["strip"].slice(0, 1), pa.array([total.tobytes()])], ["strip", "counts"])

    strips = tokens.select("ids").mapInArrow(count, "strip long, counts binary").groupBy("strip").applyInArrow(
        add, "strip long, counts binary").toPandas().sort_values("strip")
    found = np.frombuffer(b"".join(strips["counts"]), np.int64) if len(strips) else np.zeros(COMMON * COMMON, np.int64)
    return found.reshape(COMMON, COMMON)


class Within:
    """The probability of an id within its class, given the id before."""

    def __init__(self, counts: np.ndarray, classes: np.ndarray, rank: np.ndarray, neighbours: np.ndarray):
        self.classes, self.rank = classes, np.minimum(rank, COMMON).astype(np.int32)
        self.own = ((counts + 1) / np.bincount(classes, counts + 1)[classes] * OWN).astype(np.float32)
        # The last row and column stand for all other ids, of which no neighbours are known.
        self.after = np.zeros((COMMON + 1, COMMON + 1), np.float32)
        self.after[:COMMON, :COMMON] = neighbours
        common = np.argsort(rank)[:COMMON]
        in_class = np.zeros((COMMON, int(classes.max()) + 1), np.float32)
        in_class[np.arange(len(common)), classes[common]] = 1
        self.total = np.zeros((COMMON + 1, in_class.shape[1]), np.float32)
        self.total[:COMMON] = neighbours.astype(np.float32) @ in_class

    def logs(self, ids: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Natural logarithms."""
        last, this = self.rank[before], self.rank[ids]
        return np.log((self.after[last, this] + self.own[ids]) / (self.total[last, self.classes[ids]] + np.float32(OWN)))


def classes_of(counts: np.ndarray, begins: np.ndarray, end: int, classes: int = CLASSES) -> np.ndarray:
    """A class for each id. Ids that begin a word are kept apart from those that go on with one, and classes are about
    equally frequent, so the commonest ids have one of their own. ``end`` is alone in class 0."""
    order = np.lexsort((-counts, begins))
    order = order[order != end]
    before = np.cumsum(counts[order] + 1) - (counts[order] + 1)
    share = before * (classes - 2) // max(int((counts[order] + 1).sum()), 1) + (begins[order] != begins[order[0]])
    found = np.zeros(len(counts), np.int64)
    found[order] = np.unique(share, return_inverse=True)[1] + 1
    return found.astype(np.uint8)


def _laid_out(batch: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts' ids end to end, and their lengths."""
    packed = batch.to_pylist()
    return np.frombuffer(b"".join(packed), f"<u{width}"), np.array([len(ids) for ids in packed], np.int64) // width


def _portions(batches: Iterable[pa.RecordBatch], size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose ids take about ``size`` bytes, so that windows over them stay small."""
    for batch in batches:
        sizes = np.cumsum([len(ids.as_buffer()) for ids in batch["ids"]])
        at = 0
        while at < len(batch):
            until = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + size, "right")))
            yield batch.slice(at, until - at)
            at = until


def _lots(batches: Iterable[pa.RecordBatch], width: int, end: int, round_: int, apart: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The windows that a round trains on, and how many of their tokens count: BATCH at a time, drawn from about a million
    tokens of text. The last lot may be smaller."""
    seen, waiting = 0, (np.zeros((0, attention.WIDTH + 1), np.int32), np.zeros(0, np.int64))
    for batch in _portions(batches):
        ids, lengths = _laid_out(batch["ids"], width)
        windows, counted, _ = attention.windows(ids.astype(np.int32), lengths, end)
        # Drawn alike in every round, so that each one gets other windows.
        mine = np.random.default_rng(seen).permutation(len(windows))[(round_ * (apart // ROUNDS) - seen) % apart::apart]
        seen += len(windows)
        windows, counted = np.concatenate([waiting[0], windows[mine]]), np.concatenate([waiting[1], counted[mine]])
        full = len(windows) // BATCH * BATCH
        for at in range(0, full, BATCH):
            yield windows[at:at + BATCH], counted[at:at + BATCH]
        waiting = windows[full:], counted[full:]
    if len(waiting[0]):
        yield waiting


def _train(tokens: DataFrame, width: int, within: Within, weights: np.ndarray, round_: int, apart: int) -> np.ndarray:
    """The mean of the weights that every task reaches from ``weights`` on its own texts, by the windows each has seen."""
    sizes, end = (COMMON + 1, within.total.shape[1]), len(within.classes) - 1

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        adam, trained = attention.Adam(weights, RATE / (1 + round_)), 0
        for windows, counted in _lots(batches, width, end, round_, apart):
            read, wanted = within.rank[windows[:, :-1]], within.classes[windows[:, attention.CONTEXT + 1:]]
            adam.step(attention.gradient(adam.weights, *sizes, read, wanted, counted)[1])
            trained += len(windows)
        yield pa.record_batch([pa.array([adam.weights.astype(float) * trained]), pa.array([trained])], ["weights", "windows"])

    learned = tokens.select("ids").mapInArrow(learn, "weights array<double>, windows long").filter("windows > 0")
    mean = learned.select("windows", F.posexplode("weights").alias("place", "weight")).groupBy("place").agg(
        (F.sum("weight") / F.sum("windows")).alias("weight")).toPandas()
    if mean.empty:
        return weights
    return mean.sort_values("place")["weight"].to_numpy(np.float32)


def _scores(tokens: DataFrame, width: int, within: Within, weights: np.ndarray) -> DataFrame:
    """The log10 probability of every text, its end included."""
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, end = attention.Attention(weights, COMMON + 1, within.total.shape[1]), len(within.classes) - 1
        for batch in _portions(batches):
            ids, lengths = _laid_out(batch["ids"], width)
            windows, counted, firsts = attention.windows(ids.astype(np.int32), lengths, end)
            logs = model.log_probabilities(within.rank[windows[:, :-1]], within.classes[windows[:, attention.CONTEXT + 1:]])
            logs[np.arange(attention.SPAN) >= counted[:, None]] = 0
            found = np.add.reduceat(logs.sum(-1, dtype=float), firsts)
            exact = within.logs(*_placed(ids, lengths, end))
            found += np.add.reduceat(exact, np.cumsum(lengths + 1) - (lengths + 1), dtype=float)
            yield pa.record_batch([*[batch[name] for name in _KEPT], pa.array(found / math.log(10))], [*_KEPT, "score"])

    return tokens.select(*_KEPT, "ids").mapInArrow(
        score, "row long, id long, held_out boolean, n_tokens long, n_known long, logs double, score double")


_KEPT = ["row", "id", "held_out", "n_tokens", "n_known", "logs"]


def language_scores(docs: DataFrame, held_out: Column, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                    windows_apart: int = WINDOWS_APART) -> DataFrame:
    """Per row: identifier, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those that occur in training texts),
    ``train_tokens``, ``base_score`` and ``score``, the text's log10 probability by word frequencies and by the model.

    Each round trains on one of ``windows_apart`` windows. By default all rounds together train on every window; a larger
    number saves time and leaves windows out.
    Texts for which ``held_out`` is true are scored but not learned from; null counts as false. Words are stretches
    without ASCII white space, with A-Z as a-z. Null and empty texts consist of their end. Repeated rows count again.
    Without training texts the model knows nothing, and every id is equally likely within its class.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), text_of(text_col).alias("text"))
    training = texts.filter(~F.col("held_out"))
    with setting(docs.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES):
        words = written(training.select("text").mapInArrow(_count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")))
        frequent = words.orderBy(F.desc("n"), "key").limit(WORDS_AT_HAND).toPandas()
        tokens = written(_read_texts(texts, tokenizer, frequent).withColumn("row", F.monotonically_increasing_id()))
    learned = tokens.filter(~F.col("held_out"))

    from tokenizers import Tokenizer
    vocabulary, width = Tokenizer.from_file(tokenizer).get_vocab(), _tokenizer(tokenizer)[1]
    size = max(vocabulary.values()) + 2  # the last one stands for the end
    begins = np.zeros(size, bool)
    begins[[number for token, number in vocabulary.items() if token[0] == "Ġ"]] = True
    counts = _id_counts(learned, size, width)
    total = words.agg(F.sum("n").alias("words"), F.count(F.lit(1)).alias("distinct")).first()
    ends = counts[-1] = learned.count()
    classes = classes_of(counts, begins, size - 1)
    by_class = np.bincount(classes, counts + 1)
    rank = np.empty(size, np.int64)
    rank[np.lexsort((-counts, np.arange(size) != size - 1))] = np.arange(size)  # the end is always among the common ones
    within = Within(counts, classes, rank, _neighbours(learned, width, rank))
    weights = attention.fresh(COMMON + 1, by_class / by_class.sum())
    for round_ in range(ROUNDS):
        weights = _train(learned, width, within, weights, round_, windows_apart)

    scored = _scores(tokens, width, within, weights)
    others = tokens.select("row", F.explode("rare").alias("key")).join(words, "key").groupBy("row").agg(
        F.sum(F.log10(F.col("n") + 1)).alias("_logs"), F.count(F.lit(1)).alias("_known"))
    n = (total["words"] or 0) + ends
    usual = math.log10(n + total["distinct"] + (ends > 0) + 1)
    base = F.col("logs") + F.coalesce("_logs", F.lit(0.0)) + math.log10(ends + 1) - F.col("n_tokens") * usual
    known = F.col("n_known") + F.coalesce("_known", F.lit(0)) + int(ends > 0)
    return scored.join(others, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", known.alias("n_known"), F.lit(int(n)).cast("long").alias("train_tokens"),
        base.alias("base_score"), "score")


def scored_documents(spark: SparkSession, location: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Scores of all documents of the corpus, learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return language_scores(read_corpus(spark, location, "documents"), held_out, tokenizer)
