"""Phrases whose words keep company: collocations of two to four words, per language.

Texts are read as a weighted de Bruijn graph. Its edges are runs of four words, each leading from
the node of its first three words to that of its last three; runs that a piece's end cuts short are
kept as they are. A text gives one edge per word, and edges are counted where they are found before
they are exchanged. Nothing shorter is counted in the texts: how often a node or a pair occurs is the
flow through the edges that begin with it, plus the cut runs. Where a phrase passes nearly all of its
flow on to one longer phrase, the path between them doesn't branch, and only the longer one is kept.

Words are told apart by 64-bit hashes of their language and letters until phrases are written out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrollkit.llm import hashing
from enrollkit.llm.tables import read_corpus, text_of, written

LONGEST = 4
LEAST_COUNT = 30
#: A phrase gives way to a longer one that holds this share of its occurrences.
ABSORBED = (4, 5)
TOP = 2000
UNKNOWN = "und"
#: Edges are counted in buckets of about this many words of text.
BUCKET_WORDS = 1_000_000
#: A task merges equal edges among so many before it hands them on.
EDGES_GATHERED = 500_000
_WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
_APART = np.zeros(256, bool)
_APART[[ord(c) for c in " \t.,;:!?\n\v\f\r"]] = True
_ENDS_PIECE = _APART.copy()
_ENDS_PIECE[[ord(" "), ord("\t")]] = False


def _words(data: np.ndarray, bounds: np.ndarray, languages: np.ndarray) -> tuple[np.ndarray, ...]:
    """The words of texts: their hashes, starts and ends, texts, and whether the next word belongs to the same piece."""
    inside = ~_APART[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    texts = np.searchsorted(bounds, starts, "right") - 1
    pieces = np.cumsum(_ENDS_PIECE[data], dtype=np.int32)[starts]
    together = np.zeros(len(starts), bool)
    together[:-1] = (pieces[1:] == pieces[:-1]) & (texts[1:] == texts[:-1])
    sums = hashing.prefix_sums(data, hashing.FOLDED_VALUES)
    plain = (sums[ends] - sums[starts]) * hashing.powers(hashing.INVERSE, len(data))[starts]
    return hashing.mix(hashing.mix(plain) ^ languages[texts]), starts, ends, texts, together


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple]:
    languages = batch["language"].to_numpy().view(np.uint64)
    for at, data, bounds in hashing.chunks(batch["text"]):
        if len(data):
            yield at, data, _words(data, bounds, languages[at:at + len(bounds) - 1])


def _spelled(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The strings at these places, with A-Z as a-z."""
    sizes = ends - starts
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    letters = data[np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])]
    letters = np.where((letters >= 65) & (letters <= 90), letters + 32, letters).astype(np.uint8)
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(letters)).cast(pa.string())


def word_counts(docs: DataFrame) -> DataFrame:
    """Every word of every language with its ``key`` and count ``n``; ``docs`` holds lang, language (a hash of it) and text."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, (keys, starts, ends, texts, _) in _chunks(batch):
                found, places, counts = np.unique(keys, return_index=True, return_counts=True)
                yield pa.record_batch([pa.array(found.view(np.int64)), batch["lang"].take(pa.array(texts[places] + at)),
                                       _spelled(data, starts[places], ends[places]), pa.array(counts)], ["key", "lang", "word", "n"])

    found = docs.select("lang", "language", "text").mapInArrow(count, "key long, lang string, word string, n long")
    return found.groupBy("key", "lang", "word").agg(F.sum("n").alias("n"))


class _Edges:
    """Runs of words with their counts, as rows of hashes; equal runs are merged once there are many."""

    def __init__(self) -> None:
        self.runs, self.counts = [], []

    def add(self, runs: np.ndarray, counts: np.ndarray) -> None:
        self.runs.append(runs)
        self.counts.append(counts)

    def __len__(self) -> int:
        return sum(map(len, self.counts))

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        return _merged(np.concatenate(self.runs), np.concatenate(self.counts), LONGEST)


def _run_hash(runs: np.ndarray, length: int) -> np.ndarray:
    scale = hashing.constants(LONGEST, 41)
    return hashing.mix(reduce(np.add, [runs[:, i] * scale[i] for i in range(length)]))


def _merged(runs: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct first ``length`` words of runs that have so many, with summed counts."""
    whole = runs[:, length - 1] != 0 if length < LONGEST else slice(None)
    runs, counts = runs[whole], counts[whole]
    if not len(runs):
        return runs, counts
    hashes = _run_hash(runs, length)
    order = np.argsort(hashes)
    hashes = hashes[order]
    firsts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    runs = runs[order[firsts]]
    runs[:, length:] = 0
    return runs, np.add.reduceat(counts[order], firsts)


def _dealt_edges(docs: DataFrame, buckets: int, heavy: np.ndarray) -> DataFrame:
    """The edges of all texts, packed by bucket. Those that begin with the same two words share a bucket. Where both are
    ``heavy``, a second set of as many buckets takes them by three words; where the third is heavy too, a third set by all four."""
    def deal(edges: _Edges) -> pa.RecordBatch:
        runs, counts = edges.merged()
        pair = _run_hash(runs, 2)
        bucket = (pair % np.uint64(buckets)).astype(np.int64)
        spread = np.isin(runs[:, 0], heavy)
        for level in range(1, LONGEST - 1):
            spread &= np.isin(runs[:, level], heavy)
            bucket[spread] = level * buckets + (_run_hash(runs[spread], level + 2) % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((pair, bucket))
        bucket, runs, counts = bucket[order], runs[order], counts[order].astype(np.uint32)
        bounds = np.flatnonzero(np.diff(bucket, prepend=-1))
        spans = list(zip(bounds, [*bounds[1:], len(bucket)]))
        return pa.record_batch([pa.array(bucket[bounds]), pa.array([runs[a:b].T.tobytes() for a, b in spans], pa.binary()),
                                pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary())], ["bucket", "runs", "counts"])

    def edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = _Edges()
        for batch in batches:
            for _, _, (keys, _, _, _, together) in _chunks(batch):
                runs, reach = np.zeros((len(keys), LONGEST), np.uint64), np.ones(len(keys), bool)
                runs[:, 0] = keys
                for i in range(1, LONGEST):
                    reach = reach[:-1] & together[i - 1:len(keys) - 1]
                    runs[:len(reach), i] = np.where(reach, keys[i:], 0)
                runs = runs[runs[:, 1] != 0]
                waiting.add(runs, np.ones(len(runs), np.int64))
                if len(waiting) > EDGES_GATHERED:
                    yield deal(waiting)
                    waiting = _Edges()
        if len(waiting):
            yield deal(waiting)

    return docs.select("language", "text").mapInArrow(edges, "bucket long, runs binary, counts binary")


def run_counts(docs: DataFrame, words: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Runs of two to four words within a piece that occur ``least`` times or more: ``words`` (their keys) and ``n``."""
    total = words.agg(F.sum("n")).first()[0] or 0
    buckets = total // BUCKET_WORDS + 1
    # At most one word in a million words of text, so 8 bytes for several megabytes of it.
    heavy = words.filter(F.col("n") >= BUCKET_WORDS).select("key").toPandas()["key"].to_numpy(np.int64).view(np.uint64)

    def flows(key: tuple, rows: pa.Table) -> pa.Table:
        dealt_by = key[0].as_py() // buckets + 2
        runs = np.concatenate([np.frombuffer(row, np.uint64).reshape(LONGEST, -1).T for row in rows["runs"].to_pylist()])
        counts = np.concatenate([np.frombuffer(row, np.uint32) for row in rows["counts"].to_pylist()]).astype(np.int64)
        found = []
        for length in range(LONGEST, 1, -1):
            runs_, counts_ = _merged(runs, counts, length)
            # Other buckets may hold more of the runs that are shorter than what edges were dealt by.
            kept = (runs_[:, length - 1] != 0) & ((counts_ >= least) | (length < dealt_by))
            found.append((runs_[kept], counts_[kept]))
        runs, counts = (np.concatenate(part) for part in zip(*found))
        return pa.table([*[pa.array(np.ascontiguousarray(runs[:, i]).view(np.int64)) for i in range(LONGEST)], pa.array(counts)], [*_WORDS, "n"])

    schema = ", ".join(f"{name} long" for name in [*_WORDS, "n"])
    found = _dealt_edges(docs, buckets, heavy).groupBy("bucket").applyInArrow(flows, schema)
    return found.groupBy(*_WORDS).agg(F.sum("n").alias("n")).filter(F.col("n") >= least).select(
        F.filter(F.array(*_WORDS), lambda word: word != 0).alias("words"), "n")


def _best(rows: DataFrame, top: int, *group: Column | str) -> DataFrame:
    """The rows of the ``top`` best scores of each group; those equal to the last one stay, too."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"))
    return rows.withColumn("_rank", F.rank().over(order)).filter(F.col("_rank") <= top).drop("_rank")


def collocations(docs: DataFrame, top: int = TOP, least: int = LEAST_COUNT, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases: lang, rank, phrase, ``a`` (its count), ``l`` and ``r`` (the counts of the two
    parts at its weakest cut), ``n`` (the language's words) and ``score``, floor(2000000 * a / (l + r)).

    Phrases are runs of two to four words, with A-Z as a-z, between the marks ``.,;:!?`` and line breaks. Null texts are
    empty and null languages 'und'. Repeated rows count again. Languages without a phrase that occurs ``least`` times have no rows.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("language"), text_of(text_col).alias("text"))
    words = written(word_counts(texts))
    runs = written(run_counts(texts, words, least))
    single = words.filter(F.col("n") >= least).select(F.array("key").alias("words"), "n")
    counts = written(runs.union(single))

    # A run is absorbed only if one that is a word longer absorbs it, at either side.
    part = F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)")))
    longer = runs.filter(F.size("words") > 2).select(part.alias("words"), "n").groupBy("words").agg(F.max("n").alias("longer"))
    kept = runs.join(longer, "words", "left").filter(
        F.col("longer").isNull() | (F.col("longer") * ABSORBED[1] < F.col("n") * ABSORBED[0])).select("words", F.col("n").alias("a"))

    cuts = kept.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    sides = cuts.select("words", "a", "cut", F.expr("slice(words, 1, cut)").alias("left"), F.expr("slice(words, cut + 1, size(words))").alias("right"))
    scored = sides.join(counts.select(F.col("words").alias("left"), F.col("n").alias("l")), "left").join(
        counts.select(F.col("words").alias("right"), F.col("n").alias("r")), "right").withColumn(
        "score", F.expr("(cast(a as decimal(20)) * 2000000) div (cast(l as decimal(20)) + r)"))
    weakest = scored.groupBy("words", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at")).select(
        "words", "a", "at.score", "at.l", "at.r")

    languages = words.groupBy("lang").agg(F.sum("n").alias("n"))
    spelled = words.filter(F.col("n") >= least).select("key", "lang", "word")
    first = spelled.select(F.col("key").alias("_key"), "lang")
    named = weakest.withColumn("_key", F.element_at("words", 1)).join(first, "_key").drop("_key")
    # The best of each part of a language hold the best of all, so no task sorts a whole language.
    best = written(_best(_best(named, top, "lang", F.pmod(F.xxhash64("words"), F.lit(256))), top, "lang"))
    written_out = best.select("words", F.posexplode("words").alias("place", "key")).join(spelled.select("key", "word"), "key").groupBy("words").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "word"))), lambda word: word["word"]), " ").alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.join(written_out, "words").withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    return ranked.join(F.broadcast(languages), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, location: str) -> DataFrame:
    """The collocations of the corpus's documents."""
    return collocations(read_corpus(spark, location, "documents"))
