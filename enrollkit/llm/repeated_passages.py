"""Removal of passages that occur more than once in a corpus, byte for byte.

Every stretch of LENGTH bytes that also begins anywhere else is removed. Equal stretches are found as
in blockwise suffix sorting with a difference cover. The cover is a small set of places modulo PERIOD
such that any two places reach it together within PERIOD steps. So two equal stretches hold equal
samples, strings of SAMPLE bytes that begin at places of the cover. Samples are few and ranked first:
unique or repeated. Only suffixes with a repeated sample in reach can begin a repeated stretch, and only
these are sorted, one bucket of suffixes after the other, so that disk and memory hold one bucket at a time.

Texts lie in blocks of some chunks. A block sends the hashes of its strings, dealt out to the parts of the
range of hashes, and gets back one bit for each. In a larger corpus both blocks and parts are larger, each with
the square root of its size, so the rows exchanged grow only as the corpus does.
Hashes have 64 bits: in a corpus of 10**10 such strings, a handful may be taken for repeated by chance.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollkit.llm.hashing import CHUNK_BYTES, INVERSE, VALUES, chunks, mix, powers, prefix_sums
from enrollkit.llm.tables import read_corpus, text_of, written

LENGTH = 400
#: Suffixes are sorted in this many buckets, one after the other.
BUCKETS = 4
#: A block sends about so many rows for each of its chunks in every exchange.
ROWS_PER_CHUNK = 128


def difference_cover(r: int) -> tuple[int, np.ndarray]:
    """A period and a cover of 6 r + 4 places modulo it, after Colbourn and Ling."""
    steps = [1] * r + [r + 1] + [2 * r + 1] * r + [4 * r + 3] * (2 * r + 1) + [2 * r + 2] * (r + 1) + [1] * r
    return 24 * r * r + 36 * r + 13, np.concatenate([[0], np.cumsum(steps)])


def _cover_for(length: int) -> tuple[int, np.ndarray]:
    """The largest cover whose period is at most half the length; every place if none is."""
    fits = [difference_cover(r) for r in range(0, 40) if difference_cover(r)[0] <= length // 2]
    return fits[-1] if fits else (1, np.zeros(1, np.int64))


def block_shape(n_bytes: int) -> tuple[int, int]:
    """How many chunks make a block of a corpus of this size, and how many parts their hashes are dealt to."""
    together = max(1, round(math.sqrt(n_bytes / CHUNK_BYTES / ROWS_PER_CHUNK)))
    return together, together * ROWS_PER_CHUNK


def _cuts(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Where each part begins and ends in sorted hashes."""
    edges = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)
    return np.concatenate([[0], np.searchsorted(hashes, edges), [len(hashes)]])


class _Answers:
    """The truth values that a block got back. Its chunks ask for theirs in the order in which they were sent."""

    def __init__(self, masks: list[dict] | None, parts: int):
        self.bits = {m["part"]: np.unpackbits(np.frombuffer(m["mask"], np.uint8), count=m["n"]).astype(bool) for m in masks or []}
        self.read = np.zeros(parts, np.int64)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each of a chunk's hashes is repeated."""
        distinct, places = np.unique(hashes, return_inverse=True)
        sizes = np.diff(_cuts(distinct, len(self.read)))
        found = [self.bits[i][self.read[i]:self.read[i] + sizes[i]] for i in np.flatnonzero(sizes)]
        self.read += sizes
        return np.concatenate(found)[places] if found else np.zeros(0, bool)


class _Chunk:
    """The texts of a chunk, with hashes of the strings in them."""

    def __init__(self, data: bytes, bounds: list[int], length: int):
        self.data = np.frombuffer(zstandard.decompress(data, max_output_size=bounds[-1] + 1) if bounds[-1] else b"", np.uint8)
        self.bounds, self.length = np.array(bounds), length
        self.sums = prefix_sums(self.data, VALUES)
        self.period, self.cover = _cover_for(length)

    def _hash(self, places: np.ndarray, length: int) -> np.ndarray:
        return mix((self.sums[places + length] - self.sums[places]) * powers(INVERSE, len(self.data) + 1)[places])

    def samples(self) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the cover's samples."""
        size = self.length - self.period + 1
        chosen = np.zeros(self.period, bool)
        chosen[self.cover] = True
        places = [a + np.flatnonzero(np.resize(chosen, b - a - size + 1))
                  for a, b in zip(self.bounds[:-1], self.bounds[1:]) if b - a >= self.length]
        places = np.concatenate(places) if places else np.zeros(0, np.int64)
        return places, self._hash(places, size)

    def suffixes(self, ranks: _Answers) -> np.ndarray:
        """Places of suffixes with a repeated sample in reach; ``ranks`` says which samples are repeated."""
        places, hashes = self.samples()
        repeated = np.zeros(len(self.data) + self.period + 1, np.int32)
        if len(places):
            repeated[places[ranks.of(hashes)] + 1] = 1
        np.cumsum(repeated, out=repeated)
        found = repeated[self.period:self.period + len(self.data)] > repeated[:len(self.data)]
        for end in self.bounds[1:]:
            found[max(0, end - self.length + 1):end] = False
        return np.flatnonzero(found)

    def bucket(self, places: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the stretches whose suffixes fall in a bucket."""
        hashes = self._hash(places, self.length)
        mine = hashes % np.uint64(BUCKETS) == number
        return places[mine], hashes[mine]


def _blocks(together: int):
    """Gathers texts in blocks of up to so many chunks."""
    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, waiting = zstandard.ZstdCompressor(level=1), []
        for batch in batches:
            for first, data, bounds in chunks(batch["text"]):
                waiting.append((batch["id"].slice(first, len(bounds) - 1).to_pylist(), bounds.tolist(), pack.compress(data.tobytes())))
                if len(waiting) == together:
                    yield block(waiting)
                    waiting = []
        if waiting:
            yield block(waiting)

    def block(waiting: list[tuple]) -> pa.RecordBatch:
        name = int.from_bytes(os.urandom(8), "little", signed=True)
        ids, bounds, data = zip(*waiting)
        lists = pa.list_(pa.list_(pa.int64()))
        return pa.record_batch([pa.array([name]), pa.array([ids], lists), pa.array([bounds], lists), pa.array([data], pa.list_(pa.binary()))],
                               ["block", "ids", "bounds", "data"])

    return gather


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def _opened(row: dict, length: int) -> Iterator[_Chunk]:
    """A block's chunks, one after the other."""
    for data, bounds in zip(row["data"], row["bounds"]):
        yield _Chunk(data, bounds, length)


def _send(length: int, parts: int, bucket: int | None):
    """Sends the hashes of samples (no bucket) or of a bucket's stretches, dealt out by their size: those of one chunk behind
    those of another, each once for a chunk. ``often`` marks those that the chunk itself holds more than once."""
    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            ranks = None if bucket is None else _Answers(row["ranks"], parts)
            sent: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
            for chunk in _opened(row, length):
                hashes = (chunk.samples() if ranks is None else chunk.bucket(chunk.suffixes(ranks), bucket))[1]
                distinct, counts = np.unique(hashes, return_counts=True)
                cuts = _cuts(distinct, parts)
                for i in np.flatnonzero(np.diff(cuts)).tolist():
                    some = slice(cuts[i], cuts[i + 1])
                    sent.setdefault(i, []).append((distinct[some], counts[some] > 1))
            yield pa.record_batch([
                pa.array(list(sent), pa.int32()), pa.array([row["block"]] * len(sent), pa.int64()),
                pa.array([b"".join([h.tobytes() for h, _ in found]) for found in sent.values()], pa.binary()),
                pa.array([np.packbits(np.concatenate([o for _, o in found])).tobytes() for found in sent.values()], pa.binary())],
                ["part", "block", "hashes", "often"])

    return send


def _compare(table: pa.Table) -> pa.Table:
    """For each block, which of its hashes any block repeats."""
    sent = [np.frombuffer(h.as_buffer(), np.uint64) for h in table["hashes"]]
    often = [np.unpackbits(np.frombuffer(o.as_buffer(), np.uint8), count=len(h)) for o, h in zip(table["often"], sent)]
    every = np.concatenate(sent)
    order = np.argsort(every, kind="stable")
    ordered, twice = every[order], np.concatenate(often)[order].astype(bool)
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    starts = np.flatnonzero(first)
    repeated = (np.diff(np.append(starts, len(every))) > 1) | np.logical_or.reduceat(twice, starts)
    found = np.empty(len(every), bool)
    found[order] = repeated[np.cumsum(first) - 1]
    masks = np.split(found, np.cumsum([len(h) for h in sent])[:-1])
    return pa.table([table["block"], table["part"], pa.array([len(m) for m in masks], pa.int32()),
                     pa.array([np.packbits(m).tobytes() for m in masks], pa.binary())], ["block", "part", "n", "mask"])


def _answers(blocks: DataFrame, length: int, parts: int, bucket: int | None = None) -> DataFrame:
    """Runs one exchange of hashes: per block and part, a bit for each hash it sent."""
    sent = blocks.mapInArrow(_send(length, parts, bucket), "part int, block long, hashes binary, often binary")
    return written(sent.groupBy("part").applyInArrow(_compare, "block long, part int, n int, mask binary"))


def _remove(length: int, parts: int):
    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            ranks = _Answers(row["ranks"], parts)
            answers = [_Answers([m for m in row["masks"] or [] if m["bucket"] == bucket], parts) for bucket in range(BUCKETS)]
            for ids, bounds, chunk in zip(row["ids"], row["bounds"], _opened(row, length)):
                places, edge = chunk.suffixes(ranks), np.zeros(len(chunk.data) + 1, np.int32)
                for bucket in range(BUCKETS):
                    starts, hashes = chunk.bucket(places, bucket)
                    repeated = starts[answers[bucket].of(hashes)]
                    edge[repeated] += 1
                    edge[repeated + length] -= 1
                gone = np.cumsum(edge[:-1]) > 0
                found = []
                for id_, a, b in zip(ids, bounds[:-1], bounds[1:]):
                    out, text = gone[a:b], chunk.data[a:b]
                    spans = int(np.count_nonzero(out[1:] & ~out[:-1]) + out[:1].sum())
                    found.append((id_, b - a, int(out.sum()), spans, text[~out].tobytes()))
                names = ["id", "n_bytes", "n_removed", "n_spans", "kept"]
                types = [*[pa.int64()] * 4, pa.binary()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    return remove


def remove_repeated(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the identifier, n_bytes of its UTF-8 text, n_removed, n_spans (removed runs) and ``kept``, the other bytes.

    A byte is removed if it lies in a stretch of ``length`` bytes that begins at another place too, in the same
    or another row. Null texts are empty; shorter texts stay whole. Identifiers may be null or repeat.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text_of(text_col).alias("text"))
    together, parts = block_shape(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    blocks = written(texts.mapInArrow(_blocks(together), "block long, ids array<array<long>>, bounds array<array<long>>, data array<binary>"))
    masks = F.collect_list(F.struct("part", "n", "mask"))
    ranks = _answers(blocks, length, parts).groupBy("block").agg(masks.alias("ranks"))
    ranked = written(blocks.join(ranks, "block", "left"))
    answers = None
    for bucket in range(BUCKETS):
        found = _answers(ranked, length, parts, bucket).withColumn("bucket", F.lit(bucket))
        answers = found if answers is None else answers.union(found)
    repeats = answers.groupBy("block").agg(F.collect_list(F.struct("bucket", "part", "n", "mask")).alias("masks"))
    return ranked.join(repeats, "block", "left").mapInArrow(
        _remove(length, parts), "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, location: str) -> DataFrame:
    """What remains of the corpus's documents without repeated passages, as counts and a digest."""
    found = remove_repeated(read_corpus(spark, location, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
