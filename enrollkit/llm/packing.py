"""Packing tokenised documents into fixed-length training sequences with little padding.

Documents are dealt at random into groups of a few thousand, and each group is packed by
itself. A document's full stretches of ``length`` ids become sequences of their own. Its
rest goes, largest first, into the first open sequence with room, which a tournament tree
of the free capacities finds in logarithmic time. At the end the emptiest sequences are
taken apart, and their ids cut to fill the room left in others, so that at most one
sequence in a group stays short.
"""

from __future__ import annotations

import os
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollkit.llm.tables import read_corpus, text_of
from enrollkit.llm.word_tokens import KEPT, WordIds

LENGTH = 1024
DOCS_PER_GROUP = 2048


class Tournament:
    """The free capacities of bins; each inner node holds the larger one of its two."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(bins - 1, 0).bit_length()
        self.free = [capacity] * (2 * self.leaves)

    def first(self, size: int) -> int:
        """The first bin with room for ``size``; -1 if there is none."""
        if self.free[1] < size:
            return -1
        node = 1
        while node < self.leaves:
            node *= 2
            if self.free[node] < size:
                node += 1
        return node - self.leaves

    def set(self, bin_: int, free: int) -> None:
        node = bin_ + self.leaves
        self.free[node] = free
        while node > 1:
            node //= 2
            self.free[node] = max(self.free[2 * node], self.free[2 * node + 1])

    def room(self, bin_: int) -> int:
        return self.free[bin_ + self.leaves]


def first_fit_decreasing(sizes: list[int], capacity: int = LENGTH) -> list[list[tuple[int, int, int]]]:
    """Bins of (item, start, length) pieces for items of 1 to ``capacity`` units.

    All bins but one are full: what the emptiest ones held is cut to fill the others.
    """
    tree = Tournament(len(sizes), capacity)
    bins: list[list[tuple[int, int, int]]] = []
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        chosen = tree.first(sizes[item])
        if chosen == len(bins):
            bins.append([])
        bins[chosen].append((item, 0, sizes[item]))
        tree.set(chosen, tree.room(chosen) - sizes[item])
    for unused in range(len(bins), tree.leaves):
        tree.set(unused, 0)
    for source in sorted(range(len(bins)), key=tree.room, reverse=True):
        room, pieces = tree.room(source), bins[source]
        tree.set(source, 0)
        while pieces and (target := tree.first(1)) >= 0:
            item, start, size = pieces.pop()
            moved = min(size, tree.room(target))
            bins[target].append((item, start + size - moved, moved))
            tree.set(target, tree.room(target) - moved)
            if moved < size:
                pieces.append((item, start, size - moved))
        if pieces:
            break
    return [pieces for pieces in bins if pieces]


def _pack_group(width: int, length: int):
    """Packs the documents of one group: rows of (grp, id, ids) to rows of pieces."""

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("ids", "ascending")])
        docs, packed = table["id"].to_pylist(), table["ids"].to_pylist()
        tokens = [len(ids) // width for ids in packed]
        rest = [i for i, n in enumerate(tokens) if n % length]
        sequences = [[(i, start, length)] for i, n in enumerate(tokens) for start in range(0, n - length + 1, length)]
        for pieces in first_fit_decreasing([tokens[i] % length for i in rest], length):
            sequences.append([(rest[item], tokens[rest[item]] // length * length + start, size)
                              for item, start, size in pieces])
        first = (table["grp"][0].as_py() if docs else 0) << 32
        rows = []
        for number, pieces in enumerate(sequences):
            offset = 0
            for i, start, size in pieces:
                ids = np.frombuffer(packed[i], f"<u{width}", size, start * width)
                rows.append((docs[i], start, size, ids.astype("<u4").tobytes(), tokens[i], first + number, offset))
                offset += size
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)

    return pack


PIECES = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


@cache
def _tokenizer(path: str, keep: int = KEPT) -> tuple[WordIds, int]:
    """The tokenizer of this process, which remembers ``keep`` parts of texts, and the bytes that hold one of its ids.

    Words are already split, so they go straight to the merges, each byte as the letter that stands for
    it in byte-level vocabularies: itself if it is visible in Latin-1, else the next one from 256 on.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    merges, kind = tokenizer.model, "H" if tokenizer.get_vocab_size() <= 1 << 16 else "I"
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    letters = {chr(b): chr(256 + n) for n, b in enumerate(hidden)}
    ids = [array(kind, [number]).tobytes() for number in range(max(tokenizer.get_vocab().values()) + 1)]

    def encode(words: list[str]) -> list[bytes]:
        # All words are spelled together; no text holds the byte 255 that parts them.
        spelled = b"\xff".join([word.encode() for word in words]).decode("latin-1")
        for byte, letter in letters.items():
            spelled = spelled.replace(byte, letter)
        return [b"".join([ids[token.id] for token in merges.tokenize(word)]) for word in spelled.split("\xff")] if words else []

    return WordIds(encode, keep), array(kind).itemsize


_NOTHING = pa.scalar(b"", pa.large_binary())


def _token_rows(path: str, groups: int):
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, width = _tokenizer(path)
        end, copies = pa.scalar(bytes(width), pa.large_binary()), Counter()
        for batch in batches:
            ids = pc.binary_join_element_wise(words.of_array(batch["text"]), end, _NOTHING).cast(pa.binary())
            dealt = []
            for row in batch["row"].to_pylist():  # equal rows go to one group after the other
                dealt.append((row + copies[row]) % groups)
                copies[row] += 1
            yield pa.record_batch([pa.array(dealt, pa.int64()), batch["id"], ids], ["grp", "id", "ids"])

    return encode


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   length: int = LENGTH, docs_per_group: int = DOCS_PER_GROUP) -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``length`` ids.

    A document's ids are those that the byte-level BPE file ``tokenizer`` gives its whole text,
    without special tokens, and a closing id 0; a null or empty text has only that one. Per piece:
    the identifier, start (the document's ids before it), length, ids (little-endian unsigned
    32-bit), doc_tokens, sequence_id, offset in the sequence. Every id is in exactly one piece.
    Rows with equal or null identifiers are packed as documents of their own. No rows in, none out.
    """
    groups = max(1, -(-docs.count() // docs_per_group))
    keyed = docs.select(F.col(id_col).cast("long").alias("id"), text_of(text_col).alias("text"))
    keyed = keyed.select(F.xxhash64("id", "text").alias("row"), "id", "text")
    width = _tokenizer(tokenizer)[1]
    tokens = keyed.mapInArrow(_token_rows(tokenizer, groups), "grp long, id long, ids binary")
    pieces = tokens.groupBy("grp").applyInArrow(
        _pack_group(width, length),
        "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    return pieces.withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, location: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document of the corpus lies, with a checksum of its ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(read_corpus(spark, location, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
