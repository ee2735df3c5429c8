"""Byte-level BPE encoding by replaying merges over many words at once, and decoding.

A text is cut by the vocabulary's split pattern, and only distinct words that are new are encoded.
They are laid out end to end, with an inverted index from each possible merge to the places
where its pair stands. Merges are then taken in the order of their ranks; each touches only its
own places and the pairs next to them.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollkit.llm.tables import portions, read_corpus, text_of
from enrollkit.llm.word_tokens import WordIds


class Merges:
    """Which two tokens make which one, for a list of (token, rank)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = [(ranks[token[:i]] << 32 | ranks[token[i:]], rank) for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        # One more than there are, so that every search finds a place.
        self.pairs, self.made = np.array(sorted(pairs) + [(1 << 62, -1)], np.int64).T.copy()

    def of(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The tokens that these pairs make; -1 where they make none."""
        wanted = first << 32 | second
        places = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[places] == wanted, self.made[places], -1)


def replay_merges(words: list[bytes], merges: Merges) -> list[np.ndarray]:
    """The ids of each word: its lowest-ranked neighbours are merged, the leftmost first, until none can be.

    ``places`` is the inverted index: where the pairs stand that make a token. The lowest token is taken up first, in
    all words at once but only at its first place in each, as a merge may make way for a lower one in its word.
    """
    if not words:
        return []
    sizes = np.array([len(word) for word in words])
    ends = np.cumsum(sizes)
    part = merges.single[np.frombuffer(b"".join(words), np.uint8)]
    word = np.repeat(np.arange(len(words)), sizes)
    left, right = np.arange(-1, len(part) - 1), np.arange(1, len(part) + 1)
    left[ends - sizes], right[ends - 1] = -1, -1
    places: dict[int, list[np.ndarray]] = {}
    order: list[int] = []

    def note(made: np.ndarray, at: np.ndarray) -> None:
        """Adds places to the index, by the token that their pairs make."""
        some = made >= 0
        made, at = made[some], at[some]
        if not len(made):
            return
        by_token = np.argsort(made, kind="stable")
        made, at = made[by_token], at[by_token]
        bounds = [0, *(np.flatnonzero(made[1:] != made[:-1]) + 1).tolist(), len(made)]
        for token, begin, end in zip(made[bounds[:-1]].tolist(), bounds, bounds[1:]):
            if token not in places:
                places[token] = []
                heapq.heappush(order, token)
            places[token].append(at[begin:end])

    pairs = np.flatnonzero(right >= 0)
    note(merges.of(part[pairs], part[pairs + 1]), pairs)
    while order:
        token = heapq.heappop(order)
        found = places.pop(token)
        at = np.unique(np.concatenate(found)) if len(found) > 1 else found[0]
        after = right[at]
        # Pairs may have been broken up meanwhile, by merges with their other neighbours.
        at = at[(after >= 0) & (part[at] >= 0) & (merges.of(part[at], part[after]) == token)]
        if not len(at):
            continue
        first = np.ones(len(at), bool)
        first[1:] = word[at[1:]] != word[at[:-1]]
        if not first.all():
            places[token] = [at[~first]]
            heapq.heappush(order, token)
            at = at[first]
        gone = right[at]
        after, before = right[gone], left[at]
        part[at], part[gone], right[at] = token, -1, after
        follows, leads = after >= 0, before >= 0
        left[after[follows]] = at[follows]
        note(np.concatenate([merges.of(part[at[follows]], part[after[follows]]), merges.of(part[before[leads]], part[at[leads]])]),
             np.concatenate([at[follows], before[leads]]))
    kept = part >= 0
    return np.split(part[kept].astype("<u4"), np.cumsum(np.bincount(word[kept], minlength=len(words)))[:-1])


class Codec:
    """Encodes and decodes by a list of (token, rank); ids are packed as little-endian 32-bit numbers."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.merges = ranks, Merges(ranks)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.texts = WordIds(self._encode)

    def _encode(self, words: list[str]) -> list[bytes]:
        raw = [word.encode() for word in words]
        rest = iter(replay_merges([word for word in raw if word not in self.ranks], self.merges))
        return [self.ranks[word].to_bytes(4, "little") if word in self.ranks else next(rest).tobytes() for word in raw]

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        return self.texts.of(texts, 4_000_000)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@cache
def codec(rank_file: str) -> Codec:
    """This process's codec for a rank file: lines of a base64 token and its rank."""
    with open(rank_file, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    return Codec({base64.b64decode(token): int(rank) for token, rank in pairs})


def encode_texts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
                 decoded_too: bool = False) -> DataFrame:
    """The identifier and ``ids`` (little-endian unsigned 32-bit) of every row's whole text.

    Strings of special tokens are ordinary text. Null and empty texts have no ids. ``decoded_too`` adds
    ``decoded``, what the ids stand for, by the same process, so that the vocabulary is loaded once.
    """
    columns = {"ids": "binary", "decoded": "binary"} if decoded_too else {"ids": "binary"}

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = codec(rank_file)
        for batch in portions(batches):
            ids = list(known.encode(batch["text"].to_pylist()))
            found = [ids, map(known.decode, ids)][:len(columns)]
            yield pa.record_batch([batch["id"], *[pa.array(column, pa.binary()) for column in found]], ["id", *columns])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), text_of(text_col).alias("text"))
    return texts.mapInArrow(
        encode, ", ".join(["id long", *[f"{name} {kind}" for name, kind in columns.items()]])).withColumnRenamed("id", id_col)


def decoded(ids: str, rank_file: str) -> Column:
    """The bytes that a column of packed ids stands for; null stays null."""
    @F.pandas_udf("binary")
    def decode(column: pd.Series) -> pd.Series:
        return column.map(codec(rank_file).decode, na_action="ignore")

    return decode(ids)


def encoded_documents(spark: SparkSession, location: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the corpus's documents, with digests of their ids and of what these decode to."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    found = encode_texts(read_corpus(spark, location, "documents"), ranks, decoded_too=True)
    return found.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
