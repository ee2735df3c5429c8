"""Byte-level BPE ids of whole texts from the ids of their distinct words.

The split pattern of these vocabularies always starts a new word at a space or line break before
a visible character, and behind a run of letters. So texts are cut there, many at once on their Arrow buffers. Only
the distinct parts are looked up, and only new ones are split into words by the pattern and encoded. Encoded parts
are bytes of little-endian ids, so laying them end to end gives the ids of the texts.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: Unicode white space, as a regular-expression class body.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: What a byte says about where parts begin, as bits: a part may begin with it, if a visible character follows; it
#: begins such a character; it is a mark, which begins a part behind a letter; it is such a letter.
_LEADS, _VISIBLE, _MARK, _LETTER = 1, 2, 4, 8
_KINDS = bytes(_LEADS * (chr(b) in " \n") | _VISIBLE * (chr(b) not in " \t\n\v\f\r") | _MARK * (chr(b) in string.punctuation)
               | _LETTER * (b < 128 and chr(b).isalpha()) for b in range(256))
#: What other white space begins with in UTF-8. Some visible characters do as well; no part begins before those.
_MAYBE_SPACE = np.array([0xC285, 0xC2A0, 0xE19A, 0xE280, 0xE281, 0xE380])
#: Every character whose UTF-8 begins so is a letter, but for two.
_LETTERS_FROM, _NO_LETTERS = np.array([0xC3, 0xC4, 0xC5, 0xD0, 0xD1]), np.array([0xC397, 0xC3B7])

#: The pattern whose matches are encoded separately.
SPLIT = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


#: A process remembers the ids of about so many parts of texts, and of as many before them: about 30 bytes each.
KEPT = 400_000
#: Texts are cut into parts together up to this many bytes.
CHUNK_BYTES = 8 << 20


def parts_of(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The parts of all texts, which can be split into words one by one, and each text's bounds in them."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if bounds[0] == bounds[-1]:
        return texts.slice(0, 0), np.zeros(len(bounds), np.int64)
    data = data.slice(bounds[0], bounds[-1] - bounds[0])
    bounds = bounds - bounds[0]
    raw, kinds = np.frombuffer(data, np.uint8), np.frombuffer(data.to_pybytes().translate(_KINDS), np.uint8)
    begins = np.zeros(len(raw) + 1, bool)
    np.not_equal(kinds[:-1] & (kinds[1:] >> 1) & _LEADS, 0, out=begins[:-2])
    wide = np.flatnonzero(begins[:-2] & (raw[1:] >= 0xC2))
    pairs = raw[wide + 1].astype(np.int64) << 8 | raw[wide + 2]
    begins[wide[np.isin(pairs, _MAYBE_SPACE)]] = False
    begins[bounds[1:] - 1] = False  # nothing of the same text follows
    begins[1:-1] |= (kinds[1:] & (kinds[:-1] >> 1) & _MARK) != 0
    wide = np.flatnonzero((kinds[2:] & _MARK != 0) & (raw[1:-1] >= 0x80))
    pairs = raw[wide].astype(np.int64) << 8 | raw[wide + 1]
    begins[wide[np.isin(raw[wide], _LETTERS_FROM) & ~np.isin(pairs, _NO_LETTERS)] + 2] = True
    begins[bounds[:-1]] = True
    starts = np.flatnonzero(begins[:-1])
    parts = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(raw))), data)
    return parts, np.searchsorted(starts, bounds)


class Remembered:
    """The ids of parts looked up lately: about ``keep`` since it last began anew, and those before that."""

    def __init__(self, keep: int):
        self.keep = keep
        self.latest = self.earlier = pa.table({"part": pa.array([], pa.large_string()), "ids": pa.array([], pa.large_binary())})

    def __len__(self) -> int:
        return len(self.latest)

    def of(self, parts: pa.LargeStringArray, encode: Callable[[pa.LargeStringArray], list[bytes]]) -> pa.LargeBinaryArray:
        """The ids of distinct parts; ``encode`` gives those of new ones."""
        if len(self.latest) > self.keep:
            self.latest, self.earlier = self.latest.slice(0, 0), self.latest
        known = pa.concat_tables([self.latest, self.earlier]).combine_chunks()
        places = pc.index_in(parts, value_set=known["part"])
        new = parts.filter(places.is_null())
        ids = pa.concat_arrays([*known["ids"].chunks, pa.array(encode(new), pa.large_binary())])
        at = places.fill_null(-1).to_numpy().astype(np.int64)
        at[at < 0] = len(known) + np.arange(len(new))
        found = ids.take(pa.array(at))
        fresh = pa.table({"part": parts, "ids": found}).filter(pa.array(at >= len(self.latest)))
        self.latest = pa.concat_tables([self.latest, fresh]).combine_chunks()
        return found


class WordIds:
    """Ids of texts, by an ``encode`` that turns a list of words into a list of packed ids.

    It remembers the parts of the latest texts, so common ones are encoded once.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], keep: int = KEPT):
        self.encode, self.chunk, self.parts = encode, 10 * keep, Remembered(keep)

    def of(self, texts: Iterable[str], chunk: int | None = None) -> Iterator[bytes]:
        """Packed ids of each text. New words are encoded together, ``chunk`` characters of
        text at a time; by default ten for each part that is kept."""
        waiting, size, chunk = [], 0, chunk or self.chunk
        for text in texts:
            waiting.append(text)
            size += len(text)
            if size >= chunk:
                yield from self.of_array(pa.array(waiting, pa.large_string())).to_pylist()
                waiting, size = [], 0
        yield from self.of_array(pa.array(waiting, pa.large_string())).to_pylist()

    def of_array(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """Packed ids of each text of an Arrow array without nulls."""
        texts = texts.cast(pa.large_string())
        bounds = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())])
        at, found = 0, [pa.array([], pa.large_binary())]
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + CHUNK_BYTES, "right")) - 1)
            found.append(self._ids(texts.slice(at, end - at)))
            at = end
        return pa.concat_arrays(found)

    def _ids(self, texts: pa.LargeStringArray) -> pa.LargeBinaryArray:
        parts, bounds = parts_of(texts)
        coded = parts.dictionary_encode()
        ids = self.parts.of(coded.dictionary, self._encode_parts).take(coded.indices)
        _, offsets, data = ids.buffers()
        ends = np.frombuffer(offsets, np.int64)[bounds] if len(ids) else bounds
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends), data])

    def _encode_parts(self, parts: pa.LargeStringArray) -> list[bytes]:
        """The ids of each part. Most are a single word."""
        single = pc.match_substring_regex(parts, r"^ ?\pL+$")
        parts, single = parts.to_numpy(zero_copy_only=False), single.to_numpy(zero_copy_only=False)
        alone, split = parts[single].tolist(), list(map(SPLIT.findall, parts[~single]))
        words = list(set().union(*split))
        ids = self.encode(alone + words)
        word = dict(zip(words, ids[len(alone):])).__getitem__
        whole, joined = iter(ids), (b"".join(map(word, found)) for found in split)
        return [next(whole if one else joined) for one in single.tolist()]
