"""Secrets in texts, also under nested encodings.

A text is scanned as it stands. Then a worklist takes over: what looks encoded (URL escapes,
Unicode escapes, base64 on one line or wrapped over several, and compressed data inside base64)
is replaced by what it stands for, within the text around it. The outcome is scanned and searched
for further encoded stretches, until nothing new appears. Bytes that are no text end a secret, but
don't keep the rest from being scanned. Every layer knows which stretches it replaced, so findings
point to places in the original text.
"""

from __future__ import annotations

import binascii
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain
from typing import NamedTuple
from urllib.parse import unquote

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollkit.llm.tables import read_corpus, text_of

KINDS = ("assign", "access", "hex")
#: Compressed data is searched in pieces of about this many bytes, so that its size doesn't matter to memory.
LAYER_BYTES = 64 << 20
#: So much of each piece is searched again with the next one, for secrets across their border. Encoded words that
#: are longer than this and lie across a border are decoded only as far as they are whole.
OVERLAP = 64 << 10
#: From so many layers on, nested escapes are undone at once: each may add only two characters, so there can be thousands.
DEEP = 8

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]{24,}")
_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")

_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: The next line of wrapped base64; nothing but a closing mark may follow on it.
_NEXT_LINE = re.compile(r"""[\x20\t]*\r?\n[\x20\t]*([A-Za-z0-9+/_-]+={0,2}|={1,2})(?=["'`<>)\]},;]|[\x20\t]*(?:[\r\n]|\Z))""")
_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+|\\x[0-9A-Fa-f]{2}")
#: What nested escapes are made of, and how one of an ASCII character ends.
_ESCAPE_RUN = re.compile(r"[%\\][%\\ux0-9A-Fa-f]+")
_ASCII_ESCAPE = re.compile(r"(?:%|\\u00|\\x)[0-7][0-9A-Fa-f]\Z")
_GZIP = b"\x1f\x8b"


def _class_table(members: bytes) -> bytes:
    return bytes(1 if byte in members else 0 for byte in range(256))


_HEX_BYTES = _class_table(b"0123456789abcdef")
_BASE64_BYTES = _class_table(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-")
_READABLE = re.compile(r"[\t\n\r\x20-\x7E\x85\xA0-\uD7FF\uE000-\U0010FFFF]*")
#: What data must hold for a secret, or a further encoded stretch, to be in it.
_TELLING = re.compile(rb"password|passwd|secret|token|api_?key|AKIA|[0-9a-f]{24}|[a-z0-9+/_-]{16}|%[0-9a-f]{2}|\\[ux][0-9a-f]{2}",
                      re.IGNORECASE)


def scan(text: str, raw: bytes | None = None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the secrets written plainly in a text; each kind's are found from the
    left without overlap. Cheap searches of the UTF-8 bytes rule most texts out."""
    raw = text.encode() if raw is None else raw
    found = []
    lower = raw.lower()
    if any(word in lower for word in _WORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if b"AKIA" in raw:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    if b"\1" * 24 in raw.translate(_HEX_BYTES):
        found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return found


class Part(NamedTuple):
    """A stretch of a text and what it stands for. If ``lines`` is given, it is base64 whose letters
    lie on lines of ``width`` that begin there, so that each character has a place of its own."""

    start: int
    end: int
    plain: str
    lines: list[int] | None = None
    width: int = 0

    def place(self, i: int) -> tuple[int, int]:
        """Where the character ``i`` of the plain text comes from."""
        if self.lines is None:
            return self.start, self.end
        first = i if self.plain.isascii() else len(self.plain[:i].encode("utf-8", "surrogateescape"))
        last = first + len(self.plain[i].encode("utf-8", "surrogateescape")) - 1
        letter = lambda n: self.lines[n // self.width] + n % self.width
        return letter(first * 4 // 3), letter(last * 4 // 3 + 1) + 1


class Layer:
    """A text, or what becomes of the layer ``below`` when some of its parts are replaced."""

    def __init__(self, text: str, below: Layer | None = None, parts: Iterable[Part] = ()):
        self.below, self.parts, self.begins = below, list(parts), []
        #: Compressed stretches unfolded on the way here, with their places: one that holds itself is not entered again.
        self.unfolded: frozenset = below.unfolded if below else frozenset()
        self.depth: int = below.depth + 1 if below else 0
        pieces, at, size = [], 0, 0
        for part in self.parts:
            pieces += [text[at:part.start], part.plain]
            self.begins.append(size + part.start - at)
            size, at = self.begins[-1] + len(part.plain), part.end
        self.text = "".join(pieces) + text[at:]

    def _place(self, i: int) -> tuple[int, int]:
        k = bisect_right(self.begins, i) - 1
        if k >= 0:
            part, inside = self.parts[k], i - self.begins[k]
            if inside < len(part.plain):
                return part.place(inside)
            i = part.end + inside - len(part.plain)
        return i, i + 1

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """The place in the original text that a stretch comes from."""
        layer = self
        while layer.below:
            start, end, layer = layer._place(start)[0], layer._place(end - 1)[1], layer.below
        return start, end


def _unescape(unit: str) -> str:
    if unit[0] == "%":
        return unquote(unit)
    if unit[1] == "x":
        return chr(int(unit[2:], 16))
    pairs = b"".join(int(unit[i + 2:i + 6], 16).to_bytes(2, "big") for i in range(0, len(unit), 6))
    return pairs.decode("utf-16-be", "replace")


def _nested_escapes(text: str) -> Iterator[Part]:
    """Escaped ASCII characters, where what one stands for may belong to another, from the left in one pass."""
    for run in _ESCAPE_RUN.finditer(text):
        chars, starts, ends = [], [], []
        for i, char in enumerate(run[0], run.start()):
            start = i
            while escape := _ASCII_ESCAPE.search("".join(chars[-5:]) + char):
                size = len(escape[0]) - 1
                start, char = starts[-size], chr(int(escape[0][-2:], 16))
                del chars[-size:], starts[-size:], ends[-size:]
            chars.append(char)
            starts.append(start)
            ends.append(i + 1)
        yield from (Part(*part) for part in zip(starts, ends, chars) if part[1] - part[0] > 1)


def _inflate(pieces: Iterable[bytes], sure: bool) -> Iterator[bytes]:
    """The data behind gzip or zlib headers, as far as it is whole. Unless ``sure`` that it is compressed,
    damage near its beginning is an error."""
    unfold, size = zlib.decompressobj(47), 0
    for data in (piece[at:at + 4096] for piece in pieces for at in range(0, len(piece), 4096)):
        while data:
            try:
                plain = unfold.decompress(data)
            except zlib.error:
                if sure or size >= LAYER_BYTES:
                    return
                raise
            yield plain
            size, data = size + len(plain), unfold.unused_data
            if unfold.eof:
                if not _GZIP.startswith(data[:2]):
                    return
                sure, unfold = True, zlib.decompressobj(47)


def _gathered(pieces: Iterable[bytes]) -> Iterator[bytes]:
    held = bytearray()
    for piece in pieces:
        held += piece
        if len(held) >= LAYER_BYTES:
            yield bytes(held)
            held.clear()
    if held:
        yield bytes(held)


def _unfolded(data: bytes) -> tuple[bytes, Iterator[bytes], bool]:
    """The first piece of what data holds when all its compression is undone, the further pieces, and whether there was any."""
    further, known = iter(()), set()
    while data not in known and (data[:2] == _GZIP or data[:1] == b"\x78" and len(data) > 2 and int.from_bytes(data[:2]) % 31 == 0):
        plain = _gathered(_inflate(chain([data], further), data[:2] == _GZIP))
        try:
            first = next(plain, None)
        except zlib.error:
            break
        if first is None:
            break
        known.add(data)
        data, further = first, plain
    return data, further, bool(known)


def _base64_lines(text: str) -> Iterator[tuple[list[int], int, int, str]]:
    """Base64 words: where their lines begin, the lines' width, the end, and all letters. The lines of a
    wrapped word are equally wide, but for a shorter last one."""
    at = 0
    while m := _BASE64.search(text, at):
        lines, letters, at = [m.start()], [m[0]], m.end()
        width = len(m[0])
        while len(letters[-1]) == width and letters[-1][-1] != "=" and (m := _NEXT_LINE.match(text, at)) and len(m[1]) <= width:
            lines.append(m.start(1))
            letters.append(m[1])
            at = m.end()
        yield lines, width, at, "".join(letters)


def _from_base64(layer: Layer, unfolded: set, long: list) -> Iterator[Part]:
    """The base64 words of a layer that hold text, compressed or not, or data with something telling in it.
    Of compressed data that fills several pieces, the further ones are left in ``long``."""
    for lines, width, end, letters in _base64_lines(layer.text):
        body = letters.rstrip("=").translate({45: "+", 95: "/"})
        body = body[:-1] if len(body) % 4 == 1 else body
        data, further, compressed = _unfolded(binascii.a2b_base64(body + "=" * (-len(body) % 4)))
        if compressed:
            if (key := (letters, layer.origin(lines[0], end))) in layer.unfolded:
                continue
            unfolded.add(key)
            if len(data) >= LAYER_BYTES:
                long.append((lines[0], end, data[-OVERLAP:], further))
        plain = data.decode("utf-8", "surrogateescape")
        if _READABLE.fullmatch(plain) or _TELLING.search(data):
            yield Part(lines[0], end, plain) if compressed else Part(lines[0], end, plain, lines, width)


def _decoded(layer: Layer, raw: bytes) -> Iterator[Layer]:
    """The layers above one: with its escapes undone, and with its base64 words decoded."""
    if b"%" in raw or b"\\u" in raw or b"\\x" in raw:
        parts = list(_nested_escapes(layer.text)) if layer.depth >= DEEP else []
        if parts := parts or [Part(*m.span(), _unescape(m[0])) for m in _ESCAPES.finditer(layer.text)]:
            yield Layer(layer.text, layer, parts)
    if b"\1" * 16 in raw.translate(_BASE64_BYTES):
        unfolded, long = set(), []
        if parts := list(_from_base64(layer, unfolded, long)):
            above = Layer(layer.text, layer, parts)
            above.unfolded |= unfolded
            yield above
        for start, end, tail, further in long:
            for piece in further:
                piece = tail + piece
                tail = piece[-OVERLAP:]
                if _TELLING.search(piece):
                    above = Layer(layer.text, layer, [Part(start, end, piece.decode("utf-8", "surrogateescape"))])
                    above.unfolded |= unfolded
                    yield above


def find_secrets(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """The plainly written secrets of a text, and those found only under encodings; both as
    (kind, start, end) in code points of the text, in order of start and kind."""
    raw = text.encode()
    order = lambda span: (span[1], KINDS.index(span[0]), span[2])
    plain = sorted(scan(text, raw), key=order)
    hidden, seen = set(), set()
    work = [_decoded(Layer(text), raw)]
    while work:
        if (layer := next(work[-1], None)) is None:
            work.pop()
            continue
        raw = layer.text.encode("utf-8", "surrogatepass")
        if (mark := sha256(raw).digest()) in seen:
            continue
        seen.add(mark)
        hidden.update((kind, *layer.origin(a, b)) for kind, a, b in scan(layer.text, raw))
        work.append(_decoded(layer, raw))
    return plain, sorted(hidden.difference(plain), key=order)


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _spans(found: list[tuple[str, int, int]]) -> list[dict]:
    return [{"kind": kind, "start": start, "end": end} for kind, start, end in found]


def _scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [find_secrets(text) for text in batch["text"].to_pylist()]
        yield pa.record_batch([batch["id"], pa.array([_spans(p) for p, _ in found], _SPANS),
                               pa.array([_spans(h) for _, h in found], _SPANS)], ["id", "plain", "hidden"])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the identifier, ``plain`` and ``hidden``, both arrays of (kind, start, end).
    Null and empty texts hold none; identifiers may be null or repeat."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text_of(text_col).alias("text"))
    span = "array<struct<kind: string, start: int, end: int>>"
    return texts.mapInArrow(_scan_batches, f"id long, plain {span}, hidden {span}").withColumnRenamed("id", id_col)


def redact(text: str | None) -> str | None:
    """The text with each secret replaced by its kind in brackets; null stays null."""
    if not text:
        return text
    plain, hidden = find_secrets(text)
    parts, at = [], 0
    for kind, start, end in sorted(plain + hidden, key=lambda span: (span[1], -span[2])):
        if end <= at:
            continue
        if start >= at:
            parts += [text[at:start], f"[{kind} secret]"]
        at = end
    return "".join(parts) + text[at:]


def redacted(text: str) -> Column:
    """A text column with its secrets replaced, for use where whole rows pass on."""
    @F.pandas_udf("string")
    def replace(texts: pd.Series) -> pd.Series:
        return texts.map(redact, na_action="ignore")

    return replace(F.col(text))


def document_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Counts and places of the secrets in each document of the corpus."""
    found = scan_secrets(read_corpus(spark, location, "documents"))
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    both = F.transform(F.array_sort(F.transform(
        F.concat("plain", "hidden"), lambda s: F.struct(s["start"], rank(s).alias("rank"), s["end"], s["kind"]))),
        lambda s: F.struct(s["kind"], s["start"], s["end"]))
    return found.select("doc_id", *map(count, KINDS), F.sha2(named("plain"), 256).alias("base_sha256"),
                        named(both).alias("spans"))
