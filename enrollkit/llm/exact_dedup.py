"""Exact duplicates: texts that are equal once runs of white space are made one space.

Only texts of the same byte length and content hash can be equal, so these two deal the
texts out to tasks. A task gets them in order and inserts each whole text into a radix
trie; the node at which a text ends keeps the smallest identifier and the number of rows.
As texts arrive in order, a finished subtree can receive nothing more: the trie gives such
subtrees up whenever it outgrows its memory.

Copies are first merged within each batch that a scan reads, so that a text which makes
up a third of a corpus is sent once per batch, not once per row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollkit.llm.tables import BLANKS, join_groups, read_corpus, stored, text_of

#: Bytes of edge labels that one trie holds before it gives up its finished subtrees.
TRIE_BYTES = 64 << 20


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class _Node:
    __slots__ = ("label", "children", "owner", "rows")

    def __init__(self, label: bytes):
        self.label, self.children, self.owner, self.rows = label, {}, None, 0


class OwnerTrie:
    """A radix trie of byte strings; each end node holds the smallest identifier seen
    (null only if all are) and a count of rows."""

    def __init__(self):
        self.root, self.size = _Node(b""), 0

    def insert(self, text: bytes, owner: int | None, rows: int = 1) -> None:
        node, rest = self.root, text
        while rest:
            child = node.children.get(rest[0])
            if child is None:
                child = node.children[rest[0]] = _Node(rest)
                self.size += len(rest)
                rest = b""
            else:
                n = _common(child.label, rest)
                if n < len(child.label):
                    upper = _Node(child.label[:n])
                    child.label = child.label[n:]
                    upper.children[child.label[0]] = child
                    child = node.children[rest[0]] = upper
                rest = rest[n:]
            node = child
        node.rows += rows
        if owner is not None and (node.owner is None or owner < node.owner):
            node.owner = owner

    def take(self, before: bytes | None = None) -> Iterator[tuple[bytes, int | None, int]]:
        """Removes and yields (text, owner, rows) of every text, or of those in subtrees
        that the path to ``before`` doesn't enter."""
        stack = [(self.root, b"", before)]
        while stack:
            node, above, path = stack.pop()
            text = above + node.label
            for first, child in list(node.children.items()):
                if path is not None and path.startswith(child.label):
                    stack.append((child, text, path[len(child.label):]))
                else:
                    stack.append((child, text, None))
                    del node.children[first]
                    self.size -= len(child.label)
            if node.rows and path != b"":
                yield text, node.owner, node.rows
                node.rows = 0


def _merge_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct text of each batch."""
    for batch in batches:
        merged = pa.Table.from_batches([batch]).group_by(["n_bytes", "content_hash", "text"]).aggregate(
            [("id", "min"), ([], "count_all")])
        yield from merged.select(["n_bytes", "content_hash", "text", "id_min", "count_all"]).rename_columns(
            ["n_bytes", "content_hash", "text", "id", "rows"]).to_batches()


def _owners(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Owner and size of every text held by more than one row; texts come in order of
    (n_bytes, content_hash, text)."""
    schema = pa.schema([("text_sha256", pa.string()), ("keep_id", pa.int64()), ("group_size", pa.int64())])
    found: list[tuple[str, int | None, int]] = []
    trie, key = OwnerTrie(), None

    def settle(before: bytes | None = None) -> None:
        found.extend((hashlib.sha256(text).hexdigest(), owner, rows)
                     for text, owner, rows in trie.take(before) if rows > 1)

    def batch_of() -> pa.RecordBatch:
        columns = list(zip(*found)) or [(), (), ()]
        found.clear()
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    for batch in batches:
        texts = batch["text"].cast(pa.binary())
        for n, content, text, owner, rows in zip(batch["n_bytes"].to_pylist(), batch["content_hash"].to_pylist(),
                                                 texts, batch["id"].to_pylist(), batch["rows"].to_pylist()):
            text = text.as_py()
            if (n, content) != key:
                settle()
                key = n, content
            elif trie.size > TRIE_BYTES:
                settle(before=text)
            trie.insert(text, owner, rows)
        if found:
            yield batch_of()
    settle()
    yield batch_of()


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the identifier, keep_id (the smallest identifier among rows with
    an equal text), group_size (rows with that text), kept, and text_sha256 of the normalised text.

    A null text equals the empty text. A row without identifier never stays unless its whole
    group has none (then keep_id is null and all its rows are kept). Rows that repeat an identifier
    and its text count separately and share the verdict. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.regexp_replace(text_of(text_col), BLANKS, " ").alias("text"))
    merged = texts.select(F.octet_length("text").alias("n_bytes"), F.xxhash64("text").alias("content_hash"),
                          "text", "id").mapInArrow(
        _merge_copies, "n_bytes int, content_hash long, text string, id long, rows long")
    owners = stored(merged.repartition("n_bytes", "content_hash")
                    .sortWithinPartitions("n_bytes", "content_hash", "text")
                    .mapInArrow(_owners, "text_sha256 string, keep_id long, group_size long"))
    rows = texts.select("id", F.sha2("text", 256).alias("text_sha256"))
    joined = join_groups(rows, owners, "text_sha256", "group_size", spread_by="id")
    alone = F.col("group_size").isNull()
    keep = F.when(alone, F.col("id")).otherwise(F.col("keep_id"))
    return joined.select(F.col("id").alias(id_col), keep.alias("keep_id"),
                         F.coalesce("group_size", F.lit(1)).alias("group_size"),
                         F.col("id").eqNullSafe(keep).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, location: str) -> DataFrame:
    """Which documents of the corpus are exact copies, and of which document."""
    return exact_duplicates(read_corpus(spark, location, "documents"))
