"""The trie of conversation beginnings: what conversations share, and where they part.

A node stands for a sequence of turns (role and text) with which at least one conversation
begins; its members are the conversations that do. The trie shows how much of a set of
conversations is said more than once, and which answers follow the same beginning.

It is built from its deepest level upwards. Conversations that end at a level join the nodes
found there; then every node gives up its last turn, and those that have become equal are merged
by one grouping, which also adds up their counts. So a level costs as many rows as it has nodes,
however many conversations pass through them. Turns are told apart by SHA-256 digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollkit.llm.tables import join_groups, stored, written

KEY_BYTES = 16
#: What rows of the same node add up.
_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id") -> DataFrame:
    """Per conversation: ``path``, a digest of each of its beginnings from one turn up, and ``chars``, the code
    points of each turn. A turn takes 24 bytes, whatever its text's length."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    said = F.unhex(F.sha2(F.concat_ws(":", F.length(role).cast("string"), F.concat(role, text)), 256))
    place = F.struct("turn", F.substr(said, F.lit(1), F.lit(KEY_BYTES)).alias("said"), F.length(text).alias("chars"))
    whole = turns.groupBy(F.col(key).cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(place)).alias("turns"))
    if conversations is not None:
        named = conversations.select(F.col(key).cast("long").alias("_id")).distinct()
        whole = named.join(whole, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(
            F.col("_id").alias("conv_id"), F.coalesce("turns", F.array()).alias("turns"))

    def chained(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for said in batch["said"].to_pylist():
                so_far, path = b"", []
                for turn in said:
                    so_far = hashlib.sha256(so_far + turn).digest()[:KEY_BYTES]
                    path.append(so_far)
                paths.append(path)
            yield pa.record_batch([batch["conv_id"], pa.array(paths, pa.list_(pa.binary())), batch["chars"]],
                                  ["conv_id", "path", "chars"])

    return whole.select("conv_id", F.col("turns.said").alias("said"), F.col("turns.chars").alias("chars")).mapInArrow(
        chained, "conv_id long, path array<binary>, chars array<int>")


def _digest_of_ids(members: DataFrame) -> DataFrame:
    """Per ``node``: the SHA-256 of its members' identifiers, in order and joined by commas. Rows pass by one at
    a time, so a node may have any number of members."""
    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest, done = None, None, []
        for batch in batches:
            for at, conv in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist()):
                name = b"" if conv is None else b"%d" % conv
                if at == node:
                    digest.update(b"," + name)
                    continue
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = at, hashlib.sha256(name)
            yield _named(done)
            done = []
        if node is not None:
            yield _named([(node, digest.hexdigest())])

    ordered = members.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    return ordered.mapInArrow(digests, "node binary, ends_sha256 string")


def _named(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([node for node, _ in rows], pa.binary()), pa.array([text for _, text in rows], pa.string())],
                           ["node", "ends_sha256"])


def _deepest_agreement(texts: DataFrame) -> int:
    """The greatest depth to which two different conversations agree. Those that agree to a depth also
    agree to any smaller one, so it is found by halving."""
    low, high = 0, texts.agg(F.max(F.size("path"))).first()[0] or 0
    while low < high:
        middle = (low + high + 1) // 2
        reaching = texts.filter(F.size("path") >= middle).groupBy(F.element_at("path", middle)).count()
        low, high = (low, middle - 1) if reaching.filter("count > 1").isEmpty() else (middle, high)
    return low


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id") -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``key``, turn, role, text).

    A node is named by its ``depth`` (number of turns) and ``conv_id``, its smallest member. ``n_convs`` counts
    members, ``n_children`` the nodes one turn longer, ``n_leaves`` the childless nodes below it or itself,
    ``saved_tokens`` the code points that storing each node once saves in its subtree, and ``ends_sha256`` digests the
    identifiers of the members that end there.

    ``conversations`` names further conversations, which may have no turns; they end at the root. Turns follow
    ``turn``, null first; equal ones follow a digest of their contents. Null roles and texts count as empty, and
    turns without ``key`` as one conversation, whose identifier is written as nothing. An empty table has no nodes.
    """
    members = stored(conversation_paths(turns, conversations, key).withColumn(
        "node", F.coalesce(F.try_element_at("path", F.lit(-1)), F.lit(b""))))
    texts = stored(members.groupBy("node").agg(
        F.any_value("path").alias("path"), F.any_value("chars").alias("chars"), F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs")))
    depth = _deepest_agreement(texts)

    # Below the last agreement every conversation goes its own way: its nodes there need no merging.
    saved = (F.col("n_convs") - 1) * F.aggregate(
        F.slice("chars", F.col("at"), F.size("chars")), F.lit(0).cast("long"), lambda total, chars: total + chars)
    alone = texts.filter(F.size("path") > depth).withColumn("at", F.explode(F.sequence(F.lit(depth + 1), F.size("path")))).select(
        F.element_at("path", F.col("at")).alias("node"), F.when(F.col("at") > 1, F.try_element_at("path", F.col("at") - 1)).otherwise(
            F.lit(b"")).alias("parent"), F.col("at").alias("depth"), "conv_id", "n_convs",
        (F.col("at") < F.size("path")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        saved.alias("saved_tokens"))
    levels = [alone]
    tails = texts.filter(F.size("path") > depth).withColumn("at", F.lit(depth + 1)).select(
        "path", "chars", "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        saved.alias("saved_tokens"))
    none = F.lit(0).cast("long")
    while depth >= 0:
        ended = texts.filter(F.size("path") == depth).select("path", "chars", "conv_id", "n_convs", *[none.alias(c) for c in _COUNTS[1:]])
        node = F.element_at("path", depth) if depth else F.lit(b"")
        merged = tails.union(ended).groupBy(node.alias("node")).agg(
            F.slice(F.any_value("path"), 1, max(depth - 1, 0)).alias("path"), F.slice(F.any_value("chars"), 1, depth).alias("chars"),
            F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in _COUNTS])
        last = F.element_at("chars", depth) if depth else F.lit(0)
        level = stored(merged.withColumns({
            "n_leaves": F.greatest("n_leaves", F.lit(1)), "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * last}))
        parent = F.element_at("path", depth - 1) if depth > 1 else F.lit(b"") if depth else F.lit(None).cast("binary")
        levels.append(level.select("node", parent.alias("parent"), F.lit(depth).alias("depth"), "conv_id", *_COUNTS))
        tails = level.select("path", "chars", "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens")
        depth -= 1
    nodes = levels[0]
    for level in levels[1:]:
        nodes = nodes.union(level)
    nodes = written(nodes)
    parents = nodes.filter("n_children > 0").select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("_siblings"))
    found = join_groups(nodes, parents, "parent", "_siblings", spread_by="node")
    return found.join(_digest_of_ids(members), "node", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", *_COUNTS[:1], "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
