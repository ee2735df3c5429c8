"""Conversations for training: paths through reply trees, formatted with a loss mask.

A tree holds messages and the message that each one answers. Its paths from the root to every
last message are enumerated by self-joins that double the distance bridged each time, so long
conversations take few rounds. Branches are ranked by the mean score of their messages, and each
chosen one is written as one text.

A turn is written as ``### <role>: <text></turn>`` and a line break. Where a text holds the
strings that mark turns, a character of them is written as an entity, so that a text can't pose
as another turn, and every text can be read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrollkit.llm.tables import stored

HEAD, END = "### ", "</turn>"
#: What is written in place of what; undone in the opposite order.
TEXT_ESCAPES = (("&", "&amp;"), (END, "&lt;/turn>"), (HEAD, "&num;## "))
ROLE_ESCAPES = (*TEXT_ESCAPES, (":", "&colon;"))


def _escape(text: Column, escapes: tuple) -> Column:
    for plain, written in escapes:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def _unescape(text: Column, escapes: tuple) -> Column:
    for plain, written in reversed(escapes):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def chain_of_turns(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Reply trees (tree, node, parent, role, text, score) from rows that only have an order: each turn
    answers the one before it. Rows without turn come first; equal turns follow role and text. Rows without
    ``key`` make up one conversation."""
    order = Window.partitionBy("tree").orderBy("turn", "role", "text")
    rows = turns.select(F.col(key).alias("tree"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    return rows.withColumn("node", F.row_number().over(order).cast("long")).select(
        "tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text",
        F.lit(0.0).alias("score"))


def _meet(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """The messages of both that agree in tree and ``key``. A tree without identifier is a tree like any other."""
    right = right.withColumnsRenamed({"tree": "_tree", key: "_key"})
    return left.join(right, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col(key) == F.col("_key")), how).drop("_tree", "_key")


def _without_circles(links: DataFrame, jumps: DataFrame) -> DataFrame:
    """``links`` with each circle opened above its smallest message. ``jumps`` lead at least as many steps up as
    a tree has messages, so they end in circles and have passed (``least``) every message there."""
    ends = jumps.select("tree", F.col("parent").alias("node")).distinct()
    tops = _meet(jumps.filter("node = least"), ends, "node", "left_semi").select("tree", "node", F.lit(True).alias("top")).distinct()
    return _meet(links, tops, "node", "left").select(
        "tree", "node", F.when(F.col("top").isNull(), F.col("parent")).alias("parent"), "score")


def branches(trees: DataFrame, best: int | None = None) -> DataFrame:
    """The messages of each path from a root to a message without answer: (tree, leaf, rank, up, node).

    ``up`` counts the steps from the leaf. Branches of a tree are ranked by mean score, then length, then
    leaf; ``best`` keeps only so many. A message whose parent is missing counts as a root. Where messages
    answer each other in a circle, the one with the smallest ``node`` counts as a root, so none is lost.
    """
    links = stored(trees.select("tree", "node", "parent", "score"))
    parents = links.filter("parent is not null").select("tree", F.col("parent").alias("node")).distinct()
    leaves = _meet(links, parents, "node", "left_anti").select("tree", F.col("node").alias("leaf"), "node")
    paths = stored(leaves.withColumn("up", F.lit(0)))
    known = links.select("tree", F.col("node").alias("parent"))
    jumps = stored(_meet(links.select("tree", "node", "parent", F.col("node").alias("least")), known, "parent", "left_semi"))
    reach, largest = 1, links.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    while not jumps.isEmpty():
        if reach >= largest:
            return branches(_without_circles(links, jumps), best)
        further = _meet(paths, jumps, "node").select(
            "tree", "leaf", F.col("parent").alias("node"), (F.col("up") + reach).alias("up"))
        paths = stored(paths.select("tree", "leaf", "node", "up").union(further))
        ahead = jumps.select("tree", F.col("node").alias("parent"), F.col("parent").alias("beyond"), F.col("least").alias("lesser"))
        jumps = stored(_meet(jumps, ahead, "parent").select(
            "tree", "node", F.col("beyond").alias("parent"), F.least("least", "lesser").alias("least")))
        reach *= 2
    scores = _meet(paths, links.select("tree", "node", "score"), "node").groupBy("tree", "leaf").agg(
        F.avg("score").alias("score"), F.count(F.lit(1)).alias("length"))
    order = Window.partitionBy("tree").orderBy(F.desc("score"), F.desc("length"), "leaf")
    ranked = scores.withColumn("rank", F.row_number().over(order))
    if best is not None:
        ranked = ranked.filter(F.col("rank") <= best)
    return _meet(paths, ranked.select("tree", "leaf", "rank"), "leaf")


def format_branches(trees: DataFrame, best: int | None = None, learned_role: str = "assistant") -> DataFrame:
    """One row per chosen branch: tree, leaf, rank, ``formatted``, and ``loss``, the stretches (start from 0,
    length, in code points) of the formatted text that training learns from: the texts of ``learned_role``."""
    messages = _meet(branches(trees, best), trees.select("tree", "node", "role", "text"), "node")
    head = F.concat(F.lit(HEAD), _escape(F.col("role"), ROLE_ESCAPES), F.lit(": "))
    body = _escape(F.col("text"), TEXT_ESCAPES)
    parts = messages.select("tree", "leaf", "rank", (-F.col("up")).alias("place"), (F.col("role") == learned_role).alias(
        "learned"), F.length(head).alias("before"), F.length(body).alias("length"), F.concat(head, body, F.lit(END + "\n")).alias("turn"))
    so_far = Window.partitionBy("tree", "leaf").orderBy("place")
    placed = parts.withColumn("start", F.sum(F.length("turn")).over(so_far) - F.length("turn") + F.col("before"))
    turns = F.sort_array(F.collect_list(F.struct("place", "turn", "learned", "start", "length")))
    whole = placed.groupBy("tree", "leaf", "rank").agg(turns.alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: F.struct(t["start"], t["length"]))
    return whole.select("tree", "leaf", "rank", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
                        spans.alias("loss"))


def read_turns(formatted: str) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    written = F.filter(F.split(formatted, END + "\n"), lambda turn: turn != "")

    def turn(t: Column) -> Column:
        role = F.substring_index(t, ":", 1)
        return F.struct(_unescape(F.substr(role, F.lit(len(HEAD) + 1)), ROLE_ESCAPES).alias("role"),
                        _unescape(F.substr(t, F.length(role) + 3), TEXT_ESCAPES).alias("text"))

    return F.transform(written, turn)


def read_learned(formatted: str, loss: str) -> Column:
    """The texts under the loss mask, as an array."""
    return F.transform(loss, lambda span: _unescape(
        F.substr(F.col(formatted), span["start"].cast("int") + 1, span["length"]), TEXT_ESCAPES))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations (conv_id, turn, role, text) and describes what the output reads back as."""
    found = format_branches(chain_of_turns(turns)).select(
        F.col("tree").alias("conv_id"), read_turns("formatted").alias("turns"),
        F.array_join(read_learned("formatted", "loss"), "").alias("learned"), F.length("formatted").alias("chars"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                        F.col("chars").cast("long").alias("formatted_chars"))
