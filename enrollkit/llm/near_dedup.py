"""Near duplicates: texts whose sets of word runs overlap by a given share, and what they link up to.

Each text's set is sampled by MinHash. Runs of samples serve as band keys: texts that share a
key are candidates. The samples are also folded into an odd sketch, a bitmap in which every
sample flips one bit; the bits in which two sketches differ tell how many samples do, and so
estimate a high similarity closely. Candidates that the estimate clearly rules out are dropped,
all others are confirmed on the full sets.

Large groups don't lead to all their pairs. Texts with equal sets count as one. Then each text is
compared with the best of its candidates among the leaders of its bands, and confirmed links
are followed. A band is led by the text that meets most others in all its bands: of many copies with small changes,
that is one near the original, which links them directly. Of the texts whose bands still hold several components, the sets themselves are joined,
rare members first: two sets that overlap enough share a member early in that order, with enough members
behind it. So texts that are merely alike rarely meet, and no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrollkit.llm.hashing import chunks, constants, mix, shingles, word_hashes
from enrollkit.llm.tables import portions, read_corpus, text_of, written

#: A pair of similarity 0.8 shares none of the bands with probability (1 - 0.8 ** ROWS) ** BANDS = 3e-6.
BANDS, ROWS = 32, 5
SAMPLES = BANDS * ROWS
SKETCH_WORDS = 8
#: Standard deviations by which an estimate may fall short before a pair is dropped.
MARGIN = 4.5

_FACTORS, _ADDENDS = constants(SAMPLES, 31)[:, None], constants(SAMPLES, 37)[:, None]
_BAND_FACTORS, _SAMPLE_SALTS = constants(ROWS, 41), constants(SAMPLES, 43)


def _signature(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and odd sketch of a set."""
    least = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 4096):
        np.minimum(least, (hashes[at:at + 4096] * _FACTORS + _ADDENDS).min(axis=1), out=least)
    keys = mix((least.reshape(BANDS, ROWS) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64)
               + np.arange(BANDS, dtype=np.uint64))
    flips = np.bincount((mix(least ^ _SAMPLE_SALTS) >> np.uint64(55)).astype(np.int64), minlength=64 * SKETCH_WORDS)
    return keys.view(np.int64), np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    for first, data, bounds in chunks(batch["text"]):
        words, at = word_hashes(data, bounds)
        for i in range(len(bounds) - 1):
            yield first + i, shingles(words[at[i]:at[i + 1]], size)


def _sign(size: int):
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            counts, same, keys, sketches = [], [], [], []
            for _, found in _sets(batch, size):
                counts.append(len(found))
                same.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                bands, sketch = _signature(found) if len(found) else (None, None)
                keys.append(bands)
                sketches.append(sketch)
            longs = pa.list_(pa.int64())
            yield pa.record_batch([batch["id"], pa.array(counts, pa.int64()), pa.array(same, pa.binary()),
                                   pa.array(keys, longs), pa.array(sketches, longs)],
                                  ["id", "n", "same", "keys", "sketch"])

    return sign


def _list_sets(size: int):
    def list_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            found = [hashes.tobytes() for _, hashes in _sets(batch, size)]
            yield pa.record_batch([batch["id"], pa.array(found, pa.binary())], ["id", "hashes"])

    return list_sets


def _members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sets with a row for each member."""
    for batch in portions(batches):
        members = np.frombuffer(b"".join(batch["hashes"].to_pylist()), np.int64)
        facts = [np.repeat(batch[name].to_numpy(), batch["n"].to_numpy()) for name in ("id", "component", "n")]
        yield pa.record_batch([*map(pa.array, facts), pa.array(members)], ["id", "component", "n", "member"])


def _confirm(percent: int):
    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch["hashes_a"], batch["hashes_b"]):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pa.record_batch([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return confirm


def _plausible(percent: int) -> Column:
    """Whether sets of n_a and n_b members with these sketches may be similar enough."""
    differing = sum((F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH_WORDS)),
                    F.lit(0))
    # Each sample that differs flips two bits; flips that meet cancel out. Both the number of such samples
    # and that of meetings vary.
    bits, apart = 64 * SKETCH_WORDS, 1 - percent / 100
    flips, left = 2 * apart * SAMPLES, (1 - 2 / bits) ** (2 * apart * SAMPLES)
    spread = (4 * left ** 2 * SAMPLES * apart * (1 - apart) + 2 * flips ** 2 / bits) ** 0.5
    most = bits / 2 * (1 - left) + MARGIN * spread
    sizes = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    return sizes & (differing <= most)


def _across(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that hold all links between ``sets`` (id, component, hashes) of different components.

    Each set is ordered, members that few sets share first. ``left`` counts a member and those behind it.
    The intersection of two sets can't exceed ``left`` of the first member that they share.
    """
    sized = sets.withColumn("n", (F.octet_length("hashes") / 8).cast("long"))
    listed = written(sized.select("id", "component", "n", "hashes").mapInArrow(
        _members, "id long, component long, n long, member long"))
    shared = (listed.groupBy("member").agg(F.count(F.lit(1)).alias("texts"), F.min("component").alias("low"),
                                           F.max("component").alias("high")).filter("low < high"))
    order = Window.partitionBy("id").orderBy(F.desc("texts"), F.desc("member"))
    early = listed.join(shared.select("member", "texts"), "member").withColumn("left", F.row_number().over(order))
    early = written(early.filter(100 * F.col("left") >= percent * F.col("n")).drop("texts"))
    a, b = (early.select("member", *[F.col(c).alias(f"{c}_{side}") for c in ("id", "component", "n", "left")]) for side in "ab")
    # The smaller set of a pair needs more of its own members in the intersection than the larger one.
    a = a.filter((100 + percent) * F.col("left_a") >= 2 * percent * F.col("n_a"))
    enough = (100 + percent) * F.least("left_a", "left_b") >= percent * (F.col("n_a") + F.col("n_b"))
    ordered = F.struct("n_a", "id_a") < F.struct("n_b", "id_b")
    pairs = a.join(b, (a["member"] == b["member"]) & (F.col("component_a") != F.col("component_b")) & ordered & enough)
    return pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b): the smallest id it is connected with.

    Each round takes the smallest label among neighbours, then the label of that label, so that
    the number of rounds grows with the logarithm of a chain's length.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")))
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component"))
    labels = written(labels)
    while True:
        near = (both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near")))
        lower = labels.join(near, labels["id"] == near["a"]).select(
            "id", F.col("component").alias("was"), F.least("component", "near").alias("label"))
        above = labels.select(F.col("id").alias("label"), F.col("component").alias("above"))
        found = written(lower.join(above, "label").select("id", "was", F.least("label", "above").alias("component")))
        if found.filter("component < was").isEmpty():
            return found.select("id", "component")
        labels = found.select("id", "component")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per row: the identifier, n_shingles, component_id and kept (whether it is its component's first).

    A text's set holds its distinct runs of ``words`` words, A-Z read as a-z; of all its words if they are
    fewer. Texts are linked if the intersection of their sets is at least ``percent`` % of the union; a null,
    empty or blank text has no set and no link. component_id is the smallest identifier that links lead to.
    Rows that share an identifier share its component; rows without one keep to themselves (null, kept).
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text_of(text_col).alias("text"))
    signed = written(texts.mapInArrow(
        _sign(words), "id long, n long, same binary, keys array<long>, sketch array<long>"))
    some = signed.filter("n > 0 and id is not null")
    classes = some.groupBy("same").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("rows"))
    firsts = written(some.groupBy("same").agg(F.min(F.struct("id", "n", "sketch", "keys")).alias("of"))
                    .select("of.*"))
    bands = firsts.select("id", F.explode("keys").alias("key"))
    sizes = bands.groupBy("key").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1")
    shared = written(bands.join(sizes, "key"))
    # Of texts that meet equally many others, the one with the smallest identifier leads.
    order = F.struct("met", -F.col("id"), "id")
    ranked = shared.join(shared.groupBy("id").agg(F.sum("texts").alias("met")), "id")
    leaders = ranked.groupBy("key").agg(F.max(order)["id"].alias("leader"))
    shared = shared.drop("texts")
    sketches = firsts.select("id", "n", "sketch")

    def with_sketches(pairs: DataFrame) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(sketches.toDF(side, f"n_{side}", f"sketch_{side}"), side)
        return pairs.filter(_plausible(percent))

    members = shared.select("id").distinct()
    sets = written(texts.join(members, "id").dropDuplicates(["id"]).mapInArrow(_list_sets(words), "id long, hashes binary"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(sets.toDF(side, f"hashes_{side}"), side)
        return pairs.mapInArrow(_confirm(percent), "a long, b long")

    stars = shared.join(leaders, "key").filter("leader <> id").select(F.col("leader").alias("a"), F.col("id").alias("b")).groupBy("a", "b").count()
    best = with_sketches(stars.groupBy("b").agg(F.max_by("a", F.struct("count", -F.col("a"))).alias("a")))
    links = written(confirmed(best.select("a", "b")))
    known = components(links)
    placed = shared.join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    open_ = placed.join(mixed.select("key"), "key").select("id", "component").distinct()
    rest = confirmed(_across(sets.join(open_, "id"), percent))
    found = components(written(links.union(rest)))

    classes = classes.join(found, classes["first"] == found["id"], "left").select(
        "same", F.coalesce("component", "first").alias("component_id"), "rows")
    joined = signed.select("id", "n", "same").join(classes, "same", "left")
    component = F.coalesce("component_id", "id")
    return joined.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
                         F.col("id").eqNullSafe(component).alias("kept"))


def similar_documents(spark: SparkSession, location: str) -> DataFrame:
    """Which documents of the corpus are near copies by word pairs, grouped by what links them."""
    return near_duplicates(read_corpus(spark, location, "documents"), words=2)
