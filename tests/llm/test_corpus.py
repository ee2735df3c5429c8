"""The corpus operators against brute force, round trips and planted cases. All texts are made up."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import os
import random
import re
import tarfile
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from enrollkit.llm import (bpe, chat, exact_dedup, near_dedup, packing, quality_rules, repeated_passages, secrets,
                           toxicity, warc, word_tokens)

WORDS = [a + b for a in ("ba", "ko", "mi", "ru", "te", "vo") for b in ("lan", "ner", "sop", "tik")]
COLUMNS = "doc_id long, text string, id string"


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, repeated, long and nearly equal texts; a column whose name the operators use themselves."""
    base = prose(1, 300)
    rows = [(1, None, "a"), (2, "", "b"), (3, " \n", None), (4, base, "c"), (5, base.replace(" ", "  ", 3), "d"),
            (6, base + " more", "e"), (7, "Solo", "f"), (8, "solo", "g"), (9, prose(2, 20_000), "h"),
            (10, "é" * 300 + base[:900], "i"), (11, prose(3, 80) + "\n" + base[:700], None), (12, prose(4, 60), "j")]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def texts_of(df) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in df.collect()}


def test_exact_duplicates(odd, empty):
    texts = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t) for i, t in texts_of(odd).items()}
    for r in exact_dedup.exact_duplicates(odd).collect():
        same = [i for i, t in texts.items() if t == texts[r["doc_id"]]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (min(same), len(same), r["doc_id"] == min(same))
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_trie_gives_up_finished_subtrees():
    trie, found = exact_dedup.OwnerTrie(), []
    texts = sorted(random.Random(5).choices([b"", b"a", b"ab", b"abc", b"abd", b"b", b"ba"], k=40))
    for i, text in enumerate(texts):
        found += trie.take(before=text)
        trie.insert(text, 100 - i)
    found += trie.take()
    assert sorted((t, n) for t, _, n in found) == sorted(Counter(texts).items())
    assert all(owner == 100 - max(i for i, t in enumerate(texts) if t == text) for text, owner, _ in found)


def test_near_duplicates(odd, empty):
    got = {r["doc_id"]: r for r in near_dedup.near_duplicates(odd, words=2).collect()}
    assert [got[i]["component_id"] for i in (1, 2, 3, 4, 5, 6, 7, 8)] == [1, 2, 3, 4, 4, 4, 7, 7]
    assert got[1]["n_shingles"] == 0 and got[7]["n_shingles"] == 1 and len(got) == 12
    assert near_dedup.near_duplicates(empty).count() == 0


def test_alike_texts_without_links_are_rarely_compared(spark):
    draw, base, rows = random.Random(3), prose(21, 200).split(), []
    for i in range(120):  # variants of one text: a few are linked, most are just too far apart
        words = list(base)
        for place in draw.sample(range(200), draw.choice([4, 9, 18, 20, 22])):
            words[place] = f"new{draw.randrange(10**9)}"
        rows.append((i, " ".join(words)))
    runs = {i: set(zip(text.split(), text.split()[1:])) for i, text in rows}
    links = {(a, b) for a in runs for b in runs if a < b and 100 * len(runs[a] & runs[b]) >= 80 * len(runs[a] | runs[b])}
    texts = spark.createDataFrame(rows, "id long, text string")
    sets = texts.mapInArrow(near_dedup._list_sets(2), "id long, hashes binary").selectExpr("id", "id as component", "hashes")
    pairs = {(min(r), max(r)) for r in near_dedup._across(sets, 80).collect()}
    assert links and links <= pairs and len(pairs) < len(runs) * (len(runs) - 1) / 2 / 5
    lowest = {i: i for i in runs}
    for _ in runs:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    found = near_dedup.near_duplicates(texts, words=2, id_col="id").collect()
    assert {r["id"]: r["component_id"] for r in found} == lowest


def test_copies_with_small_changes_are_linked_by_their_original(spark, monkeypatch):
    draw, base, left = random.Random(5), prose(22, 400).split(), []
    rows = [(100, " ".join(base))]
    for i in range(30):  # each is linked with the original, hardly any with each other
        words = list(base)
        for place in range(draw.randrange(20), 400, 66):
            words[place] = f"new{draw.randrange(10**9)}"
        rows.append((i, " ".join(words)))
    across = near_dedup._across
    monkeypatch.setattr(near_dedup, "_across", lambda sets, percent: left.append(sets.count()) or across(sets, percent))
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in found} == {0} and left == [0]


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 101)]
    got = near_dedup.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["id"]: r["component"] for r in got} == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100}


@pytest.mark.parametrize("length", [30, 400])
def test_repeated_passages(odd, length):
    raw = {i: t.encode() for i, t in texts_of(odd).items()}
    seen = Counter(t[i:i + length] for t in raw.values() for i in range(len(t) - length + 1))
    for r in repeated_passages.remove_repeated(odd, length).collect():
        text = raw[r["doc_id"]]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = True
        assert r["n_removed"] == gone.sum() and bytes(r["kept"]) == bytes(b for b, g in zip(text, gone) if not g)


def test_repeated_passages_in_blocks_of_several_chunks(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "block_shape", lambda n_bytes: (3, 5))
    draw = random.Random(6)
    letters = lambda n: "".join(draw.choices("abcdefgh", k=n))
    twice, within, short = letters(700), letters(450), letters(399)
    middles = [twice, f"{within}-{within}", short, f"{short}+", f"{twice}*", "", f"{twice}/{letters(9)}{short}="]
    # Each text fills a chunk of its own; capitals end the passages.
    texts = [f"{letters(600_000)}{chr(65 + i)}{middle}{chr(65 + i)}" for i, middle in enumerate(middles)] + [None]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").coalesce(1)
    found = {r["doc_id"]: r for r in repeated_passages.remove_repeated(docs).collect()}
    assert [(found[i]["n_removed"], found[i]["n_spans"]) for i in range(8)] == [(700, 1), (900, 2), (0, 0), (0, 0), (700, 1), (0, 0), (700, 1), (0, 0)]
    left = [(text or "").replace(twice, "").replace(within, "").encode() for text in texts]
    assert all(bytes(found[i]["kept"]) == left[i] for i in range(8))


def test_rows_exchanged_for_passages_grow_like_the_corpus():
    rng, rows = np.random.default_rng(3), []
    for chunks in (160, 800, 4000):
        together, parts = repeated_passages.block_shape(chunks << 20)
        texts = pa.array([rng.integers(97, 123, 1 << 19, np.uint8).tobytes().decode() for _ in range(together)])
        batch = pa.record_batch([pa.array(range(together)), texts], ["id", "text"])
        blocks = repeated_passages._blocks(together)(batch.slice(i, 1) for i in range(together))
        sent = repeated_passages._send(400, parts, None)(blocks)
        rows.append(sum(map(len, sent)) * chunks / together)
    assert rows[1] <= 5.5 * rows[0] and rows[2] <= 5.5 * rows[1]


def test_difference_cover_reaches_all_pairs():
    for r in range(5):
        period, cover = repeated_passages.difference_cover(r)
        assert {(a - b) % period for a in cover.tolist() for b in cover.tolist()} == set(range(period))


def test_packing_keeps_every_token_once(odd, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    pieces = packing.pack_documents(odd, path).toPandas()
    for i, text in texts_of(odd).items():
        mine = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(mine["ids"]), "<u4").tolist()
        assert ids == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids + [0]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == np.concatenate([[0], np.cumsum(sequence["length"])[:-1]]).tolist()
    assert (pieces.groupby("sequence_id")["length"].sum() < 1024).sum() <= 1
    assert packing.pack_documents(empty, path).count() == 0


def test_bpe_equals_the_library():
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    codec = bpe.codec(path)
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    own = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=codec.ranks, special_tokens={})
    pick = random.Random(7)
    texts = ["", " ", "aaaaaaaa", "x \n\n y", "\n\nz"] + ["".join(pick.choices("ab'st  \n　é1_<|", k=50)) for _ in range(500)]
    for text, ids in zip(texts, codec.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == own.encode_ordinary(text) and codec.decode(ids) == text.encode()


def test_secrets_under_encodings():
    plain = "token: made1up2key3"  # an invented credential
    hidden = [base64.b64encode(gzip.compress(plain.encode())).decode(), "q=api_key%3Dzzz999aaa",
              base64.b64encode(base64.b64encode(plain.encode())).decode(), r"\u0070asswd=invented1"]
    for text in hidden:
        base, found = secrets.find_secrets(f"é {text} end")
        assert not base and found and all(2 <= a < b <= 2 + len(text) for _, a, b in found)
    assert secrets.find_secrets(f"é {plain}")[0] == [("assign", 2, 2 + len(plain))]
    assert secrets.redact(f"a {plain} b") == "a [assign secret] b" and secrets.redact(None) is None


def test_secrets_in_wrapped_and_binary_data():
    plain = "token: made1up2key3"  # an invented credential
    filler = random.Random(5).randbytes(300).hex(" ")
    archive = io.BytesIO()
    with tarfile.open(fileobj=archive, mode="w:gz") as tar:
        for name, content in (("a", filler), ("b", plain)):
            member = tarfile.TarInfo(name)
            member.size = len(content)
            tar.addfile(member, io.BytesIO(content.encode()))
    for data in (gzip.compress(f"{filler} {plain}".encode()), archive.getvalue(), b"\xff\0" + plain.encode() + b"\0"):
        text = f"mail\n{base64.encodebytes(data).decode()}end"
        base, found = secrets.find_secrets(text)
        assert not base and [kind for kind, _, _ in found] == ["assign"]
        assert 5 <= found[0][1] < found[0][2] <= len(text) - 4
    text = base64.encodebytes(f"{'-' * 45} {plain} .".encode()).decode()
    (_, start, end), = secrets.find_secrets(text)[1]
    assert start == 46 * 4 // 3 and text[start:end].count("\n") == 1


@pytest.mark.parametrize("text", [r'"password": "\u0068unter22"', "password: %68unter22", "p%61ssword: hunter22"])
def test_secrets_half_escaped(text):
    # The passwords are made up.
    assert secrets.find_secrets(f"so {text}") == ([], [("assign", 3 + text.index("p"), 3 + len(text.rstrip('"')))])


@pytest.mark.parametrize("lead, level", [("%", "25"), (r"\u00", "5cu00"), (r"\x", "5cx")])
def test_secrets_under_thousands_of_escapes(lead, level):
    # The passwords are made up.
    for depth in (1, 7, 8, 9, 20_000):
        text = f"é password: {lead}{level * depth}68unter22"
        assert ("assign", 2, len(text)) in secrets.find_secrets(text)[1]
    text = f"é password: {'%' * 20_000}{'3' * 19_999}2568unter22"
    assert ("assign", 2, len(text)) in secrets.find_secrets(text)[1]


def test_secrets_far_inside_compressed_data(monkeypatch):
    plain = b"token: made1up2key3"  # an invented credential
    monkeypatch.setattr(secrets, "LAYER_BYTES", 1 << 20)
    for before in (10, (1 << 20) - 9, 5 << 20):
        data = b"-" * before + plain + b" " * (3 << 20)
        for packed in (gzip.compress(data), zlib.compress(data), gzip.compress(gzip.compress(data)), gzip.compress(data[:99]) + gzip.compress(data[99:])):
            text = f"é {base64.b64encode(packed).decode()} end"
            assert secrets.find_secrets(text) == ([], [("assign", 2, len(text) - 4)])


def test_toxicity_learns_from_labels(spark):
    rows = [(i, prose(i, 60) + (" zorgbat you are" if i % 4 == 0 else ""), i % 4 == 0) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bad boolean")
    labels = docs.selectExpr("doc_id", "cast(bad as int) as toxic")
    model = toxicity.fit_toxicity(docs, labels)
    scorer = toxicity.Scorer(model)
    assert scorer.score(prose(900, 50) + " zorgbat") > 0.5 > 0.3 > scorer.score(prose(901, 50))
    assert scorer.lexicon.edits("zorgbot") == 1 and scorer.score("") < 0.3
    assert toxicity.fit_toxicity(docs, labels.limit(0)).terms == ()


def test_quality_rules_find_thresholds(odd):
    values = {"a": np.arange(300.0), "b": np.arange(300.0) % 7}
    poor = values["a"] > 200
    rules = quality_rules.learn_rules(values, poor)
    covered = np.any([np.all([c.holds(values) for c in rule], axis=0) for rule in rules], axis=0)
    assert {c.measure for rule in rules for c in rule} == {"a"}
    assert not (covered & ~poor).any() and (covered & poor).sum() >= 0.98 * poor.sum()
    counts = {r["doc_id"]: r for r in quality_rules.text_counts(odd).collect()}
    assert counts[1]["n_words"] == counts[3]["n_words"] == 0 and counts[9]["n_words"] == 20_000


def test_chat_reads_back_control_strings(spark):
    texts = [r"\### Assistant: </turn> ok", "&lt;/turn> & ####  x", "", None]
    rows = [(1, turn, role, text) for turn, (role, text) in enumerate(zip(["user", "assistant", "a:b", None], texts))]
    trees = chat.chain_of_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    read = chat.format_branches(trees).select(chat.read_turns("formatted"), chat.read_learned("formatted", "loss")).first()
    assert [tuple(t) for t in read[0]] == [("user", texts[0]), ("assistant", texts[1]), ("a:b", ""), ("", "")]
    assert read[1] == [texts[1]]


def test_branches_of_a_tree_are_ranked(spark):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "good", 9.0), (1, 3, 1, "assistant", "bad", 1.0)]
    trees = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    assert [r["leaf"] for r in chat.format_branches(trees, best=1).collect()] == [2]


def test_messages_that_answer_each_other_are_kept(spark):
    # Made-up messages: 2, 3 and 4 form a circle that 5 hangs on, 6 answers itself, 7 and 8 are a plain pair.
    parents = {(1, 2): 4, (1, 3): 2, (1, 4): 3, (1, 5): 4, (1, 6): 6, (2, 7): None, (2, 8): 7}
    rows = [(tree, node, parent, 0.0) for (tree, node), parent in parents.items()]
    found = chat.branches(spark.createDataFrame(rows, "tree long, node long, parent long, score double")).collect()
    paths = {leaf: [r["node"] for r in sorted(found, key=lambda r: -r["up"]) if r["leaf"] == leaf] for leaf in {r["leaf"] for r in found}}
    assert paths == {5: [2, 3, 4, 5], 6: [6], 8: [7, 8]}


def test_archives_read_back(spark, scratch):
    long = "é<p>" * 30_000
    rows = [(1, "http://a.example/x y", "same"), (2, None, "same"), (3, "u", None), (4, "u", long), (5, "u", "WARC/1.1\r\n\r\n")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/w")
    got = {r["page_id"]: r for r in warc.read_archives(spark, f"{scratch}/w").collect()}
    assert (got[1]["record_type"], got[1]["refers_to"], got[1]["payload_bytes"]) == ("revisit", 2, 4)
    for page, _, html in rows[1:]:
        data = (html or "").encode()
        assert bytes(got[page]["payload"]) == data
        assert got[page]["digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_archives_keep_pages_that_share_an_identifier(spark, scratch):
    large = [letter * 100_000 for letter in "abcd"]
    rows = [(1, "u", large[0]), (1, "u", large[1]), (None, "u", large[2]), (None, "u", large[3]), (None, "u", large[3]),
            (2, "u", "same"), (2, "u", "same"), (3, "u", "é" * 50_000), (3, "u", "é" * 50_000)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/w")
    got = warc.read_archives(spark, f"{scratch}/w").collect()
    whole = Counter((r["page_id"], bytes(r["payload"]).decode()) for r in got if r["record_type"] == "response")
    assert whole == Counter((page, html) for page, _, html in [*rows[:6], rows[7]])
    assert sorted((r["page_id"], r["refers_to"]) for r in got if r["record_type"] == "revisit") == [(2, 2), (3, 3)]


def test_duplicate_stages_decide_by_row(spark):
    x, y, z = prose(11, 60), prose(12, 60), prose(13, 60)
    rows = [(5, x), (3, x), (5, y), (7, z), (7, z), (None, z), (None, "solo"), (None, "solo")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert Counter(map(tuple, kept.collect())) == Counter([(3, x), (5, y), (7, z), (None, "solo")])


def test_turns_without_conversation_are_kept(spark):
    # These turns are made up.
    rows = [(None, 0, "user", "a"), (None, 1, "assistant", "bcd"), (None, 2, "user", "e"), (0, 0, "user", "f")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r["conv_id"]: (r["n_turns"], r["loss_chars"]) for r in chat.conversation_digests(turns).collect()}
    assert found == {None: (3, 3), 0: (1, 0)}


def test_words_spelled_together_keep_their_ids():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*map(chr, range(0x250)), "", "a\x00b ÿ\xa0Ġ Ċ\n\n\tc", "日本語 🙂 naïve\xad", " ".join(map(chr, range(1, 0x250)))]
    words, width = packing._tokenizer(path)
    whole = Tokenizer.from_file(path)
    assert [np.frombuffer(ids, f"<u{width}").tolist() for ids in words.of(texts)] == [
        whole.encode(text, add_special_tokens=False).ids for text in texts]
    assert words.encode([]) == []


def test_tokenizers_that_remember_little_give_the_same_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [" ".join(f"{word}{seed % 90}" for word in prose(seed, 8).split()) for seed in range(400)]
    sparing, _ = packing._tokenizer(path, 50)
    assert list(sparing.of(texts)) == list(packing._tokenizer(path)[0].of(texts))
    assert len(sparing.parts) + len(sparing.parts.earlier) < 400 < len(packing._tokenizer(path)[0].parts)


def test_parts_meet_only_where_words_do():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    draw, letters = random.Random(4), [*"ab1'.,*×éжλ日“—\t\r\xa0\x85\u2003\u3000", " ", " ", "\n", "'s", "µ", "ᚁ"]
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 30))) for _ in range(5000)]
    words, width = packing._tokenizer(path)
    ids = words.of_array(pa.array(["cut off", *texts]).slice(1)).to_pylist()
    assert [np.frombuffer(some, f"<u{width}").tolist() for some in ids] == [
        found.ids for found in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def test_only_new_parts_of_texts_are_encoded():
    path, seen = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), []
    encode = packing._tokenizer(path)[0].encode
    words = word_tokens.WordIds(lambda some: seen.extend(some) or encode(some))
    marked = [f"so {word}{mark} {word}é{mark}" for word in WORDS for mark in ("", ",", ".", "?!")]
    words.of_array(pa.array(marked))
    words.of_array(pa.array(marked[::-1]))
    assert sorted(seen) == sorted([*(f" {word}{end}" for word in WORDS for end in ("", "é")), "so", ",", ".", "?!"])


def test_equal_documents_are_packed_in_different_groups(spark):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([(1, "same text")] * 900, "doc_id long, text string").coalesce(1)
    pieces = packing.pack_documents(docs, tokenizer, docs_per_group=100)
    groups = Counter(r["sequence_id"] >> 32 for r in pieces.filter("start = 0").collect())
    assert groups == {group: 100 for group in range(9)}


def test_large_lexicons_are_kept_whole(spark):
    # Made-up insults: six hundred words of ten letters, so several thousand word beginnings tell.
    draw = random.Random(8)
    bad = ["".join(draw.choices("bcdfghjklm", k=10)) for _ in range(600)]
    rows = [(i, " ".join(draw.sample(bad, 600)) if i % 2 else prose(i, 200), i % 2) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    lexicon = toxicity.FuzzyLexicon(model.terms)
    assert all(lexicon.edits(word) == 0 for word in bad) and not any(lexicon.edits(word) == 0 for word in WORDS)


def test_named_pipeline_run_is_taken_up(spark, monkeypatch):
    calls = []

    def stage(name, fails=False):
        def apply(spark, docs, location):
            calls.append(name)
            if fails and calls.count(name) == 1:
                raise RuntimeError("stopped")
            return docs.filter("doc_id > 1")
        return name, apply

    monkeypatch.setattr(corpus_pipeline, "read_corpus", lambda *_: spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("first"), stage("second", fails=True)])
    name = f"test-{random.random()}"
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, "", name)
    assert corpus_pipeline.run(spark, "", name).collect() == [(2, "b")]
    assert calls == ["first", "second", "second"]


def test_pipeline_hands_texts_over_in_small_batches(spark, monkeypatch):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], ["size"])

    docs = spark.range(40, numPartitions=1).selectExpr("repeat(cast(id % 10 as string), 1000000) as text")
    monkeypatch.setattr(corpus_pipeline, "read_corpus", lambda *_: docs)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", lambda spark, docs, _: docs.mapInArrow(sizes, "size long"))])
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    found = [r["size"] for r in corpus_pipeline.run(spark, "").collect()]
    assert sum(found) >= 40_000_000 and max(found) < 10_000_000 and spark.conf.get(name) == before
