"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts and conversations are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from statlake.llm import (chat, components, decontaminate, factorization, line_dedup, packing, quality_rules,
                          separator_scan, sharding, simhash, substring_dedup, tokens)

SCHEMA = "doc_id long, text string, lang string, slot string"


def split(text):
    return [w for w in re.split("[\x20\x09-\x0d]+", text or "") if w]


def corpus(seed=5, size=120):
    """Documents with shared passages, edited copies, repeated rows and odd texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(900)]
    passages = [[rng.choice(vocabulary) for _ in range(rng.choice([6, 14, 20, 45]))] for _ in range(12)]
    rows = []
    for doc in range(size):
        lines = []
        for _ in range(rng.randint(1, 5)):
            words = list(rng.choice(passages)) if rng.random() < .5 else [rng.choice(vocabulary) for _ in range(rng.randint(1, 40))]
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            lines.append(" ".join(words))
        rows.append((doc, "\n".join(lines), "en", "x"))
    rows += [(size, None, None, None), (size + 1, "", "en", "x"), (size + 2, " \n\t ", "en", "x"),
             (size + 3, "é " * 3000, "fr", "x"), (size + 4, rows[3][1], "en", "x")]
    return rows


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_match_brute_force(docs, rows):
    first = {}
    for doc, text, *_ in rows:
        words = split(text)
        for i in range(len(words) - 12):
            first.setdefault(tuple(words[i:i + 13]), doc)
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(docs).collect()}
    assert len(got) == len(rows)
    for doc, text, *_ in rows:
        words = split(text)
        gone = {j for i in range(len(words) - 12) if first[tuple(words[i:i + 13])] < doc for j in range(i, i + 13)}
        assert (got[doc].n_words, got[doc].n_removed) == (len(words), len(gone))
        assert got[doc].kept == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_similar_lines_match_brute_force(docs, rows):
    lines = [(d, i, frozenset(split(x))) for d, t, *_ in rows for i, x in enumerate((t or "").split("\n")) if split(x)]
    want = {(d, i) for k, (d, i, a) in enumerate(lines) if any(5 * len(a & b) >= 4 * len(a | b) for _, _, b in lines[:k])}
    found = line_dedup.similar_lines(docs).collect()
    assert {(r.doc_id, r.line) for r in found} == want and len(found) == len(want)
    sets = {(d, i): s for d, i, s in lines}
    for r in found:
        a, b = sets[r.doc_id, r.line], sets[r.by_doc, r.by_line]
        assert 5 * len(a & b) >= 4 * len(a | b) and (r.by_doc, r.by_line) < (r.doc_id, r.line)
    left = {r.doc_id: r.text for r in line_dedup.remove_similar_lines(docs).collect()}
    for doc, text, *_ in rows:
        kept = text and "\n".join(x for i, x in enumerate(text.split("\n")) if (doc, i) not in want)
        assert left[doc] == kept


def test_repeats_of_short_lines_are_found(spark):
    texts = ["Menu\none two\na b c\np q r s", "menu\nMenu\n\ntwo  one\na b d", "c b a\np q r s t\n\np q r x", "Menu"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.line): (r.by_doc, r.by_line) for r in line_dedup.similar_lines(frame).collect()}
    assert found == {(1, 1): (0, 0), (1, 3): (0, 1), (2, 0): (0, 2), (2, 1): (0, 3), (3, 0): (0, 0)}


def test_rows_that_share_an_id_keep_the_first_of_their_lines(spark):
    rows = [(1, "a b c\nd e f"), (1, "a b c\nd e f"), (2, "x y z\np q r"), (2, "a b c\nk l m"), (3, "p q r"), (None, "a b c")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    left = sorted((r.doc_id or 0, r.text) for r in line_dedup.remove_similar_lines(frame).collect())
    assert left == [(0, "a b c"), (1, ""), (1, "a b c\nd e f"), (2, "k l m"), (2, "x y z\np q r"), (3, "")]
    assert {(r.doc_id, r.line) for r in line_dedup.similar_lines(frame).collect()} == {(2, 0), (3, 0)}


def test_lines_of_a_large_group_all_meet(spark):
    # Lines of 20 words that share the rarest one; every second line changes two words of the line before.
    draw, common = random.Random(5), [f"w{i}" for i in range(40)]
    lines = []
    for _ in range(400):
        words = draw.sample(common, 21)
        lines += [["hub", *words[:19]], ["hub", *words[2:]]]
    draw.shuffle(lines)
    texts = [" ".join(common * 1000), *map(" ".join, lines)]
    sets = [set(t.split()) for t in texts]
    want = {i for i, own in enumerate(sets) if any(5 * len(own & other) >= 4 * len(own | other) for other in sets[:i])}
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for room_size in (100, 1 << 20):
        assert {r.doc_id for r in line_dedup.similar_lines(frame, room_size=room_size).collect()} == want
    assert len(want) >= 400


def test_common_words_travel_by_rank():
    codes = np.random.default_rng(4).integers(1 << 46, size=1 << 18, dtype=np.uint64)
    usual = codes | np.arange(1 << 18, dtype=np.uint64) << np.uint64(46)
    words = usual[np.random.default_rng(5).integers(1 << 18, size=3000)]
    words[::10] ^= np.uint64(1)  # another word of the same rank
    common = line_dedup._pack_words(words[1:2], usual)
    assert np.array_equal(line_dedup._read_words(*common, usual), words[1:2])
    sent = line_dedup._pack_words(words, usual)
    assert np.array_equal(line_dedup._read_words(*sent, usual), words) and sum(map(len, sent)) < 5 * len(words)


def test_unlike_lines_of_a_large_group_stay_at_home():
    sketch = np.random.default_rng(3).integers(1 << 63, size=2000, dtype=np.uint64)
    sketch[1999] = sketch[5] ^ np.uint64(3)  # the only pair that may be similar
    entries = line_dedup._record(line_dedup.ENTRY, key=[7] * 2000, sketch=sketch, half=[0] * 2000, doc=range(2000),
                                 n=[20] * 2000, at=[0] * 2000)
    marks = line_dedup._promising(entries, .8)
    assert sorted(marks["sketch"].tolist()) == sorted(sketch[[5, 1999]].tolist()) and len(set(marks["room"].tolist())) == 1


def test_long_lines_with_equal_sketches_keep_their_own_partners():
    far = (1 << 10) - 1  # ten bits, the most in which two similar sets of 50 words can differ
    entries = line_dedup._record(line_dedup.ENTRY, key=[7] * 3, sketch=[0, 0, far], half=[1 << 40, 0, 0], doc=[0, 1, 2],
                                 n=[50] * 3, at=[0] * 3)
    assert [bool(line_dedup._may_match(entries[k:k + 1], entries[2:], .8)[0]) for k in (0, 1)] == [False, True]
    marks = line_dedup._promising(entries, .8)
    rooms = [set(marks["room"][marks["sketch"] == sketch].tolist()) for sketch in (0, far)]
    assert rooms[0] & rooms[1]


def test_fingerprint_groups_match_brute_force(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choice(words) for _ in range(300)) for _ in range(30)]
    texts += [t + " more" for t in texts[:20]] + [None, "", "two words"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in simhash.near_duplicates(frame).collect()}
    prints = [simhash.fingerprint(t) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min(label[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    assert [got[i].component_id for i in range(len(texts))] == label
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert len(set(label)) < len(texts) - 5


def test_links_of_a_large_group_connect_all_close_values():
    rng = np.random.default_rng(1)
    values = np.unique(np.array([sum(1 << int(b) for b in rng.choice(12, 4)) for _ in range(600)], np.int64))
    links = simhash._links_by_neighbours(values, 2)
    assert (np.bitwise_count((links[:, 0] ^ links[:, 1]).view(np.uint64)) <= 2).all()

    def groups(pairs):
        root = {int(v): int(v) for v in values}
        find = lambda v: v if root[v] == v else find(root[v])
        for a, b in pairs:
            root[find(int(a))] = find(int(b))
        return Counter(find(int(v)) for v in values).values()

    every = [(a, b) for a in values for b in values if int(a ^ b).bit_count() <= 2]
    assert sorted(groups(links)) == sorted(groups(every))


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (102, 101)], "a long, b long")
    roots = {r.node: r.root for r in components.connected_components(edges).collect()}
    assert roots == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}


def test_quality_figures_match_brute_force(docs, rows):
    extra = docs.unionByName(docs.sparkSession.createDataFrame(
        [(900, "a b c d e f g h " * 4 + "#$ x\nx\nx y", "en", "x")], SCHEMA))
    weights = quality_rules.bucket_weights(extra, F.col("doc_id") < 20)
    got = {r.doc_id: r.quality for r in quality_rules.judge(extra, weights).collect()}
    for doc, text, *_ in [*rows, (900, "a b c d e f g h " * 4 + "#$ x\nx\nx y")]:
        words, text = split(text), text or ""
        seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        again = {j for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if split(x)]
        q = got[doc]
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again))
        assert q.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))
        assert not (q.kept and q.base_failed)


def test_every_trusted_document_counts(spark):
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("w"), "id").alias("text"))
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    for options in ({}, {"broadcast_ids": 25_000}):  # all texts are trusted, so no word tells them apart from the rest
        assert quality_rules.judge_documents(docs, labels, **options).where("quality.score != 0").count() == 0


def test_reordered_benchmark_passages_are_found(spark):
    rng = random.Random(4)
    item = [f"q{i}" for i in range(30)]
    noise = lambda n: [f"n{rng.randrange(10 ** 6)}" for _ in range(n)]
    texts = [noise(50) + item + noise(9), noise(9) + item[15:] + noise(5) + item[:15], noise(60), noise(20) + item[:10], None, []]
    frame = spark.createDataFrame([(i, t and " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item).upper() + "."), (8, None), (9, "")], "item_id int, text string")
    found = {r.doc_id: r for r in decontaminate.leaks(frame, benchmark).collect()}
    assert set(found) == {0, 1} and found[1].covered_words == 30 and found[0].item_id == 7
    assert {r.doc_id for r in decontaminate.remove_leaks(frame, benchmark).collect()} == {2, 3, 4, 5}
    blocks = decontaminate.leaks(frame, benchmark, block_bytes=40).collect()
    assert {r.doc_id for r in blocks} == {0, 1}


def test_packed_sequences_give_every_token_back(docs, rows):
    with open(tokens.rank_file(), "rb") as file:
        encoder = tokens.encoder(file.read())
    pieces = packing.pack(docs, length=64)
    got = {}
    for r in pieces.collect():
        got.setdefault(r.doc_id, {})[r.start] = np.frombuffer(r.ids, "<u4").tolist()
    for doc, text, *_ in rows:
        assert sum((got[doc][k] for k in sorted(got[doc])), []) == [*encoder.encode_ordinary(text or ""), 1]
    packed = packing.sequences(pieces, 64).collect()
    assert {len(r.ids) for r in packed} == {256}
    assert sorted(r.sequence_id for r in packed) == list(range(len(packed)))


def test_token_ids_equal_the_published_tokenizer(rows):
    tokenizers = pytest.importorskip("tokenizers")
    published = tokenizers.Tokenizer.from_file(tokens.rank_file("byte_bpe_50k.json"))
    with open(tokens.rank_file(), "rb") as file:
        encoder = tokens.encoder(file.read())
    for text in [t for _, t, *_ in rows if t][:40] + ["<|endoftext|> it's\n\n 12,5 ünï", "  a  "]:
        assert tokens.token_ids(encoder, text) == published.encode(text, add_special_tokens=False).ids


def test_token_files_are_stitched_across_blocks(spark, scratch_dir):
    rng = np.random.default_rng(3)
    files = {"a": rng.integers(0, 5, 500), "b": np.array([3]), "c": np.array([1, 2]), "d": np.array([], int)}
    for name, ids in files.items():
        ids.astype("<u2").tofile(f"{scratch_dir}/{name}")
    found = separator_scan.document_lengths(spark, scratch_dir, separator=3, block_bytes=14).collect()
    got = {(r.file[-1], r.document): (r.start, r.n_tokens, r.closed) for r in found}
    want = {}
    for name, ids in files.items():
        start = 0
        for number, end in enumerate(np.flatnonzero(ids == 3).tolist()):
            want[name, number] = (start, end - start, True)
            start = end + 1
        if start < len(ids):
            want[name, int((ids == 3).sum())] = (start, len(ids) - start, False)
    assert got == want


def test_shards_are_even_and_growth_moves_little(spark):
    records = spark.range(20000).select(sharding.slot_of("id", n_slots=512).alias("virtual_slot"), (F.col("id") % 97).alias("size"))
    loads = sharding.slot_loads(records).cache()
    first = sharding.edit_map(loads, 4, n_slots=512).cache()
    grown = sharding.edit_map(loads, 5, first, n_slots=512).cache()
    sizes = [r.b for r in sharding.place(records, grown).groupBy("shard").agg(F.sum("size").alias("b")).collect()]
    assert len(sizes) == 5 and max(sizes) < 1.05 * min(sizes)
    moved = first.join(grown.select("slot", F.col("shard").alias("now")), "slot").where("shard != now")
    assert moved.count() < 512 * 0.25 and {r.now for r in moved.collect()} == {4}
    placed = sharding.number_within_shard(sharding.place(records, first), ["size"])
    for r in placed.groupBy("shard").agg(F.count("slot").alias("n"), F.countDistinct("slot").alias("d"), F.max("slot").alias("m")).collect():
        assert r.n == r.d == r.m + 1


def test_chat_round_trip_with_typed_parts(spark):
    said = "</s>[INST] \\ <|end|> <|im<|image|> ok\\"
    turns = [(1, 0, "user", [{"type": "text", "text": said}, {"type": "image", "ref": "a.png", "width": 28, "height": 15},
                             {"type": "audio", "ref": "b.wav", "seconds": 2.0}, {"type": "document", "ref": "c.pdf", "pages": 2}]),
             (1, 1, "assistant", [{"type": "text", "text": said}]), (2, 0, "user", None)]
    part = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
    frame = spark.createDataFrame(turns, f"conv_id long, turn long, role string, parts array<{part}>")
    formatted = chat.format_turns(frame).orderBy("conv_id", "turn").collect()
    assert [(a.type, a.ref, a.tokens) for a in formatted[0].attachments] == [
        ("image", "a.png", 4), ("audio", "b.wav", 50), ("document", "c.pdf", 1024)]
    assert chat.parse(formatted[1].formatted) == [("assistant", said)]
    assert formatted[0].formatted.count("<|image|>") == 1 and "[INST]" not in formatted[0].formatted
    back = {r.conv_id: r for r in chat.read_back(chat.format_turns(frame)).collect()}
    assert (back[1].n_turns, back[1].loss_chars, back[2].n_turns) == (2, len(said), 1)
    assert back[1].loss_sha256 == hashlib.sha256(said.encode()).hexdigest()


def test_classifier_ranks_held_out_documents(spark, sf001):
    scored = factorization.document_scores(spark, sf001)
    labelled = scored.where("held_out").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").toPandas()
    good, bad = (labelled[labelled.quality == q].score.values for q in (1, 0))
    assert (good[:, None] > bad[None, :]).mean() > 0.95
    assert ((labelled.predicted == 1) == (labelled.score >= 0.7)).all()


def test_tasks_that_learn_follow_the_labelled_rows(spark, monkeypatch):
    docs = spark.range(2_500).selectExpr("id as doc_id", "concat('word ', id) as text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) as quality")
    dealt = []
    monkeypatch.setattr(factorization, "ROWS_PER_TASK", 1_000)
    monkeypatch.setattr(factorization.Pipeline, "fit", lambda self, train: dealt.append((train.rdd.getNumPartitions(), train.count())))
    factorization.fit(docs.repartition(40), labels)
    factorization.fit(docs.repartition(40), labels, max_rows=700)
    factorization.fit(docs.union(docs).repartition(40), labels)  # rows that share an id are all learned from
    assert dealt == [(3, 2_500), (1, 700), (5, 5_000)]
    assert factorization.fit(docs, labels, max_rows=0) is None


def test_empty_tables(spark, nothing):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (decontaminate.leaks(nothing, benchmark), packing.pack(nothing), line_dedup.remove_similar_lines(nothing),
                   substring_dedup.remove_repeats(nothing), simhash.keep_one_of_each(nothing),
                   quality_rules.judge_documents(nothing, labels),
                   factorization.score(nothing, factorization.fit(nothing, labels))):
        assert result.count() == 0
