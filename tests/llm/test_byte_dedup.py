"""Removal of repeated byte strings against a plain restatement; all texts are made up."""

from __future__ import annotations

import random

import pytest

from statlake.llm.byte_dedup import remove_repeated_bytes


def expected(rows, length):
    seen, out = {}, {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            if data[at:at + length] in seen:
                gone[at:at + length] = b"\1" * length
            seen.setdefault(data[at:at + length], doc)
        spans = len([run for run in bytes(gone).split(b"\0") if run])
        out[doc] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def corpus(seed):
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choice("abcé \n") for _ in range(n))
    passages = [text(n) for n in (60, 99, 100, 101, 140, 400, 3000)]
    rows = []
    for doc in range(150):
        parts = [rng.choice(passages) if rng.random() < .5 else text(rng.randint(0, 200)) for _ in range(rng.randint(0, 6))]
        whole = list("".join(parts))
        for _ in range(rng.randint(0, 2)):
            if whole:
                whole[rng.randrange(len(whole))] = "X"
        rows.append((doc * 8, "".join(whole)))
    rows += [(2001 + k, rows[k][1]) for k in range(60)] + [(3000 + k, rows[7][1]) for k in range(60)]
    return rows + [(-5, None), (4001, ""), (4002, "a" * 5000), (4003, "ab" * 700), (4004, "b" + "a" * 150), (4005, "y" * 100)]


@pytest.mark.parametrize("seed, length", [(1, 100), (2, 100), (3, 30)])
def test_removed_bytes_match_a_plain_search(spark, seed, length):
    rows = corpus(seed)
    random.Random(seed).shuffle(rows)
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_bytes int").repartition(6)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in remove_repeated_bytes(frame, length=length).collect()}
    assert got == expected(rows, length)


def test_rows_without_an_id_or_with_a_shared_one_keep_their_texts(spark):
    text = "".join(random.Random(9).choices("abcdef", k=300))
    rows = [(None, text), (None, text), (4, text), (4, text), (None, text + text)]
    found = remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.n_bytes, r.n_removed) for r in found) == [(300, 0)] * 4 + [(600, 300)]


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
