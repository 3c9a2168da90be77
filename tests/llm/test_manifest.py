"""The manifest's digests and proofs against a plain restatement; all rows are made up."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from statlake.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes):
    """Root of ``nodes`` and, for each, the digests beside its way up."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for proof, at in zip(proofs, places):
            run = runs[at // 16]
            proof.append("".join(run[:at % 16] + run[at % 16 + 1:]))
        places = [at // 16 for at in places]
        nodes = [sha("".join(run)) for run in runs]
    return nodes[0], proofs


def expected(rows):
    groups = {}
    for source, key, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(source, []).append((key, leaf))
    inner = {s: climb([leaf for _, leaf in own]) for s, own in groups.items()}
    root, outer = climb([top for top, _ in inner.values()])
    return sorted((str(s), str(key), leaf, inner[s][0], root, "".join(proof + beyond))
                  for (s, own), beyond in zip(groups.items(), outer) for (key, leaf), proof in zip(own, inner[s][1]))


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, None: 17}, {"a": 4097, "é": 1, "z": 300, None: 2},
                                   {str(k): 1 + k % 3 for k in range(40)}])
def test_manifest_matches_a_plain_tree(spark, sizes):
    rows = [(s, k * 7 % n if n > 7 else k, sha(f"{s} {k}")) for s, n in sizes.items() for k in range(n)]
    rows += rows[:2] + [("a", None, sha("no id"))]
    frame = spark.createDataFrame(rows, "source string, doc_id long, leaf string").repartition(7)
    found = manifest.build_manifest(frame.withColumn("root", F.lit("a column of the user")))
    got = found.select("*", manifest.proof_text(F.col("path")).alias("proof"),
                       manifest.fold(F.col("leaf"), F.col("path")).alias("folded")).collect()
    assert sorted((str(r.source), str(r.doc_id), r.leaf, r.subroot, r.root, r.proof) for r in got) == expected(rows)
    assert all(r.folded == r.root for r in got)


def test_row_digest_tells_nulls_and_cuts_apart(spark):
    row = spark.createDataFrame([(None, "é1", "")], "a long, b string, c string").select(
        manifest.row_digest(F.col("a"), F.col("b"), F.col("c")).alias("d")).first()
    assert row.d == sha("-3:é10:")


def test_altered_documents_fail_the_check(spark, sf0001):
    found = manifest.document_proofs(spark, sf0001).join(
        spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text"), "doc_id")
    altered = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0) & F.coalesce(F.col("text").rlike("[A-Z]"), F.lit(False))
    assert found.where(F.col("verified") == altered).count() == 0 and found.count() > 100


def test_empty_table_has_no_leaves(spark):
    assert manifest.build_manifest(spark.createDataFrame([], "source string, doc_id long, leaf string")).count() == 0
