import hashlib

import pytest
from pyspark.sql import functions as F

from marketlake.llm import jobs, merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    """Root of a list of digests and each leaf's proof, built level by level."""
    proofs, nodes = [[] for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), 3):
            run = nodes[start : start + 3]
            for at, (_, own) in enumerate(run):
                for leaf in own:
                    proofs[leaf].append(("".join(n[0] for n in run[:at]), "".join(n[0] for n in run[at + 1:])))
            above.append((sha("".join(n[0] for n in run)), [leaf for n in run for leaf in n[1]]))
        nodes = above
    return nodes[0][0], proofs


def expected(rows):
    """{(source, doc_id, leaf): (subroot, root, proof)} for rows of (doc_id, source, leaf)."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = {s: sorted(((r[0], r[2]) for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r)) for s in sources}
    trees = {s: tree([leaf for _, leaf in groups[s]]) for s in sources}
    root, upper = tree([trees[s][0] for s in sources])
    return {(s, doc_id, leaf): (trees[s][0], root, lower + up) for s, up in zip(sources, upper)
            for (doc_id, leaf), lower in zip(groups[s], trees[s][1])}


@pytest.mark.parametrize("levels", [1, 2, 6])  # many exchanges, some, and none
def test_proofs_match_a_tree_built_level_by_level(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "PART", 3 ** levels)
    sizes = {None: 5, "": 1, "a": 100, "b": 28, "é": 3, "z": 82}
    rows = [(i * 7 % 1000, s, sha(f"{s} {i}")) for s, n in sizes.items() for i in range(n)] + [(None, "a", sha("no id"))]
    found = merkle.manifest(spark.createDataFrame(rows, "doc_id long, source string, leaf string").repartition(5), "source", "doc_id")
    found = found.withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))).collect()
    assert {(r["source"], r["doc_id"], r["leaf"]): (r["subroot"], r["root"], [tuple(p) for p in r["proof"]]) for r in found} == expected(rows)
    assert all(r["folded"] == r["root"] for r in found) and len(found) == len(rows)


def test_repeated_rows_and_none(spark):
    rows = spark.createDataFrame([(1, "a", sha("x"), 0, 0)] * 7, "doc_id long, source string, leaf string, tree int, place int")
    found = merkle.manifest(rows, "source", "doc_id")
    assert found.columns == [*rows.columns, "subroot", "root", "proof"]
    assert {r["root"] for r in found.collect()} == {tree([sha("x")] * 7)[0]} and found.count() == 7
    assert merkle.manifest(rows.limit(0), "source", "doc_id").collect() == []


def test_digest_of_a_row(spark, documents):
    docs = documents([(12, "é\nx", None), (None, None, "s")])
    leaves = [r["leaf"] for r in jobs.document_digests(docs).collect()]
    assert leaves == [sha("2:12-2:en1:34:é\nx"), sha("-1:s2:en1:0-")]


def test_changed_rows_are_found(spark, small):
    found = merkle.verified(jobs.dataset_manifest(spark, small).withColumn(
        "arrived", F.when(F.col("doc_id") % 5 == 0, merkle.digest(F.lit("changed"))).otherwise(F.col("leaf"))), "arrived")
    assert {(r["doc_id"] % 5 == 0, r["verified"]) for r in found.collect()} == {(True, False), (False, True)}
