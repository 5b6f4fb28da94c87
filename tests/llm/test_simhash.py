import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from marketlake.llm import components, simhash


def slow_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").split(" ") if w]
    runs = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints, bits):
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= bits and label[i] > label[j]:
                    label[i], changed = label[j], True
    return label


def test_fingerprints_and_groups_match_brute_force(documents):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    base = [rng.choices(words, k=400) for _ in range(12)]
    texts = []
    for original in base:
        for edits in range(5):
            copy = list(original)
            for _ in range(edits):
                copy[rng.randrange(400)] = "changed"
            texts.append(" ".join(copy))
    texts += [None, "", " \n ", "One", "ONE", "one two\nthree", "é É x y z", "w " * 50_000, texts[0], texts[0]]
    found = simhash.near_duplicates(documents([(i, t, "s") for i, t in enumerate(texts)]), 4, 4).orderBy("doc_id").collect()
    prints = [slow_fingerprint(t) for t in texts]
    assert [r["fingerprint"] % (1 << 64) for r in found] == prints
    assert [r["component_id"] for r in found] == slow_components(prints, 4)


def test_no_link_is_lost(spark):
    rng = np.random.default_rng(1)
    prints = {int(x) for x in rng.integers(0, 2**63, 60)}
    for p in list(prints):
        for _ in range(4):
            near = p
            for bit in rng.choice(63, rng.integers(1, 7), replace=False):
                near ^= 1 << int(bit)
            prints.add(near)
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    for bits in (1, 3, 4, 6):
        wanted = {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= bits}
        assert {tuple(r) for r in simhash.links(df, bits).collect()} == wanted


def test_large_groups_are_split_by_longer_keys(spark):
    rng = np.random.default_rng(2)
    centre = int(rng.integers(0, 2**62))
    prints = {centre}
    for _ in range(400):  # a dense group, in which most pairs share keys
        near = centre
        for bit in rng.choice(63, rng.integers(1, 5), replace=False):
            near ^= 1 << int(bit)
        prints.add(near)
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long").repartition(5)
    for bits in (1, 3, 4, 5):
        wanted = {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= bits}
        for largest in (2, 40):
            assert {tuple(r) for r in simhash.links(df, bits, largest=largest).collect()} == wanted
        few = simhash.links(df, bits, forest=True)
        assert {tuple(r) for r in few.collect()} <= wanted
        found = components.connected_components(few).collect()
        assert sorted(found) == sorted(components.connected_components(spark.createDataFrame(sorted(wanted), "a long, b long")).collect())
    assert simhash.links(df, 4, forest=True).count() < len(wanted) / 4


def test_groups_longer_than_a_batch(spark):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        prints = [i << 20 for i in range(64)]
        df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
        wanted = {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3}
        for largest in (5, 20, 1000):
            assert {tuple(r) for r in simhash.links(df, 3, largest=largest).collect()} == wanted
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_one_document_of_each_group_stays(spark, documents, scratch):
    long = "some words that are long enough to count as a text of its own "
    rows = [(1, long, "a"), (2, long, "b"), (2, "another text without any copies at all", "b"), (None, long, None), (None, None, None)]
    documents(rows).coalesce(1).write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    kept = simhash.one_of_each_group(docs, 4, 4)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == sorted([(1, long), (2, rows[2][1]), (0, None)], key=str) or (
        {r["text"] for r in kept.collect()} == {long, rows[2][1], None} and kept.count() == 3)


def test_empty_table_and_missing_ids(documents):
    assert simhash.near_duplicates(documents([]), 4, 4).count() == 0
    found = simhash.near_duplicates(documents([(None, "a b c d e", "s"), (5, "a b c d e", "s"), (None, "alone", "s")]), 4, 4)
    assert sorted(str(r["component_id"]) for r in found.collect()) == ["5", "5", "None"]


def test_components_of_paths_and_cliques(spark):
    path = [(i, i + 1) for i in range(0, 60)]
    clique = [(a, b) for a in range(100, 130) for b in range(100, 130)]
    links = spark.createDataFrame(path + clique + [(7, 7), (500, 500)], "a long, b long").repartition(7)
    found = {r["node"]: r["root"] for r in components.connected_components(links).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 130)}
    forest = components.spanning_forest(links.coalesce(1)).agg(F.count("*")).first()[0]
    assert forest == 60 + 29
