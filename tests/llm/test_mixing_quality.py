import random
from collections import Counter

from pyspark.sql import functions as F

from marketlake.llm import mixing, quality


def test_mix_meets_targets_and_repeats(documents):
    rng = random.Random(8)
    rows = [(i, "word " * rng.randint(1, 60), rng.choice(["a", "b", "b", "b", "é", None])) for i in range(3000)]
    rows += [(3000, None, "a"), (3001, "", "only empty"), (3002, " \n", "b")]
    docs = documents(rows)
    found = mixing.mix(docs, (5.0, 2.0, 1.0), 1.5, 2.0).collect()
    assert sorted(found) == sorted(mixing.mix(docs.repartition(5), (5.0, 2.0, 1.0), 1.5, 2.0).collect())
    source = {i: s for i, _, s in rows}
    sizes, taken, target = Counter(), Counter(), {}
    for r in found:
        s = source[r["doc_id"]]
        sizes[s] += r["size"]
        taken[s] += r["taken"]
        target[s] = r["target"]
        assert r["taken"] in (0, r["size"], 2 * r["size"])
    assert target == expected_targets(sizes)
    assert all(abs(taken[s] - target[s]) <= 60 for s in sizes)


def expected_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    capped: set = set()
    while True:
        free = [s for s in order if s not in capped]
        share = (1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in capped)) / sum(weight[s] for s in free)
        above = {s for s in free if share * weight[s] > 2 * sizes[s]}
        if not above:
            return {s: 2.0 * sizes[s] if s in capped else share * weight[s] for s in order}
        capped |= above


def test_good_quality_is_drawn_more_often(documents):
    rows = [(i, "word " * 20 if i % 2 else "$$$$ " * 20, "a" if i < 2000 else "b") for i in range(4000)]
    found = mixing.mix(documents(rows), (1.0, 3.0), 1.0, 2.0).where("source_size > target and taken > 0")
    odd = found.where("doc_id % 2 = 1").count()
    assert odd > 3 * (found.count() - odd)


def test_mixed_rows_repeat_documents(spark, documents, scratch):
    documents([(1, "one two", "a"), (1, "one two", "a"), (None, "three", None), (4, None, "a")]).write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    out = mixing.mixed(docs, (1.0,), 2.0, 2.0)
    assert out.columns == docs.columns
    assert Counter(r["text"] for r in out.collect()) == {"one two": 4, "three": 2}
    assert mixing.mix(docs.limit(0), (1.0,), 1.5, 2.0).count() == 0


def made_up(rng, good):
    words = ["".join(rng.choices("etaoinshr", k=rng.randint(2, 8))) for _ in range(rng.randint(30, 120))]
    return " ".join(words).capitalize() + "." if good else "!! ".join(words[:20]).upper() + "!!"


def test_quality_on_held_out_documents(documents, spark):
    rng = random.Random(4)
    truth = {i: rng.random() < 0.7 for i in range(1200)}
    docs = documents([(i, made_up(rng, good), "site" if i % 3 else f"rare{i}") for i, good in truth.items()])
    labels = spark.createDataFrame([(i, int(g)) for i, g in truth.items() if i < 600], "doc_id long, quality int")
    found = quality.judge(docs, labels, F.col("source"), F.col("lang")).where("doc_id >= 600").collect()
    assert len(found) == 600
    assert sum(r["keep"] == truth[r["doc_id"]] for r in found) > 590


def test_sparse_sites_shrink_towards_the_whole(documents, spark):
    rng = random.Random(6)
    rows = [(i, made_up(rng, i % 10 > 0), "large") for i in range(500)]
    rows += [(500 + i, made_up(rng, False), "bad") for i in range(200)] + [(900, made_up(rng, False), "rare")]
    labels = spark.createDataFrame([(i, int(i < 500 and i % 10 > 0)) for i in range(0, 700)], "doc_id long, quality int")
    site = {r["doc_id"]: r["host_quality"] for r in quality.judge(documents(rows), labels, F.col("source"), F.col("lang")).collect()}
    assert site[500] < 0.2 < site[900] < site[0]


def test_odd_rows_and_missing_labels(documents, spark, scratch):
    rows = [(None, None, None), (None, "", None), (1, "x" * 200_000, "a"), (2, "Plain words here.", None), (2, "Plain words here.", None)]
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.judge(documents(rows), none, F.col("source"), F.col("lang")).count() == 5
    assert quality.judge(documents([]), none, F.col("source"), F.col("lang")).count() == 0
    documents(rows).write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    kept = quality.good_documents(docs, none, F.col("source"), F.col("lang"))
    assert kept.columns == docs.columns and kept.count() == 5
