import math

import numpy as np

from marketlake.llm import exact_search, nearest

SCHEMA = "vec_id long, embedding array<float>, label int, block int, score string"
# Vectors that no search may use.
UNUSABLE = [None, [None, 1.0], [math.nan, 1.0], [math.inf, 1.0]]


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 0, 1, "x") for i, v in vectors], SCHEMA)


def vectors(count, width, seed):
    data = np.random.default_rng(seed).normal(size=(count, width)).astype(np.float32)
    data[count // 2 : count // 2 + 30] = data[0]  # one vector that is very common
    return [(i, row.tolist()) for i, row in enumerate(data)]


def expected(rows, k, score):
    out = []
    for query, q in rows:
        if query % 100 == 0:
            scores = sorted((score(q, v), i) for i, v in rows if i != query)[:k]
            out += [(query, n + 1, i, s) for n, (s, i) in enumerate(scores)]
    return out


def test_exact_search_matches_brute_force(spark):
    rows = vectors(700, 24, 1)
    found = exact_search.top_k(table(spark, rows + [(10_000 + i, v) for i, v in enumerate(UNUSABLE)]), "vec_id % 100 = 0", 10, 1024)

    def score(a, b):
        return -sum(math.floor(1024 * x) * math.floor(1024 * y) for x, y in zip(a, b))

    assert sorted(tuple(r) for r in found.collect()) == sorted((q, n, i, -s) for q, n, i, s in expected(rows, 10, score))


def test_blocks_do_not_change_the_result(spark, monkeypatch):
    df = table(spark, vectors(500, 8, 4))
    whole = exact_search.top_k(df, "vec_id % 10 = 0", 5, 1024).collect()
    monkeypatch.setattr(exact_search, "CANDIDATE_BLOCK", 60)
    monkeypatch.setattr(exact_search, "QUERY_BLOCK", 7)
    assert sorted(exact_search.top_k(df, "vec_id % 10 = 0", 5, 1024).collect()) == sorted(whole)


def test_few_short_or_no_vectors(spark):
    few = exact_search.top_k(table(spark, [(0, [1.0, 2.0]), (1, [1.0]), (2, [])]), "vec_id = 0", 10, 1)
    assert [tuple(r) for r in few.orderBy("rank").collect()] == [(0, 1, 1, 1), (0, 2, 2, 0)]
    near = nearest.nearest_neighbours(table(spark, [(0, [1.0, 2.0]), (1, [1.0]), (2, [0.0])]), "vec_id = 0", 10)
    assert [tuple(r) for r in near.collect()] == [(0, 1, 1, 2.0)]
    for search in (lambda df: exact_search.top_k(df, "true", 3, 1), lambda df: nearest.nearest_neighbours(df, "true", 3)):
        assert search(table(spark, [])).count() == 0
        assert search(table(spark, list(enumerate(UNUSABLE)))).count() == 0


def test_nearest_neighbours_recall_and_scores(spark):
    rows = vectors(3000, 32, 2)
    found = [tuple(r) for r in nearest.nearest_neighbours(table(spark, [*rows, (9_999, [0.0] * 32)]), "vec_id % 100 = 0", 10).collect()]
    data = np.array([v for _, v in rows], dtype=float)
    for query, _, other, score in found:
        assert math.isclose(score, math.dist(data[query], data[other]), rel_tol=1e-12, abs_tol=1e-12)
    true = set()
    for q in range(0, 3000, 100):
        distances = np.sqrt(((data - data[q]) ** 2).sum(axis=1))
        true |= {(q, int(i)) for i in [i for i in np.lexsort((np.arange(3000), distances)) if i != q][:10]}
    assert len(true & {(q, i) for q, _, i, _ in found}) >= 0.9 * len(true)
    for q in range(0, 3000, 100):
        order = [(s, i) for _, _, i, s in sorted(f for f in found if f[0] == q)]
        assert len(order) == 10 and order == sorted(order)


def test_recall_where_lists_are_skipped(spark, monkeypatch):
    monkeypatch.setattr(nearest, "VECTORS_PER_LIST", 60)  # fifty lists, of which 35 are probed
    rows = vectors(3000, 32, 5)
    df = table(spark, rows)
    true = {(q, i) for q, _, i, _ in expected(rows, 10, math.dist)}

    def recall(**probed):
        found = nearest.nearest_neighbours(df, "vec_id % 100 = 0", 10, **probed).collect()
        return len(true & {(r["query_id"], r["vec_id"]) for r in found}) / len(true)

    assert recall() >= 0.9
    assert recall(probed=0.0) < 0.9  # the fewest lists are too few here, so lists were skipped
