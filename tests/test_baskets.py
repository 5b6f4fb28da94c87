import random
import re
from collections import Counter, defaultdict

import pytest

from marketlake.operators import baskets
from marketlake.plans import jobs
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("which", ["small", "odd"])
def test_products_bought_together_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(jobs.products_bought_together(spark, folder), folder, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL)


def expected_companions(orders, k):
    together = defaultdict(Counter)
    for products in orders.values():
        for a in products:
            together[a].update(products - {a})
    return {(a, rank, b, n) for a, found in together.items()
            for rank, (b, n) in enumerate(sorted(found.items(), key=lambda f: (-f[1], f[0]))[:k], 1)}


@pytest.mark.parametrize("large_order", [1, 3, 6, 1000])
def test_large_orders_are_counted_exactly(spark, large_order):
    rng = random.Random(large_order)
    names = [f"p{i:02d}" for i in range(40)]
    orders = {f"o{i}": set(rng.sample(names, rng.choice([1, 2, 2, 3, 5, 9]))) for i in range(60)} | {"all": set(names), "half": set(names[::2])}
    held = spark.createDataFrame([(o, p) for o, products in orders.items() for p in products], "order_id string, product_id string")
    found = baskets.companions(held, 3, large_order).collect()
    assert {(r["product_id"], r["rank"], r["companion_id"], r["orders_together"]) for r in found} == expected_companions(orders, 3)
    assert len(found) == len(expected_companions(orders, 3))


PURCHASES_SQL = """
SELECT DISTINCT c.customer_unique_id, i.product_id FROM order_items i
JOIN shop_orders o ON o.order_id = i.order_id JOIN customers c ON c.customer_id = o.customer_id WHERE i.product_id IS NOT NULL
"""


@pytest.mark.parametrize("which", ["small", "odd"])
def test_recommendations_are_new_to_the_person_and_complete(spark, request, which):
    folder = request.getfixturevalue(which)
    bought = defaultdict(set)
    for person, product in duck(folder, PURCHASES_SQL)[0]:
        bought[person].add(product)
    products = set().union(*bought.values())
    found = defaultdict(list)
    for r in jobs.recommend_products(spark, folder).orderBy("customer_unique_id", "rank").collect():
        found[r["customer_unique_id"]].append((r["rank"], -r["score"], r["product_id"]))
    assert set(found) == set(bought)
    for person, rows in found.items():
        ids = {p for *_, p in rows}
        assert [rank for rank, *_ in rows] == list(range(1, min(5, len(products - bought[person])) + 1))
        assert len(ids) == len(rows) and ids <= products - bought[person]
        assert [r[1:] for r in rows] == sorted(r[1:] for r in rows)


def test_recommendations_have_the_highest_scores(spark):
    rng = random.Random(9)
    names = [f"p{i:02d}" for i in range(15)]
    rows = [(f"u{rng.randrange(12)}", f"o{i}", p) for i in range(50) for p in rng.sample(names, rng.choice([1, 1, 2, 4]))]
    rows += [("everything", f"e{p}", p) for p in names[:-2]]
    orders, own = defaultdict(set), defaultdict(set)
    for person, order, product in rows:
        orders[order].add(product)
        own[person].add(product)
    holding = Counter(p for products in orders.values() for p in products)

    def score(person, b):
        return holding[b] / len(orders) + sum(sum({a, b} <= o for o in orders.values()) / holding[a] for a in own[person])

    found = defaultdict(list)
    for r in baskets.recommend_products(spark.createDataFrame(rows, "person string, order_id string, product_id string"), 3).orderBy("rank").collect():
        found[r["customer_unique_id"]].append(r["score"])
    for person in own:
        best = sorted((score(person, b) for b in holding if b not in own[person]), reverse=True)[:3]
        assert found[person] == pytest.approx(best, rel=1e-5)
    assert len(found["everything"]) == 2


def test_candidates_are_sent_to_their_person_once(spark, capsys):
    rows = [("a", "1", "x"), ("a", "1", "y"), ("b", "2", "x"), ("b", "3", "z")]
    baskets.recommend_products(spark.createDataFrame(rows, "person string, order_id string, product_id string")).explain()
    plan = capsys.readouterr().out
    keys = re.findall(r"hashpartitioning\((person#\d+[^)]*)", plan)
    # One shuffle of all candidates, one of each person's best; none by person and product.
    assert len(keys) == 2 and not any("product_id" in k for k in keys)
