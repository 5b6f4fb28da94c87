import random
from collections import Counter

import pytest

from marketlake.operators import cube, places
from marketlake.plans import jobs
from marketlake.sources.changes import delivery_changes
from tests.conftest import assert_same, bag, duck


@pytest.mark.parametrize("which", ["small", "odd"])
def test_reports_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(jobs.sales_cube(spark, folder), folder, cube.SALES_CUBE_SQL)
    assert_same(jobs.customers_within_reach(spark, folder), folder, places.CUSTOMERS_WITHIN_REACH_SQL)


def edits(a, b):
    """Edit distance by the textbook table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def all_pairs(names, most):
    return [(s, a, b, edits(a, b)) for s, a in names for t, b in names
            if s == t and a.encode() < b.encode() and abs(len(a) - len(b)) <= most and edits(a, b) <= most]


def test_no_similar_name_is_missed(spark):
    rng = random.Random(1)
    names = {(s, "".join(rng.choice("aé日😀b"[: rng.randint(1, 5)]) for _ in range(rng.randint(1, 9)))) for s in "XY" for _ in range(250)}
    long = "town of many words " * 200
    names |= {("Z", long), ("Z", long[1:]), ("Z", long[:900] + "x" + long[901:] + "y"), ("Z", "other")}
    df = spark.createDataFrame(sorted(names), "state string, city string")
    for most in (1, 2):
        assert bag(places.similar_pairs(df, most).collect()) == bag(all_pairs(names, most))


def test_city_spellings_of_the_tables(spark, odd):
    rows, _ = duck(odd, """SELECT upper(trim(s, ' ')), lower(trim(c, ' ')) FROM (
      SELECT customer_state AS s, customer_city AS c FROM customers UNION ALL SELECT seller_state, seller_city FROM sellers
      UNION ALL SELECT geolocation_state, geolocation_city FROM geolocation)""")
    counts = Counter(r for r in rows if r[0] and r[1])
    expected = [(s, a, b, d, counts[s, a], counts[s, b]) for s, a, b, d in all_pairs(list(counts), 2)]
    assert expected and bag(jobs.city_spellings(spark, odd).collect()) == bag(expected)


def test_reach_at_cell_borders(spark):
    rng = random.Random(2)
    points = [(z, rng.uniform(-34, -33), rng.uniform(-50, -49), "x", "SP") for z in range(150)] + [(200, 80.0, -50.0, "x", "SP")]
    geolocation = spark.createDataFrame(points, "geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double, "
                                                "geolocation_city string, geolocation_state string")
    customers = [(f"c{i}", f"u{i // 2}", rng.choice([*range(150), 200, None]), "x", "SP") for i in range(600)]
    sellers = [(f"s{z}", z, "x", "SP") for z in (*range(150), 200, 999)]
    for radius in (5.0, 40.0, 3000.0):
        found = places.customers_within_reach(
            spark.createDataFrame(customers, "customer_id string, customer_unique_id string, customer_zip_code_prefix int, "
                                             "customer_city string, customer_state string"),
            spark.createDataFrame(sellers, "seller_id string, seller_zip_code_prefix int, seller_city string, seller_state string"),
            geolocation, radius)
        assert {r["seller_id"]: r["customers"] for r in found.collect()} == reach(points[:150], customers, sellers, radius)


def test_a_dense_town_is_counted_in_parts(spark, monkeypatch):
    """Persons with several homes in reach don't meet the town's sellers one by one."""
    monkeypatch.setattr(places, "_HOMES_AT_ONCE", 40)
    monkeypatch.setattr(places, "_PAIRS_AT_ONCE", 500)
    rng = random.Random(4)
    points = [(z, rng.uniform(-23.6, -23.1), rng.uniform(-46.6, -46.1), "x", "SP") for z in range(60)] + [(100, -3.0, -60.0, "x", "AM")]
    geolocation = spark.createDataFrame(points, "geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double, "
                                                "geolocation_city string, geolocation_state string")
    customers = [(f"c{i}", f"u{i % 500}", rng.choice([*range(60), 100]), "x", "SP") for i in range(900)]
    sellers = [(f"s{z}", z, "x", "SP") for z in (*range(60), 100)]
    frame = spark.createDataFrame(customers, "customer_id string, customer_unique_id string, customer_zip_code_prefix int, "
                                             "customer_city string, customer_state string")
    found = places.customers_within_reach(frame, spark.createDataFrame(
        sellers, "seller_id string, seller_zip_code_prefix int, seller_city string, seller_state string"), geolocation, 20.0)
    assert {r["seller_id"]: r["customers"] for r in found.collect()} == reach(points, customers, sellers, 20.0)
    located = places.zip_locations(geolocation)
    cell = places._cell(5000.0)
    homes = places.homes_by_cell(frame, located, located.where("zip = 0").select(cell.alias("cell")), 5000.0).collect()
    # One row for each set of homes, not for each seller near it.
    assert sum(r["persons"] for r in homes) == 500 and len(homes) == len({frozenset(
        c[2] for c in customers if c[1] == f"u{u}") for u in range(500)})


def reach(points, customers, sellers, radius):
    from math import asin, cos, radians, sin, sqrt

    def km(a, b):
        square = sin(radians(b[1] - a[1]) / 2) ** 2 + cos(radians(a[1])) * cos(radians(b[1])) * sin(radians(b[2] - a[2]) / 2) ** 2
        return 2 * 6371 * asin(min(1, sqrt(square)))
    place = {p[0]: p for p in points}
    return {s[0]: len({c[1] for c in customers if c[2] in place and km(place[s[1]], place[c[2]]) <= radius}) if s[1] in place else None
            for s in sellers}


def test_applying_changes_gives_the_later_delivery(spark):
    rng = random.Random(3)
    before, after = ([(rng.choice("abcdef"), rng.choice([None, 1, 2])) for _ in range(40)] + extra for extra in ([("old", 1)] * 3, [("new", None)] * 2))
    frames = [spark.createDataFrame(rows, "id string, later int") for rows in (before, after)]
    found = delivery_changes(*frames, "id").collect()
    counts = Counter(before)
    for r in found:
        row = (r["id"], r["later"])
        assert counts[row] == r["copies_before"] != r["copies_after"]
        counts[row] = r["copies_after"]
        ids = [r["id"] in {x[0] for x in rows} for rows in (before, after)]
        assert r["change"] == {(False, True): "added", (True, False): "removed", (True, True): "changed"}[tuple(ids)]
    assert +counts == Counter(after)
    assert delivery_changes(frames[0], frames[0], "id").collect() == []
