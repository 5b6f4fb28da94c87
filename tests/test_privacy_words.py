import hashlib
import hmac
import math
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marketlake.operators import privacy, review_words
from marketlake.plans import jobs
from tests.conftest import bag

KEY = "a key made up for this test"


@pytest.mark.parametrize("which", ["small", "odd"])
def test_anonymised_facts_match_brute_force(spark, request, which):
    lake = jobs.lake_for(spark, request.getfixturevalue(which))
    facts = jobs.facts_plan(spark, lake).collect()
    persons = defaultdict(set)
    for f in facts:
        if f["customer_unique_id"] is not None:
            persons[place(f)].add(f["customer_unique_id"])
    expected = []
    for f in facts:
        row = f.asDict()
        for c in privacy.PERSONAL_IDS:
            row[c] = row[c] and hmac.new(KEY.encode(), row[c].encode(), hashlib.sha256).hexdigest()
        row["customer_state"], row["customer_zip_code_prefix"] = place(f) if len(persons[place(f)]) >= 5 else (None, None)
        expected.append(tuple(row.values()))
    found = privacy.anonymised(jobs.facts_plan(spark, lake), KEY)
    assert bag(found.collect()) == bag(expected)
    assert found.columns == ["zip_region" if c == "customer_zip_code_prefix" else c for c in facts[0].asDict()]


def place(fact):
    code = fact["customer_zip_code_prefix"]
    return fact["customer_state"], None if code is None else code // 1000


def test_published_facts_depend_on_the_key_alone(spark, small):
    def run(key):
        spark.conf.set(jobs.PSEUDONYM_KEY_CONF, key)
        try:
            return {r[0] for r in jobs.anonymised_facts(spark, small).select("order_id").distinct().collect()}
        finally:
            spark.conf.unset(jobs.PSEUDONYM_KEY_CONF)

    first = run("one")
    assert first == run("one") and not first & run("two")
    plan = privacy.anonymised(jobs.facts_plan(spark, jobs.lake_for(spark, small)), KEY)._jdf.queryExecution().toString()
    assert KEY not in plan


def slow_words(text):
    plain = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c)[0] != "M").lower()
    return set(re.findall(r"[^\W\d_]+", "".join(c if unicodedata.category(c)[0] == "L" else " " for c in plain)))


def expected_words(rows):
    bad, good, totals = Counter(), Counter(), [0, 0]
    for _, _, score, title, message in {r[:2]: r for r in rows}.values():
        if found := score in "1245" and slow_words(f"{title or ''} {message or ''}"):
            (bad if score in "12" else good).update(found)
            totals[score in "45"] += 1
    return [(w, bad[w], good[w], math.log((bad[w] + 1) / (totals[0] + 2)) - math.log((good[w] + 1) / (totals[1] + 2)))
            for w in bad | good]


def test_complaint_words_match_brute_force(spark):
    rows = [
        ("r1", "o1", "1", "Péssimo", "PESSIMO produto, não-chegou 2x"), ("r1", "o1", "1", "Péssimo", "PESSIMO produto, não-chegou 2x"),
        ("r1", "o2", "1", "Péssimo", "PESSIMO produto, não-chegou 2x"), ("r2", "o3", "5", None, "produto ótimo_ótimo İstanbul 日本"),
        ("r3", "o4", "3", "neutral", None), ("r4", "o5", "4", None, None), ("r5", "o6", "2", "123", "!"), ("r6", "o7", "x", "word", ""),
    ]  # made-up reviews
    df = spark.createDataFrame(rows, "review_id string, order_id string, review_score string, review_comment_title string, review_comment_message string")
    found = review_words.complaint_words(df)
    assert found.columns == ["word", "bad_reviews", "good_reviews", "weight"]
    assert bag(found.collect()) == bag(expected_words(rows))
    assert review_words.complaint_words(df.where("false")).count() == 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_complaint_words_of_the_exports(spark, request, which):
    folder = request.getfixturevalue(which)
    reviews = spark.read.parquet(f"{folder}/order_reviews.parquet").select(
        "review_id", "order_id", F.coalesce(F.trim("review_score"), F.lit("x")), "review_comment_title", "review_comment_message")
    rows = [tuple(r) for r in reviews.collect()]
    rows = [(*r[:2], r[2].split(".")[0].lstrip("+0") if re.fullmatch(r"\+?\d+(\.\d+)?", r[2]) else "x", *r[3:]) for r in rows]
    rows = [r if r[2] in ("1", "2", "4", "5") else (*r[:2], "x", *r[3:]) for r in rows]
    assert bag(jobs.complaint_words(spark, folder).collect()) == bag(expected_words(rows))
