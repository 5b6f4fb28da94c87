import math
import re

import numpy as np

from marketlake.llm import jobs, lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items, k=10):
    """Score every document for every item by the stated formula."""
    held = [(doc_id, words(text)) for doc_id, text in docs]
    count, total = sum(bool(w) for _, w in held), sum(len(w) for _, w in held)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, found in held:
            score = 0
            for term in set(words(text)):
                if often := found.count(term):
                    weight = math.floor(1000 * math.log((2 * count + 2) / (2 * sum(term in w for _, w in held) + 1)))
                    score += weight * (10**9 * often // (1000 * often + 8 * (10 + 90 * len(found) * count // total)))
            if score and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], start=1)]
    return sorted(out)


def made_up_texts(count, seed):
    draw = np.random.default_rng(seed)
    return [" ".join(f"w{n}" for n in draw.zipf(1.3, draw.integers(1, 60)) if n < 500) for _ in range(count)]


def search(spark, documents, docs, items, k=10):
    items = spark.createDataFrame(items, "item_id long, text string")
    found = lexical_search.rank_documents(documents([(i, t, None) for i, t in docs]).repartition(3), items, k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(tuple(r) for r in found.collect())


def test_matches_brute_force(spark, documents, monkeypatch):
    docs = list(enumerate(made_up_texts(400, 1))) + [
        (1000, None), (1001, ""), (1002, "…É W1,w2;W3\x7f§w4"), (1003, "w1 " * 5000), (1004, "w7 w8 w9"), (1005, "w7 w8 w9"), (None, "w7 w8 w9")]
    items = list(enumerate(made_up_texts(12, 2))) + [(50, None), (51, "--"), (52, "w7 w7 w8"), (53, "É §w4 absent"), (54, "absent")]
    right = expected(docs, items)
    assert search(spark, documents, docs, items) == right
    monkeypatch.setattr(lexical_search, "BLOCK_POSTINGS", 200)
    monkeypatch.setattr(lexical_search, "ITEMS_TOGETHER", 5)
    assert search(spark, documents, docs, items) == right


def test_no_documents_or_items(spark, documents):
    assert search(spark, documents, [], [(1, "a")]) == []
    assert search(spark, documents, [(1, "a")], []) == []
    assert search(spark, documents, [(1, None)], [(1, "a"), (None, "a")]) == []


def test_benchmark_items(spark, small):
    docs, items = ([(r[0], r["text"]) for r in jobs.table(spark, small, name).collect()] for name in ("documents", "benchmark"))
    assert sorted(tuple(r) for r in jobs.ranked_documents(spark, small).collect()) == expected(docs, items)
