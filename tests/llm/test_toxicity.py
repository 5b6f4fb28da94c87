import numpy as np
import pytest

from marketlake.llm import jobs, toxicity


def made_up_texts(count, share, seed):
    """Texts of neutral words; some also hold an invented insult, which may be inflected."""
    draw = np.random.default_rng(seed)
    toxic = draw.random(count) < share
    insults = [f"zlorp{ending}" for ending in ("", "ig", "en", "s")] + ["grumfle"]
    texts = [" ".join([*(f"word{n}" for n in draw.integers(0, 300, 40)), *draw.choice(insults, 2 * bad)]) for bad in toxic]
    return texts, toxic


def test_learns_from_toxic_and_unlabelled_texts(spark, documents):
    texts, toxic = made_up_texts(3000, 0.15, 1)
    docs = documents([(i, t, None) for i, t in enumerate(texts)] + [(5000, None, None), (5001, "", None), (None, "zlorp", None)])
    confirmed = spark.createDataFrame([(i, "x") for i in np.flatnonzero(toxic[:1500]).tolist()] + [(None, "x")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, confirmed, 0.15).collect()}
    assert len(found) == 3003
    unseen = range(1500, 3000)
    assert np.mean([found[i]["predicted"] == toxic[i] for i in unseen]) > 0.98
    assert found[None]["score"] > found[5000]["score"] == found[5001]["score"] < 0.5
    assert all(r["predicted"] == (r["score"] >= 0.5) and 0 <= r["score"] <= 1 for r in found.values())


def test_without_examples_the_prior_is_all_there_is(spark, documents):
    none = spark.createDataFrame([], "doc_id long")
    docs = documents([(1, "a", None), (2, None, None)])
    assert [r["score"] for r in toxicity.score_toxicity(docs, none, 0.2).collect()] == pytest.approx([0.2, 0.2])
    assert toxicity.score_toxicity(docs.limit(0), none, 0.0).collect() == []


def test_accuracy_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scores = jobs.toxicity_scores(spark, folder)
    known = scores.where("held_out").join(jobs.table(spark, folder, "labels"), "doc_id").select("toxic", "predicted").collect()
    assert len(known) > 500
    assert np.mean([r["toxic"] == r["predicted"] for r in known]) > 0.97
