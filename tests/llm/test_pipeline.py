import os
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline


def test_stages_hand_on_documents_and_pack_them(spark, small, scratch, tokenizer):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        out = stage(spark, docs, small)
        assert out.columns == columns, name
        out.write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        if name != "source mix":
            assert 0.5 * rows < docs.count() <= rows
            rows = docs.count()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert pieces.where("start = 0").count() == docs.count()
    assert pieces.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
    # The ids of a document, whole or in pieces, decode to its text as the stages before left it.
    decode = Tokenizer.from_file(tokenizer).decode
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    found = defaultdict(dict)
    for r in pieces.collect():
        found[r["doc_id"]][r["start"]] = r["ids"]
    assert len(found) == len(texts)
    for doc_id, parts in found.items():
        ids = [i for start in sorted(parts) for i in parts[start]]
        assert ids[-1] == 0 and decode(ids[:-1]) == texts[doc_id]


@pytest.fixture()
def cores(spark):
    """Change how many cores Spark reckons with, on which the splits of files depend."""
    names = ("spark.sql.files.openCostInBytes", "spark.sql.leafNodeDefaultParallelism")
    before = {n: spark.conf.get(n, None) for n in names}

    def change(count):
        for name, value in zip(names, (1_000, count)):
            spark.conf.set(name, value)
    yield change
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.mark.parametrize("stage", [0, 1, 3])
def test_stages_keep_the_same_rows_when_cores_change(spark, small, scratch, cores, stage):
    path = os.path.join(scratch, "docs")
    spark.read.parquet(f"{small}/documents.parquet").repartition(5).write.option("parquet.block.size", 20_000).parquet(path)
    docs, apply = spark.read.parquet(path), corpus_pipeline.STAGES[stage][1]
    cores(2)
    same = sorted(apply(spark, docs, small).collect(), key=str)
    changed = apply(spark, docs, small)
    cores(13)
    assert sorted(changed.collect(), key=str) == same


def test_run_applies_all_stages(spark, small):
    assert corpus_pipeline.run(spark, small).count() > 0
