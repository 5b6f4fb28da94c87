import os
import shutil
import tempfile

from pyspark.sql import functions as F

from marketlake.operators import cleaning, facts
from marketlake.plans import jobs
from marketlake.sources import entities as E
from marketlake.streaming import facts as stream_facts
from marketlake.streaming import stream_jobs
from marketlake.streaming.ingest import clean_reviews_stream, ingest
from marketlake.streaming.sources import finish
from tests.conftest import bag


def _split_into_files(df, folder, parts, prefix):
    """Write ``df`` as ``parts`` files of ``folder``, one write per part."""
    pieces = df.withColumn("_part", F.abs(F.hash(*df.columns)) % parts)
    for p in range(parts):
        (pieces.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append")
         .option("compression", "none").parquet(os.path.join(folder, f"{prefix}{p:03d}")))


def _move_files_up(folder):
    for sub in sorted(os.listdir(folder)):
        d = os.path.join(folder, sub)
        if os.path.isdir(d):
            for f in os.listdir(d):
                if f.endswith(".parquet"):
                    os.rename(os.path.join(d, f), os.path.join(folder, f"{sub}-{f}"))


def test_ingest_resumes_without_doubling(spark, scratch, odd):
    raw = spark.read.schema(E.ORDERS.schema).parquet(os.path.join(odd, "shop_orders.parquet"))
    landing = os.path.join(scratch, "landing")
    folder = os.path.join(landing, "shop_orders")
    first, second = raw.randomSplit([0.5, 0.5], seed=1)
    _split_into_files(first, folder, 3, "a")
    _move_files_up(folder)
    target, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    finish(ingest(spark, landing, E.ORDERS, target, ckpt, max_files_per_trigger=1))
    finish(ingest(spark, landing, E.ORDERS, target, ckpt, max_files_per_trigger=1))
    _split_into_files(second, folder, 2, "b")
    _move_files_up(folder)
    finish(ingest(spark, landing, E.ORDERS, target, ckpt, max_files_per_trigger=1))
    assert bag(spark.read.parquet(target).collect()) == bag(raw.collect())


def test_stream_clean_reviews_equals_batch(spark, scratch, odd):
    raw = spark.read.schema(E.REVIEWS.schema).parquet(os.path.join(odd, "order_reviews.parquet"))
    landing = os.path.join(scratch, "landing")
    folder = os.path.join(landing, "order_reviews")
    _split_into_files(raw, folder, 4, "r")
    _move_files_up(folder)
    target, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    finish(clean_reviews_stream(spark, landing, target, ckpt, max_files_per_trigger=2))
    assert bag(spark.read.parquet(target).collect()) == bag(cleaning.clean_reviews(raw).collect())


def test_stream_order_facts_any_arrival_order(spark, scratch, odd):
    """Entities arrive in several batches, items often before their orders."""
    landing = os.path.join(scratch, "landing")
    for e in E.CORE:
        raw = spark.read.schema(e.schema).parquet(os.path.join(odd, f"{e.landing}.parquet"))
        folder = os.path.join(landing, e.landing)
        _split_into_files(raw, folder, 3, "x")
        _move_files_up(folder)
    state, ckpt = _state(spark, scratch), os.path.join(scratch, "ckpt")
    query = stream_facts.maintain_order_facts(spark, landing, state, ckpt, max_files_per_trigger=1)
    finish(query)
    # A restart with nothing new changes nothing.
    finish(stream_facts.maintain_order_facts(spark, landing, state, ckpt, max_files_per_trigger=1))
    current = state.current()
    expected = jobs.facts_plan(spark, jobs.lake_for(spark, odd))
    assert current.columns == list(facts.FACT_COLUMNS)
    assert bag(current.collect()) == bag(expected.collect())


def _land(spark, landing, odd, part, name, entities=E.CORE, as_folder=False):
    """Deliver a third of each entity's rows as a new file or folder."""
    for e in entities:
        raw = spark.read.schema(e.schema).parquet(os.path.join(odd, f"{e.landing}.parquet"))
        rows = raw.where(F.abs(F.hash(*raw.columns)) % 3 == part)
        target = os.path.join(landing, f"{e.landing}{name}")
        if as_folder:
            rows.repartition(3).write.parquet(target)
        else:
            _write_file(rows, target)


def _write_file(rows, target):
    folder = tempfile.mkdtemp()
    rows.coalesce(1).write.mode("overwrite").parquet(folder)
    part = next(f for f in os.listdir(folder) if f.endswith(".parquet"))
    shutil.copy(os.path.join(folder, part), target)


def test_jobs_take_later_deliveries(spark, scratch, odd):
    """A file, a folder of part files and a late file; every job stops in between."""
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    late = (E.ORDERS, E.PAYMENTS)
    _land(spark, landing, odd, 0, ".parquet")
    assert 0 < stream_jobs.stream_ingest_orders(spark, landing).count()
    first = stream_jobs.stream_report_counts(spark, landing).first()
    _land(spark, landing, odd, 1, "-2.parquet", as_folder=True)
    _land(spark, landing, odd, 2, "-3.parquet", [e for e in E.CORE if e not in late])
    stream_jobs.stream_order_facts(spark, landing)
    stream_jobs.stream_ingest_order_items(spark, landing)
    _land(spark, landing, odd, 2, "-late.parquet", late)
    assert bag(stream_jobs.stream_order_facts(spark, landing).collect()) == bag(jobs.order_facts(spark, odd).collect())
    assert bag(stream_jobs.stream_review_means(spark, landing).collect()) == bag(jobs.report_review_means(spark, odd).collect())
    counts = stream_jobs.stream_report_counts(spark, landing).first()
    assert tuple(counts) == tuple(jobs.report_counts(spark, odd).first()) > tuple(first)
    for job, e in ((stream_jobs.stream_ingest_orders, E.ORDERS), (stream_jobs.stream_ingest_order_items, E.ORDER_ITEMS),
                   (stream_jobs.stream_ingest_reviews, E.REVIEWS)):
        raw = spark.read.schema(e.schema).parquet(os.path.join(odd, f"{e.landing}.parquet"))
        assert bag(job(spark, landing).collect()) == bag(raw.collect())
    assert bag(stream_jobs.stream_clean_reviews(spark, landing).collect()) == bag(jobs.clean_reviews(spark, odd).collect())


def test_first_batch_without_clean_rows(spark, scratch, small):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for e in E.CORE:
        _write_file(spark.createDataFrame([(None,) * len(e.schema)], e.schema), os.path.join(landing, f"{e.landing}.parquet"))
    assert stream_jobs.stream_order_facts(spark, landing).count() == 0
    for e in E.CORE:
        shutil.copy(os.path.join(small, f"{e.landing}.parquet"), os.path.join(landing, f"{e.landing}-2.parquet"))
    assert stream_jobs.stream_order_facts(spark, landing).count() == jobs.order_facts(spark, small).count()


def test_only_touched_buckets_are_published(spark, scratch, small):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for e in E.CORE:
        shutil.copy(os.path.join(small, f"{e.landing}.parquet"), os.path.join(landing, f"{e.landing}.parquet"))
    state = _state(spark, scratch)
    finish(stream_facts.maintain_order_facts(spark, landing, state, os.path.join(scratch, "ckpt")))
    before = set(state.current().inputFiles())
    order = spark.read.parquet(os.path.join(small, "order_payments.parquet")).where("payment_value is not null").limit(1)
    _write_file(order, os.path.join(landing, "order_payments-2.parquet"))
    finish(stream_facts.maintain_order_facts(spark, landing, state, os.path.join(scratch, "ckpt")))
    after = set(state.current().inputFiles())
    assert len({os.path.dirname(f) for f in before ^ after}) == 1


def test_old_batches_are_merged(spark, scratch, odd):
    """Many small batches, the last of each run applied twice as after a crash, give the facts of one."""
    state = stream_facts.FactsState(spark, os.path.join(scratch, "state"), os.path.join(scratch, "facts"), buckets=2, merged=2)
    assert state.spans(0) == [(0, 0)] and state.spans(7) == [(2, 0), (1, 2), (0, 6), (0, 7)]
    assert all(len(state.spans(n)) <= 12 for n in range(1024))
    landing = os.path.join(scratch, "landing")
    for e in E.CORE:
        raw = spark.read.schema(e.schema).parquet(os.path.join(odd, f"{e.landing}.parquet"))
        raw.write.parquet(os.path.join(landing, e.landing))
    batch = spark.createDataFrame([], stream_facts.envelopes(spark, landing).schema)
    for e in E.CORE:
        raw = spark.read.schema(e.schema).parquet(os.path.join(landing, e.landing))
        batch = batch.unionByName(raw.select(F.lit(e.key).alias("entity"), F.struct(*raw.columns).alias(e.key)), allowMissingColumns=True)
    number = F.pmod(F.xxhash64(F.to_json(F.struct(*batch.columns))), F.lit(5))
    for n in (0, 1, 2, 2, 3, 4, 4):
        state.apply_batch(batch.where(number == n), n)
    assert bag(state.current().collect()) == bag(jobs.facts_plan(spark, jobs.lake_for(spark, odd)).collect())


def _state(spark, scratch):
    return stream_facts.FactsState(spark, os.path.join(scratch, "state"), os.path.join(scratch, "facts"), buckets=8)


def test_stream_order_facts_across_restarts(spark, scratch, odd):
    """Items and reviews land first; orders, customers and payments in a later run."""
    landing = os.path.join(scratch, "landing")
    state, ckpt = _state(spark, scratch), os.path.join(scratch, "ckpt")
    early = (E.ORDER_ITEMS, E.REVIEWS)

    def land(entities, prefix):
        for e in entities:
            raw = spark.read.schema(e.schema).parquet(os.path.join(odd, f"{e.landing}.parquet"))
            part = raw.where(F.abs(F.hash(*raw.columns)) % 2 == (0 if prefix == "a" else 1))
            folder = os.path.join(landing, e.landing)
            _split_into_files(part, folder, 2, prefix)
            _move_files_up(folder)

    # Every entity folder must exist before the stream starts.
    for e in E.CORE:
        os.makedirs(os.path.join(landing, e.landing), exist_ok=True)
    land(early, "a")
    finish(stream_facts.maintain_order_facts(spark, landing, state, ckpt, max_files_per_trigger=1))
    provisional = state.current()
    assert provisional.where(F.col("order_status").isNotNull()).count() == 0
    land(E.CORE, "b")
    land([e for e in E.CORE if e not in early], "a")
    finish(stream_facts.maintain_order_facts(spark, landing, state, ckpt, max_files_per_trigger=2))
    current = state.current()
    expected = jobs.facts_plan(spark, jobs.lake_for(spark, odd))
    assert bag(current.collect()) == bag(expected.collect())


def test_ingest_csv_landing(spark, scratch, odd):
    from marketlake.sources.files import write_csv

    raw = spark.read.schema(E.REVIEWS.schema).parquet(os.path.join(odd, "order_reviews.parquet"))
    landing = os.path.join(scratch, "landing")
    write_csv(raw.repartition(3), os.path.join(landing, "order_reviews"), quoteAll="true")
    target, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    finish(ingest(spark, landing, E.REVIEWS, target, ckpt, fmt="csv", max_files_per_trigger=1))
    # Text columns hold no empty strings here, so the round trip is exact.
    assert bag(spark.read.parquet(target).collect()) == bag(raw.collect())
