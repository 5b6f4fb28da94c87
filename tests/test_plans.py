"""Plan shape guards: no pair-producing joins and no Python in the hot path."""

import pytest

from marketlake.plans import jobs

LAZY_JOBS = [
    jobs.review_means_from_raw,
    jobs.report_review_means,
    jobs.report_counts,
    jobs.report_counts_approx,
    jobs.clean_row_counts,
    jobs.review_score_cast,
    jobs.price_band,
    jobs.profile_tables,
    jobs.model_input_sample,
    jobs.train_test_split,
    jobs.category_revenue,
    jobs.delivery_delay_by_state,
    jobs.delivery_delay_median,
    jobs.seller_scorecard,
    jobs.recommend_top_bands,
]


def _plan(df):
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_pair_joins_or_python(spark, small, job):
    plan = _plan(job(spark, small))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "FlatMapGroupsInPandas", "MapInPandas"):
        assert bad not in plan


def test_counts_join_orders_only(spark, small):
    for job in (jobs.report_counts, jobs.report_counts_approx):
        plan = job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Join LeftOuter") == 1


def test_scorecard_reads_items_once(spark, small):
    plan = jobs.seller_scorecard(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("shipping_limit_date") and len([x for x in plan.splitlines() if "Relation" in x and "order_item_id" in x]) == 1
