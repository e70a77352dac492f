"""Physical plans: no row-at-a-time Python UDF, no single-partition pass over customers."""

from clvkit import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_uses_arrow_batches_only(spark, sf001):
    plan = _plan(jobs.discounted_clv(spark, sf001))
    assert "ArrowEvalPython" in plan
    assert "BatchEvalPython" not in plan


def test_summary_has_no_single_partition_pass_over_customers(spark, sf001):
    plan = _plan(jobs.validation_summary(spark, sf001))
    assert "Window" not in plan
    assert "hashpartitioning(customer_id" in plan


def test_top_customers_is_a_bounded_top_k(spark, sf001):
    df = jobs.top_customers(spark, sf001)
    df.collect()
    assert "TakeOrderedAndProject" in _plan(df)


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = _plan(jobs.customer_summary(spark, sf001))
    assert "PushedFilters: [IsNotNull(customer_id)" in plan or "IsNotNull(customer_id)" in plan
    assert "description" not in plan.split("FileScan")[1].split("]")[0]
