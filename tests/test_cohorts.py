"""Cohort tables on customers made up for the test, and their laws on real tables."""

import pytest

from clvkit import jobs


def test_cohort_jobs_add_up(spark, sf0001):
    customers = jobs.customer_summary(spark, sf0001).count()
    curve = jobs.cohort_value_curve(spark, sf0001).collect()
    assert sum(r["customers"] for r in curve) == customers
    mean = sum(r["customers"] * r["avg_clv"] for r in curve) / customers
    assert mean == pytest.approx(jobs.clv_profile(spark, sf0001).first()["avg_clv"])
    moves = jobs.segment_transitions(spark, sf0001).collect()
    kept = {r["strategic_segment"]: r["customers"] for r in jobs.segment_counts(spark, sf0001).collect()}
    for segment, count in kept.items():
        assert sum(m["customers"] for m in moves if m["from_segment"] == segment) == count
        assert sum(m["share"] for m in moves if m["from_segment"] == segment) == pytest.approx(1 if count else 0)
