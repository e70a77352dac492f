"""Preparation jobs against their reference SQL run in DuckDB."""

import os

import pytest
from helpers import assert_rows_match

from clvkit import jobs
from clvkit.reference_sql import REFERENCE_SQL

KEYS = {
    "clean_transactions": None,
    "price_in_force": None,
    "cleaning_report": ["reason"],
    "time_split": None,
    "order_rollup": ["customer_id", "invoice_no", "invoice_ts"],
    "customer_summary": ["customer_id"],
    "holdout_purchases": ["customer_id"],
    "validation_summary": ["customer_id"],
    "repeat_buyers": ["customer_id"],
    "simple_clv": ["customer_id"],
    "simple_tiers": ["customer_id"],
    "simple_tier_summary": ["clv_segment"],
    "value_simple": ["customer_id"],
    "dataset_profile": [],
    "split_profile": ["period"],
    "customer_base_profile": [],
    "prob_alive": ["customer_id"],
    "expected_order_value": ["customer_id"],
    "bgnbd_log_likelihood": ["param_set"],
    "gamma_gamma_log_likelihood": ["param_set"],
    "upsert_feed_lines": ["file_name", "line_no"],
    "expected_purchases": ["customer_id"],
    "holdout_scores": ["customer_id"],
    "validation_metrics": [],
    "forecast_profile": [],
    "discounted_clv": ["customer_id"],
    "model_tiers": ["customer_id"],
    "clv_profile": [],
    "model_tier_summary": ["clv_segment"],
    "segment_customers": ["customer_id"],
    "write_predictions": ["customer_id"],
    "combine_models": ["customer_id"],
    "strategic_segments": ["customer_id"],
    "portfolio_comparison": [],
    "segment_summary": ["strategic_segment"],
    "executive_summary": ["strategic_segment"],
    "write_executive_summary": ["strategic_segment"],
    "segment_counts": ["strategic_segment"],
    "segment_matrix_points": ["customer_id"],
    "top_customers": ["rank"],
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", [k for k in KEYS if k in REFERENCE_SQL])
def test_job_matches_reference_sql(spark, data_root, folder_name, job):
    folder = os.path.join(data_root, folder_name)
    df = getattr(jobs, job)(spark, folder)
    key = KEYS[job]
    if key is None:
        key = list(df.columns)
    assert_rows_match(df, folder, REFERENCE_SQL[job], key, rel=1e-9, abs_tol=1e-9)
