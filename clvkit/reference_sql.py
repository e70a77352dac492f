"""Reference SQL (DuckDB dialect) of the jobs whose result SQL can state.

Each text reads the input tables as views named ``invoice_lines``,
``model_params`` and ``segment_actions``; the tests compare the jobs with them.
The texts live beside the code of their operators; this module only collects
them by job name.
"""

from __future__ import annotations

from clvkit.operators import cleaning, prices, profiles, scoring, segments, simple, summary
from clvkit.sources import feed

REFERENCE_SQL: dict[str, str] = {
    "clean_transactions": cleaning.CLEAN_LINES_SQL,
    "cleaning_report": cleaning.CLEANING_REPORT_SQL,
    "time_split": summary.TIME_SPLIT_SQL,
    "order_rollup": summary.ORDER_ROLLUP_SQL,
    "customer_summary": summary.CUSTOMER_SUMMARY_SQL,
    "holdout_purchases": summary.HOLDOUT_PURCHASES_SQL,
    "validation_summary": summary.VALIDATION_SUMMARY_SQL,
    "prepare_customer_data": summary.VALIDATION_SUMMARY_SQL,
    "write_customer_summary": summary.VALIDATION_SUMMARY_SQL,
    "repeat_buyers": summary.REPEAT_BUYERS_SQL,
    "dataset_profile": profiles.DATASET_PROFILE_SQL,
    "split_profile": profiles.SPLIT_PROFILE_SQL,
    "customer_base_profile": profiles.CUSTOMER_BASE_PROFILE_SQL,
    "simple_clv": simple.SIMPLE_CLV_SQL,
    "simple_tiers": simple.SIMPLE_TIERS_SQL,
    "simple_tier_summary": simple.SIMPLE_TIER_SUMMARY_SQL,
    "value_simple": simple.VALUE_SIMPLE_SQL,
    "prob_alive": scoring.PROB_ALIVE_SQL,
    "expected_order_value": scoring.EXPECTED_ORDER_VALUE_SQL,
    "bgnbd_log_likelihood": scoring.BGNBD_LOG_LIKELIHOOD_SQL,
    "gamma_gamma_log_likelihood": scoring.GAMMA_GAMMA_LOG_LIKELIHOOD_SQL,
    "upsert_feed_lines": feed.LATEST_FEED_LINES_SQL,
    "expected_purchases": scoring.EXPECTED_PURCHASES_SQL,
    "holdout_scores": scoring.HOLDOUT_SCORES_SQL,
    "validation_metrics": scoring.VALIDATION_METRICS_SQL,
    "forecast_profile": scoring.FORECAST_PROFILE_SQL,
    "discounted_clv": scoring.DISCOUNTED_CLV_SQL,
    "model_tiers": scoring.MODEL_TIERS_SQL,
    "clv_profile": scoring.CLV_PROFILE_SQL,
    "model_tier_summary": scoring.MODEL_TIER_SUMMARY_SQL,
    "segment_customers": segments.PREDICTIONS_SQL,
    "write_predictions": segments.PREDICTIONS_SQL,
    "combine_models": segments.COMBINED_MODELS_SQL,
    "strategic_segments": segments.STRATEGIC_SEGMENTS_SQL,
    "portfolio_comparison": segments.PORTFOLIO_COMPARISON_SQL,
    "segment_summary": segments.SEGMENT_SUMMARY_SQL,
    "executive_summary": segments.EXECUTIVE_SUMMARY_SQL,
    "write_executive_summary": segments.EXECUTIVE_SUMMARY_SQL,
    "segment_counts": segments.SEGMENT_COUNTS_SQL,
    "segment_matrix_points": segments.SEGMENT_MATRIX_POINTS_SQL,
    "top_customers": segments.TOP_CUSTOMERS_SQL,
    "price_in_force": prices.PRICE_IN_FORCE_SQL,
}
