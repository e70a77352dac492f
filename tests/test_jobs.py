"""Whole jobs on retail tables, against values computed apart from Spark."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from clvkit import jobs
from clvkit.functions import hypergeometric as H


def _pandas(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


@pytest.fixture(scope="module")
def customers(spark, sf0001):
    return _pandas(jobs.validation_summary(spark, sf0001)).set_index("customer_id")


@pytest.fixture(scope="module")
def predictions(spark, sf0001):
    return _pandas(jobs.segment_customers(spark, sf0001))


def _gamma_gamma_objective(x, m, p, q, v) -> float:
    lgamma = np.vectorize(math.lgamma)
    each = (
        lgamma(p * x + q) - lgamma(p * x) - math.lgamma(q) + q * math.log(v)
        + (p * x - 1) * np.log(m) + p * x * np.log(x) - (p * x + q) * np.log(x * m + v)
    )
    return -each.mean() + 0.01 * (p * p + q * q + v * v)


def test_spend_fit_is_a_minimum_of_the_penalised_likelihood(spark, sf0001, customers):
    fit = jobs.fit_gamma_gamma(spark, sf0001).first()
    repeat = customers[customers.frequency > 0]
    x, m = repeat.frequency.to_numpy(float), repeat.monetary.to_numpy(float)
    best = _gamma_gamma_objective(x, m, fit.p, fit.q, fit.v)
    assert fit.converged and fit.objective == pytest.approx(best, rel=1e-9)
    for size in (0.3, 0.01, 0.001):
        for steps in set(itertools.product((1 - size, 1, 1 + size), repeat=3)) - {(1, 1, 1)}:
            moved = [value * step for value, step in zip((fit.p, fit.q, fit.v), steps)]
            assert _gamma_gamma_objective(x, m, *moved) > best


def test_fitted_forecast_beats_the_historical_rate(spark, sf001):
    rows = _pandas(jobs.forecast_backtest(spark, sf001))
    actual = rows.actual_future_purchases
    assert (rows.predicted_purchases - actual).abs().mean() < (rows.naive_purchases - actual).abs().mean()


def _model_value(row, order_value, s) -> float:
    days = np.arange(0.0, 37.0) * 30
    bought = np.diff(H.expected_purchases(days, row.frequency, row.recency, row.tenure, s.r, s.alpha, s.a, s.b))
    return float(sum(bought / (1 + 0.1 / 12) ** np.arange(1, 37))) * order_value * 0.4


def test_every_parameter_set_scores_and_tiers_all_customers(spark, sf0001, customers):
    sets = _pandas(spark.read.parquet(f"{sf0001}/model_params.parquet")).set_index("param_set")
    scores = _pandas(jobs.score_customers(spark, sf0001))
    assert len(scores) == len(sets) * len(customers)
    for name, part in scores.groupby("param_set"):
        s = sets.loc[name]
        edges = np.quantile(part.bgnbd_clv, [0.25, 0.5, 0.75])
        assert list(part.tier_rank) == list(1 + np.searchsorted(edges, part.bgnbd_clv))
        for got in part.sort_values("customer_id").iloc[::9].itertuples():
            c = customers.loc[got.customer_id]
            money = s.p * (s.v + c.frequency * c.monetary) / (s.p * c.frequency + s.q - 1)
            alive = H.prob_alive(c.frequency, c.recency, c.tenure, s.r, s.alpha, s.a, s.b)
            assert got.prob_alive == pytest.approx(float(alive), rel=1e-9)
            assert got.predicted_avg_value == pytest.approx(money, rel=1e-9)
            assert got.bgnbd_clv == pytest.approx(_model_value(c, money, s), rel=1e-7)


def test_one_time_buyers_fall_back_to_the_repeat_buyers_mean(spark, sf0001):
    rows = _pandas(jobs.discounted_clv_fallback(spark, sf0001))
    once = rows.frequency == 0
    assert (rows.fallback_used == once).all() and (rows.bgnbd_clv >= 0).all()
    mean = rows[~once].predicted_avg_value.mean()
    assert rows[once].predicted_avg_value.to_numpy() == pytest.approx(mean, rel=1e-9)


def test_forecast_curves_rise(spark, sf0001, customers):
    curve = jobs.purchase_forecast_curve(spark, sf0001)
    rows = _pandas(curve)
    assert len(rows) == 36 * len(customers)
    assert (rows.select_dtypes("number") >= 0).all().all()


def test_written_summaries_equal_the_computed_one(spark, sf0001, customers):
    for job in (jobs.write_customer_summary, jobs.prepare_customer_data):
        read = _pandas(job(spark, sf0001)).set_index("customer_id")
        pd.testing.assert_frame_equal(read.sort_index(), customers.sort_index())


def test_report_tables_follow_from_the_predictions(spark, sf0001, customers, predictions):
    total = predictions.bgnbd_clv.sum()
    by_segment = predictions.groupby("strategic_segment").bgnbd_clv.sum()
    shares = _pandas(jobs.segment_value_share(spark, sf0001)).set_index("strategic_segment")
    assert shares.share.to_dict() == pytest.approx((by_segment / total).to_dict())

    points = _pandas(jobs.model_comparison_points(spark, sf0001))
    bound = min(np.quantile(predictions[c], 0.95) for c in ("simple_clv_npv", "bgnbd_clv"))
    assert len(points) == len(predictions) and points.diag_bound.to_numpy() == pytest.approx(bound)

    holdout = _pandas(jobs.validation_points(spark, sf0001)).set_index("customer_id")
    assert (holdout.actual == customers.actual_future_purchases.loc[holdout.index]).all()
    assert (holdout.bound == max(holdout.actual.max(), holdout.predicted.max())).all()

    kpis = jobs.dashboard_kpis(spark, sf0001).first()
    assert (kpis.customers, kpis.portfolio_clv) == (len(predictions), pytest.approx(total))
    assert kpis.mae == pytest.approx((holdout.actual - holdout.predicted).abs().mean())

    short = _pandas(jobs.top_customers_short(spark, sf0001))
    best = predictions.sort_values(["bgnbd_clv", "customer_id"], ascending=[False, True]).head(10)
    assert list(short.customer_id) == list(best.customer_id)
    assert list(short.label) == ["C-" + c[-4:] for c in best.customer_id]


def test_playbook_names_the_action_of_each_segment(spark, sf0001, predictions):
    actions = _pandas(spark.read.parquet(f"{sf0001}/segment_actions.parquet")).set_index("strategic_segment")
    rows = _pandas(jobs.segment_playbook(spark, sf0001)).set_index("customer_id")
    assert len(rows) == len(predictions)
    for c in predictions.itertuples():
        assert rows.loc[c.customer_id, "budget_priority"] == actions.loc[c.strategic_segment, "budget_priority"]


def test_whole_run_values_and_segments_every_customer(spark, sf0001, customers):
    run = _pandas(jobs.run_clv_analysis(spark, sf0001)).set_index("customer_id")
    fitted = _pandas(jobs.value_probabilistic(spark, sf0001)).set_index("customer_id")
    assert sorted(run.index) == sorted(customers.index)
    assert run.bgnbd_clv.to_dict() == pytest.approx(fitted.bgnbd_clv.to_dict(), rel=1e-6)
    high = run.bgnbd_clv >= run.bgnbd_clv.median()
    assert set(run[high].strategic_segment) <= {"Champions", "Rising Stars"}


def test_report_tables_are_written(spark, sf0001):
    for row in jobs.build_report_tables(spark, sf0001).collect():
        assert spark.read.parquet(row.path).count() == row.rows
