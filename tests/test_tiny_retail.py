"""Boundary cases of the whole chain on hand-checkable lines."""

import pytest
from fixtures import tiny_lines
from pyspark.sql import functions as F

from clvkit.operators import cleaning, scoring, segments, simple, split, summary, tiers
from clvkit.operators.params import BGNBDParams, GammaGammaParams
from clvkit.plans import pipeline

BG = BGNBDParams(0.8, 60.0, 0.2, 2.5)
GG = GammaGammaParams(6.0, 4.0, 15.0)


@pytest.fixture(scope="module")
def lines(spark):
    return tiny_lines(spark)


def by_id(df):
    return {r["customer_id"]: r.asDict() for r in df.collect()}


def test_cleaning_and_split(lines):
    clean = cleaning.clean_transactions(lines)
    assert lines.count() == 17
    assert clean.count() == 13
    timed = split.time_split(clean)
    assert timed.where(F.col("period") == "train").count() == 10
    split_ts = timed.select("split_ts").first()[0]
    assert str(split_ts) == "2024-03-16 10:00:00"
    report = {r["reason"]: r["lines"] for r in cleaning.cleaning_report(lines).collect()}
    assert report == {"kept": 13, "no_customer": 1, "cancellation": 1, "bad_quantity": 1, "bad_price": 1}


def test_validation_summary(lines):
    v = by_id(summary.validation_summary(cleaning.clean_transactions(lines)))
    assert set(v) == {"A", "B", "C", "E"}
    expect = {
        "A": (3, 2, 75, 75, 30.0, 1),
        "B": (2, 1, 0, 65, 200.0, 0),
        "C": (1, 0, 0, 6, 10.0, 1),
        "E": (1, 0, 0, 30, 20.0, 0),
    }
    for c, (n, f, rec, ten, mon, hold) in expect.items():
        row = v[c]
        assert (row["n_orders"], row["frequency"], row["recency"], row["tenure"]) == (n, f, rec, ten)
        assert row["monetary"] == pytest.approx(mon)
        assert row["actual_future_purchases"] == hold


def test_simple_value_and_tiers(lines):
    s = simple.simple_clv(summary.customer_summary(cleaning.clean_transactions(lines)))
    t = by_id(tiers.quartile_tiers(s, "simple_clv_npv"))
    expect = {
        "A": (14.61, 435.994891, "High Value"),
        "B": (11.238462, 2235.871236, "Top Value"),
        "C": (10.0, 99.474080, "Low Value"),
        "E": (10.0, 198.948159, "Mid Value"),
    }
    for c, (opy, npv, tier) in expect.items():
        assert t[c]["orders_per_year"] == pytest.approx(opy, rel=1e-6)
        assert t[c]["simple_clv_npv"] == pytest.approx(npv, rel=1e-8)
        assert t[c]["clv_segment"] == tier


def test_model_scores_at_pinned_parameters(lines):
    v = summary.validation_summary(cleaning.clean_transactions(lines))
    scored = by_id(scoring.with_model_scores(v, BG.cols(), GG.cols()))
    expect = {
        "A": (0.945946, 1.686993, 30.0, 171.038036),
        "B": (0.769339, 0.952342, 143.333333, 461.719554),
        "C": (1.0, 1.018021, 30.0, 99.263889),
        "E": (1.0, 0.758071, 30.0, 75.946964),
    }
    for c, (pa, pp, aov, clv) in expect.items():
        row = scored[c]
        assert row["prob_alive"] == pytest.approx(pa, rel=1e-5)
        assert row["predicted_purchases"] == pytest.approx(pp, rel=1e-5)
        assert row["predicted_avg_value"] == pytest.approx(aov, rel=1e-6)
        assert row["bgnbd_clv"] == pytest.approx(clv, rel=1e-6)
    m = scoring.validation_metrics(scoring.holdout_scores(v, BG.cols(), 90)).first()
    assert m["n_pairs"] == 4
    assert m["mae"] == pytest.approx(0.603857, rel=1e-5)
    assert m["rmse"] == pytest.approx(0.698912, rel=1e-5)
    assert m["correlation"] == pytest.approx(0.710473, rel=1e-5)


def test_segments_with_empty_segments(spark, lines):
    v = summary.validation_summary(cleaning.clean_transactions(lines))
    actions = spark.createDataFrame(
        [
            ("Champions", 1, "made-up action one", "high"),
            ("At Risk", 2, "made-up action two", "high"),
            ("Rising Stars", 3, "made-up action three", "medium"),
            ("Dormant", 4, "made-up action four", "low"),
        ],
        "strategic_segment STRING, segment_order INT, action STRING, budget_priority STRING",
    )
    seg = pipeline.segment_customers(v, BG, GG, actions)
    got = {r["customer_id"]: r["strategic_segment"] for r in seg.predictions.collect()}
    assert got == {"A": "Champions", "B": "Champions", "C": "Dormant", "E": "Dormant"}
    assert seg.predictions.columns == segments.PREDICTION_COLUMNS
    summ = seg.segment_summary.collect()
    assert [r["strategic_segment"] for r in summ] == ["Champions", "At Risk", "Rising Stars", "Dormant"]
    empty = [r for r in summ if r["strategic_segment"] in ("At Risk", "Rising Stars")]
    for r in empty:
        assert r["customers"] == 0 and r["total_clv"] == 0 and r["share_of_base"] == 0
        assert r["avg_clv"] is None and r["avg_prob_alive"] is None
    counts = seg.segment_counts.collect()
    assert sum(r["share"] for r in counts) == pytest.approx(1.0)
