"""Report tables against brute-force versions computed in NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest

from clvkit.operators import reports


@pytest.fixture(scope="module")
def preds(spark):
    rng = np.random.default_rng(11)
    n = 400
    ids = [f"{100000000 + i}" for i in range(n)] + ["7 ", "7"]
    clv = np.round(rng.lognormal(4, 1.2, n + 2), 3)
    clv[5] = clv[6]  # a tie
    alive = rng.uniform(0.2, 1.0, n + 2)
    alive[:10] = 1.0
    seg = rng.choice(["Champions", "At Risk", "Rising Stars", "Dormant"], n + 2)
    seg[:3] = "Solo"
    pdf = pd.DataFrame({"customer_id": ids, "bgnbd_clv": clv, "prob_alive": alive, "strategic_segment": seg})
    return pdf, spark.createDataFrame(pdf)


def _np_hist(values, bins):
    lo, hi = float(np.min(values)), float(np.max(values))
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    counts, edges = np.histogram(values, bins=bins, range=(lo, hi))
    return counts, edges


def test_alive_histogram_matches_numpy(preds):
    pdf, df = preds
    got = reports.alive_histogram(df, 40).collect()
    counts, edges = _np_hist(pdf["prob_alive"].to_numpy(), 40)
    assert [r["customers"] for r in got] == list(counts)
    assert [r["lo"] for r in got] == pytest.approx(list(edges[:-1]), rel=1e-12)
    assert sum(r["customers"] for r in got) == len(pdf)


def test_histogram_by_segment_matches_numpy(preds):
    pdf, df = preds
    got = pd.DataFrame([r.asDict() for r in reports.alive_histogram_by_segment(df, 30).collect()])
    for seg, part in pdf.groupby("strategic_segment"):
        counts, _ = _np_hist(part["prob_alive"].to_numpy(), 30)
        mine = got[got["strategic_segment"] == seg].sort_values("bin")["customers"].tolist()
        assert mine == list(counts), seg


def test_clv_histogram_caps_at_95th_percentile(preds):
    pdf, df = preds
    got = reports.clv_histogram(df, 50).collect()
    v = pdf["bgnbd_clv"].to_numpy()
    kept = v[v <= np.quantile(v, 0.95)]
    counts, _ = _np_hist(kept, 50)
    assert [r["customers"] for r in got] == list(counts)
    assert got[0]["mean_clv"] == pytest.approx(v.mean())
    assert got[0]["median_clv"] == pytest.approx(np.median(v))


def test_top_customers_ties_and_labels(preds):
    pdf, df = preds
    got = reports.top_customers(df, 20).collect()
    brute = pdf.sort_values(["bgnbd_clv", "customer_id"], ascending=[False, True]).head(20)
    assert [r["customer_id"] for r in got] == brute["customer_id"].tolist()
    assert [r["rank"] for r in got] == list(range(1, 21))
    assert got[0]["label"] == "Customer " + got[0]["customer_id"]
    short = reports.top_customers(df, 10, short=True).collect()
    for r in short:
        assert r["label"] == "C-" + r["customer_id"][-4:]


def test_purchase_histogram_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    actual = rng.poisson(2.0, 300).astype(float)
    pred = rng.gamma(2.0, 1.0, 300)
    scores = spark.createDataFrame(
        pd.DataFrame({"customer_id": [str(i) for i in range(300)], "actual_future_purchases": actual.astype(int), "predicted_purchases": pred})
    )
    got = pd.DataFrame([r.asDict() for r in reports.purchase_histogram(scores).collect()])
    m = int(np.quantile(np.concatenate([actual, pred]), 0.95))
    for name, vals in (("actual", actual), ("predicted", pred)):
        keep = vals[(vals >= -0.5) & (vals <= m + 0.5)]
        k = np.minimum(np.floor(keep + 0.5), m).astype(int)
        expect = np.bincount(k, minlength=m + 1)
        mine = got[got["series"] == name].sort_values("k")
        assert mine["customers"].tolist() == list(expect)
        assert mine["series_mean"].iloc[0] == pytest.approx(vals.mean())
