"""Baskets, buyers of a period, shifts in demand and value over time, against plain walks."""

import datetime as dt
import os
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clvkit import jobs
from clvkit.functions.levels import level_starts
from clvkit.operators import buyers, demand, scoring, summary
from clvkit.operators.baskets import frequent_sets, offer_rules, products_bought_together

LINE = "customer_id STRING, invoice_no STRING, invoice_ts TIMESTAMP_NTZ, quantity BIGINT, unit_price DOUBLE, stock_code STRING"


def _rules(baskets, needed):
    """Every frequent set of two or more products, by counting all subsets of every basket."""
    counts = Counter(s for b in baskets for n in range(1, len(b) + 1) for s in combinations(sorted(b), n))
    rules = {}
    for items, n in counts.items():
        if len(items) > 1 and n >= needed:
            for product in items:
                others = tuple(i for i in items if i != product)
                confidence = n / counts[others]
                rules[others, product] = (n, n / len(baskets), confidence, confidence * len(baskets) / counts[(product,)])
    return rules


@pytest.mark.parametrize("copies, needed", [(3, 10), (110, 11), (111, 12)])
def test_rules_equal_counts_of_all_subsets(spark, copies, needed):
    # The last products sell together in exactly 10 or 11 baskets, on both sides of the limit.
    made = [["a", "b", "c"], ["a", "c"], ["b"], ["c", "a", "d"], ["é", "b", "a"]] * (copies // 3)
    made += [["x", "y"]] * 10 + [["y", "z"]] * 11
    made += [["only"]] * (copies * 10 - len(made))
    found = offer_rules(spark.createDataFrame([(b,) for b in made], "products ARRAY<STRING>"), len(made)).collect()
    expected = _rules(made, needed)
    assert len(found) == len(expected) > 0
    for r in found:
        assert tuple(r[2:]) == pytest.approx(expected[tuple(r["antecedent"]), r["consequent"]], rel=1e-12)


def test_sets_grow_to_any_size(spark):
    rng = np.random.default_rng(3)
    made = [[p for p in "fbdace" if rng.random() < 0.8] for _ in range(200)]
    tables = frequent_sets(spark.createDataFrame([(b,) for b in made], "products ARRAY<STRING>"), 60)
    counts = Counter(s for b in made for n in range(1, len(b) + 1) for s in combinations(sorted(b), n))
    found = [{tuple(r["products"]): r["baskets"] for r in t.collect()} for t in tables]
    expected = {s: n for s, n in counts.items() if n >= 60}
    assert found == [{s: n for s, n in expected.items() if len(s) == size} for size in range(1, max(map(len, expected)) + 1)]
    assert len(found) > 3


def test_baskets_ignore_repeats_and_customers_without_segment(spark):
    day = dt.datetime(2024, 1, 1)
    lines = [(c, f"{c}{i}", day, 1, 1.0, p) for c in "AB" for i in range(10) for p in ("p", "q", "q")]
    lines += [("A", None, day, 1, 1.0, p) for p in ("p", "r")]
    segments = spark.createDataFrame([("A", "Champions")], "customer_id STRING, strategic_segment STRING")
    found = products_bought_together(spark.createDataFrame(lines, LINE), segments).collect()
    assert sorted(tuple(r) for r in found) == [
        ("Champions", ["p"], "q", 10, 1.0, 1.0, 1.0),
        ("Champions", ["q"], "p", 10, 1.0, 1.0, 1.0),
    ]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_buyers_are_within_the_error(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    bought = defaultdict(set)
    month = F.trunc("invoice_ts", "month")
    for customer, m in jobs.clean_transactions(spark, folder).select("customer_id", month).distinct().collect():
        if m is not None:
            bought[m].add(customer)
    found = jobs.buyers_in_any_period(spark, folder).collect()
    span = (max(bought).year - min(bought).year) * 12 + max(bought).month - min(bought).month + 1
    assert len(found) == span * (span + 1) // 2
    for first, last, n in found:
        exact = len(set().union(*(who for m, who in bought.items() if first <= m <= last)))
        assert abs(n - exact) <= max(1, 0.03 * exact)


def test_new_lines_join_the_stored_days(spark, scratch_dir):
    def lines(customers, day):
        return spark.createDataFrame([(c, "1", dt.datetime(2024, *day, 9), 1, 1.0, "p") for c in customers], LINE)

    path = os.path.join(scratch_dir, "daily")
    for customers, day in ((["a", "b", ""], (1, 31)), (["b", "c"], (1, 31)), (["b", "c"], (1, 31)), (["d"], (4, 1))):
        buyers.add_daily_buyers(lines(customers, day), path)
    daily = spark.read.parquet(path)

    def between(first, last):
        return buyers.buyers_between(daily, dt.date(2024, *first), dt.date(2024, *last)).first()["buyers"]

    assert (between((1, 31), (1, 31)), between((2, 1), (3, 31)), between((1, 1), (4, 1))) == (4, 0, 5)
    months = {(r[0].month, r[1].month): r[2] for r in buyers.buyers_by_months(daily).collect()}
    assert len(months) == 10 and months[1, 1] == months[1, 3] == 4 and months[2, 3] == 0 and months[1, 4] == 5
    assert buyers.buyers_by_months(daily.where("false")).collect() == []


def _all_cuts(n, least, start=0):
    yield ()
    for cut in range(start + least, n - least + 1):
        for later in _all_cuts(n, least, cut):
            yield (cut, *later)


def _best_cuts(y, least, strength):
    """The cheapest of all possible sets of cuts, then the shortest, then the earliest."""
    price = strength * np.mean(np.diff(y) ** 2) / 2 * np.log(len(y))
    costs = {c: sum(((p - p.mean()) ** 2).sum() for p in np.split(y, c)) + price * len(c) for c in _all_cuts(len(y), least)}
    best = min(costs.values())
    return min((c for c, cost in costs.items() if cost <= best * (1 + 1e-9) + 1e-12), key=lambda c: (len(c), c))


def test_levels_equal_a_search_of_all_cuts():
    rng = np.random.default_rng(5)
    series = [np.repeat(rng.integers(0, 9, 5), 4) + rng.integers(0, 3, 20) for _ in range(60)]
    series += [np.zeros(20), np.full(20, 7), np.repeat([0, 5], 10), np.tile([0, 1], 10), np.array([0] * 9 + [4, 4] + [0] * 9)]
    several = 0
    for y in series:
        for strength in (0.3, 3.0):
            found = level_starts(y.astype(float), 3, strength)
            assert tuple(found) == _best_cuts(y.astype(float), 3, strength)
            several += len(found) > 1
    assert several > 10


def test_shifts_have_dates_and_means(spark):
    start = dt.datetime(2024, 1, 3, 15)
    lines = [
        (None, None, start + dt.timedelta(weeks=w, hours=h), 5 if w < 10 else 20, 1.0, "moves")
        for w in range(20) for h in (0, 140)
    ]
    lines += [("A", "1", start + dt.timedelta(weeks=w), 3, 1.0, "steady") for w in range(20)]
    lines += [("A", "C1", start + dt.timedelta(weeks=2), 900, 1.0, "steady"), ("A", "2", None, 900, 1.0, "steady")]
    lines += [("A", "3", start + dt.timedelta(weeks=20), 900, 1.0, "steady")]  # in the incomplete last week
    found = demand.demand_shifts(spark.createDataFrame(lines, LINE)).collect()
    assert [tuple(r) for r in found] == [("moves", dt.date(2024, 3, 13), 10.0, 40.0)]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_value_history_equals_a_summary_for_each_month(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    found = jobs.track_portfolio_value(spark, folder).orderBy("as_of").collect()
    clean = jobs.clean_transactions(spark, folder)
    first, last = clean.agg(F.min("invoice_ts"), F.max("invoice_ts")).first()
    assert found[0]["as_of"] > first and found[-1]["as_of"] <= last
    assert len(found) == (last.year - first.year) * 12 + last.month - first.month
    bg, gg = jobs._baseline(spark, folder)
    before = {}
    for place, row in enumerate(found):
        assert row["opening_value"] + row["new_value"] + row["gained_value"] + row["lost_value"] == pytest.approx(row["closing_value"])
        if place not in (0, 1, len(found) // 2, len(found) // 2 + 1):
            continue
        orders = summary.rollup_orders(clean.where(F.col("invoice_ts") < F.lit(row["as_of"])))
        customers = summary.summary_of_train_orders(orders.withColumn("split_ts", F.lit(row["as_of"]).cast("timestamp_ntz")))
        scored = scoring.with_model_scores(customers, bg.cols(), gg.cols()).select("customer_id", "bgnbd_clv")
        now = dict(map(tuple, scored.collect()))
        assert row["customers"] == len(now) and row["closing_value"] == pytest.approx(sum(now.values()), rel=1e-9)
        if place in (1, len(found) // 2 + 1):
            changes = [v - before[c] for c, v in now.items() if c in before]
            assert row["new_value"] == pytest.approx(sum(v for c, v in now.items() if c not in before), rel=1e-9)
            assert row["gained_value"] == pytest.approx(sum(c for c in changes if c > 0), rel=1e-6, abs=1e-6)
            assert row["lost_value"] == pytest.approx(sum(c for c in changes if c < 0), rel=1e-6, abs=1e-6)
        before = now
