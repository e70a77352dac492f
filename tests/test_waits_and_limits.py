"""Waits for the next order, and spending limits, against plain walks through all customers."""

import os
from collections import Counter, defaultdict

import pytest

from clvkit import jobs


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_waits_equal_a_walk(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    segment = {r["customer_id"]: r["strategic_segment"] for r in jobs.strategic_segments(spark, folder).collect()}
    orders, split_ts = {}, None
    for r in jobs.time_split(spark, folder).where("period = 'train' and invoice_no is not null").collect():
        key, split_ts = (r["customer_id"], r["invoice_no"]), r["split_ts"]
        orders[key] = min(orders.get(key, r["invoice_ts"]), r["invoice_ts"])
    times = defaultdict(list)
    for (customer, _), ts in orders.items():
        if customer in segment:
            times[customer].append(ts)
    ended, lasted = defaultdict(Counter), defaultdict(list)
    for customer, own in times.items():
        own.sort()
        for ts, after in zip(own, [*own[1:], None]):
            days = ((after or split_ts) - ts).days
            lasted[segment[customer]].append(days)
            ended[segment[customer]][days] += after is not None
    expected = {}
    for name, days in ended.items():
        share = 1.0
        for day in sorted(d for d, n in days.items() if n):
            waiting = sum(length >= day for length in lasted[name])
            share *= 1 - days[day] / waiting
            expected[name, day] = (waiting, days[day], pytest.approx(share, rel=1e-9, abs=1e-12))
    found = jobs.time_to_next_purchase(spark, folder).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in found} == expected and expected


def test_limits_follow_from_the_alive_probability(spark, sf0001):
    rows = jobs.retention_spend_limit(spark, sf0001).collect()
    once = {r["customer_id"] for r in jobs.customer_summary(spark, sf0001).where("frequency = 0").collect()}
    value = {r["customer_id"]: r["bgnbd_clv"] for r in jobs.discounted_clv(spark, sf0001).collect()}
    assert {r["customer_id"] for r in rows} == set(value)
    for r in rows:
        assert r["bgnbd_clv"] == pytest.approx(value[r["customer_id"]], rel=1e-9) and r["action"]
        assert r["win_back_limit"] == 0 if r["customer_id"] in once else r["win_back_limit"] >= 0
        if r["prob_alive"] > 1e-200:
            assert r["keep_limit"] == pytest.approx(r["bgnbd_clv"] / r["prob_alive"], rel=1e-8)
        assert r["keep_limit"] > 0
