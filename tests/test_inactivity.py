"""Inactivity alerts against a day-by-day walk, and the stream against the batch."""

import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clvkit.operators.cleaning import clean_transactions
from clvkit.operators.inactivity import first_order_times, inactivity_alerts
from clvkit.operators.params import BGNBDParams, stored_params
from clvkit.sources.transactions import read_table, scan_invoice_lines, to_transactions
from clvkit.streaming import alert_stream


def _walk(lines, p):
    """Judge every silence day by day."""
    firsts, end = {}, max(r["invoice_ts"] for r in lines)
    for r in lines:
        key = r["customer_id"], r["invoice_no"]
        firsts[key] = min(firsts.get(key, r["invoice_ts"]), r["invoice_ts"])
    times = defaultdict(list)
    for (customer, _), ts in firsts.items():
        times[customer].append(ts)
    out = {}
    for customer, own in times.items():
        own.sort()
        for ts in sorted(set(own)):
            x = sum(t <= ts for t in own) - 1
            after = min((t for t in own if t > ts), default=None)
            tx = (ts - own[0]).days
            for days in range(tx + 1, (min(after or end, end) - own[0]).days + 1) if x else ():
                odds = p.a / (p.b + x - 1) * ((p.alpha + days) / (p.alpha + tx)) ** (p.r + x)
                alert = own[0] + dt.timedelta(days=days)
                if 1 / (1 + odds) < 0.5 and (after is None or alert < after):
                    out[customer, ts] = (alert, 1 / (1 + odds), after)
                    break
    return out


def _as_dict(df):
    return {(r["customer_id"], r["last_purchase"]): (r["alert_ts"], r["prob_alive"], r["returned_ts"]) for r in df.collect()}


def _same(got, want):
    assert got.keys() == want.keys()
    for key, (alert, alive, returned) in want.items():
        assert got[key][0] == alert and got[key][2] == returned and math.isclose(got[key][1], alive, rel_tol=1e-9)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_alerts_equal_a_walk(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    clean = clean_transactions(scan_invoice_lines(spark, folder)).where("invoice_no is not null and invoice_ts is not null")
    params, _ = stored_params(read_table(spark, folder, "model_params"), "baseline")
    want = _walk(clean.select("customer_id", "invoice_no", "invoice_ts").collect(), params)
    assert want
    _same(_as_dict(inactivity_alerts(first_order_times(clean), params)), want)


def test_stream_raises_corrects_and_withdraws(spark, scratch_dir):
    """Made-up customers: one falls silent, another one's lines move the clock, late lines come."""
    params = BGNBDParams(0.5, 20.0, 0.8, 2.0)
    start = dt.datetime(2024, 1, 1, 9)
    landing, state = (os.path.join(scratch_dir, n) for n in ("lines", "state"))

    def land(name, rows):
        lines = [(f"{c}{day}", "10001", 1, start + dt.timedelta(days=day), 2.0, c) for c, day in rows]
        columns = "invoice_no STRING, stock_code STRING, quantity LONG, invoice_ts TIMESTAMP_NTZ, unit_price DOUBLE, customer_id STRING"
        spark.createDataFrame(lines, columns).withColumns({"description": F.lit(None).cast("string"), "country": F.lit("x")}).coalesce(1).write.parquet(f"{landing}/part={name}")
        alert_stream.start_alert_stream(spark, f"{landing}", state, params).awaitTermination()
        changes = spark.read.parquet(f"{state}/changes").where(F.col("batch_id") == seen[0])
        seen[0] += 1
        return {(r["change"], r["customer_id"], (r["last_purchase"] - start).days) for r in changes.collect()}

    seen = [0]
    assert land(1, [("a", 0), ("a", 5), ("a", 9), ("b", 0)]) == set()
    assert land(2, [("b", 300)]) == {("raised", "a", 9)}
    assert land(3, [("a", 310)]) == {("corrected", "a", 9)}
    assert land(4, [("a", 20)]) == {("withdrawn", "a", 9), ("raised", "a", 20)}
    alert_stream.start_alert_stream(spark, landing, state, params).awaitTermination()  # nothing new
    clean = clean_transactions(to_transactions(spark.read.parquet(landing)))
    _same(_as_dict(alert_stream.current_alerts(spark, state)), _as_dict(inactivity_alerts(first_order_times(clean), params)))
