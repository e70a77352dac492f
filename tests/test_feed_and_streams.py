"""Landing feed parsing and merging, CSV round trips, and stream restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from clvkit.operators import cleaning, summary
from clvkit.sources import sinks
from clvkit.sources.feed import FEED_SCHEMA, latest_feed_lines, merge_feed_lines, parse_feed_lines, typed_lines
from clvkit.sources.versions import VersionedTable
from clvkit.streaming import feed_stream, summary_stream

T0 = dt.datetime(2025, 3, 10, 8, 0)
T1 = dt.datetime(2025, 3, 12, 9, 0)


def feed_rows():
    """Made-up landing rows covering each parsing rule."""
    base = ("inv1", "12345", "made-up item")
    return [
        ("f1", 1, T0, *base, "2", "2025-03-04 10:15:00", "1.50", " 100000001 ", "united kingdom"),
        ("f1", 1, T1, *base, "3", "2025-03-04 10:15:00", "1.50", "100000001", "United Kingdom"),
        ("f1", 2, T0, *base, "2 ", "3/4/2025 10:15", "2.00", "100000002.0", "France"),
        ("f1", 2, T0, *base, "2 ", "3/4/2025 10:15", "2.00", "100000002.0", "France"),
        ("f1", 3, T0, *base, "1.5", "2025-03-04T10:15", "2.00", "", "France"),
        ("f1", 4, T0, *base, "1", "2025-03-04T10:15", "15,99", "", "France"),
        ("f1", 5, T0, *base, "1", "2025-02-30 10:00:00", "1.00", "", "France"),
        ("f1", 6, T0, *base, "1", "n/a", "NaN", "", "France"),
        ("f1", 7, T0, "", "  ", "", "-4", "2025-03-04T10:15", "-0.50", "  ", " Spain "),
    ]


def test_parse_rules(spark):
    feed = spark.createDataFrame(feed_rows(), FEED_SCHEMA)
    parsed = {r["line_no"]: r.asDict() for r in parse_feed_lines(latest_feed_lines(feed)).collect()}
    assert len(parsed) == 7
    one = parsed[1]
    assert one["reason"] is None and one["quantity"] == 3 and one["customer_id"] == "100000001"
    two = parsed[2]
    assert two["reason"] is None and two["invoice_ts"] == dt.datetime(2025, 3, 4, 10, 15)
    assert two["customer_id"] == "100000002" and two["quantity"] == 2
    assert parsed[3]["reason"] == "bad_quantity"
    assert parsed[4]["reason"] == "bad_price"
    assert parsed[5]["reason"] == "bad_date"
    assert parsed[6]["reason"] == "bad_price"
    seven = parsed[7]
    assert seven["reason"] is None and seven["quantity"] == -4 and seven["unit_price"] == -0.5
    assert seven["invoice_no"] is None and seven["stock_code"] is None and seven["customer_id"] is None
    assert seven["country"] == "Spain"


def test_merge_is_order_independent_and_idempotent(spark):
    rows = feed_rows()
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    whole = sorted(latest_feed_lines(feed).collect())
    first = spark.createDataFrame(rows[1:], FEED_SCHEMA)
    second = spark.createDataFrame(rows[:2], FEED_SCHEMA)
    merged = merge_feed_lines(latest_feed_lines(first), second)
    assert sorted(merged.collect()) == whole
    assert sorted(merge_feed_lines(merged, second).collect()) == whole


def test_csv_round_trip_keeps_spaces_and_doubles(spark, scratch_dir):
    df = spark.createDataFrame(
        [("100000001 ", 0.1 + 0.2, dt.datetime(2024, 1, 2, 3, 4, 5)), (" 7", 1e-300, None)],
        "customer_id STRING, v DOUBLE, ts TIMESTAMP_NTZ",
    )
    path = os.path.join(scratch_dir, "out")
    back = sinks.write_and_read_csv(df, path)
    assert sorted(back.collect()) == sorted(df.collect())
    again = sinks.write_and_read_csv(df, path)
    assert again.count() == 2


def test_feed_stream_restart_gives_batch_result(spark, odd_dir, scratch_dir):
    feed = spark.read.parquet(os.path.join(odd_dir, "invoice_feed.parquet"))
    landing = os.path.join(scratch_dir, "landing")
    days = feed.select(F.to_date("loaded_at").alias("d")).distinct().orderBy("d").limit(6).collect()
    cut = days[-1]["d"]
    early = feed.where(F.to_date("loaded_at") < F.lit(cut))
    late = feed.where(F.to_date("loaded_at") >= F.lit(cut))
    early.repartition(3).write.parquet(os.path.join(landing, "part=1"))
    log, ckpt = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "ckpt")
    feed_stream.start_feed_stream(spark, landing, log, ckpt, max_files_per_trigger=1).awaitTermination()
    late.repartition(2).write.parquet(os.path.join(landing, "part=2"))
    feed_stream.start_feed_stream(spark, landing, log, ckpt, max_files_per_trigger=1).awaitTermination()
    feed_stream.start_feed_stream(spark, landing, log, ckpt).awaitTermination()
    lines = feed_stream.merge_log(spark, log, VersionedTable(spark, os.path.join(scratch_dir, "t")))
    streamed = typed_lines(parse_feed_lines(lines))
    batch = parse_feed_lines(latest_feed_lines(feed)).where(F.col("reason").isNull())
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch.select(*streamed.columns)).count() == 0


def test_summary_stream_matches_batch(spark, odd_dir, scratch_dir):
    lines = spark.read.parquet(os.path.join(odd_dir, "invoice_lines.parquet"))
    landing = os.path.join(scratch_dir, "lines")
    lines.repartition(4).write.parquet(landing)
    log, ckpt = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "ckpt")
    q = summary_stream.start_summary_stream(spark, landing, log, ckpt, max_files_per_trigger=2)
    q.awaitTermination()
    q = summary_stream.start_summary_stream(spark, landing, log, ckpt)
    q.awaitTermination()
    streamed = {r["customer_id"]: r for r in summary_stream.current_summary(
        summary_stream.merge_log(spark, log, VersionedTable(spark, os.path.join(scratch_dir, "t")))
    ).collect()}
    from clvkit.sources.transactions import to_transactions

    batch = {r["customer_id"]: r for r in summary.validation_summary(cleaning.clean_transactions(to_transactions(lines))).collect()}
    assert streamed.keys() == batch.keys()
    for k, row in batch.items():
        got = streamed[k]
        for c in row.asDict():
            if isinstance(row[c], float):
                assert got[c] == pytest.approx(row[c], rel=1e-9)
            else:
                assert got[c] == row[c]
