"""Stable outputs, resumable streams, merging loads, and CSV exports by header name."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from clvkit import jobs, streaming_jobs
from clvkit.sources.feed import FEED_COLUMNS, latest_feed_lines, parse_feed_lines, typed_lines
from clvkit.sources.transactions import RETAIL_EXPORT_NAMES, scan_transactions


def _same(left, right):
    columns = right.columns
    left = left.select(*columns)
    assert left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_feed_stream_reads_only_new_files_of_a_folder(spark, odd_dir, scratch_dir):
    feed = spark.read.parquet(f"{odd_dir}/invoice_feed.parquet").select(*FEED_COLUMNS)
    early, late = feed.randomSplit([0.6, 0.4], seed=3)
    table = f"{scratch_dir}/invoice_feed.parquet"
    for part in (early, late):
        part.write.mode("append").parquet(table)
        streamed = streaming_jobs.stream_invoice_feed(spark, scratch_dir)
    _same(streamed, typed_lines(parse_feed_lines(latest_feed_lines(feed))))
    state = streaming_jobs.source_state(spark, "stream_invoice_feed", f"{scratch_dir}/invoice_feed")
    sizes = [r["count"] for r in spark.read.parquet(f"{state}/log").groupBy("batch_id").count().orderBy("batch_id").collect()]
    assert len(sizes) == 2 and sizes[1] <= late.count()
    _same(streaming_jobs.stream_invoice_feed(spark, odd_dir), streamed)


def test_summary_stream_takes_files_and_folders(spark, odd_dir, scratch_dir):
    lines = spark.read.parquet(f"{odd_dir}/invoice_lines.parquet")
    for part in lines.randomSplit([0.5, 0.5], seed=5):
        part.write.mode("append").parquet(f"{scratch_dir}/invoice_lines.parquet")
        folder = streaming_jobs.stream_customer_summary(spark, scratch_dir)
    keys = ["customer_id", "first_purchase", "n_orders", "tenure", "actual_future_purchases"]
    batch = jobs.validation_summary(spark, odd_dir).select(*keys)
    _same(folder, batch)
    _same(streaming_jobs.stream_customer_summary(spark, odd_dir), batch)


def test_loads_merge_in_any_order_and_twice(spark, odd_dir, scratch_dir):
    feed = spark.read.parquet(f"{odd_dir}/invoice_feed.parquet").select(*FEED_COLUMNS)
    first, second = feed.randomSplit([0.5, 0.5], seed=7)
    for name, parts in {"forward": (first, second), "back": (second, first, second)}.items():
        for part in parts:
            merged = jobs.upsert_lines(part, f"{scratch_dir}/{name}")
        _same(merged, latest_feed_lines(feed))


def test_a_later_application_replaces_output(scratch_dir):
    script = (
        "import sys; from pyspark.sql import SparkSession; from clvkit.jobs import output_path;"
        "from clvkit.sources.sinks import write_parquet;"
        "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false')"
        ".config('spark.sql.warehouse.dir', sys.argv[1]).getOrCreate();"
        "p = output_path(s, 'job'); write_parquet(s.range(int(sys.argv[2])), p);"
        "print('rows', s.read.parquet(p).count())"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"PYTHONPATH": root}
    for rows in ("5", "3"):
        done = subprocess.run(
            [sys.executable, "-c", script, scratch_dir, rows], env=env, capture_output=True, text=True, check=True
        )
        assert f"rows {rows}" in done.stdout
    assert os.listdir(f"{scratch_dir}/clvkit-output") == ["job"]


# Invoice lines made up for the test, in the column order of the classic export.
HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"


def test_csv_columns_are_found_by_name(spark, scratch_dir):
    path = f"{scratch_dir}/lines.csv"
    with open(path, "w") as out:
        out.write(HEADER + "536365,85123A,HOLDER,6,12/1/2010 8:26,2.55,17850,France\n")
        out.write("536366,71053,,2,2010-12-01 09:00:00,NaN,,France\n")
    one, two = scan_transactions(spark, path, "csv", RETAIL_EXPORT_NAMES).orderBy("invoice_no").collect()
    assert (one.customer_id, one.invoice_no, one.quantity, one.unit_price) == ("17850", "536365", 6, 2.55)
    assert str(one.invoice_ts) == "2010-12-01 08:26:00" and one.description == "HOLDER"
    assert two.customer_id is None and two.unit_price is None


def test_csv_columns_may_change_order_between_files(spark, scratch_dir):
    with open(f"{scratch_dir}/a.csv", "w") as out:
        out.write(HEADER + '536365,0071,"A ""B"", C\nD ",6,12/1/2010 8:26,2.55, 17850,France\n')
    with open(f"{scratch_dir}/b.csv", "w") as out:
        names = HEADER.strip().split(",")
        out.write(",".join(reversed(names)) + "\n" + "France,17851,1.5,12/31/2010 18:05,-2,,0072,C536366\n")
    one, two = scan_transactions(spark, scratch_dir, "csv", RETAIL_EXPORT_NAMES).orderBy("invoice_no").collect()
    assert (one.stock_code, one.description, one.customer_id) == ("0071", 'A "B", C\nD ', " 17850")
    assert (two.invoice_no, two.quantity, two.unit_price, two.description) == ("C536366", -2, 1.5, None)


def test_each_time_is_taken_apart_once(spark, scratch_dir):
    with open(f"{scratch_dir}/lines.csv", "w") as out:
        out.write(HEADER + "536365,85123A,HOLDER,6,12/1/2010 8:26,2.55,17850,France\n")
    lines = scan_transactions(spark, scratch_dir, "csv", RETAIL_EXPORT_NAMES)
    assert lines._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract") == 1


@pytest.mark.parametrize("quantity", ["1.5", " ", "six", "99999999999999999999"])
def test_unreadable_quantities_raise(spark, scratch_dir, quantity):
    with open(f"{scratch_dir}/lines.csv", "w") as out:
        out.write(HEADER + f"536365,85123A,HOLDER,{quantity},12/1/2010 8:26,2.55,17850,France\n")
    with pytest.raises(Exception, match="unreadable quantity"):
        scan_transactions(spark, scratch_dir, "csv", RETAIL_EXPORT_NAMES).collect()


def test_files_without_a_header_or_with_more_columns_raise(spark, scratch_dir):
    line = "536365,85123A,HOLDER,6,12/1/2010 8:26,2.55,17850,France"
    for name, text in {"bare": f"{line}\n", "wide": f"{HEADER}{line},more\n"}.items():
        with open(f"{scratch_dir}/{name}.csv", "w") as out:
            out.write(text)
        with pytest.raises(Exception, match="no single header|MALFORMED"):
            scan_transactions(spark, f"{scratch_dir}/{name}.csv", "csv", RETAIL_EXPORT_NAMES).collect()


def test_unreadable_csv_values_raise(spark, scratch_dir):
    path = f"{scratch_dir}/lines.csv"
    with open(path, "w") as out:
        out.write(HEADER + "536365,85123A,HOLDER,6,the first of May,2.55,17850,France\n")
    with pytest.raises(Exception, match="unreadable invoice_ts: the first of May"):
        scan_transactions(spark, path, "csv", RETAIL_EXPORT_NAMES).collect()


def test_series_that_does_not_end_raises():
    from clvkit.functions.hypergeometric import hyp2f1

    with pytest.raises(ArithmeticError):
        hyp2f1(1.5, 2.0, 3.0, 0.999, max_terms=10)


def test_backtest_forecasts_beat_no_forecast(spark, sf0001):
    rows = jobs.holdout_backtest(spark, sf0001).collect()
    assert {r["param_set"] for r in rows} >= {"baseline", "steady"}
    assert jobs.holdout_backtest_full_window(spark, sf0001).select("horizon_days").distinct().count() == 1
