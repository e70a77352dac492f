"""Hand-made invoice lines for boundary tests.

All rows are made up for the tests: a handful of customers whose summary,
values and tiers can be checked by hand.
"""

import datetime as dt

from pyspark.sql import SparkSession

from clvkit.sources.transactions import to_transactions

# Made-up invoice lines: (customer, invoice, time, quantity, price, what it covers).
TINY_RETAIL = [
    ("A", "1", "2024-01-01 10:00:00", 2, 10.0, "earliest timestamp"),
    ("A", "1", "2024-01-01 10:00:00", 1, 5.0, "multi-line invoice"),
    ("A", "2", "2024-02-01 09:00:00", 3, 15.0, ""),
    ("A", "3", "2024-03-16 10:00:00", 1, 20.0, "exactly on the split: train"),
    ("A", "4", "2024-04-10 12:00:00", 1, 10.0, "latest timestamp"),
    ("B", "5", "2024-01-10 23:00:00", 1, 100.0, ""),
    ("B", "6", "2024-01-11 01:00:00", 1, 300.0, "crosses midnight: recency 0"),
    ("C", "7", "2024-03-10 10:00:00", 4, 2.5, "age floor applies"),
    ("C", "8", "2024-03-16 10:01:00", 1, 7.0, "one minute after the split: holdout"),
    ("D", "9", "2024-03-16 08:00:00", 1, 9.0, "tenure 0: dropped"),
    ("E", "10", "2024-02-15 10:00:00", 1, 30.0, ""),
    ("E", "10", "2024-02-15 10:01:00", 1, 10.0, "one invoice with two timestamps"),
    ("F", "11", "2024-03-20 10:00:00", 1, 50.0, "holdout-only customer"),
    (None, "12", "2024-01-05 10:00:00", 1, 5.0, "no customer"),
    ("A", "C13", "2024-01-06 10:00:00", 1, 5.0, "cancellation"),
    ("A", "14", "2024-01-07 10:00:00", -1, 5.0, "negative quantity"),
    ("A", "15", "2024-01-08 10:00:00", 1, 0.0, "zero price"),
]


def tiny_lines(spark: SparkSession):
    rows = [
        (c, i, dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S"), q, p, "X1", "made-up item", "Nowhere")
        for c, i, t, q, p, _ in TINY_RETAIL
    ]
    schema = (
        "customer_id STRING, invoice_no STRING, invoice_ts TIMESTAMP_NTZ, quantity BIGINT, "
        "unit_price DOUBLE, stock_code STRING, description STRING, country STRING"
    )
    return to_transactions(spark.createDataFrame(rows, schema))
