"""Landing feed of raw invoice text rows: merge, parse and quarantine.

Export files land as text rows ``(file_name, line_no, loaded_at, ...)``.  A file
may be loaded again later (the later load wins, with possibly corrected
values) and a row may be written twice.  The current state of a file line is
the row with the greatest ``loaded_at``; this is a ``max`` over a struct led by
``loaded_at``, which is order-independent and idempotent, so merging the rows
all at once, in pieces or twice gives the same table.  A file line has only a
handful of rows, so no group is large.

Parsing trims every text field, maps empty text to NULL, strips a trailing
``.0`` from customer ids, and checks quantity (integer), price (decimal with a
point) and time (``yyyy-MM-dd HH:mm:ss``, ``M/d/yyyy H:mm`` or
``yyyy-MM-ddTHH:mm``, a real calendar time).  A line failing a check goes to
the quarantine with the first failing check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_TYPES: dict[str, T.DataType] = {
    "file_name": T.StringType(),
    "line_no": T.LongType(),
    "loaded_at": T.TimestampNTZType(),
    "invoice_no": T.StringType(),
    "stock_code": T.StringType(),
    "description": T.StringType(),
    "quantity": T.StringType(),
    "invoice_date": T.StringType(),
    "unit_price": T.StringType(),
    "customer_id": T.StringType(),
    "country": T.StringType(),
}
FEED_COLUMNS = list(FEED_TYPES)
FEED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FEED_TYPES.items()])

TYPED_COLUMNS = [
    "file_name",
    "line_no",
    "loaded_at",
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
]
QUARANTINE_COLUMNS = ["file_name", "line_no", "loaded_at", "reason", "quantity", "unit_price", "invoice_date"]

_VALUE_COLUMNS = [c for c in FEED_COLUMNS if c not in ("file_name", "line_no", "loaded_at")]


def latest_feed_lines(feed: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): its latest load, raw text unchanged."""
    latest = F.max(F.struct("loaded_at", *_VALUE_COLUMNS)).alias("row")
    return feed.groupBy("file_name", "line_no").agg(latest).select("file_name", "line_no", "row.*").select(*FEED_COLUMNS)


def merge_feed_lines(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge new landing rows into a current-lines table; a later load replaces an earlier one."""
    return latest_feed_lines(current.select(*FEED_COLUMNS).unionByName(incoming.select(*FEED_COLUMNS)))


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def _blank_to_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def parse_time(text: Column) -> Column:
    """A real calendar time in one of the three export formats, else NULL."""
    iso = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
    us = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$"
    iso_t = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$"

    def build(y, mo, d, h, mi, s) -> Column:
        ok = (h <= 23) & (mi <= 59) & (s <= 59)
        return F.when(ok, F.try_make_timestamp_ntz(y, mo, d, h, mi, s.cast("decimal(16,6)")))

    def from_numbers(numbers: Column) -> Column:
        n = [F.get(numbers, F.lit(i)).cast("int") for i in range(6)]
        zero = F.lit(0)
        return (
            F.when(text.rlike(iso), build(*n))
            .when(text.rlike(us), build(n[2], n[0], n[1], n[3], n[4], zero))
            .when(text.rlike(iso_t), build(*n[:5], zero))
        )

    # The numbers of a text pass through a function of their own, so that they are found only once.
    known = F.when(text.rlike(f"{iso}|{us}|{iso_t}"), F.regexp_extract_all(text, F.lit(r"\d+"), F.lit(0)))
    return F.get(F.transform(F.array(known), from_numbers), F.lit(0))


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Typed columns plus ``reason``: NULL for a valid line, else the first failing check."""
    q = _trim(F.col("quantity"))
    p = _trim(F.col("unit_price"))
    d = _trim(F.col("invoice_date"))
    qty = F.when(q.rlike(r"^-?[0-9]+$"), q.try_cast("bigint"))
    price = F.when(p.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), p.try_cast("double"))
    ts = parse_time(d)
    cust = _blank_to_null(F.regexp_replace(_trim(F.col("customer_id")), r"\.0$", ""))
    parsed = lines.select(
        "file_name",
        "line_no",
        "loaded_at",
        _blank_to_null(_trim(F.col("invoice_no"))).alias("invoice_no"),
        _blank_to_null(_trim(F.col("stock_code"))).alias("stock_code"),
        _blank_to_null(_trim(F.col("description"))).alias("description"),
        qty.alias("quantity"),
        ts.alias("invoice_ts"),
        price.alias("unit_price"),
        cust.alias("customer_id"),
        _trim(F.col("country")).alias("country"),
        F.col("quantity").alias("raw_quantity"),
        F.col("unit_price").alias("raw_unit_price"),
        F.col("invoice_date").alias("raw_invoice_date"),
    )
    reason = (
        F.when(F.col("quantity").isNull(), F.lit("bad_quantity"))
        .when(F.col("unit_price").isNull(), F.lit("bad_price"))
        .when(F.col("invoice_ts").isNull(), F.lit("bad_date"))
    )
    return parsed.withColumn("reason", reason)


def typed_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_name",
        "line_no",
        "loaded_at",
        "reason",
        F.col("raw_quantity").alias("quantity"),
        F.col("raw_unit_price").alias("unit_price"),
        F.col("raw_invoice_date").alias("invoice_date"),
    )


# Reference SQL (DuckDB dialect): latest load of every file line.
LATEST_FEED_LINES_SQL = """
SELECT file_name, line_no, loaded_at, invoice_no, stock_code, description, quantity,
       invoice_date, unit_price, customer_id, country
FROM invoice_feed
QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY loaded_at DESC) = 1
"""
