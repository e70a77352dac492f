"""Scan invoice lines with a declared schema.

Invoice lines arrive as Parquet, CSV or a catalog table.  The scan declares the
schema (no inference), maps source column names to the engine's names and
turns a NaN unit price into NULL.  Customer ids and invoice numbers stay exact
text: no trimming, case and Unicode kept.  Nothing is filtered here, so filters
of later operators still reach the Parquet reader as pushed predicates.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clvkit.sources.feed import parse_time
from clvkit.sources.named_csv import read_named_csv

# Engine column name -> Spark type of a typed invoice line.
TRANSACTION_TYPES: dict[str, T.DataType] = {
    "customer_id": T.StringType(),
    "invoice_no": T.StringType(),
    "invoice_ts": T.TimestampNTZType(),
    "quantity": T.LongType(),
    "unit_price": T.DoubleType(),
    "stock_code": T.StringType(),
    "description": T.StringType(),
    "country": T.StringType(),
}

TRANSACTION_COLUMNS = list(TRANSACTION_TYPES)

# Column names of the classic retail export, mapped to the engine's names.
RETAIL_EXPORT_NAMES = {
    "CustomerID": "customer_id",
    "InvoiceNo": "invoice_no",
    "InvoiceDate": "invoice_ts",
    "Quantity": "quantity",
    "UnitPrice": "unit_price",
    "StockCode": "stock_code",
    "Description": "description",
    "Country": "country",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``folder/name.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _renamed(df: DataFrame, mapping: Mapping[str, str] | None) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping or {}))


def _parsed(lines: DataFrame) -> DataFrame:
    """Numbers and times from text; only NULL stays NULL, unreadable text is an error."""
    parsers = {
        "quantity": lambda c: c.try_cast("bigint"),
        "unit_price": lambda c: c.try_cast("double"),
        "invoice_ts": parse_time,
    }

    names = [name for name in parsers if name in lines.columns]
    # Values get columns of their own first, so that each text is parsed only once.
    parsed = lines.withColumns({f"parsed_{name}": parsers[name](F.trim(F.col(name))) for name in names})

    def column(name: str) -> Column:
        value = F.col(f"parsed_{name}")
        problem = F.raise_error(F.concat(F.lit(f"unreadable {name}: "), F.trim(F.col(name))))
        return F.when(F.col(name).isNotNull() & value.isNull(), problem).otherwise(value)

    return parsed.withColumns({name: column(name) for name in names}).select(lines.columns)


def to_transactions(df: DataFrame, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Map a raw invoice-line frame to the engine's typed columns.

    ``mapping`` renames source columns to engine names; engine columns missing
    from the source become NULL.  A NaN ``unit_price`` becomes NULL.
    """
    renamed = _renamed(df, mapping)
    present = set(renamed.columns)
    cols = []
    for name, dtype in TRANSACTION_TYPES.items():
        if name in present:
            c = F.col(name).cast(dtype)
        else:
            c = F.lit(None).cast(dtype)
        if name == "unit_price":
            c = F.when(F.isnan(c), F.lit(None).cast(dtype)).otherwise(c)
        cols.append(c.alias(name))
    return renamed.select(*cols)


def scan_transactions(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    mapping: Mapping[str, str] | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Scan invoice lines from ``path`` (Parquet, CSV or a table name).

    CSV columns are found by their header names, whose order may differ from file to
    file; ``mapping`` maps these names to the engine's.  An empty field is NULL.  Files
    that lack a column, and values that are no number or time of a known format,
    raise an error.
    """
    if fmt == "table":
        raw = spark.table(path)
    elif fmt == "csv":
        fields = read_named_csv(spark, path, list(mapping or TRANSACTION_COLUMNS), options)
        return to_transactions(_parsed(_renamed(fields, mapping)))
    else:
        reader = spark.read
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        raw = reader.format(fmt).load(path)
    return to_transactions(raw, mapping)


def scan_retail_export(spark: SparkSession, path: str) -> DataFrame:
    """Typed invoice lines of the classic retail export, one row per exported line."""
    return scan_transactions(spark, path, "csv", RETAIL_EXPORT_NAMES)


def scan_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed invoice lines of the ``invoice_lines`` table in ``folder``."""
    return scan_transactions(spark, f"{folder.rstrip('/')}/invoice_lines.parquet")
