"""CSV and Parquet sinks that replace earlier output and read back exactly.

CSV is written with a header row as several part files (no ``coalesce(1)``:
every task writes its own part).  Leading and trailing spaces are kept on both
write and read, since Spark trims them by default and a customer id with a
trailing space is a different id.  Doubles are written in Java's shortest
round-trip form, so they read back bit for bit.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TABLES_AT_ONCE = 8
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "escapeQuotes": "true",
    "multiLine": "true",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV part files with a header, replacing earlier output."""
    writer = df.write.mode("overwrite")
    for k, v in _CSV_OPTIONS.items():
        if k != "multiLine":
            writer = writer.option(k, v)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` with a declared schema."""
    reader = spark.read.schema(schema)
    for k, v in _CSV_OPTIONS.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as a Parquet table, replacing earlier output."""
    df.write.mode("overwrite").parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, str]:
    """Write small tables side by side under ``folder`` and return their paths.

    Each is a chain of short jobs, so writing one after the other leaves most cores idle.
    """
    paths = {name: f"{folder}/{name}" for name in tables}
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        list(pool.map(lambda name: write_parquet(tables[name], paths[name]), tables))
    return paths


def write_and_read_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV and return the written rows read back with its schema."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema).select(*df.columns)


def write_and_read_parquet(df: DataFrame, path: str) -> DataFrame:
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path).select(*df.columns)
