"""Streaming jobs over a folder of Parquet tables (see ``clvkit.jobs``).

A table is one file or a folder to which files are added.  Each table has its own
progress, change log and merged state under the output folder, so a run reads only
files that have come since the run before and returns the state they lead to.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from clvkit.jobs import BASELINE, output_path
from clvkit.operators.params import stored_params
from clvkit.sources import sinks
from clvkit.sources.feed import parse_feed_lines, quarantined_lines, typed_lines
from clvkit.sources.transactions import read_table
from clvkit.sources.versions import VersionedTable
from clvkit.streaming import alert_stream, feed_stream, summary_stream


def source_state(spark: SparkSession, job: str, table: str) -> str:
    """Folder of a job's state for one input table."""
    return f"{output_path(spark, job)}/{hashlib.sha256(table.encode()).hexdigest()[:16]}"


def _source(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """Folder to stream from, and the file name to keep to if the table is one file."""
    table = f"{folder.rstrip('/')}/{name}.parquet"
    files = spark.read.parquet(table).inputFiles()
    one_file = len(files) == 1 and files[0].endswith(f"/{name}.parquet")
    return (folder, f"{name}.parquet") if one_file else (table, None)


def stream_invoice_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Landing rows streamed and upserted into the typed lines table."""
    source, only = _source(spark, folder, "invoice_feed")
    state = source_state(spark, "stream_invoice_feed", f"{folder}/invoice_feed")
    query = feed_stream.start_feed_stream(
        spark, source, f"{state}/log", f"{state}/progress", glob=only
    )
    query.awaitTermination()
    lines = feed_stream.merge_log(spark, f"{state}/log", VersionedTable(spark, f"{state}/lines"))
    parsed = parse_feed_lines(lines)
    sinks.write_parquet(quarantined_lines(parsed), f"{state}/quarantine")
    return sinks.write_and_read_parquet(typed_lines(parsed), f"{state}/typed_lines")


def stream_customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Validation summary kept current from streamed invoice lines."""
    source, only = _source(spark, folder, "invoice_lines")
    state = source_state(spark, "stream_customer_summary", f"{folder}/invoice_lines")
    query = summary_stream.start_summary_stream(
        spark, source, f"{state}/log", f"{state}/progress", glob=only
    )
    query.awaitTermination()
    orders = summary_stream.merge_log(spark, f"{state}/log", VersionedTable(spark, f"{state}/orders"))
    return summary_stream.current_summary(orders)


def inactivity_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose silence makes it likelier than not that they have left, from streamed lines."""
    source, only = _source(spark, folder, "invoice_lines")
    state = source_state(spark, "inactivity_alerts", f"{folder}/invoice_lines")
    params, _ = stored_params(read_table(spark, folder, "model_params"), BASELINE)
    alert_stream.start_alert_stream(spark, source, state, params, glob=only).awaitTermination()
    return alert_stream.current_alerts(spark, state)
