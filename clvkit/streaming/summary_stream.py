"""Keep the validation customer summary current while invoice lines stream in.

The split moves as new times arrive, so the stream keeps the additive part of
the summary: each micro-batch's clean lines are rolled up to partial order
totals ``(customer, invoice, timestamp) -> revenue`` and written to
``<log>/batch_id=<id>``.  Late rows add to their order whenever they come, and
repeated rows count each time.  The summary is then derived from the summed
log with the batch operators, so its final state equals the batch summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clvkit.operators.cleaning import clean_transactions
from clvkit.operators.summary import rollup_orders, validation_from_orders
from clvkit.settings import DEFAULTS, ValuationSettings
from clvkit.sources import sinks
from clvkit.sources.versions import VersionedTable
from clvkit.streaming.feed_stream import new_batches
from clvkit.sources.transactions import TRANSACTION_TYPES, to_transactions

LINE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRANSACTION_TYPES.items()])

ORDER_SCHEMA = "customer_id STRING, invoice_no STRING, invoice_ts TIMESTAMP_NTZ, order_value DOUBLE"


def start_summary_stream(
    spark: SparkSession,
    source: str,
    log_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
    settings: ValuationSettings = DEFAULTS,
    available_now: bool = True,
) -> StreamingQuery:
    """Start streaming invoice-line files under ``source`` into the order log."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    lines = to_transactions(reader.parquet(source))
    log = log_path.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partial = rollup_orders(clean_transactions(batch, settings))
        sinks.write_parquet(partial, f"{log}/batch_id={batch_id}")

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def merge_log(spark: SparkSession, log_path: str, table: VersionedTable) -> DataFrame:
    """Add new batches to the table of order totals and return it."""
    new = new_batches(spark, log_path, table.upto)
    current = table.read()
    if new is None:
        return current if current is not None else spark.createDataFrame([], ORDER_SCHEMA)
    rows, upto = new
    columns = ["customer_id", "invoice_no", "invoice_ts", "order_value"]
    orders = rows.select(*columns)
    if current is not None:
        orders = orders.union(current.select(*columns))
    return table.replace(
        orders.groupBy(*columns[:3]).agg(F.sum("order_value").alias("order_value")), upto
    )


def current_summary(orders: DataFrame, settings: ValuationSettings = DEFAULTS) -> DataFrame:
    """The validation summary over everything streamed so far."""
    return validation_from_orders(orders, settings)
