"""Stream the landing feed into the typed invoice-lines table.

Each micro-batch is first reduced to the latest row per file line within the
batch and written to ``<log>/batch_id=<id>``.  ``merge_log`` merges the batches
that came since the last merge into the table of current lines, which then gives
the typed table and the quarantine as in the batch ingest.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clvkit.sources import sinks
from clvkit.sources.feed import FEED_COLUMNS, FEED_SCHEMA, latest_feed_lines, merge_feed_lines
from clvkit.sources.versions import VersionedTable


def start_feed_stream(
    spark: SparkSession,
    source: str,
    log_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start streaming landing files under ``source`` into the change log."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    stream = reader.parquet(source).select(*FEED_COLUMNS)
    log = log_path.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sinks.write_parquet(latest_feed_lines(batch), f"{log}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def merge_log(spark: SparkSession, log_path: str, table: VersionedTable) -> DataFrame:
    """Merge new batches into the table of current file lines and return it."""
    new = new_batches(spark, log_path, table.upto)
    current = table.read()
    if new is None:
        return current if current is not None else spark.createDataFrame([], FEED_SCHEMA)
    rows, upto = new
    incoming = rows.select(*FEED_COLUMNS)
    merged = latest_feed_lines(incoming) if current is None else merge_feed_lines(current, incoming)
    return table.replace(merged, upto)


def new_batches(spark: SparkSession, log_path: str, upto: int) -> tuple[DataFrame, int] | None:
    """Rows of the batches after ``upto`` and the last of them; None if there are none."""
    try:
        log = spark.read.parquet(log_path).where(F.col("batch_id") > upto)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    last = log.agg(F.max("batch_id")).first()[0]
    return None if last is None else (log.where(F.col("batch_id") <= last), int(last))
