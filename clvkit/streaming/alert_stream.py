"""Watch the invoice stream for customers who have probably left.

The stream's clock is the latest invoice time seen, so any customer's line can make the
alert of another one due.  Each micro-batch adds its orders to a log; then the alerts due
by now are set beside those of the batch before, and the differences are written as
changes: ``raised``, ``corrected`` (the customer has returned since) and ``withdrawn``
(a late line shows that there was no such silence).  A batch that runs again after a
failure writes the same changes in the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clvkit.operators.cleaning import clean_transactions
from clvkit.operators.inactivity import first_order_times, inactivity_alerts
from clvkit.operators.params import BGNBDParams
from clvkit.session import cut_lineage
from clvkit.settings import DEFAULTS, ValuationSettings
from clvkit.sources import sinks
from clvkit.sources.transactions import to_transactions
from clvkit.sources.versions import VersionedTable
from clvkit.streaming.summary_stream import LINE_SCHEMA

ALERT_KEY = ["customer_id", "last_purchase"]
ALERT_SCHEMA = (
    "customer_id STRING, last_purchase TIMESTAMP_NTZ, alert_ts TIMESTAMP_NTZ, prob_alive DOUBLE, returned_ts TIMESTAMP_NTZ"
)


def alert_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Alerts that differ between two states, each with its ``change``; withdrawn ones as they were."""
    old, new = before.alias("old"), now.alias("new")
    same = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in ALERT_KEY]
    both = old.join(new, same[0] & same[1], "full_outer")
    change = (
        F.when(F.col("old.alert_ts").isNull(), "raised")
        .when(F.col("new.alert_ts").isNull(), "withdrawn")
        .when(
            ~F.col("old.alert_ts").eqNullSafe(F.col("new.alert_ts"))
            | ~F.col("old.returned_ts").eqNullSafe(F.col("new.returned_ts")),
            "corrected",
        )
    )
    gone = F.col("new.alert_ts").isNull()
    columns = [F.when(gone, F.col(f"old.{c}")).otherwise(F.col(f"new.{c}")).alias(c) for c in now.columns]
    return both.select(change.alias("change"), *columns).where("change is not null")


def start_alert_stream(
    spark: SparkSession,
    source: str,
    state: str,
    params: BGNBDParams,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
    settings: ValuationSettings = DEFAULTS,
    available_now: bool = True,
) -> StreamingQuery:
    """Start watching invoice-line files under ``source``; ``state`` holds all that is kept."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    lines = to_transactions(reader.parquet(source))
    alerts = VersionedTable(spark, f"{state}/alerts")

    def take_in(batch: DataFrame, batch_id: int) -> None:
        if alerts.upto >= batch_id:  # done before a failure
            return
        sinks.write_parquet(first_order_times(clean_transactions(batch, settings)), f"{state}/orders/batch_id={batch_id}")
        seen = spark.read.parquet(f"{state}/orders").where(F.col("batch_id") <= batch_id)
        orders = seen.groupBy("customer_id", "invoice_no").agg(
            F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
        )
        now = cut_lineage(inactivity_alerts(orders, params))
        sinks.write_parquet(alert_changes(current_alerts(spark, state), now), f"{state}/changes/batch_id={batch_id}")
        alerts.replace(now, batch_id)

    writer = lines.writeStream.foreachBatch(take_in).option("checkpointLocation", f"{state}/progress")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_alerts(spark: SparkSession, state: str) -> DataFrame:
    """All alerts due by the stream's clock."""
    found = VersionedTable(spark, f"{state}/alerts").read()
    return spark.createDataFrame([], ALERT_SCHEMA) if found is None else found
