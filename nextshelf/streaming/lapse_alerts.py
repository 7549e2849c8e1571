"""Alerts for customers who have stopped ordering, as targets for win-back suggestions.

Orders are bucketed into periods of `LAPSE_DAYS` days, so a lapse cannot fall within a single period. The streaming
state therefore needs only the first and last order timestamps per customer and period, regardless of order volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, greatest, lead

from nextshelf.functions.dates import (
    DateLike,
    epoch_day,
    days_interval,
    to_timestamp_ntz,
    in_time_range,
)
from nextshelf.sources.folders import Folder, Journal
from nextshelf.sources.scratch import materialize, output_folder
from nextshelf.sources.tables import Table
from nextshelf.streaming.feeds import BATCHES, process_available_batches, open_feed

LAPSE_DAYS = 90


def compute_order_spans(headers: DataFrame) -> DataFrame:
    """Return the first and last order timestamps per customer and `period` of `LAPSE_DAYS` days."""
    return (
        headers.dropna(subset=["customer_id", "order_ts"])
        .groupBy(
            "customer_id", floor(epoch_day("order_ts") / LAPSE_DAYS).alias("period")
        )
        .agg(
            F.min("order_ts").alias("first_order_ts"),
            F.max("order_ts").alias("last_order_ts"),
        )
        .withColumn("alert_ts", col("last_order_ts") + days_interval(LAPSE_DAYS))
    )


def find_lapses(spans: DataFrame, as_of: DateLike | None) -> DataFrame:
    """Find orders followed by more than `LAPSE_DAYS` of inactivity, up to the customer's next order or `as_of`."""
    next_order_ts = lead("first_order_ts").over(
        Window.partitionBy("customer_id").orderBy("period")
    )
    inactive_until = coalesce("returned_ts", to_timestamp_ntz(as_of))
    alerts = spans.select(
        "customer_id", "last_order_ts", "alert_ts", next_order_ts.alias("returned_ts")
    )
    return alerts.filter(col("alert_ts") < inactive_until)


def alert_table(folder: Folder) -> Table:
    """Return the lapse alerts table."""
    return Table(folder / "lapse_alerts", keys=["customer_id"])


def update_alerts(changed_spans: DataFrame, folder: Folder, batch: int) -> None:
    """Recompute alerts for customers who have new orders or reached the lapse threshold in this batch.

    Event time is the latest order timestamp across all customers. It is committed last, so a retried batch
    covers the same event-time range.
    """
    span_table = Table(folder / "order_spans", keys=["customer_id", "period"])
    spans = span_table.upsert(changed_spans, batch=batch).read()
    event_time_journal = Journal(folder / "_clock")
    prev_ts = (event_time_journal.latest() or {}).get("now")
    max_ts = changed_spans.agg(
        greatest(F.max("last_order_ts"), to_timestamp_ntz(prev_ts)).cast("string")
    ).first()[0]
    expired_spans = spans.filter(in_time_range("alert_ts", prev_ts, max_ts))
    customers = materialize(
        changed_spans.unionByName(expired_spans).select("customer_id").distinct()
    )
    alerts = find_lapses(spans.join(customers, "customer_id", "semi"), max_ts)
    alert_table(folder).upsert(alerts, removed=customers, batch=batch)
    event_time_journal.add({"now": max_ts})


def stream_lapse_alerts(
    spark: SparkSession, source: str, output: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Flag customers who go ninety days without ordering, as targets for win-back suggestions.

    Uses event time (the latest order across all customers), not processing time. A late-arriving order
    retracts or updates any alerts it invalidates.

    Returns the stored alerts: the customer and the timestamps of the last order, the alert and the next order, if any.
    """
    folder = output_folder(spark, output)
    spans = compute_order_spans(open_feed(source, "order_headers", folder, batches))
    process_available_batches(
        spans, folder, lambda df, batch: update_alerts(df, folder, batch), mode="update"
    )
    return alert_table(folder).read()
