"""Alerts for products that are cancelled soon enough after the sale to stop dispatch."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import month_start, timestamp_ntz_literal
from tillhouse.functions.lines import is_cancellation, is_valid
from tillhouse.operators.cleaning import (
    conform_bronze,
    exclude_anonymous,
    fill_missing,
    filter_not_null,
)
from tillhouse.plans.lake import Lake
from tillhouse.schema import DATE, INT, TEXT, TIMESTAMP_NTZ, build_schema
from tillhouse.storage.filesystem import EPOCH, join_path
from tillhouse.storage.merge import insert_missing
from tillhouse.storage.table import Table
from tillhouse.streaming.batches import process_available_batches
from tillhouse.streaming.ledger import record_batch

ALERT_TYPES = {
    "customer_id": INT,
    "stockcode": TEXT,
    "sale_invoice": TEXT,
    "sale_time": TIMESTAMP_NTZ,
    "cancel_invoice": TEXT,
    "cancel_time": TIMESTAMP_NTZ,
}
_JOIN_KEYS = ["customer_id", "stockcode"]


def extract_order_events(bronze: DataFrame) -> DataFrame:
    """Return the sales and cancellations with a customer, stock code, invoice and timestamp."""
    lines_df = conform_bronze(bronze).filter(is_cancellation() | is_valid())
    columns = [*_JOIN_KEYS, "invoice", "invoicedate"]
    return filter_not_null(exclude_anonymous(fill_missing(lines_df)), *columns).select(
        *columns
    )


def quick_cancellations(
    sale_events_df: DataFrame, cancel_events_df: DataFrame, within: timedelta
) -> DataFrame:
    """Join each sale to the matching cancellations that occur at most ``within`` after it.

    The range join uses time buckets of width ``within``. A cancellation is compared only with sales
    in the same or previous bucket, rather than the customer's entire history for the product.
    """

    def to_time_bucket(time_col: str) -> Column:
        epoch_micros = F.timestamp_diff(
            "MICROSECOND", timestamp_ntz_literal(EPOCH), time_col
        )
        return F.call_function(
            "div", epoch_micros, F.lit(within // timedelta(microseconds=1))
        )

    sales_df = (
        sale_events_df.filter(~is_cancellation())
        .selectExpr(*_JOIN_KEYS, "invoice AS sale_invoice", "invoicedate AS sale_time")
        .withColumn("slot", to_time_bucket("sale_time"))
    )
    cancel_bucket = to_time_bucket("cancel_time")
    cancellations_df = (
        cancel_events_df.filter(is_cancellation())
        .selectExpr(
            *_JOIN_KEYS, "invoice AS cancel_invoice", "invoicedate AS cancel_time"
        )
        .withColumn("slot", F.explode(F.array(cancel_bucket - 1, cancel_bucket)))
    )
    sale_time = F.col("sale_time")
    in_window = F.col("cancel_time").between(sale_time, sale_time + F.lit(within))
    return (
        sales_df.join(cancellations_df, [*_JOIN_KEYS, "slot"])
        .filter(in_window)
        .select(*ALERT_TYPES)
    )


def stream_quick_cancellations(
    bronze: DataFrame, lake: Lake, within: timedelta = timedelta(hours=1)
) -> Table:
    """Append exactly one alert per sale and cancellation pair, regardless of arrival order."""
    schema = build_schema(ALERT_TYPES | {"month": DATE})
    table = lake.table(
        "quick_cancellations", "gold/quick_cancellations", schema, ("month",)
    )
    state_path = lake.stream_state(table)
    # Events are stored by day and matched only against days that overlap their time window.
    start_day, event_day, end_day = (
        F.unix_date(F.to_date(F.col("invoicedate") + F.lit(offset * within)))
        for offset in (-1, 0, 1)
    )

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        events_path = join_path(state_path, "events")
        lookup_days = F.sequence(start_day, end_day)
        events = record_batch(
            batch_df, events_path, batch_id, event_day, "invoicedate", lookup_days
        )
        previous_df = events.earlier_matching(_JOIN_KEYS)
        alerts_df = (
            quick_cancellations(events.rows, events.rows.union(previous_df), within)
            .union(quick_cancellations(previous_df, events.rows, within))
            .distinct()
            .withColumn("month", month_start("sale_time"))
        )
        insert_missing(table, alerts_df, list(ALERT_TYPES))

    process_available_batches(extract_order_events(bronze), state_path, write_alerts)
    return table
