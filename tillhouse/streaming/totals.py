"""Incremental aggregates that match the batch results regardless of row order or batching.

Each micro-batch is deduplicated against earlier batches. Only the new sales are aggregated and
added to the stored totals, so earlier lines are never reaggregated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import hour_start, month_start
from tillhouse.functions.money import sum_money
from tillhouse.operators.cleaning import (
    add_line_total,
    exclude_anonymous,
    purchase_lines,
    filter_not_null,
)
from tillhouse.plans.lake import Lake
from tillhouse.schema import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    TEXT,
    TIMESTAMP_NTZ,
    build_schema,
)
from tillhouse.storage.filesystem import join_path
from tillhouse.storage.table import Table
from tillhouse.streaming.batches import (
    NUM_BUCKETS,
    get_bucket_column,
    process_available_batches,
    merge_batch,
)
from tillhouse.streaming.change_log import ChangeLog
from tillhouse.streaming.ledger import LedgerEntry, record_batch

HOURLY_SCHEMA = build_schema(
    {
        "hour_start": TIMESTAMP_NTZ,
        "country": TEXT,
        "line_count": BIGINT,
        "units": BIGINT,
        "revenue": DOUBLE,
        "month": DATE,
    }
)
CUSTOMER_SCHEMA = build_schema(
    {
        "customer_id": INT,
        "frequency": BIGINT,
        "monetary_value": DOUBLE,
        "total_items_purchased": BIGINT,
        "first_purchase": TIMESTAMP_NTZ,
        "last_purchase": TIMESTAMP_NTZ,
        "bucket": INT,
        "_batch": BIGINT,
    }
)


def stream_hourly_revenue(bronze: DataFrame, lake: Lake) -> Table:
    """Update line counts, units and revenue per hour and country, including late-arriving rows."""
    table = lake.table(
        "hourly_revenue", "gold/hourly_revenue", HOURLY_SCHEMA, ("month",)
    )
    state_path = lake.stream_state(table)

    def aggregate_totals(df: DataFrame) -> DataFrame:
        hourly_df = df.groupBy("hour_start", "country").agg(
            F.sum("line_count").alias("line_count"),
            F.sum("units").alias("units"),
            sum_money("revenue").alias("revenue"),
        )
        return hourly_df.withColumn("month", month_start("hour_start"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_sales_df = add_line_total(
            _record_sales(batch_df, state_path, batch_id).unseen()
        ).select(
            hour_start("invoicedate").alias("hour_start"),
            "country",
            F.lit(1).alias("line_count"),
            F.col("quantity").alias("units"),
            F.col("line_total").alias("revenue"),
        )
        merge_batch(
            table,
            aggregate_totals(new_sales_df),
            aggregate_totals,
            batch_id,
            state_path,
        )

    process_available_batches(
        filter_not_null(purchase_lines(bronze), "invoicedate"),
        state_path,
        process_batch,
    )
    return table


def stream_customer_totals(
    bronze: DataFrame, lake: Lake, buckets: int = NUM_BUCKETS
) -> ChangeLog:
    """Update the order count, spend and purchase dates for each known customer.

    An invoice is counted once even if its lines span multiple batches. Rows read from the result
    can be passed directly to the customer mart's ``add_recency`` and ``score_customers``.
    """
    table = lake.table(
        "customer_totals", "gold/customer_totals", CUSTOMER_SCHEMA, ("bucket",)
    )
    state_path = lake.stream_state(table)
    bucket_col = get_bucket_column(lake.spark, ["customer_id"], buckets, state_path)

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("customer_id", "bucket").agg(
            F.coalesce(F.sum("frequency"), F.lit(0)).alias("frequency"),
            sum_money("monetary_value").alias("monetary_value"),
            F.sum("total_items_purchased").alias("total_items_purchased"),
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
        )

    totals_log = ChangeLog(table, aggregate_totals)
    # Invoice numbers are sequential, so a batch spans only a few prefix partitions.
    invoice_prefix = F.expr(
        "nvl(try_cast(regexp_substr(invoice, '[1-9][0-9]{0,2}') AS INT), 0)"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sales_entry = _record_sales(batch_df, state_path, batch_id)
        invoices_df = filter_not_null(sales_entry.rows, "invoice").select(
            "customer_id", "invoice"
        )
        orders_entry = record_batch(
            invoices_df,
            join_path(state_path, "orders"),
            batch_id,
            invoice_prefix,
            "invoice",
        )
        new_sales_df = add_line_total(sales_entry.unseen()).selectExpr(
            "customer_id",
            "line_total AS monetary_value",
            "1 AS total_items_purchased",
            "invoicedate AS first_purchase",
            "invoicedate AS last_purchase",
        )
        changes_df = new_sales_df.unionByName(
            orders_entry.unseen().selectExpr("customer_id", "1 AS frequency"),
            allowMissingColumns=True,
        )
        totals_log.add(changes_df.withColumn("bucket", bucket_col), batch_id)

    process_available_batches(
        exclude_anonymous(purchase_lines(bronze)), state_path, process_batch
    )
    return totals_log


def _record_sales(
    purchases_df: DataFrame, state_path: str, batch_id: int
) -> LedgerEntry:
    """Record a batch in the sales ledger, partitioned by ingestion month.

    Identical rows share an ingestion timestamp, so only the batch's timestamp range needs to be
    searched for duplicates.
    """
    timestamp_col = "_ingestion_timestamp"
    ingestion_month = F.unix_date(month_start(timestamp_col))
    return record_batch(
        purchases_df,
        join_path(state_path, "sales"),
        batch_id,
        ingestion_month,
        timestamp_col,
    )
