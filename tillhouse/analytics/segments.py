"""Customer segment migration, history and top products."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.clock import month_start, timestamp_ntz_literal
from tillhouse.functions.money import from_cents, sum_cents, sum_money
from tillhouse.marts.customers import score_customers
from tillhouse.operators.cleaning import exclude_anonymous, filter_not_null
from tillhouse.operators.joins import attach_scalars
from tillhouse.operators.ordering import top_n_per_group, build_validity_periods
from tillhouse.storage.workspace import materialize

NEW_SEGMENT = "New"
ANONYMOUS_SEGMENT = "Anonymous"


def segment_migration(sales: DataFrame, since: date) -> DataFrame:
    """Compute customer count and current monetary value per segment transition since a date.

    Both snapshots are scored in one pass, each using its own latest sale and score thresholds.
    """
    is_before_cutoff = F.col("invoicedate") < timestamp_ntz_literal(since)
    snapshot_labels = F.when(is_before_cutoff, F.lit(["then", "now"])).otherwise(
        F.lit(["now"])
    )
    totals = materialize(
        sales.withColumn("snapshot", F.explode(snapshot_labels))
        .groupBy("snapshot", "customer_id")
        .agg(
            F.count_distinct("invoice").alias("frequency"),
            sum_money().alias("monetary_value"),
            F.max("invoicedate").alias("last_purchase"),
        )
    )
    as_of_dates = F.broadcast(
        totals.groupBy("snapshot").agg(F.max("last_purchase").alias("as_of"))
    )
    transitions = (
        _score_snapshots(totals.join(as_of_dates, "snapshot"))
        .groupBy("customer_id")
        .agg(
            F.expr(
                "max(if(snapshot = 'then', customer_segment, NULL)) AS from_segment"
            ),
            F.expr("max(if(snapshot = 'now', customer_segment, NULL)) AS to_segment"),
            F.expr("max(if(snapshot = 'now', monetary_value, NULL)) AS monetary_value"),
        )
    )
    return (
        transitions.fillna({"from_segment": NEW_SEGMENT})
        .groupBy("from_segment", "to_segment")
        .agg(
            F.count("*").alias("customers"),
            sum_money("monetary_value").alias("monetary_value"),
        )
    )


def segment_history(sales: DataFrame) -> DataFrame:
    """Build validity periods from each customer's segment at the end of every month with sales.

    Sales are scanned once. Each customer's running totals are forward-filled into inactive
    months, then all months are scored together, each against its own thresholds.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    running_totals = materialize(
        _monthly_activity(sales).select(
            "customer_id",
            "month",
            "last_purchase",
            F.sum("new_invoices").over(customer_window).alias("frequency"),
            from_cents(F.sum("cents").over(customer_window)).alias("monetary_value"),
            F.lead("month").over(customer_window).alias("next_month"),
        )
    )
    month_ends = (
        running_totals.groupBy(F.col("month").alias("snapshot"))
        .agg(F.max("last_purchase").alias("as_of"))
        .agg(F.collect_list(F.struct("snapshot", "as_of")).alias("ends"))
    )
    ffill_sql = (
        "filter(ends, e -> e.snapshot >= month AND nvl(e.snapshot < next_month, true))"
    )
    snapshots = attach_scalars(running_totals, month_ends).selectExpr(
        "*", f"inline({ffill_sql})"
    )
    scored = _score_snapshots(
        materialize(snapshots.drop("ends", "month", "next_month"))
    )
    periods = build_validity_periods(
        scored, "customer_id", "snapshot", "customer_segment"
    )
    return periods.drop("observations")


def segment_top_products(
    sales: DataFrame, customer_mart: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` stock codes by revenue per segment, including an anonymous segment."""
    spend = (
        filter_not_null(sales, "stockcode")
        .groupBy("customer_id", "stockcode")
        .agg(sum_cents().alias("cents"))
    )
    products = (
        spend.join(
            customer_mart.select("customer_id", "customer_segment"),
            "customer_id",
            "left",
        )
        .fillna({"customer_segment": ANONYMOUS_SEGMENT})
        .groupBy("customer_segment", "stockcode")
        .agg(from_cents(F.sum("cents")).alias("revenue"), F.count("*").alias("buyers"))
    )
    ranked = top_n_per_group(
        products, ["customer_segment"], [F.desc("revenue"), "stockcode"], n
    )
    return ranked.select(
        "customer_segment", "position", "stockcode", "revenue", "buyers"
    )


def _monthly_activity(sales: DataFrame) -> DataFrame:
    """Aggregate spend, last purchase and first-seen invoice count per customer and month."""
    first_month = F.min("month").over(Window.partitionBy("customer_id", "invoice"))
    return (
        filter_not_null(sales, "invoicedate")
        .groupBy("customer_id", "invoice", month_start("invoicedate").alias("month"))
        .agg(sum_cents().alias("cents"), F.max("invoicedate").alias("last_purchase"))
        .withColumn(
            "begins", F.col("invoice").isNotNull() & (F.col("month") == first_month)
        )
        .groupBy("customer_id", "month")
        .agg(
            F.sum("cents").alias("cents"),
            F.max("last_purchase").alias("last_purchase"),
            F.count_if("begins").alias("new_invoices"),
        )
    )


def _score_snapshots(totals: DataFrame) -> DataFrame:
    rfm = exclude_anonymous(totals).withColumn(
        "recency_days", F.datediff("as_of", "last_purchase")
    )
    return score_customers(rfm, snapshot="snapshot")
