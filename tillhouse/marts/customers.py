"""The customer mart: recency, frequency and monetary value (RFM), scores and segments."""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import timestamp_ntz_literal
from tillhouse.functions.money import from_cents, average_amount
from tillhouse.marts.orders import aggregate_order_totals
from tillhouse.operators.cleaning import exclude_anonymous
from tillhouse.operators.distribution import approximate_quantiles, exact_quantiles
from tillhouse.operators.joins import attach_scalars
from tillhouse.schema import BIGINT, DOUBLE, INT, TEXT, TIMESTAMP_NTZ
from tillhouse.storage.workspace import materialize

COLUMN_TYPES = {
    "customer_id": INT,
    "recency_days": INT,
    "frequency": BIGINT,
    "monetary_value": DOUBLE,
    "total_items_purchased": BIGINT,
    "avg_order_value": DOUBLE,
    "first_purchase": TIMESTAMP_NTZ,
    "last_purchase": TIMESTAMP_NTZ,
    "countries_purchased_from": BIGINT,
    "r_score": INT,
    "f_score": INT,
    "m_score": INT,
    "rfm_score": INT,
    "customer_segment": TEXT,
}
MEASURES = ("recency_days", "frequency", "monetary_value")
QUARTILES = {"q1": Fraction(1, 4), "q2": Fraction(1, 2), "q3": Fraction(3, 4)}
# Minimum RFM score for each customer segment, in descending order.
SEGMENTS = {
    "Champions": 10,
    "Loyal Customers": 8,
    "Potential Loyalists": 6,
    "At Risk": 4,
    "Lost": 3,
}


def get_latest_sale_time(df: DataFrame, time_col: str = "invoicedate") -> DataFrame:
    """Return one row with ``as_of``, the latest sale time and the reference point for recency."""
    return df.agg(F.max(time_col).alias("as_of"))


def customer_totals(sales: DataFrame) -> DataFrame:
    """Aggregate sales by customer, including the anonymous customer.

    ``total_items_purchased`` counts line items, and ``avg_order_value`` is the mean per line item.
    """
    line_count = F.sum("lines")
    total_cents = F.sum("cents")
    orders = aggregate_order_totals(sales)
    return orders.groupBy("customer_id").agg(
        F.count_distinct("invoice").alias("frequency"),
        from_cents(total_cents).alias("monetary_value"),
        line_count.alias("total_items_purchased"),
        average_amount(total_cents, line_count).alias("avg_order_value"),
        F.min("first_sale").alias("first_purchase"),
        F.max("last_sale").alias("last_purchase"),
        F.count_distinct("country").alias("countries_purchased_from"),
    )


def add_recency(totals: DataFrame, as_of: date | None = None) -> DataFrame:
    """Filter ``totals`` to known customers and add the calendar days since their last purchase.

    ``as_of`` defaults to the latest sale time overall, including anonymous sales.
    """
    known_customers = exclude_anonymous(totals)
    if as_of is None:
        with_as_of = attach_scalars(
            known_customers, get_latest_sale_time(totals, "last_purchase")
        )
    else:
        with_as_of = known_customers.withColumn("as_of", timestamp_ntz_literal(as_of))
    recency = F.datediff("as_of", "last_purchase").alias("recency_days")
    return with_as_of.select(
        "customer_id", recency, *known_customers.drop("customer_id").columns
    )


def customer_rfm(sales: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute RFM measures for each known customer. Scans ``sales`` once, eagerly."""
    return add_recency(materialize(customer_totals(sales)), as_of)


def rfm_quartiles(
    rfm: DataFrame, rank_error: float = 0, snapshot: str | None = None
) -> DataFrame:
    """Return one row with a ``<measure>_cuts`` struct (``n``, ``q1``, ``q2``, ``q3``) per measure.

    If ``rfm`` covers several as-of dates, ``snapshot`` names the column to group by, and the result
    has one row per snapshot. Quartiles are exact unless ``rank_error`` is nonzero.
    """
    group_cols = [snapshot] if snapshot else []
    unpivoted = rfm.unpivot(group_cols, list(MEASURES), "measure", "value")
    if rank_error:
        quartiles = approximate_quantiles(
            unpivoted, "value", QUARTILES, [*group_cols, "measure"], rank_error
        )
    else:
        quartiles = exact_quantiles(
            unpivoted, "value", QUARTILES, [*group_cols, "measure"]
        )
    quartile_struct = F.struct("n", *QUARTILES)
    return quartiles.groupBy(*group_cols).agg(
        *(
            F.max(F.when(F.col("measure") == m, quartile_struct)).alias(f"{m}_cuts")
            for m in MEASURES
        )
    )


def quartile_report(sales: DataFrame, rank_error: float = 0) -> DataFrame:
    """Return one row per measure with its ``customers`` count, quartiles and ``as_of`` time."""
    totals = materialize(customer_totals(sales))
    quartiles = rfm_quartiles(add_recency(totals), rank_error).toDF(*MEASURES)
    report = quartiles.unpivot([], list(MEASURES), "measure", "cuts").select(
        "measure",
        F.coalesce("cuts.n", F.lit(0)).alias("customers"),
        *(f"cuts.{name}" for name in QUARTILES),
    )
    return attach_scalars(report, get_latest_sale_time(totals, "last_purchase"))


def add_quartile_boundaries(
    rfm: DataFrame, rank_error: float = 0, snapshot: str | None = None
) -> DataFrame:
    """Join the quartile boundaries to each row, broadcasting only one row per snapshot date."""
    quartiles = rfm_quartiles(rfm, rank_error, snapshot)
    return (
        rfm.join(F.broadcast(quartiles), snapshot)
        if snapshot
        else attach_scalars(rfm, quartiles)
    )


def score_recency(with_cuts: DataFrame) -> DataFrame:
    """Add ``r_score``, from 4 for the most recent quartile down to 1; null recency scores 1."""
    return with_cuts.withColumn("r_score", _quartile_score("recency_days", "<="))


def score_frequency_monetary(with_cuts: DataFrame) -> DataFrame:
    """Add ``f_score`` and ``m_score``, from 4 for the top quartile down to 1."""
    return with_cuts.withColumns(
        {
            "f_score": _quartile_score("frequency", ">="),
            "m_score": _quartile_score("monetary_value", ">="),
        }
    )


def segment_customers(scored: DataFrame) -> DataFrame:
    """Add ``rfm_score``, the sum of the three scores, and the corresponding segment."""
    rfm_score = F.col("rfm_score")
    segment = F.coalesce(
        *(F.when(rfm_score >= min_score, name) for name, min_score in SEGMENTS.items())
    )
    with_rfm_score = scored.withColumn(
        "rfm_score", F.expr("r_score + f_score + m_score")
    )
    return with_rfm_score.withColumn("customer_segment", segment)


def score_customers(
    rfm: DataFrame, rank_error: float = 0, snapshot: str | None = None
) -> DataFrame:
    """Add the RFM scores and segment. Each ``snapshot`` is scored against its own quartiles."""
    return (
        add_quartile_boundaries(rfm, rank_error, snapshot)
        .transform(score_recency)
        .transform(score_frequency_monetary)
        .transform(segment_customers)
        .drop(*(f"{measure}_cuts" for measure in MEASURES))
    )


def customer_metrics(sales: DataFrame, rank_error: float = 0) -> DataFrame:
    """Build the customer mart: one row per known customer, with measures, scores and segment."""
    return score_customers(customer_rfm(sales), rank_error)


def _quartile_score(measure: str, comparison: str) -> Column:
    """Return 1 plus the number of quartile boundaries met; a value on a boundary scores higher."""
    indicators = (
        f"if({measure} {comparison} {measure}_cuts.{quartile}, 1, 0)"
        for quartile in QUARTILES
    )
    return F.expr(" + ".join(["1", *indicators]))
