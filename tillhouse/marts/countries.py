"""The country mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import (
    from_cents,
    average_amount,
    rounded_ratio,
    to_cents,
)
from tillhouse.marts.orders import aggregate_order_totals
from tillhouse.schema import BIGINT, DOUBLE, TEXT, TIMESTAMP_NTZ

COLUMN_TYPES = {
    "country": TEXT,
    "total_transactions": BIGINT,
    "unique_invoices": BIGINT,
    "unique_customers": BIGINT,
    "total_items_sold": BIGINT,
    "total_revenue": DOUBLE,
    "avg_transaction_value": DOUBLE,
    "avg_items_per_transaction": DOUBLE,
    "first_purchase_date": TIMESTAMP_NTZ,
    "last_purchase_date": TIMESTAMP_NTZ,
    "revenue_per_customer": DOUBLE,
}


def country_metrics(sales: DataFrame) -> DataFrame:
    """Aggregate line items, invoices, customers, units and revenue by country.

    A "transaction" is a line item, not an invoice: ``total_transactions`` counts line items with
    a non-null invoice number, and both averages are over all line items.
    """
    line_count = F.sum("lines")
    total_units = F.sum("units")
    total_cents = F.sum("cents")
    orders = aggregate_order_totals(sales)
    return orders.groupBy("country").agg(
        F.expr("sum(nvl2(invoice, lines, 0))").alias("total_transactions"),
        F.count_distinct("invoice").alias("unique_invoices"),
        F.count_distinct("customer_id").alias("unique_customers"),
        total_units.alias("total_items_sold"),
        from_cents(total_cents).alias("total_revenue"),
        average_amount(total_cents, line_count).alias("avg_transaction_value"),
        rounded_ratio(total_units, line_count, 2).alias("avg_items_per_transaction"),
        F.min("first_sale").alias("first_purchase_date"),
        F.max("last_sale").alias("last_purchase_date"),
    )


def add_revenue_per_customer(countries: DataFrame) -> DataFrame:
    """Add ``total_revenue`` divided by ``unique_customers``, rounded to the cent."""
    revenue_per_customer = average_amount(to_cents("total_revenue"), "unique_customers")
    return countries.withColumn("revenue_per_customer", revenue_per_customer)


def sales_by_country(sales: DataFrame) -> DataFrame:
    """Build the country mart: one row per country, plus one for any sales with a null country."""
    return add_revenue_per_customer(country_metrics(sales))
