"""Order-level pre-aggregation for marts that count distinct invoices, customers or countries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName
from tillhouse.functions.money import sum_cents


def aggregate_order_totals(sales: DataFrame, *extra_keys: ColumnOrName) -> DataFrame:
    """Aggregate sales by country, customer and invoice, reducing the row count about tenfold.

    Spark expands every row once per distinct count, so those counts are cheaper on this result.
    """
    return sales.groupBy("country", "customer_id", "invoice", *extra_keys).agg(
        F.count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        sum_cents().alias("cents"),
        F.min("invoicedate").alias("first_sale"),
        F.max("invoicedate").alias("last_sale"),
    )
