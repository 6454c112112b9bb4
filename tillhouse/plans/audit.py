"""Read-only consistency checks across the layers of a stored lake."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import from_cents, to_cents
from tillhouse.marts.definitions import (
    COUNTRY_MART,
    CUSTOMER_MART,
    DAILY_MART,
    PRODUCT_MART,
    Mart,
)
from tillhouse.marts.reports import top_countries_from_lines
from tillhouse.operators.cleaning import exclude_anonymous, exclude_cancelled
from tillhouse.operators.ordering import preview
from tillhouse.plans.lake import SILVER_VIEW, Lake
from tillhouse.quality.layers import reconcile_layers

_MART_KEYS = (
    (COUNTRY_MART, ["country"]),
    (PRODUCT_MART, ["stockcode", "description"]),
    (CUSTOMER_MART, ["customer_id"]),
    (DAILY_MART, ["date"]),
)


@dataclass(frozen=True)
class Audit:
    """The results of this module's four checks."""

    preview: DataFrame
    layers: DataFrame
    top_countries: DataFrame
    disagreements: DataFrame


def audit_lake(lake: Lake) -> Audit:
    """Run all audit checks on a stored lake."""
    checks = (bronze_preview, stored_layers, stored_top_countries, mart_disagreements)
    return Audit(*(check(lake) for check in checks))


def bronze_preview(lake: Lake) -> DataFrame:
    """Return a few rows of the stored bronze table."""
    return preview(lake.loaded_bronze().required().read())


def stored_layers(lake: Lake) -> DataFrame:
    """Reconcile the stored bronze and silver tables: row counts, reduction and added columns."""
    return reconcile_layers(
        lake.loaded_bronze().required().read(), lake.silver.required().read()
    )


def stored_top_countries(lake: Lake) -> DataFrame:
    """Return the top ten countries by revenue in the stored silver table."""
    lake.silver.required().read().createOrReplaceTempView(SILVER_VIEW)
    return top_countries_from_lines(lake.spark, SILVER_VIEW)


def mart_disagreements(lake: Lake) -> DataFrame:
    """Return the keys in each mart whose revenue does not match their sales in silver.

    ``finding`` is ``missing`` if the key is absent from the mart, ``orphan`` if it is absent from
    silver, and ``different`` otherwise. The key columns of the other marts are null.
    """
    sales_df = exclude_cancelled(lake.silver.required().read())
    sales_df = sales_df.withColumn("date", F.to_date("invoicedate"))

    def reconcile_mart(mart: Mart, keys: list[str]) -> DataFrame:
        source_df = exclude_anonymous(sales_df) if mart is CUSTOMER_MART else sales_df
        actual = (
            lake.mart(mart)
            .read()
            .select(*keys, to_cents(mart.revenue_column).alias("stored"))
        )
        expected = source_df.select(*keys, to_cents("line_total").alias("due"))
        grouped = actual.unionByName(expected, allowMissingColumns=True).groupBy(*keys)
        totals_df = grouped.agg(
            F.sum("stored").alias("stored"), F.sum("due").alias("due")
        )
        return totals_df.filter("NOT stored <=> due").withColumn(
            "mart", F.lit(mart.name)
        )

    mismatch_dfs = (reconcile_mart(mart, keys) for mart, keys in _MART_KEYS)
    finding = F.when(F.isnull("stored"), "missing").when(F.isnull("due"), "orphan")
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), mismatch_dfs
    ).select(
        "mart",
        *(key for _, keys in _MART_KEYS for key in keys),
        finding.otherwise("different").alias("finding"),
        from_cents("stored").alias("mart_revenue"),
        from_cents("due").alias("silver_revenue"),
    )
