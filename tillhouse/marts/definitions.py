"""Mart definitions for the gold job. Marts registered here are published on every refresh."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tillhouse.marts import countries, customers, days, products
from tillhouse.schema import TIMESTAMP_NTZ, build_schema


@dataclass(frozen=True)
class Mart:
    """A mart definition: the function that builds it from sales, its columns and its sort order."""

    name: str
    build: Callable[[DataFrame], DataFrame]
    column_types: dict[str, DataType]
    revenue_column: str
    # Column names; a leading "-" sorts descending.
    sort_keys: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        """The schema of the stored table."""
        return build_schema(self.column_types | {"_gold_timestamp": TIMESTAMP_NTZ})

    @property
    def order(self) -> list[Column]:
        """The sort order that consumers expect, with no ties and nulls last."""
        return [
            F.desc_nulls_last(key[1:]) if key.startswith("-") else F.asc_nulls_last(key)
            for key in self.sort_keys
        ]

    def sort(self, df: DataFrame) -> DataFrame:
        """Sort ``df`` by the mart's sort keys."""
        return df.orderBy(self.order)


COUNTRY_MART = Mart(
    "sales_by_country",
    countries.sales_by_country,
    countries.COLUMN_TYPES,
    revenue_column="total_revenue",
    sort_keys=("-total_revenue", "country"),
)
PRODUCT_MART = Mart(
    "top_products",
    products.top_products,
    products.COLUMN_TYPES,
    revenue_column="total_revenue",
    sort_keys=("rank_by_revenue", "stockcode", "description"),
)
CUSTOMER_MART = Mart(
    "customer_metrics",
    customers.customer_metrics,
    customers.COLUMN_TYPES,
    revenue_column="monetary_value",
    sort_keys=("-monetary_value", "customer_id"),
)
DAILY_MART = Mart(
    "daily_trends",
    days.daily_trends,
    days.COLUMN_TYPES,
    revenue_column="daily_revenue",
    sort_keys=("date",),
)
MARTS = (COUNTRY_MART, PRODUCT_MART, CUSTOMER_MART, DAILY_MART)
