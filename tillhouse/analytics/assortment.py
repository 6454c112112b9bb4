"""Product assortment analysis: best sellers, ABC classification and entity resolution."""

import string
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.lines import product_name
from tillhouse.functions.money import from_cents, unrounded_ratio, sum_cents
from tillhouse.operators.cleaning import filter_not_null
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_null_safe, skew_safe_join
from tillhouse.operators.ordering import add_running_totals, top_n_per_group
from tillhouse.storage.workspace import materialize

# Cumulative revenue share thresholds for classes A and B.
CLASS_LIMITS = {"A": Fraction(80, 100), "B": Fraction(95, 100)}


def top_products_per_country(sales: DataFrame, count: int = 10) -> DataFrame:
    """Return each country's top stock codes by revenue, with their share of the country total."""
    products = materialize(
        filter_not_null(sales, "stockcode")
        .groupBy("country", "stockcode")
        .agg(F.sum("quantity").alias("units"), sum_cents().alias("cents"))
    )
    country_totals = products.groupBy("country").agg(
        F.sum("cents").alias("country_cents")
    )
    top_products = top_n_per_group(
        products, ["country"], [F.desc("cents"), "stockcode"], count
    )
    return join_null_safe(top_products, country_totals, ["country"]).select(
        "country",
        "position",
        "stockcode",
        "units",
        from_cents("cents").alias("revenue"),
        unrounded_ratio("cents", "country_cents").alias("revenue_share"),
    )


def product_abc_classes(sales: DataFrame) -> DataFrame:
    """Rank all stock codes by revenue, with their cumulative share and ABC class.

    The code whose revenue crosses a threshold is assigned to the higher class.
    """
    products = (
        filter_not_null(sales, "stockcode")
        .groupBy("stockcode")
        .agg(sum_cents().alias("cents"))
    )
    preceding_total = F.expr("running_total - cents")
    grand_total = F.col("grand_total")
    class_cases = [
        F.when(
            preceding_total * limit.denominator < grand_total * limit.numerator, name
        )
        for name, limit in CLASS_LIMITS.items()
    ]
    return add_running_totals(products, [F.desc("cents"), "stockcode"], "cents").select(
        "stockcode",
        from_cents("cents").alias("revenue"),
        "position",
        unrounded_ratio("running_total", grand_total).alias("cumulative_share"),
        F.coalesce(*class_cases, F.lit("C")).alias("abc_class"),
    )


def product_dimension(purchases: DataFrame) -> DataFrame:
    """Return one row per stock code with its most common name, ignoring padding and ASCII case."""
    usage_aggs = [
        F.sum("line_count").alias("line_count"),
        F.min("first_sold").alias("first_sold"),
        F.max("last_sold").alias("last_sold"),
    ]
    lines_with_code = purchases.filter(F.trim("stockcode") != "")
    raw_names = lines_with_code.groupBy("stockcode", "description").agg(
        F.count("*").alias("line_count"),
        F.min("invoicedate").alias("first_sold"),
        F.max("invoicedate").alias("last_sold"),
    )
    normalized_names = raw_names.groupBy(
        _normalize_text("stockcode").alias("stockcode"),
        product_name(_normalize_text("description")).alias("name"),
    ).agg(*usage_aggs)
    most_common = F.min(
        F.when(F.col("name").isNotNull(), F.struct(-F.col("line_count"), "name"))
    )
    return normalized_names.groupBy("stockcode").agg(
        most_common["name"].alias("description"),
        F.count("name").alias("name_count"),
        *usage_aggs
    )


def linked_stock_codes(purchases: DataFrame) -> DataFrame:
    """Group stock codes into connected components linked by shared descriptions.

    Each code gets an edge only to the smallest code with the same description, so the edge count
    is linear rather than quadratic in the number of codes sharing that description.
    """
    names = materialize(
        filter_not_null(purchases, "stockcode")
        .select("stockcode", product_name(F.col("description")).alias("name"))
        .distinct()
    )
    min_codes = names.groupBy("name").agg(F.min("stockcode").alias("anchor"))
    components = connected_components(
        skew_safe_join(names, min_codes, "name").select("stockcode", "anchor")
    )
    code_components = materialize(
        names.select("stockcode")
        .distinct()
        .join(components.toDF("stockcode", "component"), "stockcode", "left")
        .select("stockcode", F.coalesce("component", "stockcode").alias("component"))
    )
    groups = code_components.groupBy("component").agg(
        F.min("stockcode").alias("group_code"), F.count("*").alias("group_size")
    )
    return skew_safe_join(code_components, groups, "component").drop("component")


def _normalize_text(column_name: str) -> Column:
    return F.translate(
        F.trim(column_name), string.ascii_lowercase, string.ascii_uppercase
    )
