"""Row-level business rules for invoice lines."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schema import ANONYMOUS_CUSTOMER_ID, CANCELLATION_PREFIX, NO_DESCRIPTION


def has_valid_price() -> Column:
    """Check for a positive, finite price. Spark sorts NaN above infinity, so NaN fails too."""
    price = F.col("price")
    return (price > 0) & (price < math.inf)


def is_valid() -> Column:
    """Check for a positive quantity and a valid price; null if nulls make the result unknown."""
    return (F.col("quantity") > 0) & has_valid_price()


def invalid_reason() -> Column:
    """Return the first validation rule that the line fails, or null for a valid line."""
    quantity = F.col("quantity")
    price = F.col("price")
    return (
        F.when(quantity.isNull(), "missing_quantity")
        .when(quantity <= 0, "nonpositive_quantity")
        .when(price.isNull(), "missing_price")
        .when(F.abs(price) >= math.inf, "nonfinite_price")
        .when(price <= 0, "nonpositive_price")
    )


def is_cancellation(prefix: str = CANCELLATION_PREFIX) -> Column:
    """Check whether the invoice number starts with ``prefix`` (case-sensitive); false if null."""
    return F.coalesce(F.col("invoice").startswith(prefix), F.lit(False))


def normalize_customer_id(anonymous_id: int = ANONYMOUS_CUSTOMER_ID) -> Column:
    """Truncate the customer ID to an integer, using ``anonymous_id`` if it is null or invalid."""
    return F.coalesce(F.col("customer_id").try_cast("int"), F.lit(anonymous_id))


def product_name(description: Column) -> Column:
    """Return the description, or null if it is blank or the placeholder."""
    return F.when(
        (F.trim(description) != "") & (description != NO_DESCRIPTION), description
    )
