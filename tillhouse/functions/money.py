"""Exact money arithmetic.

Tables store money as doubles, but floating-point sums depend on row order and round half cents
unpredictably. Amounts are therefore converted to integer cents, summed as 38-digit decimals and
converted back only at the end. All rounding is decimal half-up.

An amount of ``MAX_AMOUNT`` or more fails the job, whether or not Spark runs in ANSI mode. Below
that limit, it takes at least a trillion amounts to overflow a sum.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, column

_MAX_INTEGER_DIGITS = 22
MAX_AMOUNT = 10.0**_MAX_INTEGER_DIGITS
# Prices have four decimal places; one tick is 0.0001.
PRICE_DECIMALS = 4
PRICE_UNITS_PER_CENT = 100
INTEGER_DECIMAL_TYPE = "decimal(38, 0)"
# Decimals with up to this many significant digits map to distinct doubles.
_DOUBLE_DIGITS = 15


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount with at most two decimal places to integer cents."""
    return _to_scaled_integer(amount, 2)


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to an amount of type double."""
    return (column(cents) / 100).cast("double")


def sum_cents(
    amount: ColumnOrName = "line_total", where: Column | None = None
) -> Column:
    """Return the exact sum in cents over rows matching ``where``, or 0 if none match."""
    cents = to_cents(amount)
    return F.coalesce(F.sum(cents if where is None else F.when(where, cents)), F.lit(0))


def sum_money(
    amount: ColumnOrName = "line_total", where: Column | None = None
) -> Column:
    """Return the exact sum as an amount over rows matching ``where``, or 0 if none match."""
    return from_cents(sum_cents(amount, where))


def to_ticks(price: ColumnOrName) -> Column:
    """Round a price to four decimal places and convert it to integer ticks."""
    return _to_scaled_integer(price, PRICE_DECIMALS)


def unrounded_ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide as doubles, since decimal division keeps only six places; null for a 0 divisor."""
    return F.try_divide(column(dividend).cast("double"), column(divisor).cast("double"))


def divide_half_up(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide non-negative integers, rounding half-up to an integer; null for a 0 divisor."""
    divisor = column(divisor)
    adjusted = column(dividend).cast(INTEGER_DECIMAL_TYPE) + F.call_function(
        "div", divisor, F.lit(2)
    )
    return F.when(
        divisor > 0,
        ((adjusted - adjusted % divisor) / divisor).cast(INTEGER_DECIMAL_TYPE),
    )


def rounded_ratio(
    dividend: ColumnOrName, divisor: ColumnOrName, decimals: int
) -> Column:
    """Divide non-negative integers, rounding to ``decimals`` places; null for a 0 divisor."""
    scale = 10**decimals
    return (divide_half_up(column(dividend) * scale, divisor) / scale).cast("double")


def average_amount(total_cents: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide ``total_cents`` by ``count`` and return the amount rounded to the nearest cent."""
    return from_cents(divide_half_up(total_cents, count))


def line_amount(quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Multiply a non-negative quantity by its four-decimal price and round to the nearest cent."""
    return F.round(column(quantity) * _to_decimal(price, PRICE_DECIMALS), 2).cast(
        "double"
    )


def _to_scaled_integer(amount: ColumnOrName, decimals: int) -> Column:
    """Round an amount to ``decimals`` places and scale it by ``10**decimals`` to an integer.

    Spark casts a double to a decimal via a string, which is slow. The fast path skips that cast
    when the nearest scaled integer round-trips to the same double, as the result is identical.
    """
    amount, scale = column(amount), 10**decimals
    rounded = F.rint(amount * float(scale))
    round_trips = (F.abs(rounded) < 10.0**_DOUBLE_DIGITS) & (rounded / scale == amount)
    fallback = (_to_decimal(amount, decimals) * scale).cast(INTEGER_DECIMAL_TYPE)
    return F.when(
        round_trips, rounded.cast("long").cast(INTEGER_DECIMAL_TYPE)
    ).otherwise(fallback)


def _to_decimal(amount: ColumnOrName, decimals: int) -> Column:
    amount = column(amount)
    error_message = F.concat(
        F.lit(f"An amount of money must be below {MAX_AMOUNT}, not "), amount
    )
    decimal_amount = amount.cast(
        f"decimal({_MAX_INTEGER_DIGITS + decimals}, {decimals})"
    )
    return F.when(F.abs(amount) >= MAX_AMOUNT, F.raise_error(error_message)).otherwise(
        decimal_amount
    )
