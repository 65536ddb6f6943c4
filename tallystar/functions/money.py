"""Exact sums, means and display formats for money and units."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 4)
CENTS = DecimalType(18, 2)
ONE_CENT = Decimal("0.01")


def money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY)


def exact_sum(amount: Column | str) -> Column:
    """Sum amounts with at most four decimal places, returning null for empty or all-null input.

    Spark sums decimals of this precision as objects. Summing longs scaled by 10,000 is just as
    exact, covers a wider range than ``MONEY``, and is about twice as fast.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    return (F.sum((amount * 10_000).cast("long")) * Decimal("0.0001")).cast(MONEY)


def sum_money(amount: Column | str) -> Column:
    """Sum amounts with :func:`exact_sum`, returning 0 for empty or all-null input."""
    return money_or_zero(exact_sum(amount))


def sum_units(units: Column | str) -> Column:
    """Sum integer quantities, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(units), F.lit(0))


def divide_to_cents(total: Column, count: Column) -> Column:
    """Round ``total / count`` to cents, half away from zero. Return null if ``count`` is 0.

    ``round(avg(x), 2)`` rounds twice and is off by a cent when the mean of a large group is just
    below a midpoint. Truncating the exact quotient to three decimals cannot cross a midpoint.
    """
    thousandths = F.call_function("div", total * 1000, F.when(count > 0, count))
    return (thousandths * Decimal("0.001")).cast(CENTS)


def ceil_divide(dividend: Column, divisor: Column) -> Column:
    """Return the ceiling of ``dividend / divisor``. The divisor must be positive."""
    return F.call_function("div", dividend, divisor) + (dividend % divisor > 0).cast(
        "long"
    )


def rounded_mean(total: Column, count: Column | int) -> Column:
    """Round ``total / count`` to an integer using half-even rounding."""
    return F.bround(total.cast(DecimalType(28, 4)) / count).cast("long")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def format_thousands(number: Column | str) -> Column:
    """Format as an integer such as ``1,234``, with half-even rounding and no negative zero."""
    return F.format_number(F.bround(number).cast("long"), 0)


def format_currency(number: Column | str) -> Column:
    """Format as whole dollars, such as ``$1,234`` or ``$-5``."""
    return F.concat(F.lit("$"), format_thousands(number))
