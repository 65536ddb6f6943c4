"""Date expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PREFIX_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_US_DATE_PREFIX_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})"


def leading_day(text: Column) -> Column:
    """Parse the ``YYYY-MM-DD`` prefix of ``text``, returning null if it is missing or invalid.

    A plain cast would also accept ``2021``, ``2021-3-4`` and padded text.
    """
    return F.when(
        text.rlike(_ISO_DATE_PREFIX_PATTERN), F.substring(text, 1, 10).try_cast("date")
    )


def parse_iso_or_us_date_prefix(text: Column) -> Column:
    """Parse a date prefix like :func:`leading_day`, also accepting ``MM/DD/YYYY``."""
    return leading_day(F.regexp_replace(text, _US_DATE_PREFIX_PATTERN, "$3-$1-$2"))


def calendar_parts(date_col: Column | str) -> dict[str, Column]:
    """Return the date dimension attributes, keyed by column name."""
    return {
        "day": F.dayofmonth(date_col),
        "month": F.month(date_col),
        "quarter": F.quarter(date_col),
        "year": F.year(date_col),
        "month_name": F.date_format(date_col, "MMMM"),
    }


def month_number(date_col: Column | str) -> Column:
    """Return a sequential month index for computing differences across years."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for a :func:`month_number` index."""
    return F.make_date(F.floor(month_index / 12), F.pmod(month_index, 12) + 1, F.lit(1))


def quarter_number(year: Column, quarter: Column) -> Column:
    """Return a sequential quarter index for computing differences across years."""
    return year * 4 + quarter - 1


def year_and_quarter(quarter_index: Column) -> tuple[Column, Column]:
    """Convert a :func:`quarter_number` index back to a year and quarter."""
    return F.floor(quarter_index / 4).cast("int"), (F.pmod(quarter_index, 4) + 1).cast(
        "int"
    )


def quarter_label(year: Column, quarter: Column) -> Column:
    """Format a year and quarter as a label such as ``2023Q2``."""
    return F.concat(year.cast("string"), F.lit("Q"), quarter.cast("string"))
