"""Helpers for monetary amounts, which are always decimals and round half away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace, translate, when, zeroifnull

from pricewatch.functions import ColumnOrName

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"


def parse_number(text: Column, data_type: str) -> Column:
    """Parse a number in plain or scientific notation, rounding to a decimal type or ``bigint``.

    Invalid or out-of-range values become null. The magnitude is checked as a double first, because
    exact arithmetic on an extreme exponent would hang.
    """
    magnitude = when(text.rlike(_NUMBER), F.abs(text.try_cast("double")))
    bounded_text = when(magnitude < 1e-20, "0").when(magnitude < 1e20, text)
    rounded = (
        bounded_text.try_cast("decimal(20,0)")
        if data_type == "bigint"
        else bounded_text
    )
    return rounded.try_cast(data_type)


def parse_comma_decimal(text: ColumnOrName) -> Column:
    """Parse an amount formatted like ``1.234,56``, returning 0 if invalid or out of range."""
    return zeroifnull(translate(text, ",.", ".").try_cast(MONEY))


def format_price_diff(difference: ColumnOrName) -> Column:
    """Format to two decimals, dropping one trailing zero: ``-10.0``, ``-10.5``, ``-2.68``."""
    return regexp_replace(F.round(difference, 2).cast("string"), "0$", "")


def sum_money(amount: ColumnOrName) -> Column:
    """Sum amounts exactly, returning 0 for a group with no non-null values."""
    return zeroifnull(F.sum(amount)).cast(MONEY_TOTAL)
