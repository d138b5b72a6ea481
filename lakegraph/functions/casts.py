"""Strict casts from raw text columns.

Raw tables arrive as text. A value becomes a number only when it is a plain numeral
(optional sign, digits, optional fraction) and a date only when it is a valid
yyyy-MM-dd; everything else is null and the row still loads. Money is carried as an
exact decimal and rounded to two places only in results.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
TIME_PATTERN = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Exact type for money inside a job; results are cast to MONEY_OUT.
MONEY = DecimalType(24, 6)
MONEY_OUT = DecimalType(18, 2)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c) -> Column:
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def strict_long(c) -> Column:
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("bigint"))


def strict_decimal(c, dtype: DecimalType = MONEY) -> Column:
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(dtype))


def strict_double(c) -> Column:
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def strict_date(c) -> Column:
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def strict_timestamp(day, time) -> Column:
    """A date column and a HH:mm:ss text as one timestamp; null unless both are valid."""
    both = F.concat_ws(" ", _col(day).cast("string"), _col(time))
    return F.when(_col(day).isNotNull() & _col(time).rlike(TIME_PATTERN), F.try_to_timestamp(both, F.lit("yyyy-MM-dd HH:mm:ss")))


def money(c) -> Column:
    """Round an exact amount to cents for output."""
    return F.round(_col(c), 2).cast(MONEY_OUT)


def round_double(c, places: int) -> Column:
    """Round exactly (as a decimal) and return a double."""
    return F.round(_col(c).cast(DecimalType(38, 10)), places).cast("double")


def full_name(first="first_name", last="last_name") -> Column:
    """first name, one space, last name; null when either part is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))
