"""Value helpers: truthiness by column type and key normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def truthy(c: Column, dtype: T.DataType) -> Column:
    """Whether a value is truthy, never NULL.

    NULL, false, zero, the empty string and empty arrays or maps are falsy; a struct is
    truthy when present. NaN counts as true and -0.0 as false.
    """
    if isinstance(dtype, T.BooleanType):
        test = c
    elif isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                            T.FloatType, T.DoubleType, T.DecimalType)):
        test = c != 0
    elif isinstance(dtype, (T.StringType, T.BinaryType)):
        test = F.length(c) > 0
    elif isinstance(dtype, (T.ArrayType, T.MapType)):
        test = F.size(c) > 0
    elif isinstance(dtype, T.DayTimeIntervalType):
        test = c != F.expr("INTERVAL '0' SECOND")
    else:
        test = c.isNotNull()
    return F.coalesce(test, F.lit(False))


def wall_micros(c: Column) -> Column:
    """Microseconds of a wall-clock time since 1970, whatever the session's time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def account_key(c: Column) -> Column:
    """Account key as compared across tables: upper case, blanks trimmed."""
    return F.upper(F.trim(c))


def kind_name(c: Column) -> Column:
    """Record kind as compared across tables: lower case, blanks trimmed."""
    return F.lower(F.trim(c))


def currency_code(c: Column) -> Column:
    """ISO currency code: upper case, blanks trimmed."""
    return F.upper(F.trim(c))
