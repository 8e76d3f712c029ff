"""Guarded casts to 32-bit integers.

A plain ``CAST(x AS INT)`` throws under ANSI mode on malformed text and wraps or clamps
out-of-range numbers in legacy mode. These expressions instead give NULL for anything
that is not a number inside the 32-bit range, and truncate fractions toward zero.
Everything stays a built-in expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# Optional sign, digits, optional point and digits, at least one digit overall; blanks around it.
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"
_SIGN_AND_DIGITS = r"(?s)^\s*([+-]?)([0-9]*).*$"


def text_to_int32(c: Column) -> Column:
    """Numeric text to int: trims blanks, truncates a fraction, NULL if malformed or out of range.

    Short on purpose: a projection of many casts grows past what the JVM compiles, and is then interpreted.
    """
    whole = F.regexp_replace(c, _SIGN_AND_DIGITS, "$10$2")  # a 0 in front, as there may be no digit before the point
    return F.when(c.rlike(NUMERIC_TEXT), whole.try_cast(T.IntegerType()))


def integral_to_int32(c: Column) -> Column:
    return F.when(c.between(INT32_MIN, INT32_MAX), c.cast(T.IntegerType()))


def fractional_to_int32(c: Column) -> Column:
    """Truncates toward zero; NaN and values whose whole part leaves the range give NULL."""
    in_range = (c > F.lit(INT32_MIN - 1)) & (c < F.lit(INT32_MAX + 1))
    return F.when(~F.isnan(c) & in_range, c.cast(T.IntegerType()))


def to_int32(name: str, dtype: T.DataType) -> Column:
    """The guarded int cast of column ``name`` given its type."""
    c = F.col(name)
    if isinstance(dtype, T.StringType):
        out = text_to_int32(c)
    elif isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType)):
        out = c.cast(T.IntegerType())
    elif isinstance(dtype, T.LongType):
        out = integral_to_int32(c)
    elif isinstance(dtype, (T.FloatType, T.DoubleType)):
        out = fractional_to_int32(c.cast(T.DoubleType()))
    elif isinstance(dtype, T.DecimalType):
        out = F.when(
            (c > F.lit(INT32_MIN - 1)) & (c < F.lit(INT32_MAX + 1)), c.cast(T.IntegerType())
        )
    elif isinstance(dtype, T.BooleanType):
        out = c.cast(T.IntegerType())
    elif isinstance(dtype, T.NullType):
        out = F.lit(None).cast(T.IntegerType())
    else:
        raise TypeError(f"cannot cast column {name} of type {dtype.simpleString()} to int")
    return out.alias(name)
