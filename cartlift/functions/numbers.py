"""Strict numeric parsing, conditional sums and deterministic random numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    raise_error,
    shiftrightunsigned,
    when,
    xxhash64,
)

_RANDOM_BITS = 52


def parse_digits(text: Column, data_type: str = "bigint") -> Column:
    """Parse a string of ASCII digits, returning null for any other input or on overflow.

    A plain cast would also accept signs and surrounding whitespace.
    """
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast(data_type))


def checked_cast_to_int(value: Column) -> Column:
    """Cast a bigint to int, raising an error on overflow even when ANSI mode is off."""
    overflow_error = raise_error(format_string("%d does not fit into 32 bits", value))
    return coalesce(value.try_cast("int"), overflow_error)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return zero_if_null(F.sum(when(condition, value)))


def hashed_uniform(seed: int, *cols: Column | str) -> Column:
    """Hash the seed and columns to a deterministic uniform value in the open interval (0, 1)."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *cols), 64 - _RANDOM_BITS)
    return (bits + 0.5) / float(2**_RANDOM_BITS)
