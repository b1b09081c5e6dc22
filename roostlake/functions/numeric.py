"""Numeric Column helpers shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_exact(col: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals the way Python's ``round`` does.

    The exact binary value is rounded, and only exact ties go to even.
    Spark's ``round``/``bround`` first scale the double, which flips about 5%
    of three-decimal values; formatting through ``DecimalFormat`` (HALF_EVEN
    on the exact binary expansion) does not.
    """
    pattern = "0." + "0" * digits if digits > 0 else "0"
    return F.call_function("format_number", col, F.lit(pattern)).try_cast("double")


def clamp(col: Column, lo: float, hi: float) -> Column:
    """Bound ``col`` to [lo, hi]; NULL stays NULL (``least``/``greatest`` would not)."""
    return F.when(col.isNull(), F.lit(None)).otherwise(F.greatest(F.lit(lo), F.least(F.lit(hi), col)))


def is_finite(col: Column) -> Column:
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def decimal_number(text: Column) -> Column:
    """The number that a text holds if it is nothing but a decimal number (optionally signed, with exponent), else NULL.

    One that is too large for a double is infinite; ``finite`` drops it.
    """
    return F.when(text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), text.try_cast("double"))


def finite(col: Column) -> Column:
    """The value if it is finite, else NULL."""
    return F.when(F.abs(col) < float("inf"), col)


def window_start(ts: Column, seconds: int, offset_windows: int = 0) -> Column:
    """Start of the epoch-aligned window of ``seconds`` holding a naive timestamp (UTC session)."""
    micros = F.unix_micros(ts.cast("timestamp"))
    size = seconds * 1000000
    start = F.floor(micros / size) * size + offset_windows * size
    return F.timestamp_micros(start.cast("long")).cast("timestamp_ntz")


_SCALE, _STEP = 2.0 ** 80, 2.0 ** 34
#: From here on, a value no longer fits the exact parts.
_LARGE = 2.0 ** 22


def exact_sum(col: Column) -> Column:
    """Aggregate: the correctly rounded sum of a double column (like ``math.fsum``).

    Each value times 2**80 is an integer (for |x| >= 2**-28).  It is split into three parts of at
    most 35 bits, whose sums fit a long for hundreds of millions of rows, so the result does not depend on row order
    or on how Spark merges partial aggregates.  The total is put together and rounded to a double
    once.  Values of 4 million and more, which no sound sensor sends, are added as plain doubles.
    """
    large = F.abs(col) >= F.lit(_LARGE)
    rest, parts = F.when(large, 0.0).otherwise(col) * F.lit(_SCALE), []
    for unit in (_STEP ** 2, _STEP):
        part = F.floor(rest / F.lit(unit))
        rest = rest - part.cast("double") * F.lit(unit)
        parts.append(part)
    high, middle, low = (F.sum(part).cast("decimal(38,0)") for part in (*parts, rest.cast("long")))
    step = F.lit(int(_STEP)).cast("decimal(38,0)")
    total = (high * step + middle).cast("decimal(38,0)") * step + low
    return total.cast("double") / F.lit(_SCALE) + F.coalesce(F.sum(F.when(large, col)), F.lit(0.0))
