"""Rounding, exact sums and text rendering of measures."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Measures carry at most a few decimals; 12 keeps sums of them exact.
EXACT = "decimal(38,12)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c, digits: int) -> Column:
    """Round half away from zero at ``digits`` decimals.

    Decimal inputs round exactly.  Doubles round on their shortest decimal
    text, so 1.005 gives 1.01; NaN and infinities pass through.
    """
    return F.round(_col(c), digits)


def _exact(c: Column, total: Callable[[Column], Column]) -> Column:
    """``total`` over decimals, or over the doubles themselves where a value
    or the result has no such decimal: NaN, infinities and very large numbers."""
    exact = c.try_cast(EXACT)
    unfit = F.max((c.isNotNull() & exact.isNull()).cast("int")) == 1
    return F.when(unfit, total(c)).otherwise(F.coalesce(total(exact).cast("double"), total(c)))


def exact_sum(c) -> Column:
    """Sum of a double measure without binary rounding drift, as a double.

    Every value counts; a group of only NULLs sums to NULL.
    """
    return _exact(_col(c), F.sum)


def exact_avg(c) -> Column:
    """Mean of a double measure without binary rounding drift, skipping NULL."""
    return _exact(_col(c), F.avg)


def decimal_text(c, digits: int) -> Column:
    """Text of a number with exactly ``digits`` decimals and no exponent.

    NaN and infinities have no decimal form and stay as Spark prints them.
    """
    c = _col(c)
    fixed = F.round(c, digits).try_cast(f"decimal(38,{digits})").cast("string")
    return F.coalesce(fixed, c.cast("string"))
