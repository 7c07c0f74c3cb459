"""Exact arithmetic on monetary amounts, each rounded to four decimal places.

Summing doubles gives a result that depends on how rows were partitioned, and summing wide
decimals is several times slower. Amounts are therefore split into whole units and ten-thousandths.
Both are integers, which doubles sum exactly up to 9e15, in any order. Beyond that a total
loses precision, but it never overflows and no amount is dropped.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_FRACTIONS_PER_UNIT = 10_000.0

# Halfway values such as 0.00015 are inexact in floating point. This offset makes them round away from zero.
_ROUNDING_EPSILON = 1e-6

# A 38-digit decimal can sum 1e12 amounts below this limit without overflow.
_DECIMAL_LIMIT = 1e22


def split_amount(amount: Column) -> tuple[Column, Column]:
    """Split an amount into the nearest whole number of units and a remainder in ten-thousandths."""
    units = F.rint(amount)
    return units, F.rint(
        (amount - units) * _FRACTIONS_PER_UNIT + F.signum(amount) * _ROUNDING_EPSILON
    )


def combine_amount_parts(units: Column, fractions: Column) -> Column:
    """Combine summed units and summed ten-thousandths into an amount."""
    return (units * _FRACTIONS_PER_UNIT + fractions + 0.0) / _FRACTIONS_PER_UNIT


def total(
    amount: Column | str, over: WindowSpec | None = None, times: Column | None = None
) -> Column:
    """Sum an amount exactly over a group or window, optionally weighted by ``times``. Return 0 for no rows."""
    parts = split_amount(F.col(amount) if isinstance(amount, str) else amount)
    sums = [F.sum(part if times is None else part * times) for part in parts]
    if over is not None:
        sums = [part.over(over) for part in sums]
    return F.coalesce(combine_amount_parts(*sums), F.lit(0.0))


def add_amounts(*amounts: Column) -> Column:
    """Return the exact row-wise sum of amounts. A single amount is just rounded to four decimal places."""
    units, fractions = zip(*map(split_amount, amounts))
    return combine_amount_parts(reduce(add, units), reduce(add, fractions))


def to_subtractable_parts(amount: Column) -> dict[str, Column]:
    """Split an amount into parts whose running totals can be subtracted safely, even with extreme values.

    Realistic amounts are stored as exact decimals. Oversized and non-finite amounts are tracked
    separately, so they affect only the differences over ranges that contain them.
    """
    magnitude = F.abs(amount)
    is_oversized = (magnitude >= _DECIMAL_LIMIT) & (magnitude < float("inf"))
    return {
        "_exact": F.when(magnitude < _DECIMAL_LIMIT, amount).cast("decimal(28, 4)"),
        "_huge": F.when(is_oversized, amount),
        "_huge_count": F.when(is_oversized, 1),
        "_non_finite_count": F.when(magnitude >= float("inf"), 1),
    }


def from_subtractable_parts() -> Column:
    """Reconstruct an amount from the sums of ``to_subtractable_parts``, read from columns of the same names."""
    out_of_range_sum = F.when(F.col("_non_finite_count") > 0, float("nan")).when(
        F.col("_huge_count") > 0, F.col("_huge")
    )
    return F.col("_exact").cast("double") + F.coalesce(out_of_range_sum, F.lit(0.0))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the result would be null, infinite or NaN."""
    ratio = F.try_divide(numerator, denominator)
    return F.when(F.abs(ratio) < float("inf"), ratio).otherwise(0.0)
