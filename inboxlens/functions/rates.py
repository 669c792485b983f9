"""Rate columns with the reports' rounding and zero-denominator rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent(numerator, denominator) -> Column:
    """numerator x 100 / denominator as double; NULL when the denominator is 0 or NULL."""
    num = _col(numerator).cast("double") * F.lit(100.0)
    return F.try_divide(num, _col(denominator).cast("double"))


def open_rate(opens, delivered) -> Column:
    """Subscriber open rate: -1 when nothing was delivered, else percent rounded to 2
    decimals with halves away from zero."""
    return F.when(_col(delivered) == 0, F.lit(-1.0)).otherwise(
        F.round(percent(opens, delivered), 2)
    )


def pooled_rate(opens_sum, delivered_sum) -> Column:
    """Pooled rate of a group, rounded to 2 decimals (halves away from zero)."""
    return F.round(percent(opens_sum, delivered_sum), 2)


def report_rate(numerator, denominator) -> Column:
    """Headline rate rounded to 2 decimals with halves to even."""
    return F.bround(percent(numerator, denominator), 2)
