"""Column expressions for time alignment, age and the creatinine labels.

All of these are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# KDIGO-style creatinine thresholds used by both labels: an absolute rise of 0.3 mg/dL
# or a ratio of 1.5 to the baseline.
AKI_RISE = 0.3
AKI_RATIO = 1.5


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hours_since(ts: str | Column, anchor: str | Column, boundaries: bool = False) -> Column:
    """Signed whole hours from ``anchor`` to ``ts``, truncated toward zero.

    -419 minutes gives -6 and 2940 minutes gives 49, so a window ``-6 <= h <= 48``
    admits elapsed times strictly between -7 h and 49 h.  With ``boundaries=True`` the
    count is of clock-hour boundaries crossed instead (both times truncated to the hour
    first), as some warehouses compute it for date-time values.
    """
    if boundaries:
        return F.timestamp_diff("HOUR", F.date_trunc("hour", _col(anchor)), F.date_trunc("hour", _col(ts)))
    return F.timestamp_diff("HOUR", _col(anchor), _col(ts))


def calendar_age(at: str | Column, dob: str | Column) -> Column:
    """Age as a difference of calendar years (born 2000-12-31, seen 2018-01-01 -> 18)."""
    return (F.year(_col(at)) - F.year(_col(dob))).cast("int")


def absolute_rise(peak: str | Column, base: str | Column, digits: int = 4) -> Column:
    return F.round(_col(peak) - _col(base), digits)


def safe_ratio(peak: str | Column, base: str | Column, digits: int = 4) -> Column:
    """``peak / base`` rounded, NULL when the base is 0 or NULL."""
    return F.round(F.try_divide(_col(peak), _col(base)), digits)


def windowed_label(peak: str | Column, base: str | Column,
                   rise: float = AKI_RISE, ratio: float = AKI_RATIO, round_to: int | None = None) -> Column:
    """1 when the unrounded rise reaches ``rise`` or the ratio reaches ``ratio``, else 0.

    The comparison is in binary doubles, so 1.2 - 0.9 (= 0.29999999999999993) does not
    reach 0.3.  With ``round_to`` the rounded rise and ratio are compared instead, which
    is what a decimal computation would give.  NULL comparisons count as false.
    """
    p, b = _col(peak), _col(base)
    diff, quot = p - b, F.try_divide(p, b)
    if round_to is not None:
        diff, quot = F.round(diff, round_to), F.round(quot, round_to)
    fired = (diff >= F.lit(float(rise))) | (quot >= F.lit(float(ratio)))
    return F.coalesce(fired, F.lit(False)).cast("int")


def row_min(*cols: str | Column) -> Column:
    """Smallest of the given columns, skipping NULLs (NULL only when all are NULL)."""
    return F.least(*[_col(c) for c in cols])


def two_point_label(c48: str | Column, c7d: str | Column, base: str | Column,
                    rise: float = AKI_RISE, ratio: float = AKI_RATIO) -> Column:
    """Two-point label: ``c48 - base >= rise`` or ``c7d >= ratio * base``; NULL counts as false."""
    a, b, base_ = _col(c48), _col(c7d), _col(base)
    fired = ((a - base_) >= F.lit(float(rise))) | (b >= F.lit(float(ratio)) * base_)
    return F.coalesce(fired, F.lit(False)).cast("int")


def composite_score(*parts: str | Column) -> Column:
    """Product of the given score parts; NULL when any part is NULL."""
    out = _col(parts[0])
    for p in parts[1:]:
        out = out * _col(p)
    return out


def not_flagged(col: str | Column, flag: int = 1) -> Column:
    """True unless the column equals ``flag``; NULL counts as not flagged."""
    return ~F.coalesce(_col(col) == F.lit(flag), F.lit(False))
