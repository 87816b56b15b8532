"""Column-level building blocks shared by the operators."""

from cohortlab.functions.clinical import (
    AKI_RATIO,
    AKI_RISE,
    absolute_rise,
    calendar_age,
    composite_score,
    hours_since,
    not_flagged,
    row_min,
    safe_ratio,
    two_point_label,
    windowed_label,
)

__all__ = [
    "AKI_RATIO", "AKI_RISE", "absolute_rise", "calendar_age", "composite_score",
    "hours_since", "not_flagged", "row_min", "safe_ratio", "two_point_label",
    "windowed_label",
]
