"""Column expressions shared by the reports: exact rounding, UTC calendar parts, text lines."""

from flightops.functions.arithmetic import integral_divide, pct_half_up, ratio_half_up, safe_divide
from flightops.functions.time import (
    utc_date,
    utc_hour,
    utc_month,
    utc_year,
    whole_hours_between,
    whole_minutes_between,
)

__all__ = [
    "integral_divide",
    "pct_half_up",
    "ratio_half_up",
    "safe_divide",
    "utc_date",
    "utc_hour",
    "utc_month",
    "utc_year",
    "whole_hours_between",
    "whole_minutes_between",
]
