"""Column-level helpers."""

from sparkmart.functions.calendar import (
    business_days,
    calendar_columns,
    date_literal,
    day_diff,
    parse_as_of,
    ts_literal,
    week_label,
    week_start,
    year_month,
)
from sparkmart.functions.numeric import clamp_min, percent_2dp, round_half_up, safe_divide, truncated_avg
from sparkmart.functions.rules import contains, first_match, is_in, starts_with

__all__ = [
    "business_days",
    "calendar_columns",
    "clamp_min",
    "contains",
    "date_literal",
    "day_diff",
    "first_match",
    "is_in",
    "parse_as_of",
    "percent_2dp",
    "round_half_up",
    "safe_divide",
    "starts_with",
    "truncated_avg",
    "ts_literal",
    "week_label",
    "week_start",
    "year_month",
]
