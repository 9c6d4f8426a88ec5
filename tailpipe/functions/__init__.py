"""Column expressions: per-trip arithmetic, calendar fields, labels and rules."""

from tailpipe.functions.rules import Rule, default_rules, first_reason, keep_condition, reject_condition, rules_fired
from tailpipe.functions.trip import (
    MONTH_NAMES,
    WEEKDAY_NAMES,
    avg_mph,
    day_of_week,
    duration_seconds,
    event_time,
    hour_of_day,
    is_finite,
    is_infinite,
    month_label,
    month_of_year,
    pickup_year,
    to_bigint_rounded,
    trip_co2_kgs,
    week_of_year,
    weekday_label,
)

__all__ = [
    "MONTH_NAMES", "WEEKDAY_NAMES", "Rule", "avg_mph", "day_of_week", "default_rules", "duration_seconds",
    "event_time", "first_reason", "hour_of_day", "is_finite", "is_infinite", "keep_condition", "month_label",
    "month_of_year", "pickup_year", "reject_condition", "rules_fired", "to_bigint_rounded", "trip_co2_kgs",
    "week_of_year", "weekday_label",
]
