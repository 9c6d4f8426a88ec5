"""Plausibility rules for trips.

A rule is a named predicate that is TRUE for a row it rejects.  A predicate on
a null value is null, and a null never rejects: null passenger counts,
distances and timestamps stay.  One ordered list of rules drives cleaning,
quarantine and every audit, so they cannot drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tailpipe.functions.trip import duration_seconds


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: Callable[[], Column]
    """Builds the rejecting predicate; TRUE rejects, FALSE or NULL keeps."""
    keep: Callable[[], Column]
    """Builds the equivalent keep condition, written so Parquet can push it down."""

    def fires(self) -> Column:
        """Non-null flag: the rule rejects this row."""
        return F.coalesce(self.predicate(), F.lit(False))


def default_rules(max_miles: float = 100.0, max_seconds: float = 86400.0) -> list[Rule]:
    """The four rules, in the order a rejected row reports its first reason.

    ``trip_distance > max_miles`` is TRUE for NaN, since Spark orders NaN above
    every number, so a NaN distance is rejected.  Exactly ``max_miles`` and
    exactly ``max_seconds`` stay.
    """
    dist = F.col("trip_distance")
    pax = F.col("passenger_count")
    return [
        Rule("zero_passengers", lambda: pax == 0, lambda: pax.isNull() | (pax != 0)),
        Rule("zero_distance", lambda: dist == 0, lambda: dist.isNull() | (dist != 0)),
        Rule("over_100_miles", lambda: dist > F.lit(max_miles), lambda: dist.isNull() | (dist <= F.lit(max_miles))),
        Rule(
            "over_1_day",
            lambda: duration_seconds() > F.lit(max_seconds),
            lambda: F.coalesce(duration_seconds() <= F.lit(max_seconds), F.lit(True)),
        ),
    ]


def keep_condition(rules: list[Rule]) -> Column:
    """One filter that keeps a row unless some rule fires."""
    cond = F.lit(True)
    for r in rules:
        cond = cond & r.keep()
    return cond


def reject_condition(rules: list[Rule]) -> Column:
    cond = F.lit(False)
    for r in rules:
        cond = cond | r.fires()
    return cond


def first_reason(rules: list[Rule]) -> Column:
    """Name of the first rule in order that fires, null if none does."""
    expr = F.lit(None).cast("string")
    for r in reversed(rules):
        expr = F.when(r.fires(), F.lit(r.name)).otherwise(expr)
    return expr


def rules_fired(rules: list[Rule]) -> Column:
    """How many rules fire for the row."""
    total = F.lit(0).cast("bigint")
    for r in rules:
        total = total + r.fires().cast("bigint")
    return total
