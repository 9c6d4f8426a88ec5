"""Remove repeated rows and implausible trips.

Repeats are whole rows: two rows are one when they agree in the fleet and in
every trip column (nulls equal, NaN equal), whichever monthly file delivered
them, so provenance columns are dropped before the comparison.  Deduplicating
month by month would miss the copies that arrive in the next month's file.

The rules are applied as one filter before the distinct.  Both are functions of
the row's own values, so the order does not change the answer, and filtering
first keeps rejected rows out of the shuffle.  The distinct is the one
data-sized shuffle of cleaning.  Rows are dealt out by their content before they
are compared: few repeat within what one task reads, so collecting that first
would fill its memory and save next to nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailpipe.functions.rules import Rule, default_rules, first_reason, keep_condition, rules_fired
from tailpipe.schema import SOURCE_FILE, SOURCE_MONTH_COLUMNS

PROVENANCE_COLUMNS = (SOURCE_FILE, *SOURCE_MONTH_COLUMNS)


def content_columns(df: DataFrame, provenance: Sequence[str] = PROVENANCE_COLUMNS) -> list[str]:
    """Columns that make up a row's identity: all but provenance."""
    return [c for c in df.columns if c not in provenance]


def dedupe_rows(df: DataFrame, provenance: Sequence[str] = PROVENANCE_COLUMNS) -> DataFrame:
    """One row per distinct content row, provenance columns dropped."""
    columns = content_columns(df, provenance)
    return df.select(*columns).repartition(*columns).distinct()


def reject_implausible(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Rows no rule rejects; repeats and every column kept."""
    return df.where(keep_condition(list(rules or default_rules())))


def clean(df: DataFrame, rules: Sequence[Rule] | None = None, provenance: Sequence[str] = PROVENANCE_COLUMNS) -> DataFrame:
    """Distinct rows that no rule rejects, without provenance columns."""
    return dedupe_rows(reject_implausible(df, rules), provenance)


def quarantine(df: DataFrame, rules: Sequence[Rule] | None = None, provenance: Sequence[str] = PROVENANCE_COLUMNS) -> DataFrame:
    """Distinct rows some rule rejects, with the first rule that fires as
    ``reason`` and the number of rules that fire as ``n_rules``.

    Together with :func:`clean` this partitions the distinct rows exactly.
    """
    rules = list(rules or default_rules())
    kept = df.where(~keep_condition(rules))
    return dedupe_rows(kept, provenance).withColumns(
        {"reason": first_reason(rules), "n_rules": rules_fired(rules)}
    )


def violation_flags(rules: Sequence[Rule]) -> dict[str, F.Column]:
    """A 0/1 bigint column per rule, named after it."""
    return {r.name: r.fires().cast("bigint") for r in rules}


def rule_violation_counts(df: DataFrame, rules: Sequence[Rule] | None = None, by: Sequence[str] = ("fleet",)) -> DataFrame:
    """Rows breaking each rule per group, one row per group and rule.

    Each row is unpivoted into one 0/1 flag per rule before a single
    aggregation, so every rule gets a row even when it counts nothing and the
    plan scans the input once.
    """
    rules = list(rules or default_rules())
    pairs = F.array(*[F.struct(F.lit(r.name).alias("rule"), r.fires().cast("bigint").alias("hit")) for r in rules])
    return (
        df.select(*by, F.inline(pairs))
        .groupBy(*by, "rule")
        .agg(F.sum("hit").alias("violations"))
    )
