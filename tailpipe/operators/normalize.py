"""Give every fleet's trip rows one layout.

Monthly files differ between fleets (timestamp prefixes, column order,
``passenger_count`` as bigint or double) and drift over the years (name case,
numeric types, columns added later).  :func:`conform` maps any such batch onto
the common trip columns by name, ignoring case, as a single ``select`` of
casts: it adds no shuffle and keeps the scan's column pruning.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tailpipe.schema import SOURCE_FILE, TRIP_COLUMNS, fleet_file_columns

_FRACTIONAL = (T.DoubleType, T.FloatType, T.DecimalType)
_INTEGRAL = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)


class SchemaMismatchError(ValueError):
    """A batch has columns the target layout cannot take."""


def cast_to(c: Column, source: T.DataType, target: T.DataType) -> Column:
    """Cast ``c`` to ``target``; fractional values round half away from zero
    before they become integers, so 1.5 passengers becomes 2 rather than 1.
    A fractional value with no integer meaning (NaN, infinite, out of range)
    becomes null instead of failing the whole load."""
    if source == target:
        return c
    if isinstance(target, _INTEGRAL) and isinstance(source, _FRACTIONAL):
        return F.round(c).try_cast(target)
    return c.cast(target)


def conform(
    df: DataFrame,
    fleet: str | Column | None,
    columns: Sequence[tuple[str, T.DataType]] = TRIP_COLUMNS,
    passthrough: Iterable[str] = (SOURCE_FILE,),
    match: str = "name",
    allow_extra: bool = False,
) -> DataFrame:
    """Select ``df`` into ``fleet`` plus ``columns``, then any ``passthrough`` columns.

    ``match='name'`` pairs columns by case-insensitive name after mapping the
    fleet's own timestamp names (``tpep_``/``lpep_``) to ``pickup_ts`` and
    ``dropoff_ts``; a target column the batch lacks is null, and a batch column
    the target lacks raises :class:`SchemaMismatchError` unless ``allow_extra``.
    ``match='position'`` pairs the batch's columns in order with ``columns`` and
    requires the same count.  ``fleet`` is a name, a Column (for instance parsed
    from the file name), or None to keep an existing ``fleet`` column.
    """
    passthrough = [p for p in passthrough if p in df.columns]
    body = [f for f in df.schema.fields if f.name not in passthrough and f.name != "fleet"]
    if match == "position":
        if len(body) != len(columns):
            raise SchemaMismatchError(
                f"batch has {len(body)} columns, the table has {len(columns)}: "
                f"{[f.name for f in body]}"
            )
        pairs = {name: f for (name, _), f in zip(columns, body)}
    elif match == "name":
        renames = {k.lower(): v for k, v in fleet_file_columns(fleet).items()} if isinstance(fleet, str) else {}
        by_lower: dict[str, T.StructField] = {}
        for f in body:
            target = renames.get(f.name.lower(), f.name.lower())
            if target in by_lower:
                raise SchemaMismatchError(f"columns {by_lower[target].name!r} and {f.name!r} both map to {target!r}")
            by_lower[target] = f
        wanted = {name.lower() for name, _ in columns}
        extra = [f.name for k, f in by_lower.items() if k not in wanted]
        if extra and not allow_extra:
            raise SchemaMismatchError(f"columns not in the table: {extra}")
        pairs = {name: by_lower[name.lower()] for name, _ in columns if name.lower() in by_lower}
    else:
        raise ValueError(f"match must be 'name' or 'position', not {match!r}")

    if fleet is None:
        fleet_col = F.col("fleet")
    elif isinstance(fleet, str):
        fleet_col = F.lit(fleet)
    else:
        fleet_col = fleet
    out = [fleet_col.cast("string").alias("fleet")]
    for name, dtype in columns:
        f = pairs.get(name)
        if f is None:
            out.append(F.lit(None).cast(dtype).alias(name))
        else:
            out.append(cast_to(F.col(f"`{f.name}`"), f.dataType, dtype).alias(name))
    out += [F.col(p) for p in passthrough]
    return df.select(*out)


def normalize_fleet_table(df: DataFrame, fleet: str) -> DataFrame:
    """One fleet's stacked monthly rows in the common layout, ``source_file`` kept."""
    return conform(df, fleet, passthrough=(SOURCE_FILE,))


def union_fleets(frames: Iterable[DataFrame]) -> DataFrame:
    """Bag union of conformed batches (columns matched by name)."""
    frames = list(frames)
    if not frames:
        raise ValueError("no batches to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
