"""Match time series rows to intervals with the same key, using a sweep line instead of a join.

A range join would compare every interval with every row of the same key. Instead, the interval
endpoints are unioned into the series and running totals are evaluated at those points, so the cost
is a single sort regardless of interval length or overlap.

Intervals are half-open, [start, end), and a null end means the interval is ongoing. An interval
with a null key or start, or that ends before it starts, covers nothing.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.operators import skew
from gustline.operators.ordered import with_running_columns
from gustline.operators.series import Series

# Sentinel in microseconds, later than any timestamp with a four-digit year.
_MAX_TIME = 2**60


def _ends(
    intervals: DataFrame, series: Series, start: str, end: str, *extra_columns: str
) -> DataFrame:
    """Return two rows per valid, non-empty interval: `_sign` is 1 at its start, -1 at its end."""
    effective_end = F.coalesce(end, F.timestamp_micros(F.lit(_MAX_TIME)))
    endpoints = F.array(
        F.struct(F.col(start).alias(series.time), F.lit(1).alias("_sign")),
        F.struct(effective_end.alias(series.time), F.lit(-1).alias("_sign")),
    )
    valid = intervals.dropna(subset=list(series.keys)).filter(
        F.col(start) < effective_end
    )
    return valid.select(*extra_columns, *series.keys, F.inline(endpoints))


def mark_covered(
    rows: DataFrame,
    intervals: DataFrame,
    series: Series,
    start: str,
    end: str,
    flags: Mapping[str, Column],
    post_transform: skew.Transform | None = None,
) -> DataFrame:
    """Add a column per flag, true if an interval matching the flag's condition covers the row.

    Pass subsequent per-unit steps as `post_transform` so that they reuse the same shuffle.
    """
    endpoints = _ends(intervals.withColumns(dict(flags)), series, start, end, *flags)
    deltas = endpoints.withColumns(
        {name: F.when(F.col(name), F.col("_sign")) for name in flags}
    )
    merged = skew.union(series.unit, rows, deltas)
    sums = {name: F.coalesce(name, F.lit(0)) for name in flags}

    def add_flags(df: DataFrame) -> DataFrame:
        data_rows = with_running_columns(df, series, sums=sums).filter(
            F.col("_sign").isNull()
        )
        return data_rows.select(
            *rows.columns, *[(F.col(name) > 0).alias(name) for name in flags]
        )

    if post_transform is None:
        return add_flags(merged)
    return skew.apply_colocated(
        merged, series.unit, lambda df: post_transform(add_flags(df))
    )


def interval_totals(
    intervals: DataFrame,
    rows: DataFrame,
    series: Series,
    interval_id: str,
    start: str,
    end: str,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add the sums of `amounts` over the rows each interval covers, or 0 if it covers none.

    Each sum is a difference of two running totals, so amounts should be integers or decimals.
    """
    amount_columns = [
        F.coalesce(amount, F.lit(0)).alias(name) for name, amount in amounts.items()
    ]
    # Running totals include the current timestamp, so read them a microsecond before each endpoint.
    endpoints = _ends(intervals, series, start, end, interval_id).withColumn(
        series.time, F.col(series.time) - timedelta(microseconds=1)
    )
    merged = skew.union(
        series.unit, rows.select(*series.keys, series.time, *amount_columns), endpoints
    )
    totals = with_running_columns(
        merged, series, sums={name: F.coalesce(name, F.lit(0)) for name in amounts}
    )

    def subtract_totals(name: str) -> Column:
        at_start, at_end = (
            F.max(F.when(F.col("_sign") == sign, F.col(name))) for sign in (1, -1)
        )
        return (at_end - at_start).alias(name)

    endpoint_totals = totals.filter(F.col("_sign").isNotNull())
    interval_sums = endpoint_totals.groupBy(interval_id).agg(
        *map(subtract_totals, amounts)
    )
    return intervals.join(interval_sums, interval_id, "left").fillna(
        0, subset=list(amounts)
    )


def mark_overlapped(
    intervals: DataFrame,
    others: DataFrame,
    series: Series,
    interval_id: str,
    start: str,
    end: str,
    flags: Mapping[str, Column],
) -> DataFrame:
    """Flag each `interval_id` that overlaps an interval in `others` matching the flag's condition.

    The overlap count is the number that start before its end, minus those that end by its start.
    """
    event_signs = {"opened": 1, "closed": -1}
    events = {
        f"{name}_{event}": (F.col(name) & (F.col("_sign") == sign)).cast("int")
        for name in flags
        for event, sign in event_signs.items()
    }
    deltas = _ends(
        others.withColumns(dict(flags)), series, start, end, *flags
    ).withColumns(events)
    offset = F.when(F.col("_sign") == -1, timedelta(microseconds=1)).otherwise(
        timedelta(0)
    )
    endpoints = _ends(intervals, series, start, end, interval_id)
    endpoints = endpoints.withColumn(series.time, F.col(series.time) - offset)
    merged = skew.union(series.unit, endpoints, deltas)
    totals = with_running_columns(
        merged, series, sums={name: F.coalesce(name, F.lit(0)) for name in events}
    )
    overlaps = [
        (F.max(f"{name}_opened") > F.min(f"{name}_closed")).alias(name)
        for name in flags
    ]
    return (
        totals.filter(F.col(interval_id).isNotNull())
        .groupBy(interval_id)
        .agg(*overlaps)
    )
