"""Time-ordered operations over a whole series: running aggregates and runs of equal values.

A hot series is split into one-minute slices that are processed in parallel. Only a summary of each
slice goes through the series-wide window, so that window's size is bounded by the time range rather
than by the unit's data volume.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.clock import step_start
from gustline.operators import skew
from gustline.operators.series import Series

SLICE_DURATION = timedelta(minutes=1)


def with_running_columns(
    rows: DataFrame,
    series: Series,
    sums: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates over each series, up to and including the row's timestamp.

    `sums` are running totals of non-null expressions, and `latest` the most recent non-null values.
    """
    sums, latest = sums or {}, latest or {}

    def accumulate(df: DataFrame, *partition_keys: str) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy(series.time)
        return df.withColumns(
            {name: F.sum(value).over(window) for name, value in sums.items()}
            | {
                name: F.last(value, ignorenulls=True).over(window)
                for name, value in latest.items()
            }
        )

    def accumulate_by_slice(df: DataFrame) -> DataFrame:
        start = step_start(series.time, SLICE_DURATION).alias("start")
        sliced = df.withColumn(
            "_slice", F.struct(F.struct(*series.keys).alias("series"), start)
        )
        slice_summaries = sliced.groupBy("_slice").agg(
            *[F.sum(value).alias(name) for name, value in sums.items()],
            *[
                F.max_by(value, F.when(value.isNotNull(), F.col(series.time))).alias(
                    name
                )
                for name, value in latest.items()
            ],
        )
        prior_window = (
            Window.partitionBy("_slice.series")
            .orderBy("_slice.start")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prior_values = F.struct(
            *[
                F.coalesce(F.sum(name).over(prior_window), F.lit(0)).alias(name)
                for name in sums
            ],
            *[
                F.last(name, ignorenulls=True).over(prior_window).alias(name)
                for name in latest
            ],
        )
        initial_states = slice_summaries.select(
            "_slice", prior_values.alias("_carried")
        )
        repartitioned = skew.repartition_hot_rows(sliced, series.unit, "_slice")
        joined = accumulate(repartitioned, "_slice").join(initial_states, "_slice")
        return joined.withColumns(
            {name: F.col(name) + F.col("_carried")[name] for name in sums}
            | {name: F.coalesce(name, F.col("_carried")[name]) for name in latest}
        ).drop("_slice", "_carried")

    return skew.route_by_skew(
        rows, series.unit, lambda df: accumulate(df, *series.keys), accumulate_by_slice
    )


def find_runs(
    rows: DataFrame,
    series: Series,
    value: str,
    max_pause: timedelta | None = None,
    peaks: Sequence[str] = (),
    min_length: int = 1,
) -> DataFrame:
    """Return one row per maximal run of at least `min_length` consecutive rows with equal `value`.

    A time gap longer than `max_pause` also ends a run. The output has the series' keys, `value`,
    `first_ts`, `last_ts`, `length` and the maximum of each column in `peaks`. Timestamps must be
    unique within a series.
    """
    columns = [*series.keys, value, "first_ts", "last_ts", "length", *peaks]

    def merge_runs(
        segments: DataFrame, partition_keys: Sequence[str], is_adjacent: Column
    ) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy("first_ts")
        previous_end = F.lag("last_ts").over(window)
        same_value = F.col(value).eqNullSafe(F.lag(value).over(window))
        continues_run = is_adjacent & previous_end.isNotNull() & same_value
        if max_pause is not None:
            continues_run &= F.col("first_ts") <= previous_end + max_pause
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        # Filter early: in a varying series, most segments are too short and match neither neighbour.
        prev_differs, next_differs = (
            F.col(value) != shift(value).over(window) for shift in (F.lag, F.lead)
        )
        is_isolated = (F.col("length") < min_length) & prev_differs & next_differs
        return (
            segments.withColumns({"_starts": ~continues_run, "_is_lone": is_isolated})
            .filter("_is_lone IS NOT TRUE")
            .withColumn("_run", F.count_if("_starts").over(running_window))
            .groupBy(*partition_keys, "_run", value)
            .agg(
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
                F.sum("length").alias("length"),
                *[F.max(name).alias(name) for name in peaks],
            )
        )

    def merge_by_series(segments: DataFrame) -> DataFrame:
        return merge_runs(segments, series.keys, F.lit(True)).select(columns)

    def merge_by_slice(segments: DataFrame) -> DataFrame:
        partition_keys = [*series.keys, "_slice"]
        sliced = segments.withColumn("_slice", step_start("first_ts", SLICE_DURATION))
        is_first = F.col("_run") == 1
        is_last = F.col("_run") == F.max("_run").over(
            Window.partitionBy(*partition_keys)
        )
        runs = merge_runs(sliced, partition_keys, F.lit(True)).withColumn(
            "_at_edge", is_first | is_last
        )
        # Only a slice's first and last run can continue into a neighbouring slice.
        boundary_runs = merge_runs(
            runs.filter("_at_edge"), series.keys, is_adjacent=is_first
        )
        return (
            runs.filter("NOT _at_edge")
            .select(columns)
            .unionByName(boundary_runs.select(columns))
        )

    single_row_runs = rows.withColumns(
        {
            "first_ts": F.col(series.time),
            "last_ts": F.col(series.time),
            "length": F.lit(1),
        }
    )
    runs = skew.route_by_skew(
        single_row_runs.select(columns), series.unit, merge_by_series, merge_by_slice
    )
    return runs.filter(F.col("length") >= min_length)
