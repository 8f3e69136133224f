"""Gap detection and filling for time series.

A day's *grid* runs from the series' first reading of that day to its last, in steps of the series'
frequency. A grid timestamp is *missing* if no reading matches it exactly, and a *gap* is a run of
missing timestamps with no reading between them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.clock import to_micros, phase, count_whole_steps
from gustline.operators import skew
from gustline.operators.ordered import with_running_columns
from gustline.operators.series import Series


def _day_grids(rows: DataFrame, series: Series) -> DataFrame:
    """Return one row per day with arrays of `observed` and `missing` grid times in microseconds.

    A reading is on the grid if it has the same phase as the day's first reading. Each phase has at
    most one timestamp per step, so even for a high-frequency unit no array exceeds the grid size,
    and the day's rows are spread over many groups.
    """
    phases = rows.groupBy(*series.day, phase(series.time, series.step)).agg(
        F.collect_set(F.unix_micros(series.time)).alias("times")
    )
    days = phases.groupBy(*series.day).agg(
        F.min(F.array_min("times")).alias("first"),
        F.max(F.array_max("times")).alias("last"),
        F.min_by("times", F.array_min("times")).alias("observed"),
    )
    grid = F.sequence("first", "last", F.lit(to_micros(series.step)))
    return days.withColumn("missing", F.array_except(grid, "observed"))


def expected_grid(rows: DataFrame, series: Series) -> DataFrame:
    """Return one row per grid timestamp, with the day's bounds and an `is_observed` flag."""
    slots = _day_grids(rows, series).select(
        *series.day,
        F.timestamp_micros("first").alias("min_ts"),
        F.timestamp_micros("last").alias("max_ts"),
        F.size("observed").alias("observed_count"),
        F.posexplode(F.concat("observed", "missing")).alias("position", "slot"),
    )
    return slots.select(
        *series.day,
        "min_ts",
        "max_ts",
        F.timestamp_micros("slot").alias("expected_timestamp"),
        (F.col("position") < F.col("observed_count")).alias("is_observed"),
    )


def missing_intervals(rows: DataFrame, series: Series) -> DataFrame:
    """Return one row per missing grid timestamp, as `missing_timestamp`."""
    slots = _day_grids(rows, series).select(
        *series.day, F.explode("missing").alias("slot")
    )
    return slots.select(
        *series.day, F.timestamp_micros("slot").alias("missing_timestamp")
    )


def phase_counts(rows: DataFrame, series: Series) -> DataFrame:
    """Count `rows` and timestamped `readings` per day and phase, with `first` and `last` times."""
    micros = F.unix_micros(series.time)
    return rows.groupBy(
        *series.day, phase(series.time, series.step).alias("phase")
    ).agg(
        F.count("*").alias("rows"),
        F.count(micros).alias("readings"),
        F.min(micros).alias("first"),
        F.max(micros).alias("last"),
    )


def merge_phase_counts(phases: DataFrame, series: Series) -> DataFrame:
    """Merge partial `phase_counts` results into one row per day and phase."""
    agg_funcs = {"rows": F.sum, "readings": F.sum, "first": F.min, "last": F.max}
    return phases.groupBy(*series.day, "phase").agg(
        *[agg(name).alias(name) for name, agg in agg_funcs.items()]
    )


def daily_counts(phases: DataFrame, series: Series) -> DataFrame:
    """Roll up `phase_counts` into a daily `row_count`, `reading_count` and `missing_count`.

    Timestamps must be unique within a series, so the grid can be counted without generating it.
    """
    grid_size = count_whole_steps(F.max("last") - F.min("first"), series.step) + 1
    return phases.groupBy(*series.day).agg(
        F.sum("rows").alias("row_count"),
        F.sum("readings").alias("reading_count"),
        F.coalesce(grid_size - F.min_by("readings", "first"), F.lit(0)).alias(
            "missing_count"
        ),
    )


def insert_placeholders(
    rows: DataFrame, missing: DataFrame, series: Series
) -> DataFrame:
    """Add a null placeholder row for each missing timestamp, flagged with `is_missing_row`."""
    placeholders = missing.select(
        *series.day,
        F.col("missing_timestamp").alias(series.time),
        F.lit(True).alias("is_missing_row"),
    )
    readings = rows.withColumn("is_missing_row", F.lit(False))
    return readings.unionByName(placeholders, allowMissingColumns=True)


def forward_fill(rows: DataFrame, series: Series, max_gap_rows: int) -> DataFrame:
    """Forward-fill runs of up to `max_gap_rows` empty rows, across days; skip longer runs entirely.

    A row is empty (`is_missing_row`) if all its measures are null. Each measure is filled with its
    own last non-null value, and `is_imputed` flags rows where at least one measure was filled.
    """
    is_empty = F.col("is_missing_row")
    last_known = {name: f"_last_{name}" for name in series.measures}

    def fill_gaps(df: DataFrame) -> DataFrame:
        with_running = with_running_columns(
            df.withColumn("is_missing_row", F.coalesce(*series.measures).isNull()),
            series,
            sums={"_readings": (~is_empty).cast("int")},
            latest={last_known[name]: F.col(name) for name in series.measures},
        )
        # The running count of readings is constant within a gap, so it serves as the gap ID.
        with_gap_id = with_running.withColumn(
            "_gap", F.when(is_empty, F.col("_readings"))
        )
        with_gap_length = skew.with_group_values(
            with_gap_id, series.unit, [*series.keys, "_gap"], _length=F.count("*")
        )
        is_fillable = is_empty & (F.col("_length") <= max_gap_rows)
        filled = {
            name: F.when(is_fillable, F.col(last_column)).otherwise(F.col(name))
            for name, last_column in last_known.items()
        }
        is_imputed = is_fillable & F.coalesce(*last_known.values()).isNotNull()
        return with_gap_length.withColumns({**filled, "is_imputed": is_imputed}).drop(
            "_readings", "_gap", "_length", *last_known.values()
        )

    return skew.apply_with_skew_split(rows, series.unit, fill_gaps)


def _with_following_gap(rows: DataFrame, series: Series) -> DataFrame:
    """Add columns describing the gap after each reading.

    `_slot` is the last grid timestamp at or before the reading, `_next` the timestamp of the day's
    next reading, and `_length` the number of grid timestamps strictly between the two readings.
    """
    window = Window.partitionBy(*series.day).orderBy(series.time)
    micros = F.unix_micros(series.time)
    elapsed = micros - F.unix_micros(F.first(series.time).over(window))
    with_bounds = rows.withColumns(
        {
            "_slot": micros - elapsed % to_micros(series.step),
            "_next": F.lead(series.time).over(window),
        }
    )
    gap_length = count_whole_steps(
        F.unix_micros("_next") - F.col("_slot") - 1, series.step
    )
    return with_bounds.withColumn("_length", F.coalesce(gap_length, F.lit(0)))


def _missing_time(series: Series) -> Column:
    return F.timestamp_micros(
        F.col("_slot") + F.col("_position") * to_micros(series.step)
    )


def _reduce_to_gap_boundaries(rows: DataFrame, series: Series) -> DataFrame:
    """Downsample dense days to the first and last reading of each grid step.

    No other reading can lie on the grid or border a gap, so the gaps are unchanged. Both rows take
    the measures of the last reading, since only that one can directly precede a gap.
    """
    micros = F.unix_micros(series.time)
    with_origin = skew.with_group_values(
        rows, series.unit, series.day, _first=F.min(micros)
    )
    steps = with_origin.groupBy(
        *series.day, count_whole_steps(micros - F.col("_first"), series.step)
    ).agg(
        F.array_distinct(F.array(F.min(series.time), F.max(series.time))).alias(
            "_edges"
        ),
        *[F.max_by(name, series.time).alias(name) for name in series.measures],
    )
    return steps.select(
        *series.day, F.explode("_edges").alias(series.time), *series.measures
    )


def missing_between_readings(rows: DataFrame, series: Series) -> DataFrame:
    """Return `missing_intervals` with the adjacent readings' times, `previous_ts` and `next_ts`."""

    def find_missing(df: DataFrame) -> DataFrame:
        gaps = _with_following_gap(df, series).filter(F.col("_length") > 0)
        return gaps.withColumn(
            "_position", F.explode(F.sequence(F.lit(1), "_length"))
        ).select(
            *series.day,
            _missing_time(series).alias("missing_timestamp"),
            F.col(series.time).alias("previous_ts"),
            F.col("_next").alias("next_ts"),
        )

    return skew.route_by_skew(
        rows,
        series.unit,
        find_missing,
        lambda df: find_missing(_reduce_to_gap_boundaries(df, series)),
    )


def impute(rows: DataFrame, series: Series, max_gap_rows: int) -> DataFrame:
    """Insert missing timestamps into complete, deduplicated readings and forward-fill short gaps.

    Equivalent to chaining `missing_intervals`, `insert_placeholders` and `forward_fill`, but with a
    single sort: each reading is exploded into itself plus placeholders for the gap that follows it.
    """
    is_placeholder = F.col("_position") > 0
    is_imputed = is_placeholder & (F.col("_length") <= max_gap_rows)

    def build_output_column(name: str) -> Column:
        if name in series.day:
            return F.col(name)
        observed = F.when(~is_placeholder, F.col(name))
        if name == series.time:
            return observed.otherwise(_missing_time(series)).alias(name)
        if name in series.measures:
            return observed.when(is_imputed, F.col(name)).alias(name)
        return observed.alias(name)

    def fill_gaps(df: DataFrame) -> DataFrame:
        positions = F.explode(F.sequence(F.lit(0), "_length"))
        exploded = _with_following_gap(df, series).withColumn("_position", positions)
        return exploded.select(
            *map(build_output_column, df.columns),
            is_placeholder.alias("is_missing_row"),
            is_imputed.alias("is_imputed"),
        )

    def fill_gaps_from_boundaries(df: DataFrame) -> DataFrame:
        placeholders = fill_gaps(_reduce_to_gap_boundaries(df, series)).filter(
            "is_missing_row"
        )
        readings = df.withColumns(
            {"is_missing_row": F.lit(False), "is_imputed": F.lit(False)}
        )
        return readings.unionByName(placeholders, allowMissingColumns=True)

    return skew.route_by_skew(rows, series.unit, fill_gaps, fill_gaps_from_boundaries)
