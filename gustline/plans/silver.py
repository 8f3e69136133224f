"""Silver layer: typed and deduplicated readings, split into valid and quarantined rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.parsing import empty_to_null, parse_number, parse_timestamp
from gustline.operators import gaps, skew
from gustline.operators.dedup import deduplicate
from gustline.operators.expectations import (
    Rule,
    expect_or_drop,
    first_failure,
    passes_all,
)
from gustline.operators.series import Series
from gustline.schema import (
    HOURLY,
    MAX_FILL_GAP,
    MAX_DIRECTION,
    MAX_POWER,
    MAX_SPEED,
    MEASURES,
    READING_KEY,
)

# Data quality rules that a valid reading must pass. Failures are counted by rule name.
RULES = [
    Rule("valid_timestamp", "timestamp IS NOT NULL"),
    Rule("valid_turbine_id", "turbine_id IS NOT NULL"),
    Rule("valid_wind_speed_range", f"wind_speed BETWEEN 0 AND {MAX_SPEED}"),
    Rule("valid_wind_direction_range", f"wind_direction BETWEEN 0 AND {MAX_DIRECTION}"),
    Rule("valid_power_output_range", f"power_output BETWEEN 0 AND {MAX_POWER}"),
]

# Quarantine reasons in order of precedence. A reason applies when its condition fails.
QUARANTINE_RULES = [
    Rule("missing_timestamp", "timestamp IS NOT NULL"),
    Rule("missing_turbine_id", "turbine_id IS NOT NULL"),
    Rule("missing_wind_speed", "wind_speed IS NOT NULL"),
    Rule("missing_wind_direction", "wind_direction IS NOT NULL"),
    Rule("missing_power_output", "power_output IS NOT NULL"),
    Rule("negative_wind_speed", "wind_speed >= 0"),
    Rule("wind_speed_out_of_range", f"wind_speed <= {MAX_SPEED}"),
    Rule("negative_wind_direction", "wind_direction >= 0"),
    Rule("wind_direction_out_of_range", f"wind_direction <= {MAX_DIRECTION}"),
    Rule("negative_power_output", "power_output >= 0"),
    Rule("power_output_out_of_range", f"power_output <= {MAX_POWER}"),
]

# Deduplication keeps the first row when sorted by these columns, ascending with nulls last.
DEDUP_ORDER = [*MEASURES, "data_group", "source_file"]
# `date` is derived from `timestamp`. Including it lets deduplication reuse a shuffle by turbine
# and date.
DATED_KEY = ["turbine_id", "date", "timestamp"]


def _normalize_turbine_id(bronze: DataFrame) -> DataFrame:
    return bronze.withColumn("turbine_id", empty_to_null("turbine_id"))


def _with_parsed_timestamp(bronze: DataFrame) -> DataFrame:
    return with_date(bronze.withColumn("timestamp", parse_timestamp("timestamp")))


def _with_parsed_measures(bronze: DataFrame) -> DataFrame:
    return bronze.withColumns({name: parse_number(name) for name in MEASURES})


def _with_parsed_values(bronze: DataFrame) -> DataFrame:
    return _with_parsed_measures(_with_parsed_timestamp(bronze))


def standardize(bronze: DataFrame) -> DataFrame:
    """Parse the five fields and add `date`. Malformed values become null; other columns are kept."""
    return _with_parsed_values(_normalize_turbine_id(bronze))


def standardize_per_turbine(bronze: DataFrame, then: skew.Transform) -> DataFrame:
    """Apply `standardize` and the per-turbine transform `then` with a single shuffle.

    Parsing is the most expensive step, so it runs after the shuffle, where it is spread evenly
    across the cluster regardless of the number and size of the input files.
    """
    return skew.apply_colocated(
        _normalize_turbine_id(bronze),
        "turbine_id",
        lambda df: then(_with_parsed_values(df)),
    )


def with_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn("date", F.col("timestamp").cast("date"))


def deduplicate_readings(
    typed_rows: DataFrame,
    tiebreakers: Sequence[Column] = (),
    merge_nulls: bool = False,
    key: Sequence[str] = READING_KEY,
) -> DataFrame:
    """Keep one row per turbine and timestamp across all farms' files. Runs before validation."""
    order_by = [*map(F.asc_nulls_last, DEDUP_ORDER), *tiebreakers]
    return deduplicate(typed_rows, key, order_by, merge_nulls)


def deduplicate_by_date(
    typed_rows: DataFrame, tiebreakers: Sequence[Column] = ()
) -> DataFrame:
    """Apply `deduplicate_readings` and partition by date with a single shuffle."""

    def deduplicate_subset(df: DataFrame, *extra_keys: str) -> DataFrame:
        return deduplicate_readings(df, tiebreakers, key=[*DATED_KEY, *extra_keys])

    return skew.repartition_by_date_counts(
        skew.annotate_hot_keys(typed_rows, "turbine_id"),
        "turbine_id",
        deduplicate_subset,
    )


def deduplicate_by_arrival(samples: DataFrame) -> DataFrame:
    """Deduplicate redelivered samples, keeping the first received per turbine and timestamp."""
    return deduplicate(samples, READING_KEY, [F.asc("received_at"), F.asc("sample_id")])


def survivors(bronze: DataFrame, then: skew.Transform = skew.unchanged) -> DataFrame:
    """Return typed, deduplicated readings, including invalid ones.

    Prefer passing further per-turbine steps as `then`. This is equivalent to applying them to the
    result, but avoids splitting the hot turbines out of the input a second time.
    """
    return standardize_per_turbine(
        bronze, lambda typed_rows: then(deduplicate_readings(typed_rows))
    )


def standardize_and_deduplicate_by_date(
    bronze: DataFrame, then: skew.Transform = skew.unchanged, weight: int = 1
) -> DataFrame:
    """Like `survivors`, but partition by date in the same shuffle.

    `then` must process each turbine and day independently.
    """

    def transform(df: DataFrame) -> DataFrame:
        return then(deduplicate_readings(_with_parsed_measures(df), key=DATED_KEY))

    return skew.by_date(
        _with_parsed_timestamp(_normalize_turbine_id(bronze)),
        "turbine_id",
        transform,
        weight,
    )


def trusted(bronze: DataFrame, then: skew.Transform = skew.unchanged) -> DataFrame:
    """Return the valid, deduplicated readings.

    Rows with a null key are invalid, so deduplication need not preserve them. Rows with a null
    turbine ID are dropped before the shuffle, which would otherwise send them all to one task.
    """
    rows_with_id = bronze.filter(empty_to_null("turbine_id").isNotNull())
    return standardize_per_turbine(
        rows_with_id,
        lambda typed_rows: then(
            filter_valid(deduplicate_readings(typed_rows, merge_nulls=True))
        ),
    )


def is_valid(extra_rules: Sequence[Rule] = ()) -> Column:
    """Return a predicate for rows that pass the built-in rules and a site's `extra_rules`."""
    return passes_all([*RULES, *extra_rules])


def quarantine_reason(extra_rules: Sequence[Rule] = ()) -> Column:
    """Return a row's quarantine reason, or null if it is valid. NaN counts as above the range.

    If no reason in `QUARANTINE_RULES` applies, the alphabetically first failed rule name is used.
    """
    return first_failure(
        [*QUARANTINE_RULES, *sorted([*RULES, *extra_rules], key=lambda rule: rule.name)]
    )


def filter_valid(rows: DataFrame, extra_rules: Sequence[Rule] = ()) -> DataFrame:
    """Return the typed rows that pass every rule."""
    return expect_or_drop(rows, [*RULES, *extra_rules])


def filter_quarantined(rows: DataFrame, extra_rules: Sequence[Rule] = ()) -> DataFrame:
    """Return exactly the typed rows that `filter_valid` drops, with their `quarantine_reason`."""
    return rows.filter(~is_valid(extra_rules)).withColumn(
        "quarantine_reason", quarantine_reason(extra_rules)
    )


def imputed(
    valid_rows: DataFrame, series: Series = HOURLY, max_gap_rows: int | None = None
) -> DataFrame:
    """Add a placeholder row per missing timestamp, filling gaps of up to three hours by default."""
    if max_gap_rows is None:
        max_gap_rows = MAX_FILL_GAP // series.step
    return gaps.impute(valid_rows, series, max_gap_rows)
