"""Cross-validate a turbine's two loggers to detect incorrect values that look plausible."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import to_micros
from gustline.operators import skew
from gustline.operators.ordered import with_running_columns
from gustline.schema import BY_TURBINE, MAX_DIRECTION, MEASURES, READING_KEY
from gustline.scratch import materialize


def with_nearest_sample(
    readings: DataFrame, samples: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Add `partner`, the same turbine's nearest sample within `tolerance`, or null if none exists.

    Ties go to the earlier sample. This as-of join unions both inputs, then forward- and
    backward-fills the samples, avoiding the row explosion of a range join on high-frequency data.
    """
    time_micros = F.unix_micros("timestamp")
    sample = F.col("sample")
    combined_df = readings.unionByName(
        samples.select(
            *READING_KEY, F.struct(time_micros.alias("time"), *MEASURES).alias("sample")
        ),
        allowMissingColumns=True,
    )

    def with_adjacent_samples(df: DataFrame) -> DataFrame:
        df = with_running_columns(df, BY_TURBINE, latest={"earlier": sample})
        df = df.withColumn("reversed", F.timestamp_micros(-time_micros))
        return with_running_columns(
            df, replace(BY_TURBINE, time="reversed"), latest={"later": sample}
        )

    df = skew.annotate_hot_keys(materialize(combined_df), "turbine_id")
    df = skew.apply_with_skew_split(df, "turbine_id", with_adjacent_samples)
    prev_gap = time_micros - F.col("earlier.time")
    next_gap = F.col("later.time") - time_micros
    nearest = F.when(
        prev_gap == F.least(prev_gap, next_gap), F.col("earlier")
    ).otherwise(F.col("later"))
    matched_sample = F.when(
        F.least(prev_gap, next_gap) <= to_micros(tolerance), nearest
    )
    return df.filter(sample.isNull()).select(
        *readings.columns, matched_sample.alias("partner")
    )


def compare_with_samples(
    readings: DataFrame, samples: DataFrame, tolerance: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Compute mean absolute differences between valid readings and their nearest valid samples.

    Returns one row per turbine and date, omitting days with no matched pairs. Wind directions are
    compared by shortest angular distance.
    """

    def abs_diff(measure: str) -> Column:
        return F.abs(F.col(measure) - F.col("partner")[measure])

    paired_df = with_nearest_sample(
        readings.select(*READING_KEY, "date", *MEASURES), samples, tolerance
    )
    angular_diff = F.least(
        abs_diff("wind_direction"), MAX_DIRECTION - abs_diff("wind_direction")
    )
    daily_df = paired_df.groupBy("turbine_id", "date").agg(
        F.count("*").alias("reading_count"),
        F.count("partner").alias("pair_count"),
        F.avg(F.when(F.isnotnull("partner"), F.col("power_output"))).alias(
            "avg_reading_power"
        ),
        F.avg("partner.power_output").alias("avg_sample_power"),
        F.avg(abs_diff("power_output")).alias("power_difference"),
        F.avg(abs_diff("wind_speed")).alias("speed_difference"),
        F.avg(angular_diff).alias("direction_difference"),
    )
    return daily_df.filter("pair_count > 0")
