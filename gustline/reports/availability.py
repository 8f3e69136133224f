"""Data availability reports: reporting gaps and their causes, completeness and outages."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.clock import hours_between, step_start
from gustline.operators import skew
from gustline.operators.gaps import missing_between_readings
from gustline.operators.ordered import find_runs
from gustline.operators.series import Series
from gustline.plans import silver
from gustline.schema import HOURLY, TURBINE_DAY
from gustline.scratch import materialize

HOUR = timedelta(hours=1)


def missing_interval_causes(survivors: DataFrame) -> DataFrame:
    """Classify why each missing hour has no valid reading.

    The cause is `quarantined`, `other_group` (in another farm's file), `off_grid` (timestamp off
    by less than half an hour) or `not_received`.
    """
    missing_df = missing_between_readings(silver.filter_valid(survivors), HOURLY)
    # A valid reading at a missing timestamp can only come from another farm's file.
    causes_df = survivors.select(
        "turbine_id",
        F.col("timestamp").alias("missing_timestamp"),
        F.when(silver.is_valid(), "other_group")
        .otherwise("quarantined")
        .alias("cause"),
    )
    hours_to_nearest = F.least(
        hours_between("previous_ts", "missing_timestamp"),
        hours_between("missing_timestamp", "next_ts"),
    )
    cause = F.coalesce(
        "cause", F.when(hours_to_nearest < 0.5, "off_grid"), F.lit("not_received")
    )
    joined_df = missing_df.join(causes_df, ["turbine_id", "missing_timestamp"], "left")
    return joined_df.select(*TURBINE_DAY, "missing_timestamp", cause.alias("cause"))


def reporting_gaps(
    valid: DataFrame, longer_than: timedelta = timedelta(minutes=90)
) -> DataFrame:
    """Find each turbine's reporting gaps, including gaps over midnight that the daily grid misses.

    A qualifying gap cannot fit inside a time bucket of length `longer_than`, so each bucket is
    pre-aggregated to its first and last timestamp.
    """
    buckets_df = valid.groupBy("turbine_id", step_start("timestamp", longer_than)).agg(
        F.min("timestamp").alias("gap_end"), F.max("timestamp").alias("last_ts")
    )
    previous_ts = F.lag("last_ts").over(
        Window.partitionBy("turbine_id").orderBy("gap_end")
    )
    gaps_df = buckets_df.select("turbine_id", previous_ts.alias("gap_start"), "gap_end")
    return gaps_df.filter(
        F.col("gap_end") > F.col("gap_start") + longer_than
    ).withColumns(
        {
            "gap_hours": hours_between("gap_start", "gap_end"),
            "whole_days_missing": F.greatest(
                F.datediff("gap_end", "gap_start") - 1, F.lit(0)
            ),
        }
    )


def _build_service_days(valid: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Build one row per registered turbine and in-service date.

    `hours` is a bitmask with bit h set if the turbine reported in hour h. Only dates on which at
    least one turbine has a valid reading are included.
    """
    hours_bitmask = F.expr("bit_or(shiftleft(1, hour(timestamp)))").alias("hours")
    reported_df = materialize(valid.groupBy("turbine_id", "date").agg(hours_bitmask))
    date = F.col("date")
    expected_df = (
        registry_df.withColumn(
            "calendar", reported_df.agg(F.collect_set("date")).scalar()
        )
        .withColumn("date", F.explode("calendar"))
        .filter(
            date.between(
                F.coalesce("commissioned_on", date), F.coalesce("retired_on", date)
            )
        )
    )
    return expected_df.join(reported_df, ["turbine_id", "date"], "left").select(
        "turbine_id", "date", "data_group", F.coalesce("hours", F.lit(0)).alias("hours")
    )


def compute_daily_completeness(valid: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Compute hourly coverage per in-service turbine and day, including days with no readings."""
    covered_hours = F.bit_count("hours")
    metrics = {"covered_hours": covered_hours, "completeness": covered_hours / 24}
    return _build_service_days(valid, registry_df).withColumns(metrics).drop("hours")


def find_farm_outage_hours(
    valid: DataFrame, registry_df: DataFrame, min_turbines: int = 3
) -> DataFrame:
    """Find hours in which fewer than half of a farm's in-service turbines reported.

    `silent_count` is the number of turbines that did not report.
    """
    hourly_counts = [F.sum(F.getbit("hours", F.lit(hour))) for hour in range(24)]
    farm_days_df = (
        _build_service_days(valid, registry_df.filter(F.col("data_group").isNotNull()))
        .groupBy("data_group", "date")
        .agg(F.count("*").alias("units"), F.array(*hourly_counts).alias("per_hour"))
        .filter(F.col("units") >= min_turbines)
    )
    farm_hours_df = farm_days_df.select(
        "*", F.posexplode("per_hour").alias("hour", "reporting")
    )
    return farm_hours_df.filter(2 * F.col("reporting") < F.col("units")).select(
        "data_group",
        (F.col("date").cast("timestamp") + F.col("hour") * F.lit(HOUR)).alias(
            "hour_start"
        ),
        (F.col("units") - F.col("reporting")).alias("silent_count"),
    )


def detect_farm_outages(
    valid: DataFrame, registry_df: DataFrame, min_turbines: int = 3
) -> DataFrame:
    """Detect periods in which fewer than half of a farm's turbines reported.

    These suggest an ingestion failure rather than a sensor fault.
    """
    outage_hours_df = find_farm_outage_hours(
        valid, registry_df, min_turbines
    ).withColumn("is_down", F.lit(True))
    incidents_df = find_runs(
        skew.mark_unskewed(outage_hours_df, "data_group"),
        Series(keys=("data_group",), time="hour_start"),
        "is_down",
        max_pause=HOUR,
        peaks=["silent_count"],
    )
    return incidents_df.select(
        "data_group",
        F.col("first_ts").alias("started_at"),
        (F.col("last_ts") + HOUR).alias("ended_at"),
        F.col("length").alias("hour_count"),
        F.col("silent_count").alias("max_silent_count"),
    )
