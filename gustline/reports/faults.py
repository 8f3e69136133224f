"""Reports that join telemetry with faults logged by maintenance crews."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.clock import hour_start, month_start
from gustline.operators import skew
from gustline.operators.intervals import interval_totals, mark_covered
from gustline.schema import BY_TURBINE, READING_KEY
from gustline.scratch import materialize

MECHANICAL_FAULTS = ["gearbox", "converter", "pitch"]
FAULT_KINDS = [*MECHANICAL_FAULTS, "icing", "grid", "service", "sensor"]
# Decimal sums are exact, so subtracting two running totals loses no precision.
_MW_DECIMAL_TYPE = "decimal(18, 15)"


def normalize_fault_type() -> Column:
    """Trim and lowercase `fault_type`, which crews enter inconsistently."""
    return F.lower(F.trim("fault_type"))


def flag_active_faults(
    rows: DataFrame, faults: DataFrame, **flags: Column
) -> DataFrame:
    """Add a column per flag indicating whether a matching fault was active at the row's time."""
    return mark_covered(rows, faults, BY_TURBINE, "started_at", "ended_at", flags)


def _sum_over_fault_intervals(
    faults: DataFrame, rows: DataFrame, **metrics: Column
) -> DataFrame:
    return interval_totals(
        faults, rows, BY_TURBINE, "fault_id", "started_at", "ended_at", metrics
    )


def summarize_fault_impact(faults: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Compute mean power and valid, quarantined, missing and anomalous reading counts per fault.

    `ledger_df` is the output of `gold.ledger`. A reading in overlapping faults counts for each.
    """
    is_quarantined = F.col("quarantine_reason").isNotNull()
    is_valid = ~(is_quarantined | F.col("is_missing_row"))
    count_conditions = {
        "valid_count": is_valid,
        "quarantine_count": is_quarantined,
        "missing_count": F.col("is_missing_row"),
        "anomaly_count": F.col("is_anomaly"),
    }
    totals_df = _sum_over_fault_intervals(
        faults,
        ledger_df.dropna(subset=READING_KEY),
        **{name: condition.cast("int") for name, condition in count_conditions.items()},
        power=F.when(is_valid, F.col("power_output")).cast(_MW_DECIMAL_TYPE),
    )
    avg_power = F.try_divide(F.col("power").cast("double"), "valid_count")
    return totals_df.select(
        "fault_id", "turbine_id", *count_conditions, avg_power.alias("avg_power")
    )


def _explode_fault_hours(faults: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Explode each fault into one row per clock hour it overlaps, on dates that have readings.

    `timestamp` is the earliest time in that hour at which the fault is active.
    """
    dates = F.collect_set(F.to_date("timestamp")).alias("dates")
    calendar = readings_df.agg(
        F.struct(dates, F.max("timestamp").alias("last"))
    ).scalar()
    last_active_ts = F.least(
        F.col("ended_at") - timedelta(microseconds=1), F.col("calendar.last")
    )
    with_calendar_df = faults.dropna(subset="turbine_id").withColumn(
        "calendar", calendar
    )
    fault_days_df = with_calendar_df.filter(
        F.col("started_at") <= last_active_ts
    ).withColumn("date", F.explode("calendar.dates"))
    day_start = F.col("date").cast("timestamp")
    one_hour = timedelta(hours=1)
    bounds = F.greatest(day_start, hour_start("started_at")), F.least(
        day_start + 23 * one_hour, last_active_ts
    )
    fault_hours_df = fault_days_df.filter(bounds[0] <= bounds[1]).withColumn(
        "hour", F.explode(F.sequence(*bounds, F.lit(one_hour)))
    )
    return fault_hours_df.select(
        "turbine_id", F.greatest("hour", "started_at").alias("timestamp")
    )


def compute_lost_energy(expected_power_df: DataFrame, faults: DataFrame) -> DataFrame:
    """Compute energy lost against the manufacturer's power curve per turbine, month and cause.

    `expected_power_df` is the output of `fleet.with_expected_power`. Readings within a clock hour
    are weighted equally. A reading in overlapping faults is attributed to the first matching type
    in `FAULT_KINDS`, falling back to `other`. A fault with no end time extends to the fleet's
    latest reading. Time covered only by such faults is reported separately under `fault_is_open`,
    because a crew may have forgotten to close them.

    `unassessed_hours` counts fault hours with no usable reading, for which the loss is unknown.
    Each is attributed to the earliest active cause in that hour. As in the availability reports,
    only dates on which at least one turbine has a reading are included.
    """
    shortfall = F.greatest(F.col("expected_power") - F.col("power_output"), F.lit(0.0))
    readings_df = materialize(
        expected_power_df.select(*READING_KEY, shortfall.alias("shortfall"))
    )
    fault_hours_df = materialize(_explode_fault_hours(faults, readings_df))
    cause_conditions = {
        **{kind: normalize_fault_type() == kind for kind in FAULT_KINDS},
        "other": F.lit(True),
    }
    combined_df = skew.union("turbine_id", readings_df, fault_hours_df)
    flags = {**cause_conditions, "is_closed": F.col("ended_at").isNotNull()}
    return mark_covered(
        combined_df,
        faults,
        BY_TURBINE,
        "started_at",
        "ended_at",
        flags,
        _aggregate_monthly_loss,
    )


def _aggregate_monthly_loss(moments: DataFrame) -> DataFrame:
    """Aggregate readings and fault hours flagged by `compute_lost_energy` into monthly totals."""
    causes = [*FAULT_KINDS, "other"]
    cause = F.coalesce(
        *[F.when(F.col(name), name) for name in causes], F.lit("none_logged")
    )
    hourly_df = moments.groupBy(
        "turbine_id",
        hour_start("timestamp").alias("hour"),
        cause.alias("cause"),
        F.expr("other AND NOT is_closed").alias("fault_is_open"),
    ).agg(
        F.count("shortfall").alias("readings"),
        F.coalesce(F.avg("shortfall"), F.lit(0.0)).alias("shortfall"),
        F.min("timestamp").alias("first"),
    )
    hour_window = Window.partitionBy("turbine_id", "hour")
    share = F.try_divide("readings", F.sum("readings").over(hour_window))
    is_unassessed = share.isNull() & (
        F.col("first") == F.min("first").over(hour_window)
    )
    return (
        hourly_df.withColumns(
            {"share": F.coalesce(share, F.lit(0.0)), "is_unassessed": is_unassessed}
        )
        .filter("share > 0 OR is_unassessed")
        .groupBy(
            "turbine_id", month_start("hour").alias("month"), "cause", "fault_is_open"
        )
        .agg(
            F.sum("share").alias("hours"),
            F.sum(F.expr("share * shortfall")).alias("lost_mwh"),
            F.count_if("is_unassessed").alias("unassessed_hours"),
        )
    )
