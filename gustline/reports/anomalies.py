"""Power anomaly detection against power curves, trailing baselines, peers and daily statistics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.clock import week_start
from gustline.functions.stats import TOLERANCE
from gustline.operators import skew
from gustline.operators.clipping import sigma_clip
from gustline.operators.ordered import find_runs
from gustline.operators.robust import prepare_median
from gustline.schema import HOURLY, TURBINE_DAY
from gustline.scratch import materialize


def power_curve_anomalies(
    assessed: DataFrame, share_of_rating: float = 0.2
) -> DataFrame:
    """Find readings far `under` or `over` the manufacturer's power curve.

    `assessed` is the output of `fleet.with_expected_power`.
    """
    residual = F.col("power_output") - F.col("expected_power")
    anomalies_df = assessed.filter(
        F.abs(residual) > share_of_rating * F.col("rated_power") + TOLERANCE
    )
    return anomalies_df.select(
        *HOURLY.keys,
        "timestamp",
        "model_id",
        "wind_speed",
        "power_output",
        "expected_power",
        F.when(residual < 0, "under").otherwise("over").alias("kind"),
    )


def _compute_trailing_baselines(
    valid: DataFrame, days: int, min_readings: int
) -> DataFrame:
    """Compute power statistics over the days before each turbine-day by pooling daily moments."""
    daily_df = valid.groupBy(TURBINE_DAY).agg(
        F.count("*").alias("n"),
        F.avg("power_output").alias("mean"),
        F.var_pop("power_output").alias("variance"),
        F.min("power_output").alias("lowest"),
        F.max("power_output").alias("highest"),
    )
    window = Window.partitionBy(*HOURLY.keys).orderBy("day_no").rangeBetween(-days, -1)
    pooled_df = daily_df.withColumn("day_no", F.unix_date("date")).select(
        *TURBINE_DAY,
        F.sum("n").over(window).alias("baseline_count"),
        (F.sum(F.expr("n * mean")).over(window) / F.sum("n").over(window)).alias(
            "baseline_avg"
        ),
        (F.min("lowest").over(window) < F.max("highest").over(window)).alias("varies"),
        F.collect_list(F.struct("n", "mean", "variance")).over(window).alias("days"),
    )

    def add_squared_deviations(acc: Column, day: Column) -> Column:
        return acc + day["n"] * (
            day["variance"] + (day["mean"] - F.col("baseline_avg")) ** 2
        )

    std = F.sqrt(
        F.aggregate("days", F.lit(0.0), add_squared_deviations)
        / (F.col("baseline_count") - 1)
    )
    has_baseline = F.col("varies") & (F.col("baseline_count") >= min_readings)
    return pooled_df.filter(has_baseline).select(
        *TURBINE_DAY,
        "baseline_count",
        "baseline_avg",
        F.when(has_baseline, std).alias("baseline_std"),
    )


def trailing_baseline_anomalies(
    valid: DataFrame, days: int = 7, min_readings: int = 24, sigmas: float = 2.0
) -> DataFrame:
    """Find readings far from their turbine's mean over the previous `days` days.

    The baseline excludes the current day, so days that are anomalous throughout are detected too.
    """

    def detect_anomalies(readings_df: DataFrame) -> DataFrame:
        baselines_df = _compute_trailing_baselines(readings_df, days, min_readings)
        joined_df = skew.join_lookup(
            readings_df, baselines_df, "turbine_id", on=TURBINE_DAY
        )
        deviation = F.abs(F.col("power_output") - F.col("baseline_avg"))
        return joined_df.filter(
            deviation > sigmas * F.col("baseline_std") + TOLERANCE
        ).drop("date")

    return skew.apply_with_skew_split(
        valid.select(*TURBINE_DAY, "timestamp", "power_output"),
        "turbine_id",
        detect_anomalies,
    )


def detect_peer_anomalies(
    hourly_df: DataFrame,
    turbines_df: DataFrame,
    max_difference: float = 0.3,
    min_turbines: int = 3,
) -> DataFrame:
    """Find hours in which a turbine's load factor is far from its farm's median."""
    joined_df = hourly_df.join(
        turbines_df.select("turbine_id", "rated_power"), "turbine_id"
    )
    load_factor = (F.col("avg_power") / F.col("rated_power")).alias("load_factor")
    load_factors_df = materialize(
        joined_df.select(*HOURLY.keys, "hour_start", load_factor)
    )
    farm_hour_keys = ["data_group", "hour_start"]

    def add_peer_stats(df: DataFrame) -> DataFrame:
        return skew.with_group_values(
            prepare_median(
                df, "data_group", farm_hour_keys, "load_factor", "central_load"
            ),
            "data_group",
            farm_hour_keys,
            median_load_factor=F.median("central_load"),
            turbine_count=F.count("*"),
        ).drop("central_load")

    difference = F.abs(F.col("load_factor") - F.col("median_load_factor"))
    return skew.apply_with_skew_split(
        load_factors_df, "data_group", add_peer_stats
    ).filter(
        (F.col("turbine_count") >= min_turbines)
        & (difference > max_difference + TOLERANCE)
    )


def merge_anomaly_episodes(
    flagged_df: DataFrame, max_gap: timedelta = timedelta(minutes=90)
) -> DataFrame:
    """Merge consecutive anomalies into episodes so that each event is investigated only once."""
    deviation = F.abs(F.col("power_output") - F.col("avg_power"))
    runs_df = find_runs(
        flagged_df.withColumn("max_deviation", deviation),
        HOURLY,
        "is_anomaly",
        max_gap,
        peaks=["max_deviation"],
    )
    return runs_df.filter("is_anomaly").select(
        *HOURLY.keys,
        "first_ts",
        "last_ts",
        F.col("length").alias("anomaly_count"),
        "max_deviation",
    )


def rank_turbines_by_week(daily_summary_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` turbines by anomaly rate for each farm and week."""
    week = week_start("date").alias("week_start")
    weekly_df = daily_summary_df.groupBy("data_group", week, "turbine_id").agg(
        F.sum("anomaly_count").alias("anomaly_count"),
        F.sum("reading_count").alias("reading_count"),
        (F.sum("anomaly_count") / F.sum("reading_count")).alias("anomaly_rate"),
    )
    rank_window = Window.partitionBy("data_group", "week_start").orderBy(
        F.desc("anomaly_rate"), "turbine_id"
    )
    ranked_df = weekly_df.filter(F.col("anomaly_count") > 0).select(
        "data_group",
        "week_start",
        F.row_number().over(rank_window).alias("rank_no"),
        "turbine_id",
        "anomaly_count",
        "reading_count",
        "anomaly_rate",
    )
    return ranked_df.filter(F.col("rank_no") <= top_n)


def clipped_baselines(valid: DataFrame) -> DataFrame:
    """Compute power statistics per turbine and day after iterative sigma clipping.

    A large outlier inflates the standard deviation and masks smaller ones, which later iterations
    remove.
    """
    clipped_df = sigma_clip(valid, "turbine_id", TURBINE_DAY, "power_output")
    return clipped_df.withColumnsRenamed({"avg": "avg_power", "std": "std_power"})
