"""Reports on turbine power production and wind conditions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.clock import hour_start, month_start
from gustline.functions.curves import round_to_nearest_half
from gustline.functions.stats import circular_mean, sample_std
from gustline.operators.robust import huber_slope, prepare_median
from gustline.reports import fleet
from gustline.schema import HOURLY


def hourly_means(valid: DataFrame) -> DataFrame:
    """Average per turbine and clock hour, so high-frequency and off-grid loggers get equal weight."""
    return valid.groupBy(*HOURLY.keys, hour_start("timestamp").alias("hour_start")).agg(
        F.count("*").alias("reading_count"),
        F.avg("wind_speed").alias("avg_wind_speed"),
        circular_mean("wind_direction").alias("avg_wind_direction"),
        F.avg("power_output").alias("avg_power"),
    )


def compute_energy_rollup(hourly: DataFrame, turbines: DataFrame) -> DataFrame:
    """Compute monthly energy and capacity factor at turbine, farm and fleet level.

    An hour averaging x MW contributes x MWh. The capacity factor excludes turbines with unknown
    rated power.
    """
    monthly_df = hourly.groupBy(
        month_start("hour_start").alias("month"), *HOURLY.keys
    ).agg(F.count("*").alias("hours"), F.sum("avg_power").alias("energy"))
    enriched_df = monthly_df.join(
        turbines.select("turbine_id", "rated_power"), "turbine_id", "left"
    )
    keys = ["month", *HOURLY.keys]
    rated_energy = F.sum(F.when(F.col("rated_power").isNotNull(), F.col("energy")))
    level = (
        F.when(F.grouping("data_group") == 1, "fleet")
        .when(F.grouping("turbine_id") == 1, "group")
        .otherwise("turbine")
    )
    totals_df = enriched_df.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        level.alias("level"),
        F.sum("hours").alias("hour_count"),
        F.sum("energy").alias("energy_mwh"),
        (rated_energy / F.sum(F.col("rated_power") * F.col("hours"))).alias(
            "capacity_factor"
        ),
    )
    return totals_df.select(
        "level", *keys, "hour_count", "energy_mwh", "capacity_factor"
    )


def summarize_by_local_day(valid: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute power statistics per turbine and local date. DST changes give 23- or 25-hour days."""
    local_date = fleet.local_date(F.col("timestamp"), F.col("time_zone")).alias(
        "local_date"
    )
    daily_groups = fleet.with_time_zone(valid, registry).groupBy(
        *HOURLY.keys, local_date, "time_zone"
    )
    return daily_groups.agg(
        F.min("power_output").alias("min_power"),
        F.max("power_output").alias("max_power"),
        F.avg("power_output").alias("avg_power"),
        sample_std("power_output").alias("std_power"),
        F.count("*").alias("reading_count"),
    )


def wind_rose(valid: DataFrame) -> DataFrame:
    """Bin each farm's readings by 30-degree sector (0 is centred on north) and 5 m/s speed band."""
    # Bin edges are integers, so flooring first keeps values just below an edge in the correct bin.
    sector = F.floor((F.floor("wind_direction") + 15) / 30) % 12
    speed_from = F.floor(F.floor("wind_speed") / 5) * 5
    bins_df = valid.groupBy(
        "data_group",
        sector.cast("int").alias("sector"),
        speed_from.cast("int").alias("speed_from"),
    ).agg(F.count("*").alias("reading_count"), F.avg("power_output").alias("avg_power"))
    share = F.col("reading_count") / F.sum("reading_count").over(
        Window.partitionBy("data_group")
    )
    return bins_df.select(
        "data_group",
        "sector",
        "speed_from",
        "reading_count",
        share.alias("share"),
        "avg_power",
    )


def measured_power_curve(valid: DataFrame) -> DataFrame:
    """Aggregate each turbine's observed power by 0.5 m/s wind speed bin, with an exact median."""
    group_cols = ["turbine_id", "speed_bin"]
    binned_df = valid.select(
        "turbine_id",
        round_to_nearest_half(F.col("wind_speed")).alias("speed_bin"),
        "wind_speed",
        "power_output",
    )
    prepared_df = prepare_median(
        binned_df, "turbine_id", group_cols, "power_output", "central_power"
    )
    return prepared_df.groupBy(group_cols).agg(
        F.count("*").alias("reading_count"),
        F.avg("wind_speed").alias("avg_wind_speed"),
        F.avg("power_output").alias("avg_power"),
        F.median("central_power").alias("median_power"),
        sample_std("power_output").alias("std_power"),
    )


def performance_factors(assessed: DataFrame, min_readings: int = 24) -> DataFrame:
    """Estimate each turbine's typical output as a fraction of the manufacturer's power curve.

    `assessed` comes from `fleet.with_expected_power`. The Huber loss is linear for residuals beyond
    5% of rated power, which makes the estimate robust to stops and spikes.
    """
    producing_df = assessed.filter(F.col("expected_power") > 0)
    fitted_df = huber_slope(
        producing_df,
        "turbine_id",
        x=F.col("expected_power"),
        y=F.col("power_output"),
        delta=0.05 * F.col("rated_power"),
    )
    return fitted_df.filter(F.col("row_count") >= min_readings).select(
        "turbine_id",
        F.col("row_count").alias("reading_count"),
        F.col("slope").alias("performance_factor"),
    )
