"""Data quality reports: quarantined records, stuck sensors, alerts and imputation impact."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.clock import hours_between, phase
from gustline.functions.parsing import normalize_text
from gustline.operators import skew
from gustline.operators.ordered import find_runs
from gustline.operators.outliers import SigmaRule
from gustline.operators.series import Series
from gustline.plans import gold
from gustline.schema import HOURLY, MEASURES, TURBINE_DAY
from gustline.sources.warehouse import Table

ALERTS = Table(
    "gold_quality_alerts",
    "Farm days with too many rejected or missing readings, or a sudden drop in volume.",
    by_date=False,
)

QUANTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}


@dataclass(frozen=True)
class AlertThresholds:
    """Data quality alert thresholds. A value exactly at a threshold does not trigger an alert."""

    max_quarantine_share: float = 0.05
    max_missing_share: float = 0.1
    min_share_of_previous_day: float = 0.5


def build_quality_alerts(
    quality: DataFrame, thresholds: AlertThresholds = AlertThresholds()
) -> DataFrame:
    """Return one row per farm, date and alert triggered by the stored daily quality summary.

    If a farm has no row for a date on which other farms reported, its volume is treated as having
    dropped to 0.
    """
    daily_df = quality.filter(F.col("date").isNotNull())
    valid_count = F.col("valid_record_count")
    rejected_count = F.col("quarantine_record_count")
    missing_count = F.col("missing_interval_count")
    previous_day_df = daily_df.select(
        "data_group",
        F.date_add("date", 1).alias("date"),
        valid_count.alias("previous_count"),
    ).filter(
        F.array_contains(daily_df.agg(F.collect_set("date")).scalar(), F.col("date"))
    )

    rejected_share = F.try_divide(rejected_count, valid_count + rejected_count)
    missing_share = F.try_divide(missing_count, valid_count + missing_count)
    volume_ratio = F.try_divide(F.coalesce(valid_count, F.lit(0)), "previous_count")
    alert_metrics = {
        "high_quarantine": F.when(
            rejected_share > thresholds.max_quarantine_share, rejected_share
        ),
        "high_missing": F.when(
            missing_share > thresholds.max_missing_share, missing_share
        ),
        "volume_drop": F.when(
            volume_ratio < thresholds.min_share_of_previous_day, volume_ratio
        ),
    }
    return (
        daily_df.join(previous_day_df, ["data_group", "date"], "full")
        .withColumns(alert_metrics)
        .unpivot(["data_group", "date"], list(alert_metrics), "alert", "metric")
        .filter(F.col("metric").isNotNull())
    )


def count_quarantine_reasons(quarantined: DataFrame) -> DataFrame:
    """Count quarantined records by farm, date and reason.

    Many turbines affected at once suggests an upstream problem.
    """
    return quarantined.groupBy("data_group", "date", "quarantine_reason").agg(
        F.count("*").alias("record_count"),
        F.count_distinct("turbine_id").alias("turbine_count"),
    )


def find_registry_mismatches(valid: DataFrame, registry: DataFrame) -> DataFrame:
    """Summarize valid readings with an unregistered ID, the wrong farm or an out-of-service date."""
    daily_df = valid.groupBy(TURBINE_DAY).agg(
        F.count("*").alias("reading_count"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    registry_entry = F.struct("data_group", "commissioned_on", "retired_on").alias(
        "entry"
    )
    mismatch_reason = (
        F.when(F.col("entry").isNull(), "unregistered")
        .when(F.col("data_group") != F.col("entry.data_group"), "wrong_group")
        .when(F.col("date") < F.col("entry.commissioned_on"), "before_commissioning")
        .when(F.col("date") > F.col("entry.retired_on"), "after_retirement")
    )
    return (
        daily_df.join(
            registry.select("turbine_id", registry_entry), "turbine_id", "left"
        )
        .withColumn("problem", mismatch_reason)
        .filter(F.col("problem").isNotNull())
        .groupBy("data_group", "turbine_id", "problem")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )


def find_misspelt_ids(valid: DataFrame, registry: DataFrame) -> DataFrame:
    """Find IDs that differ from exactly one registered ID only in case, spacing or character width.

    Their readings are missing from that turbine's series and can be reassigned with corrections.
    """
    normalized_id = normalize_text("turbine_id").alias("spelling")
    registered_ids_df = registry.groupBy(normalized_id).agg(
        F.when(F.count("*") == 1, F.min("turbine_id")).alias("registered_id")
    )
    observed_ids_df = valid.groupBy("turbine_id").agg(
        F.count("*").alias("reading_count"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    matched_df = observed_ids_df.select("*", normalized_id).join(
        registered_ids_df, "spelling"
    )
    return matched_df.filter(F.col("turbine_id") != F.col("registered_id")).select(
        "turbine_id", "registered_id", "reading_count", "first_ts", "last_ts"
    )


def stuck_sensor_runs(valid: DataFrame, min_readings: int = 6) -> DataFrame:
    """Find runs of a repeated value, which range checks miss. Runs of 0 (standstill) are ignored."""
    measure_structs = [
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("stuck_value"))
        for m in MEASURES
    ]
    unpivoted_df = valid.select(
        *HOURLY.keys, "timestamp", F.inline(F.array(*measure_structs))
    )
    measure_series = Series(keys=("measure", *HOURLY.keys), time="timestamp")
    runs_df = find_runs(
        unpivoted_df, measure_series, "stuck_value", min_length=min_readings
    )
    return runs_df.filter(F.col("stuck_value") != 0).select(
        *HOURLY.keys,
        "measure",
        "first_ts",
        "last_ts",
        "stuck_value",
        F.col("length").alias("reading_count"),
    )


def imputation_impact(valid: DataFrame) -> DataFrame:
    """Compare mean power and anomaly counts with and without imputation for each day with a gap."""
    observed_rule = SigmaRule(HOURLY, value="observed", label="observed")
    is_placeholder = F.col("is_missing_row")

    def flag_filled_and_observed_anomalies(df: DataFrame) -> DataFrame:
        filled_df = gold.flagged_series(df).withColumnRenamed(
            "is_anomaly", "is_filled_anomaly"
        )
        observed_power = F.when(~is_placeholder, F.col("power_output"))
        return observed_rule.flag(filled_df.withColumn("observed", observed_power))

    flagged_df = skew.apply_with_skew_split(
        valid, "turbine_id", flag_filled_and_observed_anomalies
    )
    daily_df = flagged_df.groupBy(TURBINE_DAY).agg(
        F.count("observed").alias("observed_count"),
        F.count_if("is_imputed").alias("imputed_count"),
        F.count_if(is_placeholder & ~F.col("is_imputed")).alias("unfilled_count"),
        F.first("avg_observed").alias("observed_avg_power"),
        F.first("avg_power").alias("avg_power"),
        F.count_if("is_anomaly").alias("observed_anomaly_count"),
        F.count_if("is_filled_anomaly").alias("anomaly_count"),
    )
    return daily_df.filter(F.col("imputed_count") + F.col("unfilled_count") > 0)


def forward_fill_backtest(valid: DataFrame, max_lag_hours: int = 6) -> DataFrame:
    """Compute the per-farm error of forward-filling power by 1 to `max_lag_hours` whole hours.

    Readings a whole number of hours apart have the same offset within the hour. A series has at
    most one reading per hour and offset, so all matches are within the previous `max_lag_hours`
    rows of a window partitioned by offset.
    """
    offset_window = Window.partitionBy(*HOURLY.keys, "offset").orderBy("timestamp")
    lag_errors = [
        F.struct(
            hours_between(
                F.lag("timestamp", lag).over(offset_window), "timestamp"
            ).alias("hours"),
            (
                F.lag("power_output", lag).over(offset_window) - F.col("power_output")
            ).alias("error"),
        )
        for lag in range(1, max_lag_hours + 1)
    ]
    pairs_df = (
        valid.withColumn("offset", phase("timestamp", timedelta(hours=1)))
        .withColumn("partners", F.array(*lag_errors))
        .select("data_group", F.inline("partners"))
        .filter(F.col("hours") <= max_lag_hours)
    )
    return pairs_df.groupBy(
        "data_group", F.col("hours").cast("int").alias("lag_hours")
    ).agg(
        F.count("*").alias("pair_count"),
        F.avg(F.abs("error")).alias("mean_abs_error"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rms_error"),
    )


def measure_quantiles(valid: DataFrame, accuracy: int = 4_000) -> DataFrame:
    """Compute approximate quantiles of each measure per farm, for reviewing the valid ranges.

    Fleet-wide results use the farm name "all". Each quantile is an observed value with a relative
    rank error of at most 1/`accuracy`.
    """
    quantiles_df = valid.rollup("data_group").agg(
        F.grouping("data_group").alias("is_fleet"),
        F.count("*").alias("reading_count"),
        *[
            F.percentile_approx(m, list(QUANTILES.values()), accuracy).alias(m)
            for m in MEASURES
        ],
    )
    farm = F.when(F.col("is_fleet") == 1, "all").otherwise(F.col("data_group"))
    unpivoted_df = quantiles_df.withColumn("data_group", farm).unpivot(
        ["data_group", "reading_count"], list(MEASURES), "measure", "quantiles"
    )
    quantile_cols = [
        F.col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return unpivoted_df.select("data_group", "measure", "reading_count", *quantile_cols)
