"""Standalone queries for the daily job's steps, with variants for other series and frequencies."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import step_start
from gustline.functions.stats import is_finite
from gustline.operators import gaps, skew
from gustline.operators.expectations import expect_or_drop, range_rules, rule_metrics
from gustline.operators.outliers import SigmaRule
from gustline.operators.series import Series
from gustline.plans import gold, silver, tables
from gustline.queries import inputs
from gustline.schema import (
    HOURLY,
    MEASURES,
    READING_COLUMNS,
    READING_KEY,
    SAMPLE_COLUMNS,
    TEN_MINUTE,
    TURBINE_DAY,
)
from gustline.sources.archive import read_table
from gustline.streaming import feed


def standardize_readings(spark: SparkSession, archive: str) -> DataFrame:
    """Parse raw strings into typed readings with a date column. Unparseable values become null."""
    return inputs.read_typed(spark, archive).select(READING_COLUMNS)


def deduplicate_samples(spark: SparkSession, archive: str) -> DataFrame:
    """Deduplicate samples by turbine and timestamp, keeping the first to arrive."""
    return silver.deduplicate_by_arrival(inputs.read_sensor_samples(spark, archive))


def split_samples(spark: SparkSession, archive: str) -> DataFrame:
    """Split typed samples into valid and quarantine tables and return their union."""
    with inputs.new_warehouse(spark).update() as update:
        feed.append_by_validity(
            update, inputs.read_sensor_samples(spark, archive).select(SAMPLE_COLUMNS)
        )
    valid_df = update.read(feed.VALID_SAMPLES).withColumn("is_valid", F.lit(True))
    quarantined_df = update.read(feed.QUARANTINED_SAMPLES).withColumn(
        "is_valid", F.lit(False)
    )
    return valid_df.unionByName(quarantined_df, allowMissingColumns=True)


def expectation_metrics(spark: SparkSession, archive: str) -> DataFrame:
    """Count the deduplicated readings that pass and fail each quality rule."""
    return rule_metrics(inputs.read_deduplicated(spark, archive), silver.RULES)


def expect_or_drop_by_rule_table(spark: SparkSession, archive: str) -> DataFrame:
    """Return samples that pass analyst-defined range rules and record failure counts per rule."""
    rules = range_rules(read_table(spark, archive, "quality_rules"), MEASURES)
    samples_df = inputs.read_sensor_samples(spark, archive).select(SAMPLE_COLUMNS)
    inputs.new_warehouse(spark).replace(
        tables.RULE_METRICS, rule_metrics(samples_df, rules)
    )
    return expect_or_drop(samples_df, rules)


def expected_grid(
    spark: SparkSession, archive: str, frequency: str = "10 minutes"
) -> DataFrame:
    """Generate each turbine's expected sample timestamps and flag whether each was received."""
    samples_df = silver.with_date(
        inputs.read_sensor_samples(spark, archive).dropna(subset=READING_KEY)
    )
    return gaps.expected_grid(samples_df, HOURLY.every(frequency))


def gap_inserted_readings(spark: SparkSession, archive: str) -> DataFrame:
    """Return valid readings plus a placeholder row per missing hour for downstream imputation."""

    def insert_gap_rows(valid_df: DataFrame) -> DataFrame:
        missing_df = gaps.missing_intervals(valid_df, HOURLY)
        return gaps.insert_placeholders(
            valid_df.select(READING_COLUMNS), missing_df, HOURLY
        )

    return inputs.read_valid(spark, archive, then=insert_gap_rows)


def forward_fill_samples(
    spark: SparkSession, archive: str, max_gap_rows: int = 3
) -> DataFrame:
    """Forward fill short runs of null samples, including across day boundaries."""

    def deduplicate_and_fill(df: DataFrame) -> DataFrame:
        deduplicated_df = silver.deduplicate_by_arrival(df).select(SAMPLE_COLUMNS)
        return gaps.forward_fill(deduplicated_df, TEN_MINUTE, max_gap_rows)

    samples_df = inputs.read_sensor_samples(spark, archive).dropna(subset=READING_KEY)
    return skew.apply_colocated(samples_df, "turbine_id", deduplicate_and_fill)


def observed_daily_statistics(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each turbine's daily power statistics from valid readings, without imputation."""
    return gold.POWER_ANOMALY_RULE.daily_statistics(inputs.read_valid(spark, archive))


def anomaly_flags(spark: SparkSession, archive: str) -> DataFrame:
    """Flag each row of the imputed series as anomalous, normal or unknown."""
    flagged_df = inputs.read_valid(spark, archive, then=gold.flagged_series)
    return flagged_df.select(
        *TURBINE_DAY,
        "timestamp",
        "power_output",
        "avg_power",
        "std_power",
        "is_anomaly",
    )


def anomaly_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Count anomalies per turbine and day."""
    return gold.POWER_ANOMALY_RULE.anomaly_counts(
        inputs.read_valid(spark, archive, then=gold.flagged_series)
    )


def _gap_count_aggregations() -> list[Column]:
    return [
        F.count_if("is_missing_row").alias("missing_interval_count"),
        F.count_if("is_imputed").alias("imputed_count"),
    ]


def ten_minute_daily_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Run the pipeline from deduplication to daily summary on the ten-minute feed."""

    def summarize(samples_df: DataFrame) -> DataFrame:
        valid_df = silver.filter_valid(
            silver.with_date(silver.deduplicate_by_arrival(samples_df))
        )
        return gold.POWER_ANOMALY_RULE.summary(
            gold.flagged_series(valid_df, TEN_MINUTE), *_gap_count_aggregations()
        )

    return skew.apply_colocated(
        inputs.read_sensor_samples(spark, archive), "turbine_id", summarize
    )


def event_series_daily_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Run the daily summary pipeline on an event log resampled to 15 minutes per event type."""
    series = Series(
        ("event_type",), "quarter", measures=("value",), step=timedelta(minutes=15)
    )
    rule = SigmaRule(series, value="value", label="value")
    events_df = (
        read_table(spark, archive, "events").dropna().filter(is_finite(F.col("value")))
    )
    resampled_df = (
        events_df.groupBy("event_type", step_start("ts", series.step).alias("quarter"))
        .agg(F.min(F.struct("ts", "value"))["value"].alias("value"))
        .withColumn("date", F.to_date("quarter"))
    )
    imputed_df = gaps.impute(
        skew.mark_unskewed(resampled_df, "event_type"), series, max_gap_rows=3
    )
    return rule.summary(rule.flag(imputed_df), *_gap_count_aggregations()).select(
        *series.day,
        "reading_count",
        "missing_interval_count",
        "imputed_count",
        "avg_value",
        "std_value",
        "anomaly_count",
    )
