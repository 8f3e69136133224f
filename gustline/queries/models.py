"""ML queries that train a model on part of the archive and apply it to the rest."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.models import fault_risk, forecast, long_gaps, power_curve, profiles
from gustline.plans import silver
from gustline.queries import inputs
from gustline.reports.faults import flag_active_faults
from gustline.reports.production import hourly_means
from gustline.schema import READING_KEY
from gustline.scratch import materialize

TRAINING_CUTOFF = datetime(2025, 11, 4, tzinfo=UTC)


def learned_power_curve(
    spark: SparkSession, archive: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Fit a power curve for each turbine and predict power for later readings."""
    valid_df = inputs.read_valid(spark, archive)
    return power_curve.train_and_predict(inputs.new_warehouse(spark), valid_df, cutoff)


def learned_power_anomalies(spark: SparkSession, archive: str) -> DataFrame:
    """Score each reading against its turbine's fitted power curve.

    Logged faults are added as labels only and do not affect training or scoring.
    """
    warehouse = inputs.new_warehouse(spark)
    valid_df = inputs.read_valid(spark, archive)
    readings_df = materialize(
        valid_df.select(*READING_KEY, "wind_speed", "power_output")
    )
    power_curve.train(warehouse, readings_df)
    scored_df = power_curve.anomaly_scores(warehouse.snapshot(), readings_df)
    labelled_df = flag_active_faults(
        scored_df, inputs.faults(spark, archive), in_fault=F.lit(True)
    )
    return labelled_df.select(*readings_df.columns, "in_fault", "anomaly_score")


def next_hour_power_forecast(
    spark: SparkSession, archive: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast each turbine's mean power one hour ahead."""
    hourly_df = inputs.read_valid(spark, archive, then=hourly_means)
    return forecast.train_and_forecast(inputs.new_warehouse(spark), hourly_df, cutoff)


def learned_long_gap_fill(spark: SparkSession, archive: str) -> DataFrame:
    """Impute power for gaps that remain after forward fill and for held-out test gaps."""
    imputed_df = inputs.read_valid(spark, archive, then=silver.imputed)
    return long_gaps.train_and_fill(
        inputs.new_warehouse(spark), imputed_df, long_gaps.is_held_out()
    )


def fault_risk_prediction(
    spark: SparkSession, archive: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the risk of a next-day mechanical fault for each turbine and day."""
    valid_df = inputs.read_valid(spark, archive)
    faults_df = inputs.faults(spark, archive)
    return fault_risk.train_and_predict(
        inputs.new_warehouse(spark), valid_df, faults_df, cutoff
    )


def daily_profile_clusters(spark: SparkSession, archive: str) -> DataFrame:
    """Cluster turbine-days by the shape of their hourly power profile."""
    hourly_df = inputs.read_valid(spark, archive, then=hourly_means)
    return profiles.cluster_days(inputs.new_warehouse(spark), hourly_df)
