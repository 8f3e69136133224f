"""Hour-ahead forecast of each turbine's mean power.

A linear model corrects a persistence baseline (the previous hour's power). Gusts and stops tend to
be transient, so the features measure how far that hour deviated from the turbine's recent history
and from its farm's output. All features are in MW and there is no intercept, so one model works
for turbines of every size.
"""

from datetime import datetime, timedelta

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.clock import step_number
from gustline.functions.stats import clamp
from gustline.models.training import (
    promote_model,
    get_promoted_model_path,
    fit_and_save,
    new_model_path,
    record_metrics,
    with_features,
)
from gustline.operators import skew
from gustline.schema import HOURLY, MAX_POWER
from gustline.scratch import materialize
from gustline.sources.warehouse import Snapshot, Warehouse

FEATURES = ["to_last_2_hours", "to_last_6_hours", "to_last_day", "to_farm"]


def build_examples(hourly: DataFrame) -> DataFrame:
    """Build one row per hour whose previous hour has data, with features from earlier hours only."""
    power_df = materialize(hourly.select(*HOURLY.keys, "hour_start", "avg_power"))
    with_farm_df = skew.with_group_values(
        power_df,
        "data_group",
        ["data_group", "hour_start"],
        farm_power=F.avg("avg_power"),
    )
    turbine_window = Window.partitionBy(*HOURLY.keys).orderBy("hour_no")

    def trailing_mean(col_name: str, lookback_hours: int) -> Column:
        return F.avg(col_name).over(turbine_window.rangeBetween(-lookback_hours, -1))

    previous_power = trailing_mean("avg_power", 1)
    ratio_to_farm = F.try_divide(
        trailing_mean("avg_power", 24), trailing_mean("farm_power", 24)
    )
    indexed_df = with_farm_df.withColumn(
        "hour_no", step_number("hour_start", timedelta(hours=1))
    )
    features_df = indexed_df.select(
        *HOURLY.keys,
        "hour_start",
        previous_power.alias("previous_power"),
        F.col("avg_power").alias("actual_power"),
        (trailing_mean("avg_power", 2) - previous_power).alias("to_last_2_hours"),
        (trailing_mean("avg_power", 6) - previous_power).alias("to_last_6_hours"),
        (trailing_mean("avg_power", 24) - previous_power).alias("to_last_day"),
        (trailing_mean("farm_power", 1) * ratio_to_farm - previous_power).alias(
            "to_farm"
        ),
    )
    return features_df.filter(F.col("previous_power").isNotNull())


def train(train_df: DataFrame, model_path: str) -> None:
    """Fit the model on rows from `build_examples` and save it."""
    regression = LinearRegression(fitIntercept=False, regParam=1e-6, solver="normal")
    power_delta = F.col("actual_power") - F.col("previous_power")
    fit_and_save(regression, train_df, FEATURES, power_delta, [0.0], model_path)


def score(examples_df: DataFrame, model_path: str) -> DataFrame:
    """Score `build_examples` rows with the saved model, replacing features with `forecast_power`."""
    scored_df = LinearRegressionModel.load(model_path).transform(
        with_features(examples_df, FEATURES)
    )
    forecast_power = clamp(F.col("previous_power") + F.col("prediction"), 0, MAX_POWER)
    return scored_df.withColumn("forecast_power", forecast_power).drop(
        *FEATURES, "features", "prediction"
    )


def train_and_forecast(
    warehouse: Warehouse, hourly: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on the hours before `cutoff`, forecast the rest and record error metrics."""
    examples_df = materialize(build_examples(hourly))
    path = new_model_path(warehouse, "next_hour_power")
    train(examples_df.filter(F.col("hour_start") < cutoff), path)
    forecasts_df = score(examples_df.filter(F.col("hour_start") >= cutoff), path)

    def rmse(col_name: str) -> Column:
        return F.sqrt(F.avg((F.col(col_name) - F.col("actual_power")) ** 2))

    metrics_df = forecasts_df.agg(
        F.count("*").alias("row_count"),
        rmse("forecast_power").alias("rms_error"),
        rmse("previous_power").alias("baseline_error"),
    )
    with warehouse.update() as update:
        promote_model(update, "next_hour_power", path)
        record_metrics(update, "next_hour_power", metrics_df)
    return forecasts_df


def forecast(model: Snapshot, hourly: DataFrame) -> DataFrame:
    """Forecast hourly power with the warehouse's currently promoted model."""
    return score(
        build_examples(hourly), get_promoted_model_path(model, "next_hour_power")
    )
