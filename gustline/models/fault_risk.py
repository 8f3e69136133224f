"""Next-day mechanical fault risk for each turbine.

A failing gearbox, converter or pitch drive keeps output below the turbine's own power curve for
days, until it is repaired. This power deficit is called "sag" in the feature names. A logistic
regression learns the pattern, using the fault log for labels.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.models import power_curve
from gustline.models.training import (
    promote_model,
    get_promoted_model_path,
    area_under_roc,
    fit_and_save,
    new_model_path,
    record_metrics,
    with_features,
)
from gustline.reports.faults import MECHANICAL_FAULTS, normalize_fault_type
from gustline.schema import READING_KEY
from gustline.scratch import materialize
from gustline.sources.warehouse import Snapshot, Warehouse

FEATURES = [
    "evening_sag",
    "day_sag",
    "unconfirmed_sag",
    "sag_before_fault",
    "fault_today",
]

_TURBINE_DATE = ["turbine_id", "date"]


def _daily_sags(scored_df: DataFrame) -> DataFrame:
    """Compute each turbine's daily relative deficit against its power curve while running."""
    power_ratio = F.try_divide("power_output", "predicted_power")
    # Exclude low wind, which carries little signal, and stops, icing and spikes, which are not wear.
    is_informative = (
        F.col("predicted_power") > 5 * F.col("scatter")
    ) & power_ratio.between(0.5, 1.3)
    hourly_df = scored_df.groupBy(
        *_TURBINE_DATE, F.hour("timestamp").alias("hour")
    ).agg(F.avg(F.when(is_informative, 1 - power_ratio)).alias("sag"))

    def exp_weighted_mean(half_life_hours: float) -> Column:
        weight = F.when(
            F.col("sag").isNotNull(), 0.5 ** ((23 - F.col("hour")) / half_life_hours)
        )
        return F.sum(weight * F.col("sag")) / F.sum(weight)

    return hourly_df.groupBy(_TURBINE_DATE).agg(
        exp_weighted_mean(2).alias("evening_sag"),
        exp_weighted_mean(8).alias("day_sag"),
        F.count("sag").alias("telling_hours"),
    )


def build_examples(scored_df: DataFrame, faults: DataFrame) -> DataFrame:
    """Build one row per turbine and date with end-of-day features and the `fault_next_day` label.

    `scored_df` holds readings scored by `power_curve.score`.
    """
    fault_days_df = (
        faults.filter(normalize_fault_type().isin(MECHANICAL_FAULTS))
        .select("turbine_id", F.to_date("started_at").alias("started_on"))
        .withColumn(
            "date", F.explode(F.array("started_on", F.date_sub("started_on", 1)))
        )
        .groupBy(_TURBINE_DATE)
        .agg(
            F.bool_or(F.col("started_on") == F.col("date")).alias("fault_today"),
            F.bool_or(F.col("started_on") > F.col("date")).alias("fault_next_day"),
        )
    )
    daily_df = _daily_sags(scored_df).join(fault_days_df, _TURBINE_DATE, "left")
    daily_df = daily_df.fillna(False, subset=["fault_today", "fault_next_day"])

    prev_day_window = (
        Window.partitionBy("turbine_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-1, -1)
    )
    unrepaired_sag = F.when(
        ~F.col("fault_today"), F.max("evening_sag").over(prev_day_window)
    )
    return daily_df.withColumns(
        {
            # On a low-wind day, the previous day's deficit is the best available estimate.
            "unconfirmed_sag": unrepaired_sag / (1 + F.col("telling_hours")),
            "sag_before_fault": F.when(F.col("fault_today"), F.col("day_sag")),
        }
    ).select(*_TURBINE_DATE, "fault_next_day", *FEATURES)


def train(train_df: DataFrame, model_path: str) -> None:
    """Fit the model on rows from `build_examples` and save it."""
    regression = LogisticRegression(regParam=1e-3, tol=1e-4)
    fit_and_save(
        regression, train_df, FEATURES, F.col("fault_next_day"), [0.0, 1.0], model_path
    )


def score(examples_df: DataFrame, model_path: str) -> DataFrame:
    """Score rows from `build_examples` with the saved model, replacing the features with `risk`."""
    scored_df = LogisticRegressionModel.load(model_path).transform(
        with_features(examples_df, FEATURES)
    )
    risk = vector_to_array(F.col("probability"))[1]
    return scored_df.select(*_TURBINE_DATE, "fault_next_day", risk.alias("risk"))


def train_and_predict(
    warehouse: Warehouse, valid: DataFrame, faults: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on the days before `cutoff`, score the rest and record evaluation metrics.

    `cutoff` must fall on midnight.
    """
    readings_df = materialize(
        valid.select(*READING_KEY, "date", "wind_speed", "power_output")
    )
    power_curve.train(warehouse, readings_df.filter(F.col("timestamp") < cutoff))
    examples_df = materialize(
        build_examples(power_curve.score(warehouse.snapshot(), readings_df), faults)
    )

    path = new_model_path(warehouse, "fault_risk")
    train(examples_df.filter(F.col("date") < cutoff), path)
    risks_df = score(examples_df.filter(F.col("date") >= cutoff), path)
    with warehouse.update() as update:
        metrics_df = area_under_roc(risks_df, F.col("risk"), F.col("fault_next_day"))
        promote_model(update, "fault_risk", path)
        record_metrics(update, "fault_risk", metrics_df)
    return risks_df


def predict(model: Snapshot, valid: DataFrame, faults: DataFrame) -> DataFrame:
    """Predict fault risk per turbine and date with the warehouse's currently promoted model."""
    examples_df = build_examples(power_curve.score(model, valid), faults)
    return score(examples_df, get_promoted_model_path(model, "fault_risk"))
