"""Shared helpers for fitting and saving MLlib models and recording their evaluation metrics."""

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.sources.warehouse import Snapshot, Table, Update, Warehouse

METRICS = Table(
    "audit_model_metrics",
    "How each trained model did on rows that it had not seen, beside a naive baseline.",
    by_date=False,
)
_SCORE_BINS = 10_000


def new_model_path(warehouse: Warehouse, model_name: str) -> str:
    """Return a unique path for a new model version. Earlier versions are kept to allow rollback."""
    return f"{warehouse.location}/_models/{model_name}/{uuid.uuid4().hex}"


def promote_model(update: Update, model_name: str, path: str) -> None:
    """Promote the model saved at `path` so that later runs use it for scoring."""
    update.properties[f"model.{model_name}"] = path.removeprefix(update.location)


def get_promoted_model_path(snapshot: Snapshot, model_name: str) -> str:
    if f"model.{model_name}" not in snapshot.properties:
        raise LookupError(f"{snapshot.location} has no trained model {model_name}")
    return snapshot.location + snapshot.properties[f"model.{model_name}"]


def with_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add MLlib's `features` vector. Features are deviations, so nulls are filled with 0."""
    values = [
        F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in feature_cols
    ]
    return df.withColumn("features", array_to_vector(F.array(*values)))


def fit_and_save(
    estimator: Estimator,
    examples_df: DataFrame,
    feature_cols: Sequence[str],
    label: Column,
    prior_labels: Sequence[float],
    path: str,
) -> None:
    """Fit a model and save it at `path`.

    One example with all-zero features is added per entry of `prior_labels` as a weak prior, so a
    new fleet with no history, or no faults yet, still gets a neutral model.
    """
    prior_df = examples_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(prior_labels))).alias("label")
    )
    labelled_df = examples_df.select(*feature_cols, label.cast("double").alias("label"))
    train_df = with_features(
        labelled_df.unionByName(prior_df, allowMissingColumns=True), feature_cols
    )
    estimator.fit(train_df.select("features", "label")).save(path)


def area_under_roc(scored_df: DataFrame, score: Column, label: Column) -> DataFrame:
    """Return one row with `area_under_roc` for a score in [0, 1], null unless both classes occur.

    Scores are binned to four decimal places, so only a histogram needs sorting. Ties count as half.
    """
    histogram_df = scored_df.groupBy(F.round(score * _SCORE_BINS).alias("bin")).agg(
        F.count_if(label).cast("double").alias("positives"),
        F.count_if(~label).alias("negatives"),
    )
    cumulative_window = Window.partitionBy(F.col("bin").isNull()).orderBy("bin")
    negatives_below = (
        F.sum("negatives").over(cumulative_window) - F.col("negatives") / 2
    )
    concordant_df = histogram_df.withColumn(
        "wins", F.col("positives") * negatives_below
    )
    auc = F.try_divide(F.sum("wins"), F.sum("positives") * F.sum("negatives"))
    return concordant_df.agg(auc.alias("area_under_roc"))


def record_metrics(update: Update, model_name: str, metrics_df: DataFrame) -> None:
    """Unpivot a single-row DataFrame of metrics and append one row per metric to `METRICS`."""
    numeric_df = metrics_df.select(
        [F.col(name).cast("double") for name in metrics_df.columns]
    )
    unpivoted_df = numeric_df.unpivot([], metrics_df.columns, "metric", "value").select(
        F.lit(model_name).alias("model"),
        F.lit(datetime.now(UTC)).alias("recorded_at"),
        "*",
    )
    update.append(METRICS, unpivoted_df)
