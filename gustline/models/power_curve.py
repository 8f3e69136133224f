"""Per-turbine power curves, fitted from unlabelled readings.

A curve is the turbine's median power in 0.5 m/s wind speed bins, which makes it robust to stops and
spikes. Bins with few readings are shrunk towards the fleet curve, scaled to the turbine's size.
Turbines not seen in training fall back to the unscaled fleet curve.
"""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.curves import interpolate, round_to_nearest_half
from gustline.functions.stats import clamp
from gustline.models.training import record_metrics
from gustline.operators import skew
from gustline.schema import MAX_POWER, MAX_SPEED, READING_KEY
from gustline.scratch import materialize
from gustline.sources.warehouse import Snapshot, Table, Warehouse

CURVES = Table(
    "model_power_curves",
    "Per turbine: its size relative to the fleet, and its normal power at every 0.5 m/s.",
    by_date=False,
)
FLEET_CURVE = Table(
    "model_fleet_power_curve",
    "One row: a typical turbine's power, and its usual scatter, at every 0.5 m/s.",
    by_date=False,
)
PREDICTIONS = Table(
    "gold_predicted_power",
    "Readings after the training period, with the power that the learned curve expects.",
    by_date=False,
)

_BINS_PER_UNIT = 2
_BINS = MAX_SPEED * _BINS_PER_UNIT + 1
# With fewer readings, the median could itself be a stop or a spike.
_MIN_BIN_READINGS = 3
# Weight of the fleet curve prior in each bin, as an equivalent number of turbine readings.
_PRIOR_READINGS = 3
# Lower bounds on scatter: a fraction of the fleet's peak power, and an absolute 1 kW.
_MIN_SCATTER_SHARE, _MIN_SCATTER_MW = 0.01, 0.001
_NORMAL_IQR = 1.349


def _fleet_medians(bins_df: DataFrame, *exprs: Column) -> list[list[float]]:
    """Return each expression's per-bin median across turbines, interpolating empty bins."""
    medians = [F.percentile_approx(expr, 0.5) for expr in exprs]
    populated_df = bins_df.filter(F.col("readings") >= _MIN_BIN_READINGS)
    rows = sorted(populated_df.groupBy("bin").agg(*medians).collect())
    if not rows:
        return [[0.0] * _BINS for _ in exprs]
    bin_indices, *columns = zip(*rows, strict=True)
    return [np.interp(range(_BINS), bin_indices, column).tolist() for column in columns]


def _scale_factor(fleet_curve: list[float]) -> Column:
    """Aggregate a turbine's bins into its output relative to the fleet at the same wind speeds.

    Adding 1 MW to the numerator and denominator keeps the ratio near 1 when readings are few.
    """
    fleet_power = F.lit(np.array(fleet_curve))[F.col("bin")]
    reading_count = F.col("readings")
    return (F.sum(reading_count * F.col("median")) + 1) / (
        F.sum(reading_count * fleet_power) + 1
    )


def train(warehouse: Warehouse, valid: DataFrame) -> None:
    """Fit the curves on validated readings and publish them to `CURVES` and `FLEET_CURVE`."""
    speed_bin = (
        (round_to_nearest_half(F.col("wind_speed")) * _BINS_PER_UNIT)
        .cast("int")
        .alias("bin")
    )
    quartiles = F.percentile_approx("power_output", [0.25, 0.5, 0.75], 1_000)
    bins_df = materialize(
        valid.groupBy("turbine_id", speed_bin).agg(
            F.count("*").alias("readings"),
            F.sum("power_output").alias("total"),
            quartiles[1].alias("median"),
            ((quartiles[2] - quartiles[0]) / _NORMAL_IQR).alias("scatter"),
        )
    )

    # Rare wind speeds occur at only some farms, so refit the fleet curve normalised by turbine size.
    (initial_curve,) = _fleet_medians(bins_df, F.col("median"))
    sizes_df = bins_df.groupBy("turbine_id").agg(
        _scale_factor(initial_curve).alias("size")
    )
    fleet_curve, scatter = _fleet_medians(
        bins_df.join(sizes_df, "turbine_id"),
        F.expr("median / size"),
        F.expr("scatter / size"),
    )
    scatter = np.maximum(
        scatter, max(_MIN_SCATTER_SHARE * max(fleet_curve), _MIN_SCATTER_MW)
    )

    bin_entry = F.struct("bin", F.struct("readings", "median"))
    turbines_df = bins_df.groupBy("turbine_id").agg(
        _scale_factor(fleet_curve).alias("size"),
        (F.sum("total") / F.sum("readings")).alias("mean_power"),
        F.map_from_entries(
            F.collect_list(F.when(F.col("readings") >= _MIN_BIN_READINGS, bin_entry))
        ).alias("own"),
    )

    def blend_with_prior(fleet_power: Column, bin_index: Column) -> Column:
        prior = fleet_power * F.col("size")
        bin_stats = F.try_element_at("own", bin_index)
        weight = bin_stats["readings"] / (bin_stats["readings"] + _PRIOR_READINGS)
        return F.coalesce(prior + weight * (bin_stats["median"] - prior), prior)

    curve = F.transform(F.lit(np.array(fleet_curve)), blend_with_prior)
    fleet_df = bins_df.agg(
        F.lit(np.array(fleet_curve)).alias("curve"),
        F.lit(scatter).alias("scatter"),
        (F.sum("total") / F.sum("readings")).alias("mean_power"),
    )
    with warehouse.update() as update:
        update.replace_all(
            {
                CURVES: turbines_df.withColumn("curve", curve).drop("own"),
                FLEET_CURVE: fleet_df,
            }
        )


def score(model: Snapshot, valid: DataFrame) -> DataFrame:
    """Add predictions from the published curves to each reading.

    `predicted_power` is the turbine's expected power at that wind speed, `scatter` is the standard
    deviation of normal readings around it, and `mean_power` is the turbine's training mean.
    """
    fleet_row = model.read(FLEET_CURVE).first()
    joined_df = skew.join_lookup(valid, model.read(CURVES), "turbine_id", how="left")
    position = F.col("wind_speed") * _BINS_PER_UNIT
    predicted = interpolate(
        F.coalesce("curve", F.lit(np.array(fleet_row.curve))), position
    )
    scatter = interpolate(F.lit(np.array(fleet_row.scatter)), position) * F.coalesce(
        "size", F.lit(1.0)
    )
    return joined_df.select(
        *valid.columns,
        clamp(predicted, 0, MAX_POWER).alias("predicted_power"),
        scatter.alias("scatter"),
        F.coalesce("mean_power", F.lit(fleet_row.mean_power)).alias("mean_power"),
    )


def anomaly_scores(model: Snapshot, valid: DataFrame) -> DataFrame:
    """Add `anomaly_score`, the absolute z-score of each reading against its turbine's curve.

    The standard deviation (`scatter`) scales with turbine size and wind speed, so scores are
    comparable across the fleet.
    """
    abs_z_score = F.abs(F.col("power_output") - F.col("predicted_power")) / F.col(
        "scatter"
    )
    return score(model, valid).select(
        *valid.columns, abs_z_score.alias("anomaly_score")
    )


def train_and_predict(
    warehouse: Warehouse, valid: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on the readings before `cutoff`, predict the rest and record error metrics."""
    readings_df = materialize(valid.select(*READING_KEY, "wind_speed", "power_output"))
    train(warehouse, readings_df.filter(F.col("timestamp") < cutoff))
    with warehouse.update() as update:
        scored_df = score(update, readings_df.filter(F.col("timestamp") >= cutoff))
        update.replace(PREDICTIONS, scored_df.drop("scatter"))
        predictions_df = update.read(PREDICTIONS)
        metrics_df = predictions_df.agg(
            F.count("*").alias("row_count"),
            F.avg(F.abs(F.col("power_output") - F.col("predicted_power"))).alias(
                "mean_abs_error"
            ),
            F.avg(F.abs(F.col("power_output") - F.col("mean_power"))).alias(
                "baseline_error"
            ),
        )
        record_metrics(update, "power_curve", metrics_df)
    return predictions_df.drop("mean_power")
