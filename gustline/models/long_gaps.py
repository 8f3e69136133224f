"""Power imputation for gaps that are too long to forward-fill.

An hour without readings has two rough estimates: the output of the rest of the farm, scaled to the
turbine, and a linear interpolation of the turbine's own readings across the gap. A linear model
learns how to weight them, depending on how many neighbouring turbines reported.
"""

from datetime import timedelta

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.clock import step_number
from gustline.functions.stats import clamp
from gustline.models.training import (
    fit_and_save,
    new_model_path,
    record_metrics,
    with_features,
)
from gustline.operators import skew
from gustline.schema import HOURLY, MAX_POWER
from gustline.scratch import materialize
from gustline.sources.warehouse import Table, Warehouse

ESTIMATES = Table(
    "gold_long_gap_estimates",
    "Estimated power for unfilled gaps, and for the readings hidden to measure the model.",
    by_date=False,
)
FEATURES = ["farm", "line", "farm_by_trust", "line_by_trust"]

_SERIES_HOUR = [*HOURLY.keys, "hour_no"]
# To simulate a long gap, training rows interpolate from readings at least this many hours away.
_TRAINING_DISTANCE = 3


def is_held_out() -> Column:
    """Flag readings held out for evaluation: 09:00 to 15:00 on every tenth day per turbine."""
    staggered_day = F.dayofmonth("timestamp") + F.ascii(
        F.substring("turbine_id", -1, 1)
    )
    return (staggered_day % 10 == 0) & F.hour("timestamp").between(9, 14)


def _hours(series: DataFrame) -> DataFrame:
    """Aggregate per turbine and hour, with `known` power, if any, and estimates from nearby hours."""
    known_timestamp = F.when(F.isnotnull("known_power"), F.col("timestamp"))
    hourly_df = series.groupBy(_SERIES_HOUR).agg(
        F.avg("known_power").alias("known"),
        F.max_by("known_power", known_timestamp).alias("last"),
        F.bool_or("is_wanted").alias("is_wanted"),
    )
    turbine_window = Window.partitionBy(*HOURLY.keys).orderBy("hour_no")
    point = F.when(F.col("known").isNotNull(), F.struct("hour_no", "known", "last"))

    def get_endpoint(offset_fn: str) -> Column:
        nearest = F.coalesce(
            "point", F.expr(f"{offset_fn}(point) IGNORE NULLS").over(turbine_window)
        )
        training_point = F.expr(f"{offset_fn}(point, {_TRAINING_DISTANCE})").over(
            turbine_window
        )
        return F.when(F.col("is_wanted"), nearest).otherwise(training_point)

    full_window = turbine_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_endpoints_df = hourly_df.withColumn("point", point).withColumns(
        {
            "before": get_endpoint("lag"),
            "after": get_endpoint("lead"),
            "usual": F.coalesce(F.avg("known").over(full_window), F.lit(0.0)),
        }
    )
    before, after = F.col("before"), F.col("after")
    span = after["hour_no"] - before["hour_no"]
    fraction = F.try_divide(F.col("hour_no") - before["hour_no"], span)
    interpolated = before["known"] + fraction * (after["known"] - before["known"])
    return with_endpoints_df.select(
        *hourly_df.columns,
        "usual",
        before["last"].alias("carried"),
        F.coalesce(interpolated, before["known"], after["known"]).alias("on_line"),
    )


def _build_examples(series: DataFrame) -> DataFrame:
    """Add features to `_hours`, each a deviation in MW from the turbine's mean (`usual`) power."""
    hourly_df = _hours(series).withColumn("level", F.try_divide("known", "usual"))
    with_farm_df = skew.with_group_values(
        hourly_df,
        "data_group",
        ["data_group", "hour_no"],
        level_sum=F.sum("level"),
        level_count=F.count("level"),
    )
    neighbour_count = F.col("level_count") - F.col("level").isNotNull().cast("int")
    farm_level = F.try_divide(
        F.col("level_sum") - F.coalesce("level", F.lit(0.0)), neighbour_count
    )
    farm_delta = (farm_level - 1) * F.col("usual")
    interp_delta = F.col("on_line") - F.col("usual")
    weight = neighbour_count / (neighbour_count + 1)
    return with_farm_df.withColumns(
        {
            "farm": farm_delta,
            "line": interp_delta,
            "farm_by_trust": farm_delta * weight,
            "line_by_trust": interp_delta * weight,
        }
    ).select(*_SERIES_HOUR, "is_wanted", "known", "usual", "carried", *FEATURES)


def _estimate_power(examples_df: DataFrame, model_path: str) -> DataFrame:
    scored_df = LinearRegressionModel.load(model_path).transform(
        with_features(examples_df, FEATURES)
    )
    estimate = clamp(F.col("usual") + F.col("prediction"), 0, MAX_POWER)
    return scored_df.select(*_SERIES_HOUR, "carried", estimate.alias("estimated_power"))


def train_and_fill(
    warehouse: Warehouse, imputed_df: DataFrame, holdout_filter: Column
) -> DataFrame:
    """Estimate power for every unfilled placeholder row in `imputed_df` and record error metrics.

    Readings that match `holdout_filter` are withheld from the model and also estimated, for
    evaluation. Forward-filled values are excluded too, as they could leak a held-out reading.
    """
    is_reading = ~F.col("is_missing_row")
    is_holdout = is_reading & holdout_filter
    series = materialize(
        imputed_df.filter(~F.col("is_imputed")).select(
            *HOURLY.keys,
            "timestamp",
            step_number("timestamp", timedelta(hours=1)).alias("hour_no"),
            is_holdout.alias("is_hidden"),
            (is_holdout | ~is_reading).alias("is_wanted"),
            F.when(is_holdout, F.col("power_output")).alias("actual_power"),
            F.when(~is_holdout, F.col("power_output")).alias("known_power"),
        )
    )
    # The hourly, per-turbine and neighbour aggregations stay within a farm, so they share a shuffle.
    examples_df = materialize(
        skew.apply_colocated(series, "data_group", _build_examples)
    )
    path = new_model_path(warehouse, "long_gaps")
    regression = LinearRegression(fitIntercept=False, regParam=1e-6, solver="normal")
    deviation = F.col("known") - F.col("usual")
    fit_and_save(
        regression,
        examples_df.filter("NOT is_wanted"),
        FEATURES,
        deviation,
        [0.0],
        path,
    )

    estimates_df = _estimate_power(examples_df.filter("is_wanted"), path)
    filled_df = series.filter("is_wanted").join(estimates_df, _SERIES_HOUR)
    columns = [
        *HOURLY.keys,
        "timestamp",
        "is_hidden",
        "actual_power",
        "estimated_power",
    ]
    with warehouse.update() as update:
        update.replace(ESTIMATES, filled_df.select(*columns, "carried"))
        stored_df = update.read(ESTIMATES)
        metrics_df = stored_df.filter(
            F.col("is_hidden") & F.col("carried").isNotNull()
        ).agg(
            F.count("*").alias("row_count"),
            F.avg(F.abs(F.col("estimated_power") - F.col("actual_power"))).alias(
                "mean_abs_error"
            ),
            F.avg(F.abs(F.col("carried") - F.col("actual_power"))).alias(
                "baseline_error"
            ),
        )
        record_metrics(update, "long_gaps", metrics_df)
    return stored_df.select(columns)
