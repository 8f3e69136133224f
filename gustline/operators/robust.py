"""Exact statistics that are robust to outliers: medians and Huber regression slopes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.stats import clamp
from gustline.operators import skew
from gustline.scratch import materialize

# The quantile sketch has a relative rank error of at most 1/accuracy.
_SKETCH_ACCURACY = 100_000
# Bins per iteration and convergence tolerance when searching for a hot key's Huber slope.
_CELLS, _TOLERANCE = 16_384, 1e-12


def prepare_median(
    rows: DataFrame, key: str, group: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add a column with the same exact median per `group` as `value`, but safe for skewed data.

    Spark's exact median holds every distinct value of a group in one task. For hot keys, a quantile
    sketch first finds bounds around the median, and values are clamped to them. This preserves the
    median while reducing the distinct values to under 0.01% of the total.
    """

    def clamp_around_median(df: DataFrame) -> DataFrame:
        margin = 3 / _SKETCH_ACCURACY
        bounds = F.percentile_approx(
            value, [0.5 - margin, 0.5 + margin], _SKETCH_ACCURACY
        )
        with_bounds = skew.with_group_values(df, key, group, _middle=bounds)
        clamped = clamp(F.col(value), F.col("_middle")[0], F.col("_middle")[1])
        return with_bounds.withColumn(
            name, F.when(F.col(value).isNotNull(), clamped)
        ).drop("_middle")

    return skew.route_by_skew(
        rows, key, lambda df: df.withColumn(name, F.col(value)), clamp_around_median
    )


def _find_sign_change(knots: DataFrame, key: str) -> DataFrame:
    """Find the `root` where each key's gradient turns non-negative, between knots `low` and `high`.

    The gradient starts at minus the sum of `pull`. At each knot's `position`, its slope and
    intercept change by the knot's `slope` and `intercept`.
    """
    window = Window.partitionBy(key).orderBy("position")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gradient = (
        F.sum("intercept").over(running_window)
        + F.sum("slope").over(running_window) * F.col("position")
        - F.sum("pull").over(full_window)
    )
    points = knots.withColumns(
        {"gradient": gradient, "row_count": F.sum("row_count").over(full_window)}
    )
    segment = F.struct(
        F.col("position").alias("high"),
        F.col("gradient").alias("above"),
        F.lag("position").over(window).alias("low"),
        F.lag("gradient").over(window).alias("below"),
    )
    high_gradient = F.col("segment.above")
    low_gradient = F.col("segment.below")
    crossings = points.select(key, "row_count", segment.alias("segment")).filter(
        (high_gradient >= 0) & (low_gradient.isNull() | (low_gradient < 0))
    )
    first_crossing = crossings.groupBy(key, "row_count").agg(
        F.min("segment").alias("segment")
    )
    low = F.col("segment.low")
    high = F.col("segment.high")
    root = F.coalesce(
        low + (high - low) * low_gradient / (low_gradient - high_gradient), high
    )
    return first_crossing.withColumns(
        {"low": F.coalesce(low, high), "high": high, "root": root}
    )


def _find_sign_change_binned(knots: DataFrame, key: str) -> DataFrame:
    """Run `_find_sign_change` for hot keys: bin the knots, find the bin with the root, and repeat.

    Stops when the knots in each key's selected bin are within the tolerance of each other.
    """

    def signed_log(name: str) -> Column:
        # Preserves order while preventing a few extreme knots from widening every bin.
        return F.signum(name) * F.log1p(F.abs(name))

    bounds = F.min("position").alias("low"), F.max("position").alias("high")
    ranges = knots.groupBy(key).agg(*bounds)
    fraction = F.try_divide(
        signed_log("position") - signed_log("low"),
        signed_log("high") - signed_log("low"),
    )
    bin_index = (
        F.when(F.col("position") < F.col("low"), -1)
        .when(F.col("position") > F.col("high"), _CELLS + 1)
        .otherwise(F.ceil(fraction * _CELLS))
    )
    sums = [
        F.sum(name).alias(name) for name in ("slope", "intercept", "pull", "row_count")
    ]
    while True:
        with_bounds = skew.SizeAwareLookup(
            ranges.select(key, "low", "high"), [key]
        ).join(knots)
        bins = materialize(
            with_bounds.groupBy(key, bin_index.alias("cell")).agg(*bounds, *sums)
        )
        roots = _find_sign_change(bins.withColumnRenamed("high", "position"), key)
        ranges = bins.join(roots, [key, "high"], "semi")
        if ranges.filter(signed_log("high") - signed_log("low") > _TOLERANCE).isEmpty():
            return roots


def huber_slope(
    rows: DataFrame, key: str, x: Column, y: Column, delta: Column
) -> DataFrame:
    """Return each key's `row_count` and the `slope` minimising the Huber loss of y - slope * x.

    Requires x > 0. The loss is quadratic for residuals up to `delta` and linear beyond. Its gradient
    is piecewise linear in the slope, with knots where each row enters and leaves the quadratic
    region, so the root is found by sorting the knots rather than with an iterative solver.
    """

    def build_knot(sign: int) -> Column:
        boundary = y + sign * delta
        return F.struct(
            (boundary / x).alias("position"),
            (-sign * x * x).alias("slope"),
            (sign * x * boundary).alias("intercept"),
            (x * delta / 2).alias("pull"),
            F.lit(int(sign > 0)).alias("row_count"),
        )

    roots = skew.route_by_skew(
        rows.filter(F.col(key).isNotNull()).select(
            key, F.inline(F.array(build_knot(-1), build_knot(1)))
        ),
        key,
        ordinary=lambda knots: _find_sign_change(knots, key),
        hot=lambda knots: _find_sign_change_binned(knots, key),
    )
    return roots.select(key, "row_count", F.col("root").alias("slope"))
