"""Power curves stored as arrays of equally spaced points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.functions.stats import is_finite


def interpolate(curve: Column, position: Column) -> Column:
    """Linearly interpolate the curve at a zero-based fractional index.

    Returns null if a required point is missing or not finite.
    """
    index = F.floor(position).try_cast("int")
    lower = F.get(curve, index)
    upper = F.get(curve, F.try_add(index, F.lit(1)))
    value = F.when(position == index, lower).otherwise(
        lower + (upper - lower) * (position - index)
    )
    return F.when(is_finite(value), value)


def round_to_nearest_half(speed: Column) -> Column:
    """Round a wind speed half up to the nearest 0.5 m/s, without floating-point error."""
    return F.floor((F.floor(speed * 4) + 1) / 2) / 2
