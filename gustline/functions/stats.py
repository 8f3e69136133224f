"""Statistical functions that handle edge cases in sensor data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to thresholds so that floating-point error does not affect comparisons.
TOLERANCE = 1e-9


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp `value` to [`low`, `high`]; null becomes `low`."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def stable_std(std: Column, min_value: Column, max_value: Column) -> Column:
    """Force `std` to exactly 0 for constant values, regardless of partial aggregate merge order."""
    return F.when(min_value == max_value, std * 0).otherwise(std)


def sample_std(column: str) -> Column:
    """Compute a group's sample standard deviation: null for one value, 0 for constant values."""
    return stable_std(F.stddev_samp(column), F.min(column), F.max(column))


def circular_mean(degrees: Column | str) -> Column:
    """Compute a group's circular mean in [0, 360), or null if the unit vectors cancel out."""
    mean_sin = F.avg(F.sin(F.radians(degrees)))
    mean_cos = F.avg(F.cos(F.radians(degrees)))
    direction = (
        F.round(F.pmod(F.degrees(F.atan2(mean_sin, mean_cos)), F.lit(360.0)), 6) % 360
    )
    return F.when(F.hypot(mean_sin, mean_cos) >= 1e-6, direction)
