"""Turbine metadata lookups from the registry and manufacturer specifications."""

import zoneinfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.curves import interpolate
from gustline.functions.stats import is_finite
from gustline.operators import skew

# Non-geographic tz database entries, and a mapping for the one zone that Java names differently.
_EXCLUDED_TIME_ZONES = {"Factory", "localtime"}
_JAVA_ZONE_NAMES = {"ROC": "Asia/Taipei"}


def get_rated_turbines(registry_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Return turbines with a finite, positive `rated_power`, plus `model_id` and `curve_mw`."""
    rated_power = F.col("rated_power")
    valid_models_df = models_df.filter(is_finite(rated_power) & (rated_power > 0))
    # The join key is skewed: a few models make up most of the fleet.
    model_lookup = skew.SizeAwareLookup(
        valid_models_df.select("model_id", "rated_power", "curve_mw"), ["model_id"]
    )
    return model_lookup.join(registry_df.select("turbine_id", "model_id"))


def with_expected_power(valid_df: DataFrame, turbines_df: DataFrame) -> DataFrame:
    """Add `expected_power` by interpolating the manufacturer's power curve at each wind speed.

    Readings with no expected power are dropped. `turbines_df` is the output of
    `get_rated_turbines`; its `model_id` and `rated_power` columns are also added.
    """
    joined_df = skew.join_lookup(valid_df, turbines_df, "turbine_id")
    expected_power = interpolate(F.col("curve_mw"), F.col("wind_speed"))
    enriched_df = joined_df.withColumn("expected_power", expected_power).drop(
        "curve_mw"
    )
    return enriched_df.filter(F.col("expected_power").isNotNull())


def with_time_zone(df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Add each turbine's `time_zone`, using UTC unless the registry has an exact IANA name."""
    zone_names_sql = ", ".join(
        map(repr, sorted(zoneinfo.available_timezones() - _EXCLUDED_TIME_ZONES))
    )
    zones_df = registry_df.filter(f"time_zone IN ({zone_names_sql})").select(
        "turbine_id", "time_zone"
    )
    return skew.join_lookup(df, zones_df, "turbine_id", how="left").fillna(
        {"time_zone": "UTC"}
    )


def local_date(timestamp: Column, time_zone: Column) -> Column:
    for iana_name, java_name in _JAVA_ZONE_NAMES.items():
        time_zone = F.when(time_zone == iana_name, java_name).otherwise(time_zone)
    return F.from_utc_timestamp(timestamp, time_zone).cast("date")
