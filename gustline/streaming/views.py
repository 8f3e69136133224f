"""Materialized views refreshed by `feed.maintain_views`, using the daily job's transformations."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.stats import TOLERANCE
from gustline.operators.gaps import merge_phase_counts, missing_intervals
from gustline.plans import gold, silver
from gustline.plans.scope import adjust_counts
from gustline.reports.fleet import with_expected_power
from gustline.schema import FARM_DAY, MEASURES, TEN_MINUTE, TURBINE_DAY
from gustline.sources.warehouse import Table, Update
from gustline.streaming.feed import MicroBatch
from gustline.streaming.upkeep import GridView, RecomputedView, IncrementalAggregateView

LATENESS_THRESHOLD = timedelta(hours=2)

_PHASES = IncrementalAggregateView(
    Table(
        "live_quality_phases",
        "Samples per turbine, day and offset from the ten-minute mark.",
    ),
    partial(gold.quality_phases, series=TEN_MINUTE),
    merge=partial(merge_phase_counts, series=TEN_MINUTE),
)


class _QualityView(RecomputedView):
    """A view that updates each farm's counts with the delta from its affected turbine days."""

    def __call__(self, update: Update, arrivals: MicroBatch) -> None:
        _PHASES(update, arrivals)
        super().__call__(update, arrivals)

    def _catch_up(self, update: Update, arrivals: MicroBatch) -> None:
        scope = arrivals.turbine_days
        old_counts, new_counts = (
            gold.quality_from_phases(scope.read(snapshot, _PHASES.table), TEN_MINUTE)
            for snapshot in (update.before, update)
        )
        counts = adjust_counts(
            update.read(self.table, scope.region), old_counts, new_counts, FARM_DAY
        )
        update.replace_region(self.table, counts, scope.region)


def _find_missing_intervals(samples: DataFrame) -> DataFrame:
    return missing_intervals(silver.filter_valid(samples), TEN_MINUTE)


def _impute_samples(samples: DataFrame) -> DataFrame:
    readings = silver.filter_valid(samples).select(*TURBINE_DAY, "timestamp", *MEASURES)
    return silver.imputed(readings, TEN_MINUTE)


def _compute_daily_statistics(samples: DataFrame) -> DataFrame:
    return gold.POWER_ANOMALY_RULE.daily_statistics(silver.filter_valid(samples))


def _detect_anomalies(samples: DataFrame) -> DataFrame:
    readings = silver.filter_valid(samples).select(
        "sample_id", *TURBINE_DAY, "timestamp", "power_output"
    )
    flagged = gold.POWER_ANOMALY_RULE.flag(readings)
    return flagged.filter("is_anomaly").select(
        *readings.columns, "avg_power", "std_power"
    )


def _summarize_quality(samples: DataFrame) -> DataFrame:
    return gold.quality_from_deduplicated(samples, TEN_MINUTE)


def _is_late() -> Column:
    return F.col("received_at") > F.col("timestamp") + LATENESS_THRESHOLD


def _aggregate_farm_hours(samples: DataFrame) -> DataFrame:
    def null_if_late(name: str) -> Column:
        return F.when(~_is_late(), F.col(name))

    hourly_groups = silver.filter_valid(samples).groupBy(
        "data_group", "date", "hour_start"
    )
    return hourly_groups.agg(
        F.count_if(~_is_late()).alias("sample_count"),
        F.count_if(_is_late()).alias("late_count"),
        F.count_distinct(null_if_late("turbine_id")).alias("turbine_count"),
        F.avg(null_if_late("power_output")).alias("avg_power"),
        F.max(null_if_late("power_output")).alias("max_power"),
    )


MISSING = GridView(
    Table(
        "live_missing_intervals",
        "Ten-minute samples that are expected but have not come.",
    ),
    _find_missing_intervals,
    time="missing_timestamp",
)
IMPUTED = GridView(
    Table(
        "live_imputed_samples",
        "A continuous ten-minute series with short gaps filled forward.",
    ),
    _impute_samples,
    time="timestamp",
)
DAILY_SUMMARY = IncrementalAggregateView(
    Table(
        "live_daily_summary",
        "Power statistics of the valid samples per turbine and day.",
    ),
    _compute_daily_statistics,
    merge=gold.POWER_ANOMALY_RULE.merge_statistics,
)
ANOMALIES = RecomputedView(
    Table(
        "live_power_anomalies",
        "Samples over two standard deviations from their day's mean.",
    ),
    _detect_anomalies,
)
QUALITY = _QualityView(
    Table(
        "live_quality_summary",
        "Valid, quarantined and missing samples per farm and day.",
    ),
    _summarize_quality,
)
FARM_HOURS = RecomputedView(
    Table(
        "live_farm_hours",
        "Power per farm and hour, from the samples that came on time.",
    ),
    _aggregate_farm_hours,
    hourly_by=["data_group"],
)


def build_underperformance_view(
    turbines: DataFrame, min_samples: int = 3
) -> RecomputedView:
    """Build a view of the hours in which a turbine produced under half of its expected power.

    Hours in which the power curve predicts at most 10% of rated power are excluded. `turbines`
    comes from `reports.fleet.get_rated_turbines`.
    """

    def compute_alerts(samples: DataFrame) -> DataFrame:
        enriched = with_expected_power(silver.filter_valid(samples), turbines)
        hourly_stats = enriched.groupBy(
            "turbine_id", "date", "hour_start", "rated_power"
        ).agg(
            F.count("*").alias("sample_count"),
            F.avg("power_output").alias("avg_power"),
            F.avg("expected_power").alias("avg_expected_power"),
        )
        expected = F.col("avg_expected_power")
        return hourly_stats.filter(
            (F.col("sample_count") >= min_samples)
            & (expected > 0.1 * F.col("rated_power") + TOLERANCE)
            & (F.col("avg_power") < expected / 2 - TOLERANCE)
        ).drop("rated_power")

    table = Table(
        "live_underperformance_alerts", "Hours under half of the maker's power curve."
    )
    return RecomputedView(table, compute_alerts, hourly_by=["turbine_id"])


LATE_SAMPLES = Table(
    "live_late_samples",
    "Valid samples that came over two hours late, and are left out of the hourly figures.",
    by_date=False,
)


def set_aside_late_samples(update: Update, arrivals: MicroBatch) -> None:
    update.append(LATE_SAMPLES, silver.filter_valid(arrivals.fresh).filter(_is_late()))
