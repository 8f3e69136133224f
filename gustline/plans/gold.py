"""Gold layer: daily power statistics, anomalies and data quality counts."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.operators import skew
from gustline.operators.gaps import daily_counts, phase_counts
from gustline.operators.outliers import SigmaRule
from gustline.operators.series import Series
from gustline.plans import silver
from gustline.plans.settings import Settings
from gustline.schema import FARM_DAY, HOURLY

POWER_ANOMALY_RULE = SigmaRule(HOURLY, value="power_output", label="power")


def flagged_series(
    valid: DataFrame, series: Series = HOURLY, max_gap_rows: int | None = None
) -> DataFrame:
    """Impute the series, then add daily power statistics and `is_anomaly` to each row."""

    def impute_and_flag(df: DataFrame) -> DataFrame:
        return replace(POWER_ANOMALY_RULE, series=series).flag(
            silver.imputed(df, series, max_gap_rows)
        )

    return skew.apply_with_skew_split(valid, series.unit, impute_and_flag)


def _series_by_reason(series: Series) -> Series:
    return replace(series, keys=("data_group", "quarantine_reason", "turbine_id"))


def ledger(survivors: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Return the `flagged_series` rows and quarantined rows together, computed in a single pass.

    `quarantine_reason` is null on the former. Quarantined rows are processed as separate series,
    so they neither fill gaps in the valid readings nor affect their statistics.
    """
    validated = survivors.withColumn(
        "quarantine_reason", silver.quarantine_reason(settings.rules)
    )
    return (
        flagged_series(
            validated, _series_by_reason(settings.series), settings.max_gap_rows
        )
        .filter("quarantine_reason IS NULL OR NOT is_missing_row")
        .withColumn("is_anomaly", F.expr("is_anomaly AND quarantine_reason IS NULL"))
    )


def tallied_ledger(survivors: DataFrame, settings: Settings) -> DataFrame:
    """Apply `SigmaRule.tally` to the output of `ledger`."""
    return replace(POWER_ANOMALY_RULE, series=_series_by_reason(settings.series)).tally(
        ledger(survivors, settings)
    )


def daily_summary(valid: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Compute statistics and anomaly counts per turbine and day, including imputed values."""
    return POWER_ANOMALY_RULE.summary(
        flagged_series(valid, settings.series, settings.max_gap_rows)
    )


def anomalies(valid: DataFrame) -> DataFrame:
    """Return the anomalous rows of the imputed series, each with its daily summary."""
    return POWER_ANOMALY_RULE.anomalies(flagged_series(valid))


def _sum_by_farm_day(*sources: tuple[DataFrame, str, str, str]) -> DataFrame:
    """Sum the valid, quarantined and missing counts per farm and day.

    Each source is a DataFrame followed by one SQL expression for each of the three counts.
    """
    count_cols = [
        "valid_record_count",
        "quarantine_record_count",
        "missing_interval_count",
    ]
    count_dfs = [
        rows.selectExpr(*FARM_DAY, *exprs).toDF(*FARM_DAY, *count_cols)
        for rows, *exprs in sources
    ]
    sums = [F.sum(name).alias(name) for name in count_cols]
    return reduce(DataFrame.union, count_dfs).groupBy(FARM_DAY).agg(*sums)


def quality_summary(
    valid: DataFrame, quarantined: DataFrame, missing: DataFrame
) -> DataFrame:
    """Count each input's rows per farm and date. Rows without a timestamp have a null date."""
    return _sum_by_farm_day(
        (valid, "1", "0", "0"), (quarantined, "0", "1", "0"), (missing, "0", "0", "1")
    )


def quality_phases(survivors: DataFrame, series: Series) -> DataFrame:
    """Compute `phase_counts` on deduplicated rows, counting only valid rows as readings."""
    valid_timestamp = F.when(silver.is_valid(), F.col("timestamp"))
    return phase_counts(survivors.withColumn("timestamp", valid_timestamp), series)


def quality_from_phases(phases: DataFrame, series: Series) -> DataFrame:
    counts = daily_counts(phases, series)
    return _sum_by_farm_day(
        (counts, "reading_count", "row_count - reading_count", "missing_count")
    )


def quality_from_deduplicated(
    survivors: DataFrame, series: Series = HOURLY
) -> DataFrame:
    """Compute `quality_summary` from deduplicated rows, for when its three inputs are not stored."""
    return quality_from_phases(quality_phases(survivors, series), series)
