"""Report queries computed from the archive's raw records."""

from pyspark.sql import DataFrame, SparkSession

from gustline.operators.sampling import stratified_sample
from gustline.operators.skew import Transform, unchanged
from gustline.plans import gold, silver, tables
from gustline.queries import inputs
from gustline.reports import (
    anomalies,
    availability,
    faults,
    fleet,
    ingestion,
    production,
    quality,
)
from gustline.reports.loggers import compare_with_samples
from gustline.reports.root_causes import diagnose_root_causes, symptoms
from gustline.schema import READING_COLUMNS
from gustline.sources.archive import read_table


def _transform_with_expected_power(
    spark: SparkSession, archive: str, then: Transform
) -> DataFrame:
    turbines_df = inputs.read_rated_turbines(spark, archive)
    return inputs.read_valid(
        spark, archive, lambda df: then(fleet.with_expected_power(df, turbines_df))
    )


def landing_file_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Check every uploaded file against the expected CSV layout."""
    return ingestion.audit_uploads(read_table(spark, archive, "landing_files"))


def source_file_reconciliation(spark: SparkSession, archive: str) -> DataFrame:
    """Reconcile raw record counts with valid, quarantined and duplicate counts."""
    bronze_df = inputs.read_bronze_rows(spark, archive)
    return ingestion.reconcile_files(bronze_df, silver.survivors(bronze_df))


def late_append_report(spark: SparkSession, archive: str) -> DataFrame:
    """Report arrival lag, which determines the lookback window for incremental refreshes."""
    return ingestion.compute_arrival_lags(inputs.read_raw_records(spark, archive))


def unreadable_value_report(spark: SparkSession, archive: str) -> DataFrame:
    """Report raw values that could not be parsed as a timestamp or number."""
    return ingestion.find_unparseable_values(inputs.read_raw_records(spark, archive))


def duplicate_conflicts(spark: SparkSession, archive: str) -> DataFrame:
    """Report duplicate readings, their conflicts and any valid readings lost to deduplication."""
    bronze_df = inputs.read_bronze_rows(spark, archive)
    return silver.standardize_per_turbine(bronze_df, then=ingestion.duplicate_conflicts)


def approx_heavy_senders(spark: SparkSession, archive: str) -> DataFrame:
    """Find loggers that account for at least 2% of the rows appended on a day."""
    return ingestion.find_heavy_hitters(inputs.read_raw_records(spark, archive))


def approx_reporting_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate distinct turbine and reading counts per day, week and month."""
    return ingestion.estimate_reporting_counts(inputs.read_typed(spark, archive))


def quarantine_reason_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Count quarantined rows by farm, day and reason."""
    return quality.count_quarantine_reasons(
        silver.filter_quarantined(inputs.read_deduplicated(spark, archive))
    )


def quarantine_audit_sample(
    spark: SparkSession, archive: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Return a reproducible sample of quarantined rows, stratified by reason, for support staff."""
    quarantined_df = silver.filter_quarantined(inputs.read_deduplicated(spark, archive))
    sampled_df = stratified_sample(quarantined_df, "quarantine_reason", size, seed)
    return sampled_df.select(
        "quarantine_reason", "draw_no", "population_count", *READING_COLUMNS
    )


def registry_mismatches(spark: SparkSession, archive: str) -> DataFrame:
    """Find valid readings with unknown IDs, in the wrong farm's file or outside service dates."""
    registry_df = inputs.read_turbine_registry(spark, archive)
    return quality.find_registry_mismatches(
        inputs.read_valid(spark, archive), registry_df
    )


def misspelt_id_matches(spark: SparkSession, archive: str) -> DataFrame:
    """Match unknown IDs to registered IDs, ignoring case, whitespace and character width."""
    return quality.find_misspelt_ids(
        inputs.read_valid(spark, archive), inputs.read_turbine_registry(spark, archive)
    )


def stuck_sensor_runs(spark: SparkSession, archive: str) -> DataFrame:
    """Find runs in which a sensor repeats the same valid value."""
    return inputs.read_valid(spark, archive, then=quality.stuck_sensor_runs)


def quality_alerts(
    spark: SparkSession,
    archive: str,
    limits: quality.AlertThresholds = quality.AlertThresholds(),
) -> DataFrame:
    """Publish alerts from the daily quality summary. A rerun overwrites them."""
    with inputs.new_warehouse(spark).update() as update:
        update.replace(
            tables.QUALITY,
            gold.quality_from_deduplicated(inputs.read_deduplicated(spark, archive)),
        )
        update.replace(
            quality.ALERTS,
            quality.build_quality_alerts(update.read(tables.QUALITY), limits),
        )
    return update.read(quality.ALERTS)


def imputation_impact(spark: SparkSession, archive: str) -> DataFrame:
    """Measure how forward fill changes each turbine's daily mean and anomaly count."""
    return inputs.read_valid(spark, archive, then=quality.imputation_impact)


def forward_fill_backtest(spark: SparkSession, archive: str) -> DataFrame:
    """Measure the error from forward filling power over horizons of one to six hours."""
    return quality.forward_fill_backtest(inputs.read_valid(spark, archive))


def approx_measure_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Compute approximate quantiles of each measure per farm and for the fleet."""
    return quality.measure_quantiles(inputs.read_valid(spark, archive))


def missing_interval_causes(spark: SparkSession, archive: str) -> DataFrame:
    """Classify each missing hourly reading as quarantined, misfiled, off-grid or not received."""
    return inputs.read_deduplicated(
        spark, archive, then=availability.missing_interval_causes
    )


def reporting_gaps(spark: SparkSession, archive: str) -> DataFrame:
    """Find gaps of more than 90 minutes between each turbine's readings."""
    return inputs.read_valid(spark, archive, then=availability.reporting_gaps)


def daily_completeness(spark: SparkSession, archive: str) -> DataFrame:
    """Count the hours with readings per day for each in-service turbine."""
    registry_df = inputs.read_turbine_registry(spark, archive)
    return availability.compute_daily_completeness(
        inputs.read_valid(spark, archive), registry_df
    )


def group_outage_incidents(spark: SparkSession, archive: str) -> DataFrame:
    """Detect periods in which most of a farm's turbines stopped reporting at the same time."""
    registry_df = inputs.read_turbine_registry(spark, archive)
    return availability.detect_farm_outages(
        inputs.read_valid(spark, archive), registry_df
    )


def hourly_means(spark: SparkSession, archive: str) -> DataFrame:
    """Resample valid readings to hourly means."""
    return inputs.read_valid(spark, archive, then=production.hourly_means)


def energy_rollup(spark: SparkSession, archive: str) -> DataFrame:
    """Compute monthly energy and capacity factor per turbine, per farm and for the fleet."""
    turbines_df = inputs.read_rated_turbines(spark, archive)
    return production.compute_energy_rollup(hourly_means(spark, archive), turbines_df)


def local_day_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Compute daily power statistics in each turbine's local time zone."""
    registry_df = inputs.read_turbine_registry(spark, archive)
    return inputs.read_valid(
        spark, archive, lambda df: production.summarize_by_local_day(df, registry_df)
    )


def wind_rose(spark: SparkSession, archive: str) -> DataFrame:
    """Summarize wind frequency and power output by farm, wind direction and wind speed."""
    return production.wind_rose(inputs.read_valid(spark, archive))


def measured_power_curve(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each turbine's observed power curve."""
    return inputs.read_valid(spark, archive, then=production.measured_power_curve)


def robust_performance_factor(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate each turbine's typical output as a fraction of the manufacturer's power curve."""
    return _transform_with_expected_power(
        spark, archive, then=production.performance_factors
    )


def power_curve_anomalies(spark: SparkSession, archive: str) -> DataFrame:
    """Find readings far from the manufacturer's power curve at their wind speed."""
    return _transform_with_expected_power(
        spark, archive, then=anomalies.power_curve_anomalies
    )


def trailing_baseline_anomalies(spark: SparkSession, archive: str) -> DataFrame:
    """Find readings over two standard deviations from their turbine's trailing 7-day mean."""
    return inputs.read_valid(spark, archive, then=anomalies.trailing_baseline_anomalies)


def peer_anomalies(spark: SparkSession, archive: str) -> DataFrame:
    """Find hours in which a turbine's load factor is far from its farm's median."""
    turbines_df = inputs.read_rated_turbines(spark, archive)
    return anomalies.detect_peer_anomalies(hourly_means(spark, archive), turbines_df)


def anomaly_episodes(spark: SparkSession, archive: str) -> DataFrame:
    """Merge consecutive anomalous readings into episodes."""
    return inputs.read_valid(
        spark,
        archive,
        lambda df: anomalies.merge_anomaly_episodes(gold.flagged_series(df)),
    )


def anomaly_ranking(spark: SparkSession, archive: str) -> DataFrame:
    """Return the top three turbines by anomaly rate for each farm and week."""
    return anomalies.rank_turbines_by_week(
        inputs.read_valid(spark, archive, then=gold.daily_summary)
    )


def sigma_clipped_baseline(spark: SparkSession, archive: str) -> DataFrame:
    """Compute daily power statistics after iterating two-sigma clipping to convergence."""
    return inputs.read_valid(spark, archive, then=anomalies.clipped_baselines)


def fault_impact(spark: SparkSession, archive: str) -> DataFrame:
    """Summarize the telemetry recorded during each logged fault."""
    ledger_df = inputs.read_deduplicated(spark, archive, then=gold.ledger)
    return faults.summarize_fault_impact(inputs.faults(spark, archive), ledger_df)


def lost_energy_by_cause(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each turbine's monthly lost energy by the fault type logged at the time."""
    return faults.compute_lost_energy(
        _transform_with_expected_power(spark, archive, unchanged),
        inputs.faults(spark, archive),
    )


def anomaly_root_causes(spark: SparkSession, archive: str) -> DataFrame:
    """Attribute each anomaly episode to a sensor, ingestion, the weather or the turbine."""
    symptoms_df = inputs.read_deduplicated(spark, archive, then=symptoms)
    return diagnose_root_causes(
        symptoms_df,
        inputs.faults(spark, archive),
        inputs.read_turbine_registry(spark, archive),
    )


def logger_cross_check(spark: SparkSession, archive: str) -> DataFrame:
    """Compute daily differences between each turbine's hourly and ten-minute loggers."""
    samples_df = silver.filter_valid(
        silver.deduplicate_by_arrival(inputs.read_sensor_samples(spark, archive))
    )
    return compare_with_samples(inputs.read_valid(spark, archive), samples_df)
