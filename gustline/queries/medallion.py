"""Queries that build the daily job's tables, individually or as a full refresh."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators.expectations import ObservedRuleFilter, passes_all, range_rules
from gustline.operators.gaps import missing_intervals
from gustline.plans import bronze, gold, silver, tables
from gustline.plans.refresh import refresh
from gustline.plans.settings import Settings
from gustline.queries import inputs
from gustline.schema import HOURLY, MEASURES, READING_COLUMNS
from gustline.scratch import create_scratch_dir
from gustline.sources import replay
from gustline.sources.archive import read_table
from gustline.sources.csv_folder import read_lines
from gustline.sources.warehouse import Snapshot


def bronze_snapshot(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest a snapshot of all CSV files as strings, with farm and file lineage."""
    with inputs.new_warehouse(spark).update() as update:
        snapshot = bronze.ingest_snapshot(
            update, inputs.write_csv_folder(spark, archive), bronze.IngestionRun()
        )
    return snapshot.select(bronze.COLUMNS)


def _ingest_uploads(spark: SparkSession, archive: str, by_header: bool) -> DataFrame:
    folder = create_scratch_dir(spark, "input")
    replay.export_uploads(read_table(spark, archive, "landing_files"), folder)
    rows = bronze.IngestionRun().stamp(
        bronze.from_uploads(read_lines(spark, folder), by_header)
    )
    return (
        inputs.new_warehouse(spark)
        .replace(tables.BRONZE, rows)
        .drop(*bronze.RUN_COLUMNS)
    )


def bronze_uploaded_files(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest CSV files exactly as uploaded, including ragged rows and nonstandard headers."""
    return _ingest_uploads(spark, archive, by_header=False)


def bronze_schema_drift(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest uploads using each file's header, mapping reordered columns and preserving new ones."""
    return _ingest_uploads(spark, archive, by_header=True)


def silver_valid_readings(spark: SparkSession, archive: str) -> DataFrame:
    """Publish the valid readings and the number of rows rejected by each quality rule."""
    deduplicated = inputs.read_deduplicated(spark, archive)
    rule_filter = ObservedRuleFilter(silver.RULES)
    with inputs.new_warehouse(spark).update() as update:
        update.replace(tables.VALID, deduplicated.select(READING_COLUMNS), rule_filter)
        update.replace(tables.RULE_METRICS, rule_filter.metrics(spark))
    return update.read(tables.VALID)


def silver_quarantine_readings(spark: SparkSession, archive: str) -> DataFrame:
    """Publish every invalid reading with its quarantine reason."""
    quarantined = silver.filter_quarantined(
        inputs.read_deduplicated(spark, archive).select(READING_COLUMNS)
    )
    return inputs.new_warehouse(spark).replace(tables.QUARANTINE, quarantined)


def silver_missing_intervals(spark: SparkSession, archive: str) -> DataFrame:
    """Publish the expected hourly intervals that have no valid reading."""
    missing = inputs.read_valid(
        spark, archive, lambda rows: missing_intervals(rows, HOURLY)
    )
    return inputs.new_warehouse(spark).replace(tables.MISSING, missing)


def silver_imputed_readings(spark: SparkSession, archive: str) -> DataFrame:
    """Publish a continuous hourly series, forward-filling gaps of up to three hours."""
    imputed = inputs.read_valid(
        spark, archive, lambda rows: silver.imputed(rows[READING_COLUMNS])
    )
    return inputs.new_warehouse(spark).replace(tables.IMPUTED, imputed)


def gold_daily_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Publish each turbine's daily power statistics and anomaly count."""
    summary = inputs.read_valid(spark, archive, then=gold.daily_summary)
    return inputs.new_warehouse(spark).replace(tables.SUMMARY, summary)


def gold_power_anomalies(spark: SparkSession, archive: str) -> DataFrame:
    """Publish readings more than two standard deviations from their turbine's daily mean."""
    anomalies = inputs.read_valid(
        spark, archive, lambda rows: gold.anomalies(rows[READING_COLUMNS])
    )
    return inputs.new_warehouse(spark).replace(tables.ANOMALIES, anomalies)


def gold_quality_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Publish the daily counts of valid, quarantined and missing readings per farm."""
    quality = gold.quality_from_deduplicated(inputs.read_deduplicated(spark, archive))
    return inputs.new_warehouse(spark).replace(tables.QUALITY, quality)


def _run_full_refresh(
    spark: SparkSession, archive: str, settings: Settings
) -> Snapshot:
    warehouse = inputs.new_warehouse(spark)
    refresh(
        spark, inputs.write_csv_folder(spark, archive), warehouse.location, settings
    )
    return warehouse.snapshot()


def _union_published_tables(snapshot: Snapshot) -> DataFrame:
    table_dfs = [
        snapshot.read(table).select(F.lit(table.name).alias("table_name"), "data_group")
        for table in tables.MEDALLION_TABLES
    ]
    return reduce(DataFrame.unionByName, table_dfs)


def medallion_full_refresh(spark: SparkSession, archive: str) -> DataFrame:
    """Run the full daily job on a folder of CSV files and count each table's rows per farm."""
    combined = _union_published_tables(_run_full_refresh(spark, archive, Settings()))
    return combined.groupBy("table_name", "data_group").agg(
        F.count("*").alias("row_count")
    )


def configured_refresh(
    spark: SparkSession,
    archive: str,
    frequency: str = "30 minutes",
    max_gap_rows: int = 5,
) -> DataFrame:
    """Run the daily job with site-specific rules, frequency and gap limit, and return row counts.

    Counts are reported per farm in four sections: rows per `table`, quarantined rows per `reason`,
    failed rows per `rule`, and imputed versus unfilled placeholder rows under `fill`.
    """
    rules = range_rules(read_table(spark, archive, "quality_rules"), MEASURES)
    snapshot = _run_full_refresh(
        spark, archive, Settings(rules, frequency, max_gap_rows)
    )
    quarantined = snapshot.read(tables.QUARANTINE)
    failed_rules = [
        F.when(~passes_all([rule]), rule.name) for rule in [*silver.RULES, *rules]
    ]
    sections = {
        "table": (_union_published_tables(snapshot), F.col("table_name")),
        "reason": (quarantined, F.col("quarantine_reason")),
        "rule": (
            quarantined,
            F.explode(F.array_distinct(F.array_compact(F.array(*failed_rules)))),
        ),
        "fill": (
            snapshot.read(tables.IMPUTED).filter("is_missing_row"),
            F.when(F.col("is_imputed"), "imputed").otherwise("unfilled"),
        ),
    }
    section_dfs = [
        rows.select(
            "data_group", F.lit(section).alias("section"), name_col.alias("name")
        )
        for section, (rows, name_col) in sections.items()
    ]
    combined = reduce(DataFrame.unionByName, section_dfs)
    return combined.groupBy(combined.columns).agg(F.count("*").alias("row_count"))
