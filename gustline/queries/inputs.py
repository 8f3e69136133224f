"""Input readers and setup helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators.skew import Transform, unchanged
from gustline.plans import bronze, silver
from gustline.reports import fleet
from gustline.scratch import create_scratch_dir
from gustline.sources.archive import read_table
from gustline.sources.replay import export_records
from gustline.sources.warehouse import Warehouse


def new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_dir(spark, "warehouse"))


def read_raw_records(
    spark: SparkSession,
    archive: str,
    since: str | None = None,
    before: str | None = None,
) -> DataFrame:
    """Read the raw records, optionally limited to the batch appended in `[since, before)`."""
    rows = read_table(spark, archive, "raw_readings")
    if since is not None:
        rows = rows.filter(F.col("appended_at") >= since)
    if before is not None:
        rows = rows.filter(F.col("appended_at") < before)
    return rows


def write_csv_folder(
    spark: SparkSession, archive: str, before: str | None = None
) -> str:
    """Write the raw records to a new folder as source CSV files and return its path.

    If `before` is set, only records appended before that time are written.
    """
    folder = create_scratch_dir(spark, "input")
    export_records(read_raw_records(spark, archive, before=before), folder)
    return folder


def read_bronze_rows(spark: SparkSession, archive: str) -> DataFrame:
    return bronze.from_records(read_raw_records(spark, archive))


def read_typed(spark: SparkSession, archive: str) -> DataFrame:
    return silver.standardize(read_bronze_rows(spark, archive))


def read_deduplicated(
    spark: SparkSession, archive: str, then: Transform = unchanged
) -> DataFrame:
    return silver.survivors(read_bronze_rows(spark, archive), then)


def read_valid(
    spark: SparkSession, archive: str, then: Transform = unchanged
) -> DataFrame:
    return silver.trusted(read_bronze_rows(spark, archive), then)


def read_sensor_samples(spark: SparkSession, archive: str) -> DataFrame:
    return read_table(spark, archive, "sensor_samples")


def read_turbine_registry(spark: SparkSession, archive: str) -> DataFrame:
    return read_table(spark, archive, "turbine_registry")


def read_rated_turbines(spark: SparkSession, archive: str) -> DataFrame:
    models = read_table(spark, archive, "turbine_models")
    return fleet.get_rated_turbines(read_turbine_registry(spark, archive), models)


def faults(spark: SparkSession, archive: str) -> DataFrame:
    return read_table(spark, archive, "fault_log")
