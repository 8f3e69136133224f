"""Read archives: directories that store the fleet's input tables as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from gustline.schema import SAMPLE_SCHEMA
from gustline.session import configure

SCHEMAS = {
    # Raw string records from the CSV files that the source appends to daily.
    "raw_readings": (
        "source_file string, timestamp string, turbine_id string, wind_speed string, "
        "wind_direction string, power_output string, appended_at timestamp"
    ),
    # Whole CSV files, each uploaded once.
    "landing_files": "file_name string, landed_at timestamp, content string",
    # The typed ten-minute feed, one row per message received.
    "sensor_samples": SAMPLE_SCHEMA,
    # Corrections to hourly readings issued by support staff.
    "reading_corrections": (
        "correction_id bigint, change_type string, data_group string, turbine_id string, "
        "timestamp timestamp, wind_speed double, wind_direction double, power_output double, "
        "issued_at timestamp"
    ),
    # Faults and stops logged by crews; `ended_at` is null while an entry is open.
    "fault_log": (
        "fault_id bigint, turbine_id string, fault_type string, started_at timestamp, "
        "ended_at timestamp, note string"
    ),
    "turbine_registry": (
        "turbine_id string, data_group string, model_id bigint, time_zone string, "
        "commissioned_on date, retired_on date"
    ),
    # Element i of `curve_mw` is the manufacturer's expected power at i m/s.
    "turbine_models": (
        "model_id bigint, model_name string, rated_power double, curve_mw array<double>"
    ),
    "quality_rules": "rule_name string, measure string, min_value double, max_value double",
    # An event log, as an example of a non-telemetry time series.
    "events": "event_type string, ts timestamp, value double",
}


def read_table(spark: SparkSession, archive_dir: str, name: str) -> DataFrame:
    """Read a table from the archive. Timestamps without a time zone are interpreted as UTC."""
    return (
        configure(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{archive_dir}/{name}.parquet")
    )
