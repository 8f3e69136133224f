"""Test the batch jobs on real directories: reruns, restarts, merges, corrections and backfills."""

from datetime import date

import pytest
from pyspark.sql import DataFrame

from gustline.cli import main
from gustline.plans import bronze, tables
from gustline.sources.archive import SCHEMAS
from gustline.sources.warehouse import Table, Warehouse
from tests.rows import HEADER, at, make_bronze_df, to_csv_text, make_df, reading, values

NEXT_DAY = date(2025, 3, 2)
FIRST_BATCH = [
    *[reading(hour, 1 + hour / 100) for hour in (0, 1, 2, 3, 4, 5, 7, 30)],
    reading(8, 9.0),
    reading(9, 11.0),
    reading(None),
    reading(0, 2.0, turbine="B"),
    reading(0, 2.0, turbine="C"),
]
# Fills a gap, adds a valid reading for a quarantined key, invalidates B's only reading, and
# duplicates two earlier rows.
SECOND_BATCH = [
    reading(6),
    reading(9),
    reading(0, -1.0, turbine="B"),
    reading(None),
    FIRST_BATCH[-1],
]


def _append_to_csv(input_dir, *rows) -> str:
    """Append rows to the farm's CSV file, as the source system does."""
    input_dir.mkdir(exist_ok=True)
    csv_path = input_dir / "data_group_1.csv"
    csv_path.write_text(
        (csv_path.read_text() if csv_path.exists() else f"{HEADER}\n")
        + to_csv_text(*rows)
    )
    return str(input_dir)


def _read_without_run_metadata(warehouse: Warehouse, table: Table) -> DataFrame:
    return warehouse.read(table).drop(*bronze.RUN_COLUMNS, "batch_no")


def _make_correction(correction_id, change_type, hour, power=None, issued_hour=0):
    return (
        correction_id,
        change_type,
        "1",
        "A",
        at(hour),
        8.0,
        180.0,
        power,
        at(issued_hour),
    )


def _make_corrections_df(*rows) -> DataFrame:
    return make_df(SCHEMAS["reading_corrections"], rows)


@pytest.fixture(scope="module")
def undisturbed(spark, tmp_path_factory) -> Warehouse:
    """Return a baseline warehouse built by a single run over both batches."""
    root = tmp_path_factory.mktemp("undisturbed")
    main(
        [
            "refresh",
            _append_to_csv(root / "input", *FIRST_BATCH, *SECOND_BATCH),
            str(root / "tables"),
        ]
    )
    return Warehouse(spark, str(root / "tables"))


def test_run_publishes_every_table_with_its_description(undisturbed, capsys):
    main(["tables", undisturbed.location])
    expected_lines = {
        f"{table.name}: {table.description}" for table in tables.MEDALLION_TABLES
    }
    assert len(expected_lines) == 8 and expected_lines < set(
        capsys.readouterr().out.splitlines()
    )


def test_run_id_and_ingestion_time_propagate_to_silver(undisturbed):
    tables_with_metadata = (
        tables.BRONZE,
        tables.VALID,
        tables.QUARANTINE,
        tables.RULE_METRICS,
    )
    run_metadata = {
        row
        for table in tables_with_metadata
        for row in values(undisturbed.read(table), *bronze.RUN_COLUMNS)
    }
    assert len(run_metadata) == 1 and None not in run_metadata.pop()


def test_run_records_failure_counts_per_rule(undisturbed):
    failed_rules_df = undisturbed.read(tables.RULE_METRICS).filter("failed_count > 0")
    assert values(failed_rules_df, "rule_name", "passed_count", "failed_count") == [
        ("valid_power_output_range", 14, 1),
        ("valid_timestamp", 13, 2),
    ]


def test_tables_can_be_queried_by_name(spark, undisturbed, tmp_path):
    statement = "SELECT turbine_id, timestamp FROM gold_turbine_anomalies"
    main(["sql", undisturbed.location, statement, "--output", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).collect() == [("A", at(8))]


def test_reports_run_on_published_readings(spark, undisturbed, tmp_path):
    main(
        [
            "report",
            "reporting_gaps",
            undisturbed.location,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert values(spark.read.parquet(str(tmp_path / "result")), "gap_hours") == [21]


def test_queries_can_be_listed_and_run_by_name(odd_archive, capsys):
    main(["queries"])
    assert "wind_rose: How often" in capsys.readouterr().out
    main(["query", "expectation_metrics", str(odd_archive)])
    assert "valid_wind_speed_range" in capsys.readouterr().out
