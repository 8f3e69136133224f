"""Helpers for comparing Spark results with DuckDB results and with each other."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from gustline.queries import sql
from gustline.sources.archive import SCHEMAS


def load_into_duckdb(
    archive: Path, appended_before: str | None = None
) -> duckdb.DuckDBPyConnection:
    """Load the archive's tables into DuckDB, optionally filtering raw records by append time."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        rows = connection.read_parquet(str(archive / f"{name}.parquet"))
        if name == "raw_readings" and appended_before:
            rows = rows.filter(f"appended_at < '{appended_before}'")
        rows.to_table(name)
    return connection


def copy_archive_with_changes(
    archive: Path, output_dir: Path, *statements: str
) -> Path:
    """Copy an archive to `output_dir`, applying the SQL statements to the copy."""
    connection = load_into_duckdb(archive)
    for statement in statements:
        connection.execute(statement)
    output_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        connection.table(name).write_parquet(str(output_dir / f"{name}.parquet"))
    return output_dir


def run_reference_sql(
    archive: Path, name: str, appended_before: str | None = None
) -> pa.Table:
    """Run the named reference SQL file against the archive in DuckDB."""
    return (
        load_into_duckdb(archive, appended_before)
        .sql(sql.statement(name))
        .to_arrow_table()
    )


def to_pandas(rows: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert a Spark DataFrame or Arrow table to pandas with timezone-naive UTC timestamps."""
    pdf = (rows.toArrow() if isinstance(rows, DataFrame) else rows).to_pandas()
    tz_aware = pdf.select_dtypes("datetimetz")
    return pdf.assign(**{name: pdf[name].dt.tz_localize(None) for name in tz_aware})


def _normalize_for_comparison(rows: DataFrame | pa.Table) -> pd.DataFrame:
    """Sort rows into a canonical order, drop time zones and distinguish NaN from null."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    exact_columns, float_columns = {}, {}
    for name in sorted(table.column_names):
        column = table[name]
        if pa.types.is_floating(column.type):
            float_columns[name] = column
            exact_columns[f"{name} is null"] = column.is_null()
        elif pa.types.is_timestamp(column.type):
            exact_columns[name] = column.cast(pa.timestamp("us"))
        elif pa.types.is_list(column.type):
            exact_columns[name] = pa.array(map(repr, column.to_pylist()), pa.string())
        else:
            exact_columns[name] = column
    pdf = pa.table({**exact_columns, **float_columns}).to_pandas()
    sorted_index = (
        pdf.round(dict.fromkeys(float_columns, 7)).sort_values(list(pdf.columns)).index
    )
    return pdf.loc[sorted_index].reset_index(drop=True)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that rows and column types match, ignoring order, with a float tolerance of 1e-9."""
    pd.testing.assert_frame_equal(
        _normalize_for_comparison(actual),
        _normalize_for_comparison(expected),
        rtol=1e-9,
        atol=1e-9,
    )
