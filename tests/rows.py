"""Helpers for building small test DataFrames. All test data is synthetic."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gustline.plans import bronze, silver
from gustline.schema import CSV_FIELDS

DAY = date(2025, 3, 1)
NAN, INF = float("nan"), float("inf")
HEADER = ",".join(CSV_FIELDS)


def at(hours: float = 0, **kwargs: float) -> datetime:
    """Return the timestamp at the given offset from the start of `DAY`."""
    return datetime(DAY.year, DAY.month, DAY.day) + timedelta(hours=hours, **kwargs)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema), timestamp_utc=False)
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows), schema)


def reading(
    time, power=1.0, *, turbine="A", group="1", speed=8.0, direction=180.0
) -> tuple:
    """Build a typed reading. A numeric `time` is an offset in hours from the start of `DAY`."""
    time = at(time) if isinstance(time, int | float) else time
    return group, turbine, time, speed, direction, power, f"data_group_{group}.csv"


def make_readings(*rows: tuple) -> DataFrame:
    schema = (
        "data_group string, turbine_id string, timestamp timestamp, wind_speed double, "
        "wind_direction double, power_output double, source_file string"
    )
    return silver.with_date(make_df(schema, rows))


def to_csv_fields(row: tuple) -> list[str]:
    """Convert a `reading` tuple to fields in the source CSV format."""
    _, turbine, time, *measures, _ = row
    return ["" if value is None else str(value) for value in (time, turbine, *measures)]


def to_csv_text(*rows: tuple) -> str:
    return "".join(f"{','.join(to_csv_fields(row))}\n" for row in rows)


def make_bronze_df(*rows: tuple) -> DataFrame:
    schema = ", ".join(f"{name} string" for name in [*CSV_FIELDS, "source_file"])
    return bronze.from_records(
        make_df(schema, [(*to_csv_fields(row), row[-1]) for row in rows])
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect `columns` as sorted tuples (nulls first), or as scalars for a single column."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows
