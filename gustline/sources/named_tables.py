"""Export warehouse tables as external tables that can be read without this library.

Each table is copied to the plain Parquet directory `<location>/<table>` and registered in a schema
of the session's catalog. Only changed date partitions are copied. Data is staged and then renamed
into place, so readers never see duplicate or unpublished rows. Partitions are swapped one at a
time; an interrupted export is completed by the next run.
"""

from __future__ import annotations

import hashlib
import uuid
from collections import defaultdict
from functools import partial
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from gustline.session import run_concurrently
from gustline.sources.files import NULL_PARTITION, HadoopFileSystem

if TYPE_CHECKING:
    from gustline.sources.warehouse import Snapshot, Table

# The property key for a warehouse's catalog schema, and the directory for staged and replaced data.
SCHEMA = "catalog_schema"
EXPORTS_DIR = "_exports"
_DEFINITION_PROPERTY = "gustline.definition"


def _digest(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()


def _copy_changes(snapshot: Snapshot, table: Table, table_dir: str) -> None:
    """Copy changed partitions, tracked by empty marker files named with a hash of their sources."""
    fs = HadoopFileSystem(snapshot.spark, table_dir)
    work_dir = f"{snapshot.location}/{EXPORTS_DIR}/{uuid.uuid4().hex}"

    def get_partition_suffix(day: str | None) -> str:
        return f"/date={day or NULL_PARTITION}" * table.by_date

    def move_to_work_dir(suffix: str) -> None:
        if fs.exists(table_dir + suffix):
            fs.make_folder(work_dir)
            fs.rename(table_dir + suffix, f"{work_dir}/replaced-{uuid.uuid4().hex}")

    folders_by_date = defaultdict(list)
    for folder in snapshot.folders(table):
        folders_by_date[folder.date].append(folder)
    markers = {
        day: f"{get_partition_suffix(day)}/_from-{_digest(folders)}"
        for day, folders in (folders_by_date or {None: []}).items()
    }
    stale_dates = [
        day for day, marker in markers.items() if not fs.exists(table_dir + marker)
    ]
    if stale_dates:
        df = snapshot.read(table, stale_dates)
        staging_dir = f"{work_dir}/draft"
        df.write.partitionBy(["date"] * table.by_date).parquet(staging_dir)
    for day in stale_dates:
        if not fs.exists(staging_dir + get_partition_suffix(day)):
            # Write an empty Parquet file so that readers can still infer the schema.
            df.drop("date").limit(0).write.parquet(
                staging_dir + get_partition_suffix(day)
            )
        fs.write_text(staging_dir + markers[day], "")
        fs.make_folder(table_dir)
        move_to_work_dir(get_partition_suffix(day))
        fs.rename(
            staging_dir + get_partition_suffix(day),
            table_dir + get_partition_suffix(day),
        )
    if table.by_date:
        for suffix in {f"/{name}" for name in fs.names(table_dir)}.difference(
            map(get_partition_suffix, markers)
        ):
            move_to_work_dir(suffix)


def _register_table(
    df: DataFrame, table: Table, qualified_name: str, table_dir: str
) -> None:
    spark = df.sparkSession
    partition_clause = "PARTITIONED BY (date)" * table.by_date
    definition = (
        f"{qualified_name} ({df.schema.toDDL()}) USING parquet {partition_clause} "
        f"LOCATION {table_dir!r} COMMENT {table.description!r}"
    )
    if spark.catalog.tableExists(qualified_name):
        stored_digest = dict(
            spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect()
        ).get(_DEFINITION_PROPERTY)
        if stored_digest is None:
            raise ValueError(
                f"{qualified_name} already exists and is someone else's table"
            )
        if stored_digest != _digest(definition):
            # The table is external, so this drops the catalog entry but keeps the data files.
            spark.sql(f"DROP TABLE {qualified_name}")
    properties_clause = (
        f"TBLPROPERTIES ('{_DEFINITION_PROPERTY}' = '{_digest(definition)}')"
    )
    spark.sql(f"CREATE TABLE IF NOT EXISTS {definition} {properties_clause}")
    if table.by_date:
        spark.sql(f"REPAIR TABLE {qualified_name} SYNC PARTITIONS")
    spark.catalog.refreshTable(qualified_name)


def export(snapshot: Snapshot, schema: str) -> None:
    """Sync the exported Parquet directories and the catalog with a published snapshot."""
    location = HadoopFileSystem(snapshot.spark, snapshot.location).qualified(
        snapshot.location
    )
    schema = f"`{schema.replace('`', '``')}`"
    snapshot.spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {location + '/_schema'!r}"
    )

    def export_table(table: Table) -> None:
        table_dir = f"{location}/{table.name}"
        _copy_changes(snapshot, table, table_dir)
        _register_table(
            snapshot.read(table, []), table, f"{schema}.`{table.name}`", table_dir
        )

    run_concurrently(
        snapshot.spark, *[partial(export_table, table) for table in snapshot.tables()]
    )
