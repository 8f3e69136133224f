"""Bronze layer: raw source records with lineage columns."""

import uuid
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.parsing import data_group_of, empty_to_null
from gustline.plans.tables import BRONZE
from gustline.schema import CSV_FIELDS
from gustline.scratch import short_lived_scratch
from gustline.sources import csv_folder
from gustline.sources.warehouse import Update

COLUMNS = [*CSV_FIELDS, "data_group", "source_file"]
RUN_COLUMNS = ["snapshot_ingestion_ts", "pipeline_run_id"]


@dataclass(frozen=True)
class IngestionRun:
    """An ingestion run's ID and start time, fixed up front so retried tasks write the same values."""

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))

    def stamp(self, rows: DataFrame, condition: Column | bool = True) -> DataFrame:
        """Add the `RUN_COLUMNS`, set to null on rows that do not satisfy `condition`."""
        values = [
            F.when(F.lit(condition), F.lit(value))
            for value in (self.started_at, self.run_id)
        ]
        return rows.withColumns(dict(zip(RUN_COLUMNS, values, strict=True)))


def from_records(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Build bronze rows from the five string fields and `source_file`, which identifies the farm."""
    return records.select(
        *[empty_to_null(name).alias(name) for name in CSV_FIELDS],
        *extra_cols,
        data_group_of("source_file").alias("data_group"),
        "source_file",
    )


def from_uploads(lines: DataFrame, by_header: bool = False) -> DataFrame:
    """Build one bronze row for each line after the header of an uploaded file.

    Fields are mapped by position. With `by_header`, they are mapped by name and all extra columns
    are preserved.
    """
    if by_header:
        return from_records(csv_folder.by_header(lines), "extra_names", "extra_values")
    return from_records(csv_folder.by_position(lines))


def ingest_snapshot(update: Update, input_folder: str, run: IngestionRun) -> DataFrame:
    """Overwrite the bronze table with the current contents of the input folder.

    The source appends to its files in place, so every file is re-read in full.
    """
    with short_lived_scratch():
        records = csv_folder.read_csv_folder(update.spark, input_folder)
        update.replace(BRONZE, run.stamp(from_records(records)))
    return update.read(BRONZE)
