"""Parquet tables with atomic multi-table commits.

Overwriting a Parquet folder is not atomic, especially across several tables. Every write therefore
goes to a new folder under `<location>/_data`, which plain readers ignore, and becomes visible only
when a small JSON manifest in `<location>/_published` lists the folders that make up each table.
A job that fails midway leaves the previous tables intact and needs no cleanup.

Within a date partition, rows are sorted by a hash *bucket* of the turbine ID. Updating some
turbines rewrites only their buckets, and the manifest hides those buckets in the older folders.

Table data is never deleted here. `Warehouse.retired_folders` lists unreferenced folders for a
retention job, which may also remove all but the latest manifest. A location supports one writer
at a time.
"""

import copy
import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial, reduce
from itertools import count
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from gustline.scratch import create_scratch_dir
from gustline.session import configure, run_concurrently
from gustline.sources import named_tables
from gustline.sources.files import NULL_PARTITION, HadoopFileSystem

NUM_BUCKETS = 1024
# A set of buckets is represented as a bitmask with one bit per bucket.
ALL_BUCKETS_MASK = 2**NUM_BUCKETS - 1
# Dates as objects or ISO strings (None for the null partition), or a map of date to bucket mask.
PartitionSelection = Collection[date | str | None] | Mapping[str | None, int]
RowFilter = Callable[[DataFrame], DataFrame]

_BUCKET_COLUMN = "turbine_bucket"
_TABLE_NUMBER_COLUMN = "table_number"
_LISTINGS_PER_FOLDER = 100
# Tiered compaction: this many segments of one date and level are merged into one at the next level.
_COMPACTION_FAN_IN = 8


def turbine_bucket() -> Column:
    return F.pmod(F.xxhash64("turbine_id"), NUM_BUCKETS).cast("int")


@dataclass(frozen=True)
class Table:
    """A table's name, description and storage layout.

    `by_date` partitions the table by `date`. A table is bucketed if it is date-partitioned and has
    a `turbine_id` column, or if `by_turbine` is set. `by_hour` sorts by the hour of `timestamp`
    before the bucket.
    """

    name: str
    description: str
    by_date: bool = True
    by_turbine: bool = False
    by_hour: bool = False

    def has_buckets(self, columns: Collection[str]) -> bool:
        return self.by_turbine or (self.by_date and "turbine_id" in columns)


class PartitionSegment(NamedTuple):
    """The output of one write for one date partition.

    `merges` is the compaction level, or None for a full-table write.
    """

    write: str
    date: str | None
    hidden: int
    merges: int | None

    def path(self, table: Table) -> str:
        return (
            f"write={self.write}"
            + f"/date={self.date or NULL_PARTITION}" * table.by_date
        )

    def bitmap(self) -> list[int]:
        """Return the hidden-bucket mask as 32-bit words."""
        return [
            self.hidden >> offset & 0xFFFFFFFF for offset in range(0, NUM_BUCKETS, 32)
        ]


class Snapshot:
    """A consistent view of all warehouse tables at one published version."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._files = HadoopFileSystem(spark, location)
        self.version = self._latest_version()
        manifest = (
            self._files.read_text(self._listing(self.version)) if self.version else "{}"
        )
        state = json.loads(manifest)
        self._tables: dict[str, dict] = state.get("tables", {})
        # The last batch that each incremental job has applied.
        self.progress: dict[str, int] = state.get("progress", {})
        # Metadata persisted for later jobs, such as the settings used to build the tables.
        self.properties: dict[str, object] = state.get("properties", {})

    def _listing(self, version: int) -> str:
        folder = f"{self.location}/_published/{version // _LISTINGS_PER_FOLDER:010d}"
        return f"{folder}/{version:012d}.json"

    def _latest_version(self) -> int:
        root = f"{self.location}/_published"
        for folder in reversed(self._files.names(root)):
            for name in reversed(self._files.names(f"{root}/{folder}")):
                if name.endswith(".json"):
                    return int(name.removesuffix(".json"))
        return 0

    def _schema(self, table: Table) -> StructType:
        return StructType.fromJson(self._tables[table.name]["schema"])

    def _buckets(
        self, table: Table, region: PartitionSelection, columns: list[str]
    ) -> dict[str | None, int]:
        """Return a bucket mask per date, widened to the granularity of the table's layout."""
        if not (isinstance(region, Mapping) and table.has_buckets(columns)):
            region = dict.fromkeys(region, ALL_BUCKETS_MASK)
        if not table.by_date:
            return {None: reduce(or_, region.values(), 0)}
        return {day and str(day): mask for day, mask in region.items()}

    def _without_hidden(
        self, table: Table, rows: DataFrame, segments: list[PartitionSegment]
    ) -> DataFrame:
        """Drop hidden buckets with a coarse pushdown filter, then an exact bitmap per segment."""
        hidden_in_all = reduce(and_, [segment.hidden for segment in segments])
        visible_buckets = ", ".join(
            str(bucket)
            for bucket in range(NUM_BUCKETS)
            if not hidden_in_all >> bucket & 1
        )
        bitmaps = json.dumps(
            [{"w": s.write, "d": s.date, "bits": s.bitmap()} for s in segments]
        )
        bitmaps = F.from_json(
            F.lit(bitmaps), "array<struct<w string, d date, bits array<long>>>"
        )
        bitmaps = self.spark.range(1, numPartitions=1).select(
            F.explode(bitmaps).alias("_of")
        )
        is_hidden = f"write = _of.w AND getbit(_of.bits[int({_BUCKET_COLUMN} / 32)], {_BUCKET_COLUMN} % 32) = 1"
        is_hidden += " AND date <=> _of.d" * table.by_date
        rows = rows.filter(f"{_BUCKET_COLUMN} IN ({visible_buckets})")
        return rows.join(F.broadcast(bitmaps), F.expr(is_hidden), "anti")

    def _scan(self, table: Table, segments: list[PartitionSegment]) -> DataFrame:
        columns = self._schema(table).names
        root = self.data_folder(table)

        def read_segments(selected: list[PartitionSegment]) -> DataFrame:
            reader = self.spark.read.schema(
                self._schema(table).add(_BUCKET_COLUMN, "integer")
            )
            if selected:
                reader = reader.option("basePath", root)
            return reader.parquet(
                *[f"{root}/{segment.path(table)}" for segment in selected]
            )

        rows = read_segments(
            [segment for segment in segments if not segment.hidden]
        ).select(columns)
        if partly_hidden := [
            segment for segment in segments if 0 < segment.hidden < ALL_BUCKETS_MASK
        ]:
            rows = rows.union(
                self._without_hidden(
                    table, read_segments(partly_hidden), partly_hidden
                ).select(columns)
            )
        return rows

    def data_folder(self, table: Table) -> str:
        return f"{self.location}/_data/{table.name}"

    def table(self, name: str) -> Table:
        if name not in self._tables:
            raise LookupError(f"{self.location} has no table {name}")
        return Table(**self._tables[name]["table"])

    def tables(self) -> list[Table]:
        return [self.table(name) for name in sorted(self._tables)]

    def has(self, table: Table) -> bool:
        return table.name in self._tables

    def folders(self, table: Table) -> list[PartitionSegment]:
        """Return the segments that make up the table."""
        return [
            PartitionSegment(*entry)
            for entry in self._tables.get(table.name, {}).get("folders", [])
        ]

    def read(self, table: Table, region: PartitionSelection | None = None) -> DataFrame:
        """Read the table or one region of it. Other dates are pruned before file listing."""
        segments = self.folders(self.table(table.name))
        if region is not None:
            bucket_masks = self._buckets(table, region, self._schema(table).names)
            segments = [
                segment._replace(
                    hidden=segment.hidden
                    | ALL_BUCKETS_MASK ^ bucket_masks.get(segment.date, 0)
                )
                for segment in segments
            ]
        return self._scan(table, segments)


class Update(Snapshot):
    """A write transaction. It reads its own writes; others see them once it is published.

    `before` is the snapshot at the start of the transaction. Different tables may be written from
    different threads.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.before: Snapshot = copy.copy(self)
        self._tables = dict(self._tables)

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        row_filter: RowFilter | None = None,
        laid_out: bool = False,
    ) -> list[PartitionSegment]:
        write_id = f"w{uuid.uuid4().hex}"
        path = f"{self.data_folder(table)}/write={write_id}"
        if table.by_date and not laid_out:
            # Rebalancing merges small partitions and splits large ones to even out file sizes.
            rows = rows.hint("rebalance", "date")
        rows = row_filter(rows) if row_filter else rows
        if table.has_buckets(rows.columns):
            sort_keys = [
                *["date"] * table.by_date,
                *[F.hour("timestamp")] * table.by_hour,
                _BUCKET_COLUMN,
            ]
            rows = rows.withColumn(
                _BUCKET_COLUMN, turbine_bucket()
            ).sortWithinPartitions(sort_keys)
        if not table.by_date:
            rows.write.parquet(path)
            return [PartitionSegment(write_id, None, 0, 0)]
        rows.write.partitionBy("date").parquet(path)
        return self._dated_folders(write_id, path)

    def _dated_folders(self, write_id: str, path: str) -> list[PartitionSegment]:
        days = [
            name[5:] for name in self._files.names(path) if name.startswith("date=")
        ]
        return [
            PartitionSegment(write_id, None if day == NULL_PARTITION else day, 0, 0)
            for day in days
        ]

    def _list(
        self,
        table: Table,
        schema: StructType,
        retained: list[PartitionSegment],
        added: list[PartitionSegment],
    ) -> None:
        # Merge schemas: columns missing from the retained or added segments read as null there.
        existing_fields = self._schema(table).fields if retained else []
        types = {field.name: field.dataType for field in [*existing_fields, *schema]}
        self._tables[table.name] = {
            "table": asdict(table),
            "schema": StructType(
                [StructField(*column) for column in types.items()]
            ).jsonValue(),
            "folders": [
                segment
                for segment in retained + added
                if segment.hidden != ALL_BUCKETS_MASK
            ],
        }

    def _merge_small_folders(self, table: Table) -> None:
        """Compact small segments level by level.

        Segments per date and rewrites per row stay logarithmic in the number of changes.
        """
        for level in count():
            segments = self.folders(table)
            counts_by_date = Counter(
                segment.date for segment in segments if segment.merges == level
            )
            to_compact = [
                s
                for s in segments
                if s.merges == level and counts_by_date[s.date] >= _COMPACTION_FAN_IN
            ]
            if not to_compact:
                return
            rows = self._scan(table, to_compact)
            compacted = [
                segment._replace(merges=level + 1)
                for segment in self._write(table, rows)
            ]
            self._list(
                table,
                rows.schema,
                [s for s in segments if s not in to_compact],
                compacted,
            )

    def _put(
        self,
        table: Table,
        schema: StructType,
        written: list[PartitionSegment],
        region: PartitionSelection | None = None,
    ) -> None:
        """Register new segments in the manifest, replacing a region or the whole table."""
        if region is None:
            self._list(
                table,
                schema,
                [],
                [segment._replace(merges=None) for segment in written],
            )
            return
        replaced_masks = self._buckets(table, region, schema.names)
        retained = [
            s._replace(hidden=s.hidden | replaced_masks.get(s.date, 0))
            for s in self.folders(table)
        ]
        written = [
            s._replace(hidden=ALL_BUCKETS_MASK ^ replaced_masks[s.date])
            for s in written
        ]
        self._list(table, schema, retained, written)
        self._merge_small_folders(table)

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        row_filter: RowFilter | None = None,
        laid_out: bool = False,
    ) -> None:
        """Overwrite the table with `rows`, applying `row_filter` in the write tasks.

        Set `laid_out` to skip the shuffle when each task already holds only a few dates.
        """
        self._put(table, rows.schema, self._write(table, rows, row_filter, laid_out))

    def replace_together(
        self,
        columns_by_table: Mapping[Table, Sequence[str]],
        rows: DataFrame,
        table_index: Column,
        region: PartitionSelection | None = None,
    ) -> DataFrame:
        """Overwrite several tables, or a region of each, in one pass over date-clustered rows.

        Each table must be date-partitioned and have a `turbine_id`, and exposes only its columns in
        `columns_by_table`. Rows are routed by the zero-based `table_index`. Rows that match no
        table are returned, and remain readable for the lifetime of the scratch directory.
        """
        staging_path = (
            create_scratch_dir(self.spark, "draft", f"{self.location}/_data") + "/rows"
        )
        routed = rows.withColumns(
            {_TABLE_NUMBER_COLUMN: table_index, _BUCKET_COLUMN: turbine_bucket()}
        )
        routed = routed.sortWithinPartitions(
            _TABLE_NUMBER_COLUMN, "date", _BUCKET_COLUMN
        )
        routed.write.partitionBy(_TABLE_NUMBER_COLUMN, "date").parquet(staging_path)
        for index, (table, columns) in enumerate(columns_by_table.items()):
            write_id = f"w{uuid.uuid4().hex}"
            partition_path = f"{staging_path}/{_TABLE_NUMBER_COLUMN}={index}"
            if written := self._dated_folders(write_id, partition_path):
                self._files.make_folder(self.data_folder(table))
                self._files.rename(
                    partition_path, f"{self.data_folder(table)}/write={write_id}"
                )
            schema = rows.select(*columns).schema
            self._put(table, schema, written, region if self.has(table) else None)
        return (
            self.spark.read.schema(rows.schema)
            .parquet(staging_path)
            .select(rows.columns)
        )

    def replace_all(self, rows_by_table: Mapping[Table, DataFrame]) -> None:
        """Overwrite several independent tables concurrently."""
        run_concurrently(
            self.spark,
            *[partial(self.replace, *item) for item in rows_by_table.items()],
        )

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append `rows` to the table and return only those rows, read back from storage."""
        written = self._write(table, rows)
        self._list(table, rows.schema, self.folders(table), written)
        self._merge_small_folders(table)
        return self._scan(table, written)

    def replace_region(
        self,
        table: Table,
        rows: DataFrame,
        region: PartitionSelection,
        laid_out: bool = False,
    ) -> None:
        """Overwrite the region with `rows` without rewriting the files of other rows."""
        self._put(
            table, rows.schema, self._write(table, rows, laid_out=laid_out), region
        )

    def publish(self) -> None:
        """Commit atomically. Fails if another writer has published since this update began."""
        manifest_path = self._listing(self.version + 1)
        if self._latest_version() != self.version:
            raise FileExistsError(manifest_path)
        temp_path = f"{manifest_path}.{uuid.uuid4().hex}.draft"
        state = {
            "tables": self._tables,
            "progress": self.progress,
            "properties": self.properties,
        }
        self._files.write_text(temp_path, json.dumps(state))
        self._files.rename(temp_path, manifest_path)
        self.version += 1


class Warehouse:
    """The tables under one location, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = configure(spark)
        self.location = location.rstrip("/")

    def snapshot(self) -> Snapshot:
        """Return the latest published snapshot, for consistent reads across tables."""
        return Snapshot(self.spark, self.location)

    def read(self, table: Table, region: PartitionSelection | None = None) -> DataFrame:
        """Read a table from the latest snapshot. Later updates do not affect the result."""
        return self.snapshot().read(table, region)

    @contextmanager
    def update(self) -> Iterator[Update]:
        """Open a multi-table transaction that is published if the block exits without an error."""
        update = Update(self.spark, self.location)
        yield update
        update.publish()
        if schema := update.properties.get(named_tables.SCHEMA):
            named_tables.export(update, schema)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite one table with `rows`, publish it and return the stored rows."""
        with self.update() as update:
            update.replace(table, rows)
        return update.read(table)

    def compact(self, table: Table) -> None:
        """Rewrite a table as one segment per date, dropping superseded rows."""
        with self.update() as update:
            update.replace(table, update.read(table))

    def create_views(self) -> None:
        """Register every table as a temporary view of the same name."""
        snapshot = self.snapshot()
        for table in snapshot.tables():
            snapshot.read(table).createOrReplaceTempView(table.name)

    def retired_folders(self) -> list[str]:
        """List folders that no published table references. Call only while no job is writing."""
        snapshot = self.snapshot()
        fs = HadoopFileSystem(self.spark, self.location)
        exports_dir = f"{self.location}/{named_tables.EXPORTS_DIR}"
        unreferenced = [f"{exports_dir}/{name}" for name in fs.names(exports_dir)]
        for table in snapshot.tables():
            root = snapshot.data_folder(table)
            referenced = {
                f"write={segment.write}" for segment in snapshot.folders(table)
            }
            unreferenced += [
                f"{root}/{name}" for name in fs.names(root) if name not in referenced
            ]
        return unreferenced
