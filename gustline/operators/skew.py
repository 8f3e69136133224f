"""Skew handling that prevents a single hot key from overloading one task.

A fleet has many small series and a few very large ones. Small series are cheapest to process with
one shuffle and a plain window, but that creates straggler tasks for the large ones. Each operator
therefore passes two implementations to `route_by_skew`: one for *ordinary* keys, which are known to
have at most `maxKeyRows` rows, and one for *hot* keys, which only pre-aggregates, slices by time or
joins a size-aware lookup. Both return the same rows, so routing only affects performance.

Hot keys are detected by counting rows per key. The result is cached in the key column's metadata,
so only the first operator in a chain runs the count. After adding many rows to an annotated
DataFrame other than through `union`, call `annotate_hot_keys` again. The count is also used to scale
the session's shuffle partitions and to set explicit partition counts for the main shuffles, so that
rows per task do not grow with the fleet, regardless of the session's advisory partition size.
"""

import json
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from gustline.scratch import materialize, create_scratch_dir
from gustline.sources.files import HadoopFileSystem

MAX_KEY_ROWS = "spark.gustline.maxKeyRows"
MAX_BROADCAST_BYTES = "spark.gustline.maxBroadcastBytes"
TASK_ROWS = "spark.gustline.taskRows"
_DEFAULTS = {
    MAX_KEY_ROWS: 1_000_000,
    MAX_BROADCAST_BYTES: 64 * 2**20,
    TASK_ROWS: 500_000,
}
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SCAN_PARTITIONS = "spark.sql.files.minPartitionNum"

# A single task processes this many rows faster than the hot-key path can launch its extra jobs.
_NEGLIGIBLE_ROWS = 100_000
MAX_LISTED_KEYS = 1_000
# Number of hash buckets, and so the maximum number of tasks one date can be split across.
_PLACES = 2**20
_METADATA_FIELD = "gustline.hot_keys"

Transform = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a key column, as strings.

    Small sets are listed in `values`, so that a filter on them can be pushed down to the scan.
    Large sets are stored in the Parquet directories `tables` and matched with a join. `only` means
    that all rows of the DataFrame take the hot-key path, and `stored` that they are cheap to
    re-read. `ordinary_rows` and `hot_rows` are upper bounds on the counted rows; the former is None
    if no count was run.
    """

    values: Sequence[str | None] = ()
    tables: Sequence[str] = ()
    only: bool = False
    stored: bool = False
    ordinary_rows: int | None = None
    hot_rows: int = 0

    @property
    def exist(self) -> bool:
        return self.only or bool(self.values or self.tables)

    def split(self, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into (hot-key rows, ordinary rows)."""
        key_col, columns = F.col(key), rows.columns
        is_listed = key_col.cast("string").isin(
            [value for value in self.values if value is not None]
        )
        is_hot = (
            key_col.isNull() | is_listed
            if None in self.values
            else key_col.isNotNull() & is_listed
        )
        if self.tables:
            keys = (
                rows.sparkSession.read.schema("value string")
                .parquet(*self.tables)
                .distinct()
            )
            keys = SizeAwareLookup(
                keys.selectExpr("array(value) AS _key", "true AS _hot"), ["_key"]
            )
            rows = keys.join(
                rows.withColumn("_key", F.array(key_col.cast("string"))), "left"
            )
            is_hot |= F.col("_hot").isNotNull()
        return rows.filter(is_hot).select(columns), rows.filter(~is_hot).select(columns)


def _get_int_conf(rows: DataFrame, name: str) -> int:
    return int(rows.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _scale_shuffle_partitions(rows: DataFrame, row_count: int) -> None:
    """Ensure one initial shuffle partition per `taskRows` rows. AQE coalesces small shuffles."""
    conf = rows.sparkSession.conf
    num_partitions = row_count // _get_int_conf(rows, TASK_ROWS)
    if num_partitions > int(
        conf.get(INITIAL_PARTITIONS, None) or _get_shuffle_partitions(rows)
    ):
        conf.set(INITIAL_PARTITIONS, num_partitions)


def _partition_count_args(rows: DataFrame, row_count: int) -> list[int]:
    """Return `[num_partitions]` rounded up to a multiple of the cores, or `[]` if one is enough."""
    required_tasks = row_count / _get_int_conf(rows, TASK_ROWS)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return [math.ceil(required_tasks / cores) * cores] if required_tasks > 1 else []


@contextmanager
def counted_scans(rows: DataFrame) -> Iterator[None]:
    """Count `rows` eagerly and raise the file scan parallelism to match within the context.

    Spark splits scans by compressed size, which can give one task tens of millions of readings. A
    partitioned write sorts each task's entire input, so such a task would spill.
    """
    conf = rows.sparkSession.conf
    partition_args = _partition_count_args(rows, rows.count())
    original_value = conf.get(SCAN_PARTITIONS, None)
    with ExitStack() as stack:
        if partition_args and partition_args[0] > int(original_value or 0):
            if original_value is None:
                stack.callback(conf.unset, SCAN_PARTITIONS)
            else:
                stack.callback(conf.set, SCAN_PARTITIONS, original_value)
            conf.set(SCAN_PARTITIONS, partition_args[0])
        yield


def _set_hot_key_metadata(rows: DataFrame, key: str, hot: HotKeys) -> DataFrame:
    metadata = {_METADATA_FIELD: json.dumps(asdict(hot))}
    if key not in rows.columns or rows.schema[key].metadata == metadata:
        return rows
    return rows.withMetadata(key, metadata)


def _get_hot_key_metadata(rows: DataFrame, key: str) -> HotKeys | None:
    metadata_json = rows.schema[key].metadata.get(_METADATA_FIELD)
    if metadata_json is None:
        return None
    # Column metadata can be persisted in Parquet and outlive the scratch tables it references.
    hot = HotKeys(**json.loads(metadata_json))
    return (
        hot
        if all(
            HadoopFileSystem(rows.sparkSession, path).exists(path)
            for path in hot.tables
        )
        else None
    )


def _detect_hot_keys(rows: DataFrame, key: str) -> HotKeys:
    """Find keys whose row count exceeds `maxKeyRows` or that of an average task."""
    threshold, observation = _get_int_conf(rows, MAX_KEY_ROWS), Observation()
    key_counts = rows.groupBy(F.col(key).cast("string").alias("value")).count()
    observed = key_counts.observe(observation, F.sum("count").alias("rows"))
    top_counts = dict(observed.orderBy(F.desc("count")).take(MAX_LISTED_KEYS + 1))
    if not top_counts:
        return HotKeys(ordinary_rows=0)
    total_count = observation.get["rows"]
    _scale_shuffle_partitions(rows, total_count)
    avg_task_rows = min(
        total_count // _get_shuffle_partitions(rows), _get_int_conf(rows, TASK_ROWS)
    )
    threshold = min(threshold, max(avg_task_rows, _NEGLIGIBLE_ROWS))
    hot_values = [value for value, count in top_counts.items() if count > threshold]
    hot_count = sum(top_counts[value] for value in hot_values)
    if len(hot_values) <= MAX_LISTED_KEYS:
        return HotKeys(
            sorted(hot_values, key=repr),
            ordinary_rows=total_count - hot_count,
            hot_rows=hot_count,
        )
    table_path = f"{create_scratch_dir(rows.sparkSession, 'hot-keys')}/rows"
    key_counts.filter(f"count > {threshold}").select("value").write.parquet(table_path)
    return HotKeys(
        tables=[table_path], ordinary_rows=total_count - hot_count, hot_rows=total_count
    )


def hot_keys(rows: DataFrame, key: str) -> HotKeys:
    """Return the hot values of `key` from column metadata, or detect them if none is cached."""
    return _get_hot_key_metadata(rows, key) or _detect_hot_keys(rows, key)


def annotate_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Detect hot keys eagerly and store them in column metadata for downstream operators."""
    return _set_hot_key_metadata(rows, key, _detect_hot_keys(rows, key))


def mark_unskewed(rows: DataFrame, key: str) -> DataFrame:
    """Mark `key` as having no hot values, for rows already reduced to one per unit and period."""
    return _set_hot_key_metadata(rows, key, HotKeys())


def is_known_unskewed(rows: DataFrame, key: str) -> bool:
    """Return whether the metadata shows that no key is hot. Does not trigger a count."""
    skew_info = _get_hot_key_metadata(rows, key)
    return skew_info is not None and not skew_info.exist


def is_known_heavily_skewed(rows: DataFrame, key: str) -> bool:
    """Return whether the metadata shows all rows take the hot-key path and need several tasks."""
    skew_info = _get_hot_key_metadata(rows, key)
    return (
        skew_info is not None
        and skew_info.only
        and bool(_partition_count_args(rows, skew_info.hot_rows))
    )


def union(key: str, *dfs: DataFrame) -> DataFrame:
    """Union by name, filling missing columns with null. A key that is hot in any input stays hot."""
    skew_infos = [hot_keys(df, key) for df in dfs]
    all_counted = all(hot.ordinary_rows is not None for hot in skew_infos)
    merged = HotKeys(
        sorted({value for hot in skew_infos for value in hot.values}, key=repr),
        sorted({table for hot in skew_infos for table in hot.tables}),
        ordinary_rows=(
            sum(hot.ordinary_rows for hot in skew_infos) if all_counted else None
        ),
        hot_rows=sum(hot.hot_rows for hot in skew_infos),
    )
    rows = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    # The hot-key path is correct for any key, so a few ordinary rows do not justify another split.
    return _set_hot_key_metadata(
        rows, key, replace(merged, only=any(hot.only for hot in [merged, *skew_infos]))
    )


def route_by_skew(
    rows: DataFrame,
    key: str,
    ordinary: Transform,
    hot: Transform,
    single_pass: bool = False,
) -> DataFrame:
    """Apply `ordinary` to ordinary-key rows and `hot` to hot-key rows, then union the results.

    The hot rows are materialized first because `hot` usually reads them more than once. Set
    `single_pass` to skip this when it reads them only once.
    """
    skew_info = hot_keys(rows, key)
    if not skew_info.exist:
        return _set_hot_key_metadata(ordinary(mark_unskewed(rows, key)), key, skew_info)
    if skew_info.only:
        if not (single_pass or skew_info.stored):
            rows = materialize(rows)
            skew_info = replace(skew_info, stored=True)
        return _set_hot_key_metadata(
            hot(_set_hot_key_metadata(rows, key, skew_info)), key, skew_info
        )

    hot_rows, ordinary_rows = skew_info.split(rows, key)
    hot_result = route_by_skew(
        _set_hot_key_metadata(hot_rows, key, replace(skew_info, only=True)),
        key,
        ordinary,
        hot,
        single_pass,
    )
    ordinary_result = ordinary(mark_unskewed(ordinary_rows, key))
    return _set_hot_key_metadata(
        ordinary_result.unionByName(hot_result), key, skew_info
    )


def apply_with_skew_split(rows: DataFrame, key: str, transform: Transform) -> DataFrame:
    """Apply a chain of per-key operators with one hot/ordinary split instead of one per operator."""
    return route_by_skew(rows, key, transform, transform)


def apply_colocated(rows: DataFrame, key: str, transform: Transform) -> DataFrame:
    """Like `apply_with_skew_split`, but first repartition the ordinary rows by `key` alone.

    That partitioning satisfies every window, aggregation and join that includes the key, both in
    `transform` and downstream, so these rows are shuffled only once.
    """
    skew_info = hot_keys(rows, key)
    partition_args = _partition_count_args(rows, skew_info.ordinary_rows or 0)
    return route_by_skew(
        _set_hot_key_metadata(rows, key, skew_info),
        key,
        lambda df: transform(df.repartition(*partition_args, key)),
        transform,
        single_pass=True,
    )


def repartition_hot_rows(
    hot_rows: DataFrame, key: str, *partition_cols: str
) -> DataFrame:
    """Repartition hot rows before a window over `partition_cols` if they need several tasks."""
    partition_args = _partition_count_args(hot_rows, hot_keys(hot_rows, key).hot_rows)
    return (
        hot_rows.repartition(*partition_args, *partition_cols)
        if partition_args
        else hot_rows
    )


def by_date(
    rows: DataFrame, key: str, transform: Transform, weight: int = 1
) -> DataFrame:
    """Like `apply_colocated`, for a transform whose windows and groupings all include `date` too.

    Each output partition holds few dates, so a date-partitioned write needs no further shuffle.
    `weight` scales the row count used to size partitions, for transforms that add many rows or
    columns.
    """
    skew_info = hot_keys(rows, key)
    partition_args = _partition_count_args(
        rows, weight * (skew_info.ordinary_rows or 0)
    )
    return route_by_skew(
        _set_hot_key_metadata(rows, key, skew_info),
        key,
        lambda df: transform(df.repartitionByRange(*partition_args, "date", key)),
        lambda df: transform(df).hint("rebalance", "date"),
        single_pass=True,
    )


def repartition_by_date_counts(
    rows: DataFrame, key: str, transform: Callable[..., DataFrame]
) -> DataFrame:
    """Like `by_date`, for expensive inputs that range partitioning would recompute for sampling.

    Only the dates are scanned up front, and each gets partitions in proportion to its row count.
    `transform` receives the rows and the names of any extra columns that its windows and groupings
    must include.
    """
    skew_info = hot_keys(rows, key)
    rows, partition_args = _set_hot_key_metadata(
        rows, key, skew_info
    ), _partition_count_args(rows, skew_info.ordinary_rows or 0)
    if not partition_args:
        return by_date(rows, key, transform)

    def repartition_and_transform(df: DataFrame) -> DataFrame:
        df = df.withColumn("_day", F.coalesce(F.unix_date("date"), F.lit(-(2**31))))
        share = F.col("count") / skew_info.ordinary_rows * partition_args[0]
        start = F.sum(share).over(Window.orderBy("_day")) - share
        allocations = (
            df.groupBy("_day").count().withColumns({"_start": start, "_share": share})
        )
        hash_fraction = F.pmod(F.xxhash64(key), _PLACES) / _PLACES
        partition_id = (
            (F.col("_start") + F.col("_share") * hash_fraction)
            .cast("int")
            .alias("_task")
        )
        assigned = (
            SizeAwareLookup(allocations.drop("count"), ["_day"])
            .join(df)
            .select(*rows.columns, partition_id)
        )
        return transform(
            assigned.repartitionById(*partition_args, "_task"), "_task"
        ).drop("_task")

    return route_by_skew(
        rows,
        key,
        repartition_and_transform,
        lambda df: transform(df).hint("rebalance", "date"),
        single_pass=True,
    )


class SizeAwareLookup:
    """A lookup table with few rows per key, for joining to heavily skewed data.

    The table is materialized once, and its size is measured during the write. A small table is
    broadcast to avoid shuffling the other side. Otherwise both sides are shuffled and AQE splits
    each skewed key across tasks; `session.configure` forces this whatever follows the join.
    """

    def __init__(self, lookup: DataFrame, on: Sequence[str]):
        observation = Observation()
        size_bytes = F.expr("sum(octet_length(to_json(struct(*))))").alias("size")
        self._lookup = materialize(lookup.observe(observation, size_bytes))
        self._on = list(on)
        self.is_small = (observation.get["size"] or 0) <= _get_int_conf(
            lookup, MAX_BROADCAST_BYTES
        )

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join `rows` to the lookup. `how` must be an inner join or any type of left join."""
        strategy = "broadcast" if self.is_small else "merge"
        return rows.join(self._lookup.hint(strategy), self._on, how)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    on: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join rows to a lookup that grows with the number of keys, such as a registry.

    Ordinary keys use a regular join. Hot rows are joined to just the hot-key subset of the lookup
    to avoid shuffling them. `on` lists the join keys if there are more than `key`.
    """
    on = list(on) or [key]

    def join_hot(df: DataFrame) -> DataFrame:
        hot_lookup, _ = hot_keys(df, key).split(lookup, key)
        return SizeAwareLookup(hot_lookup, on).join(df, how)

    return route_by_skew(
        rows, key, lambda df: df.join(lookup, on, how), join_hot, single_pass=True
    )


def with_group_values(
    rows: DataFrame, key: str, group: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add each group's aggregates to all of its rows. `group` must include `key`."""

    def aggregate_with_window(df: DataFrame) -> DataFrame:
        group_window = Window.partitionBy(*group)
        return df.withColumns(
            {name: agg.over(group_window) for name, agg in aggregates.items()}
        )

    def aggregate_with_join(df: DataFrame) -> DataFrame:
        # Wrap the keys in a struct to make the join null-safe, matching window semantics.
        keyed = df.withColumn("_group", F.struct(*group))
        aggregated = keyed.groupBy("_group").agg(
            *[agg.alias(name) for name, agg in aggregates.items()]
        )
        return (
            SizeAwareLookup(aggregated, ["_group"])
            .join(keyed.drop(*aggregates))
            .drop("_group")
        )

    return route_by_skew(rows, key, aggregate_with_window, aggregate_with_join)
