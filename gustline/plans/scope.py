"""Incremental reads and overwrites, limited to the part of a table that new rows can affect."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from gustline.operators.skew import SizeAwareLookup
from gustline.scratch import materialize
from gustline.sources.warehouse import (
    ALL_BUCKETS_MASK,
    Snapshot,
    Table,
    Update,
    turbine_bucket,
)

_HOUR_SECONDS = 3600
# Number of consecutive dates encoded in one bitmask.
_SPAN_DAYS = 64


class Scope:
    """The distinct values of `columns` in a set of rows. Nulls count as values.

    `region` holds their `date` values and `turbine_id` buckets, and is the only part of a table
    that is read or rewritten. Its size is bounded by the number of dates, not by the fleet size.

    Dates are encoded as bitmasks, so the lookup has roughly one row per turbine rather than one per
    turbine and day. That keeps it small enough to broadcast for a large fleet.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str]):
        def null_unless_scoped(name: str, value: Column) -> Column:
            return value if name in columns else F.lit(None).cast("long")

        day = null_unless_scoped("date", F.col("date")).cast("string")
        date_bucket = F.concat_ws(
            "/",
            F.coalesce(day, F.lit("")),
            null_unless_scoped("turbine_id", turbine_bucket()),
        )
        hours = F.collect_set(
            null_unless_scoped("hour_start", F.unix_seconds("hour_start"))
        ).alias("hours")
        epoch_day = null_unless_scoped("date", F.unix_date("date"))
        span = F.floor(epoch_day / _SPAN_DAYS).alias("span")
        self._key = F.struct(*[name for name in columns if name != "date"], span)
        bit_index = F.coalesce(F.pmod(epoch_day, _SPAN_DAYS), F.lit(0)).cast("int")
        self._bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)

        observation = Observation()
        keys = rows.select(*columns).distinct()
        keys = keys.observe(
            observation, F.collect_set(date_bucket).alias("cells"), hours
        )
        spans = materialize(keys).groupBy(self._key.alias("_scope"))
        self._keys = SizeAwareLookup(
            spans.agg(F.bit_or(self._bit).alias("_days")), ["_scope"]
        )

        metrics = observation.get
        self._hours = set(metrics["hours"])
        self.region = defaultdict(int)
        for day, _, bucket in (
            date_bucket.partition("/") for date_bucket in metrics["cells"]
        ):
            self.region[day or None] |= 1 << int(bucket) if bucket else ALL_BUCKETS_MASK

    def covers_time(self) -> Column:
        """Build a pushdown predicate for `timestamp` being in one of the scope's `hour_start` hours."""
        hour_ends = {hour + _HOUR_SECONDS for hour in self._hours}
        intervals = zip(
            sorted(self._hours - hour_ends),
            sorted(hour_ends - self._hours),
            strict=True,
        )
        template = (
            "timestamp >= timestamp_seconds({}) AND timestamp < timestamp_seconds({})"
        )
        return F.expr(
            " OR ".join(template.format(*interval) for interval in intervals) or "false"
        )

    def _match(self, rows: DataFrame, inside: bool) -> DataFrame:
        keyed = rows.withColumn("_scope", self._key)
        joined = self._keys.join(keyed, "inner" if inside else "left")
        in_scope = F.coalesce("_days", F.lit(0)).bitwiseAND(self._bit) != 0
        return joined.filter(in_scope if inside else ~in_scope).drop("_scope", "_days")

    def select(self, rows: DataFrame) -> DataFrame:
        """Filter `rows` to those within the scope."""
        return self._match(rows, inside=True)

    def exclude(self, rows: DataFrame) -> DataFrame:
        return self._match(rows, inside=False)

    def exclude_by_date(self, rows: DataFrame) -> DataFrame:
        """Like `exclude`, but keep date-partitioned rows partitioned by date."""
        out_of_scope = self.exclude(rows)
        return (
            out_of_scope
            if self._keys.is_small
            else out_of_scope.hint("rebalance", "date")
        )

    def read(self, snapshot: Snapshot, table: Table) -> DataFrame:
        """Read the table's rows within the scope."""
        return self.select(snapshot.read(table, self.region))

    def replace(self, update: Update, table: Table, rows: DataFrame) -> None:
        """Overwrite the table's in-scope rows with `rows`: insert, update and delete in one step."""
        if not update.has(table):
            update.replace(table, rows)
        else:
            out_of_scope = self.exclude(update.read(table, self.region))
            rows = out_of_scope.unionByName(rows, allowMissingColumns=True)
            update.replace_region(table, rows, self.region)

    def replace_by_date(self, update: Update, table: Table, rows: DataFrame) -> None:
        """Like `replace`, for large inputs already partitioned by date.

        Out-of-scope rows in the affected buckets are copied unchanged.
        """
        if not update.has(table):
            update.replace(table, rows, laid_out=True)
        else:
            out_of_scope = self.exclude_by_date(update.read(table, self.region))
            rows = out_of_scope.unionByName(rows, allowMissingColumns=True)
            update.replace_region(table, rows, self.region, laid_out=True)

    def replace_together(
        self,
        update: Update,
        columns: Mapping[Table, Sequence[str]],
        rows: DataFrame,
        table_index: Column,
    ) -> None:
        """Apply `Update.replace_together` within the scope.

        `table_index` must also evaluate correctly for rows that are already stored.
        """
        columns = dict(columns)
        for table in filter(update.has, columns):
            out_of_scope = self.exclude_by_date(update.read(table, self.region))
            columns[table] = list(
                dict.fromkeys([*out_of_scope.columns, *columns[table]])
            )
            rows = out_of_scope.unionByName(rows, allowMissingColumns=True)
        update.replace_together(columns, rows, table_index, self.region)


def adjust_counts(
    stored: DataFrame, old: DataFrame, new: DataFrame, keys: list[str]
) -> DataFrame:
    """Update stored counts incrementally, without recounting unchanged rows.

    `old` and `new` hold the counts of the changed rows only. Keys left with all zeros are dropped.
    """
    count_cols = [name for name in new.columns if name not in keys]
    retractions = old.withColumns({name: -F.col(name) for name in count_cols})
    combined = stored.select(new.columns).unionByName(retractions).unionByName(new)
    totals = combined.groupBy(keys).agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    return totals.filter(" OR ".join(f"{name} != 0" for name in count_cols))
