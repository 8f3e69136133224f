"""Three strategies for incrementally maintaining a materialized view over all samples.

A late sample can fill a gap, shift a day's grid or change a classification, and none may be
dropped. Each view therefore produces the same rows regardless of batch boundaries. A view added to
a running job is backfilled from all stored samples.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import to_micros
from gustline.operators.skew import SizeAwareLookup, Transform
from gustline.plans import silver
from gustline.plans.scope import Scope
from gustline.schema import MEASURES, TEN_MINUTE, TURBINE_DAY
from gustline.scratch import materialize
from gustline.sources.warehouse import Table, Update
from gustline.streaming.feed import (
    SAMPLES,
    MicroBatch,
    read_samples_in_affected_hours,
    with_hour,
)


@dataclass(frozen=True)
class RecomputedView:
    """A view that recomputes each turbine day affected by a batch from all of that day's samples.

    With `hourly_by`, it recomputes only the affected hours for each key in those columns.
    """

    table: Table
    compute: Transform
    hourly_by: Sequence[str] = ()

    def __call__(self, update: Update, arrivals: MicroBatch) -> None:
        if update.has(self.table):
            self._catch_up(update, arrivals)
        else:
            update.replace(self.table, self.compute(with_hour(update.read(SAMPLES))))

    def _catch_up(self, update: Update, arrivals: MicroBatch) -> None:
        if self.hourly_by:
            scope, samples = read_samples_in_affected_hours(
                update, arrivals.fresh, self.hourly_by
            )
        else:
            scope = arrivals.turbine_days
            samples = arrivals.turbine_days.read(update, SAMPLES)
        scope.replace(update, self.table, self.compute(samples))


@dataclass(frozen=True, kw_only=True)
class IncrementalAggregateView(RecomputedView):
    """A view that merges partial aggregates per turbine day without rereading stored samples."""

    merge: Transform

    def _catch_up(self, update: Update, arrivals: MicroBatch) -> None:
        stored = arrivals.turbine_days.read(update, self.table)
        merged = self.merge(stored.unionByName(self.compute(arrivals.fresh)))
        arrivals.turbine_days.replace(update, self.table, merged)


def _compute_day_bounds(samples: DataFrame) -> DataFrame:
    last_sample = F.max(F.struct("timestamp", *MEASURES)).alias("last")
    return (
        silver.filter_valid(samples)
        .groupBy(TURBINE_DAY)
        .agg(F.min("timestamp").alias("first"), last_sample)
    )


def _merge_day_bounds(ends: DataFrame) -> DataFrame:
    return ends.groupBy(TURBINE_DAY).agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )


@dataclass(frozen=True, kw_only=True)
class GridView(RecomputedView):
    """A view over each day's ten-minute grid. `time` names its timestamp column.

    In-order samples only append rows, computed from the day's stored first timestamp and last
    sample. A day is recomputed only if a new sample precedes its last stored one.
    """

    time: str

    @property
    def _ends(self) -> IncrementalAggregateView:
        table = Table(
            f"{self.table.name}_ends", "Each turbine day's first and last valid sample."
        )
        return IncrementalAggregateView(
            table, _compute_day_bounds, merge=_merge_day_bounds
        )

    def __call__(self, update: Update, arrivals: MicroBatch) -> None:
        super().__call__(update, arrivals)
        self._ends(update, arrivals)

    def _catch_up(self, update: Update, arrivals: MicroBatch) -> None:
        day_key = F.struct(*TURBINE_DAY).alias("_day")
        new_samples = silver.filter_valid(arrivals.fresh).select(
            *TURBINE_DAY, "timestamp", *MEASURES
        )
        earliest = new_samples.groupBy(day_key).agg(
            F.min("timestamp").alias("earliest")
        )
        bounds = arrivals.turbine_days.read(update, self._ends.table).select(
            "*", day_key
        )
        bounds = materialize(bounds.join(earliest, "_day"))
        out_of_order_days = Scope(
            bounds.filter("earliest < last.timestamp"), TURBINE_DAY
        )
        if out_of_order_days.region:
            out_of_order_days.replace(
                update,
                self.table,
                self.compute(out_of_order_days.read(update, SAMPLES)),
            )

        # Copy the last sample to its grid slot to anchor the grid without reading earlier samples.
        last_sample = F.col("last")
        last_micros = F.unix_micros("last.timestamp")
        slot_micros = last_micros - (last_micros - F.unix_micros("first")) % to_micros(
            TEN_MINUTE.step
        )
        anchors = F.array_distinct(
            F.array(
                last_sample.withField("timestamp", F.timestamp_micros(slot_micros)),
                last_sample,
            )
        )
        in_order_samples = out_of_order_days.exclude(
            new_samples.unionByName(bounds.select(*TURBINE_DAY, F.inline(anchors)))
        )
        high_water_marks = SizeAwareLookup(
            bounds.selectExpr("_day", "last.timestamp AS _known"), ["_day"]
        )
        rows = high_water_marks.join(
            self.compute(in_order_samples).select("*", day_key), "left"
        )
        new_rows = rows.filter(f"_known IS NULL OR {self.time} > _known").drop(
            "_day", "_known"
        )
        update.append(self.table, new_rows)
