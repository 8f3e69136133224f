"""Streaming jobs on the live feed, a folder where typed samples land as Parquet in arrival order.

Samples and their duplicates can arrive days late and none may be dropped, so no watermark could
safely evict a key. The jobs therefore keep their state in tables instead of Spark's state store.
Each micro-batch reads only the dates, hours and turbine buckets that it affects.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gustline.functions.clock import hour_start
from gustline.plans import silver
from gustline.plans.scope import Scope
from gustline.schema import READING_KEY, SAMPLE_SCHEMA
from gustline.session import run_concurrently
from gustline.sources.warehouse import Snapshot, Table, Update, Warehouse
from gustline.streaming.sink import MAX_BATCH_BYTES, start_job

SAMPLES = Table(
    "silver_samples", "The first arrival of every sample, valid or not.", by_hour=True
)
VALID_SAMPLES = Table(
    "silver_valid_samples",
    "Samples that pass every quality rule, resends included.",
    by_date=False,
)
QUARANTINED_SAMPLES = Table(
    "silver_quarantine_samples",
    "Samples that fail a quality rule, each with the first reason that applies.",
    by_date=False,
)


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch: all `received` messages, and the `fresh` ones left after deduplication."""

    received: DataFrame
    fresh: DataFrame
    _lock: Lock = field(default_factory=Lock)

    @cached_property
    def _turbine_days(self) -> Scope:
        return Scope(self.fresh, ["turbine_id", "date"])

    @property
    def turbine_days(self) -> Scope:
        """The turbine days affected by the new samples, computed on first access and cached."""
        with self._lock:
            return self._turbine_days


View = Callable[[Update, MicroBatch], None]


def read_sample_stream(
    spark: SparkSession, folder: str, max_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream samples from `folder`, oldest files first, in batches of about `max_bytes`."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_bytes
    )
    return silver.with_date(reader.schema(SAMPLE_SCHEMA).parquet(folder))


def with_hour(samples: DataFrame) -> DataFrame:
    return samples.withColumn("hour_start", hour_start("timestamp"))


def read_samples_in_affected_hours(
    snapshot: Snapshot, samples: DataFrame, key_columns: Sequence[str]
) -> tuple[Scope, DataFrame]:
    """Return the hours that `samples` affect for each key, and the stored samples within them."""
    hours = Scope(with_hour(samples), [*key_columns, "date", "hour_start"])
    stored = snapshot.read(SAMPLES, hours.region).filter(hours.covers_time())
    return hours, hours.select(with_hour(stored))


def append_by_validity(update: Update, samples: DataFrame) -> None:
    """Append each sample to the valid or to the quarantine table."""
    run_concurrently(
        update.spark,
        lambda: update.append(VALID_SAMPLES, silver.filter_valid(samples)),
        lambda: update.append(QUARANTINED_SAMPLES, silver.filter_quarantined(samples)),
    )


def route_samples(
    warehouse: Warehouse, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Validate incoming samples and route each to the valid or the quarantine table."""
    stream = read_sample_stream(warehouse.spark, folder)
    return start_job(
        "route_samples", stream, warehouse, append_by_validity, trigger_interval
    )


def _deduplicate_and_append(update: Update, batch: DataFrame) -> MicroBatch:
    """Deduplicate within the batch and against stored samples, then append to `SAMPLES`."""
    if not update.has(SAMPLES):
        return MicroBatch(
            batch, update.append(SAMPLES, silver.deduplicate_by_arrival(batch))
        )
    _, stored = read_samples_in_affected_hours(update, batch, ["turbine_id"])
    # Stored keys get a null arrival time, which sorts first, so they take priority over duplicates.
    candidates = batch.unionByName(
        stored.select(READING_KEY).dropna(), allowMissingColumns=True
    )
    new_samples = silver.deduplicate_by_arrival(candidates).filter(
        "sample_id IS NOT NULL"
    )
    return MicroBatch(batch, update.append(SAMPLES, new_samples))


def maintain_views(
    warehouse: Warehouse,
    folder: str,
    views: Sequence[View] = (),
    trigger_interval: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> StreamingQuery:
    """Append deduplicated samples to `SAMPLES` and incrementally refresh each of `views`.

    The views are called after the batch's new samples have been appended. All table changes for a
    batch are published atomically.
    """

    def process_batch(update: Update, batch: DataFrame) -> None:
        arrivals = _deduplicate_and_append(update, batch)
        run_concurrently(
            update.spark, *[partial(view, update, arrivals) for view in views]
        )

    stream = read_sample_stream(warehouse.spark, folder, max_batch_bytes)
    return start_job(
        "maintain_views", stream, warehouse, process_batch, trigger_interval
    )
