"""Track each turbine's latest valid measurements and whether it has stopped reporting them."""

from datetime import timedelta

from pyspark.sql import functions as F

from gustline.plans import silver
from gustline.plans.scope import Scope
from gustline.schema import MEASURES
from gustline.scratch import materialize
from gustline.sources.warehouse import Table, Update
from gustline.streaming.feed import MicroBatch

STATUS = Table(
    "live_turbine_status",
    "Per turbine: when it was last heard, its newest valid sample, and whether it is silent.",
    by_date=False,
    by_turbine=True,
)
SILENCE_THRESHOLD = timedelta(hours=3)


def track_status(update: Update, arrivals: MicroBatch) -> None:
    """Upsert one status row per turbine from a batch, as a view for `feed.maintain_views`.

    Any message counts as a heartbeat, but only a valid, non-duplicate sample with a newer timestamp
    updates the measurements. Silence is measured against the fleet's latest valid sample, not the
    wall clock, so replays are deterministic. Only buckets with changed rows are rewritten.
    """
    values = F.struct("last_valid_ts", *MEASURES).alias("values")
    heartbeats = arrivals.received.selectExpr(
        "turbine_id", "received_at AS last_received_at"
    )
    valid = silver.filter_valid(arrivals.fresh).withColumnRenamed(
        "timestamp", "last_valid_ts"
    )
    status_rows = heartbeats.unionByName(
        valid.select("turbine_id", values), allowMissingColumns=True
    )
    status_rows = status_rows.withColumn("was_silent", F.lit(None).cast("boolean"))
    if update.has(STATUS):
        stored = update.read(STATUS).withColumnRenamed("is_silent", "was_silent")
        status_rows = status_rows.unionByName(
            stored.select(*heartbeats.columns, values, "was_silent")
        )

    turbines = materialize(
        status_rows.filter(F.col("turbine_id").isNotNull())
        .groupBy("turbine_id")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("last_received_at", "values", "was_silent")
            ],
            F.bool_or(F.isnull("was_silent")).alias("has_news"),
        )
    )
    latest_ts = turbines.agg(F.max("values.last_valid_ts")).scalar()
    is_silent = F.coalesce(
        F.col("values.last_valid_ts") < latest_ts - SILENCE_THRESHOLD, F.lit(True)
    )
    changed = turbines.withColumn("is_silent", is_silent).filter(
        "has_news OR is_silent != was_silent"
    )
    changed = changed.select(*heartbeats.columns, "values.*", "is_silent")
    Scope(changed, ["turbine_id"]).replace(update, STATUS, changed)
