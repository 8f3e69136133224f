"""Reproducible random sampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.operators.skew import SizeAwareLookup
from gustline.scratch import materialize


def _exponential_variate(*seeds: Column) -> Column:
    """Return a standard exponential variate that depends only on the seeds."""
    uniform = (F.shiftrightunsigned(F.xxhash64(*seeds), 11) + 1) / 2.0**53
    return -F.log(uniform)


def stratified_sample(rows: DataFrame, stratum: str, size: int, seed: int) -> DataFrame:
    """Sample `size` rows from each stratum without replacement, or all rows if it has fewer.

    Adds `draw_no`, starting at 1 in each stratum, and the stratum's `population_count`. The sample
    depends only on the data and the seed, not on row order or partitioning.

    Each row gets a random arrival time from a hash of its content, and the earliest are selected.
    Duplicate rows need distinct times, but only the first `size` matter, so they are generated in
    order: each interarrival time is an exponential variate divided by the number of copies left.
    """
    distinct = materialize(
        rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    )
    hashed = distinct.withColumns(
        {
            "_stratum": F.struct(stratum),
            "_content": F.xxhash64(F.to_json(F.struct(*rows.columns)), F.lit(seed)),
        }
    )

    def append_arrival_time(acc: Column, index: Column) -> Column:
        interarrival = _exponential_variate(F.col("_content"), index) / (
            F.col("_copies") - index
        )
        return F.array_append(
            acc, F.coalesce(F.array_max(acc), F.lit(0.0)) + interarrival
        )

    copy_indices = F.sequence(F.lit(0), F.least("_copies", F.lit(size)) - 1)
    arrival_times = F.aggregate(
        copy_indices, F.array().cast("array<double>"), append_arrival_time
    )
    window = Window.partitionBy("_stratum").orderBy("_time", "_content")
    sampled = (
        hashed.withColumn("_time", F.explode(arrival_times))
        .withColumn("draw_no", F.row_number().over(window))
        .filter(F.col("draw_no") <= size)
    )
    population_counts = hashed.groupBy("_stratum").agg(
        F.sum("_copies").alias("population_count")
    )
    with_counts = SizeAwareLookup(population_counts, ["_stratum"]).join(sampled)
    return with_counts.select(*rows.columns, "draw_no", "population_count")
