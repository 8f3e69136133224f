"""Deterministic deduplication, independent of row order and partitioning."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.operators import skew


def _deduplicate_per_partition(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key and input partition, with bounded task sizes throughout.

    A hot unit's rows tend to be clustered in input partitions too large to sort in place. Duplicates
    from different input partitions are only colocated once each partition is down to one per key.
    """
    unit, local_keys = keys[0], [*keys, "_origin"]
    repartitioned = skew.repartition_hot_rows(
        rows.withColumn("_origin", F.spark_partition_id()), unit, *local_keys
    )
    rank = F.row_number().over(Window.partitionBy(*local_keys).orderBy(*order_by))
    deduped = (
        repartitioned.withColumn("_rank", rank)
        .filter("_rank = 1")
        .drop("_rank", "_origin")
    )
    return skew.repartition_hot_rows(deduped, unit, *keys)


def deduplicate(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column] = (),
    merge_nulls: bool = False,
) -> DataFrame:
    """Keep the first row per key, sorted by `order_by`.

    The default order is ascending by all other columns, nulls last. The first key column identifies
    the sending unit. Rows with a null in their key cannot be identified as duplicates, so all are
    kept. `merge_nulls` treats nulls as equal instead, which can save a pass over the data.
    """
    order_by = order_by or [
        F.asc_nulls_last(name) for name in rows.columns if name not in keys
    ]
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by or keys))
    is_first = F.expr("_rank = 1")
    has_null_key = F.lit(False) if merge_nulls else reduce(or_, map(F.isnull, keys))

    if skew.is_known_unskewed(rows, keys[0]):
        return (
            rows.withColumn("_rank", rank).filter(is_first | has_null_key).drop("_rank")
        )
    # With a plain rank filter, Spark keeps one row per key and task before the shuffle, so a heavily
    # duplicated reading never lands in a single partition. Rows with null keys skip the shuffle.
    keyed = rows.filter(~has_null_key)
    if skew.is_known_heavily_skewed(rows, keys[0]):
        keyed = _deduplicate_per_partition(keyed, keys, order_by or keys)
    deduped = keyed.withColumn("_rank", rank).filter(is_first).drop("_rank")
    return deduped if merge_nulls else deduped.unionByName(rows.filter(has_null_key))
