"""Sigma clipping: iteratively remove values far from their group's mean until convergence.

Convergence can take a hundred iterations per group, too many to run as Spark jobs. The iterations
therefore run inside a task: on the raw values for ordinary keys, and on a histogram for hot keys.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gustline.functions.stats import TOLERANCE
from gustline.operators import skew
from gustline.scratch import materialize

_RESULT_SCHEMA = (
    "rounds int, kept_count bigint, removed_count bigint, avg double, std double"
)
# A histogram starts with `_CELLS` bins. A bin that is too coarse is split into `_SUBCELLS`, as are
# `_NEIGHBOURS` bins on each side, since the threshold may move there once the statistics are exact.
_CELLS, _SUBCELLS, _NEIGHBOURS = 65_536, 64, 8


def _clip_values(rows: DataFrame, group: Sequence[str], sigmas: float) -> DataFrame:
    """Clip small groups by collecting their values and processing one Arrow batch at a time."""

    @F.arrow_udf(_RESULT_SCHEMA)
    def clip(value_lists: pa.Array) -> pa.Array:
        sizes = value_lists.value_lengths().to_numpy()
        values = value_lists.flatten().to_numpy()
        group_ids = np.repeat(np.arange(len(sizes)), sizes)
        rounds = np.zeros(len(sizes), np.int32)
        while True:
            counts = np.bincount(group_ids)
            mean = np.bincount(group_ids, values) / counts
            deviation = values - mean[group_ids]
            std = np.sqrt(
                np.bincount(group_ids, deviation**2) / np.maximum(counts - 1, 1)
            )
            is_outlier = np.abs(deviation) > sigmas * std[group_ids] + TOLERANCE
            if not is_outlier.any():
                break
            rounds[np.unique(group_ids[is_outlier])] += 1
            values = values[~is_outlier]
            group_ids = group_ids[~is_outlier]
        offsets = np.cumsum(counts) - counts
        has_variance = np.minimum.reduceat(values, offsets) < np.maximum.reduceat(
            values, offsets
        )
        return pa.StructArray.from_arrays(
            [
                rounds,
                counts,
                sizes - counts,
                mean,
                pa.array(std * has_variance, mask=counts == 1),
            ],
            ["rounds", "kept_count", "removed_count", "avg", "std"],
        )

    collected = rows.groupBy(*group).agg(F.collect_list("value").alias("values"))
    return collected.select(*group, clip("values").alias("result")).select(
        *group, "result.*"
    )


def _bin_index(num_bins: int) -> Column:
    """Return the value's index among `num_bins` equal-width bins from `low` to `high`."""
    return F.expr(
        f"coalesce(floor(try_divide(value - low, high - low) * {num_bins}), 0)"
    )


def _summarize_bins(bins: GroupedData) -> DataFrame:
    bin_stats = bins.agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("n"),
        F.avg("value").alias("mean"),
        F.var_pop("value").alias("variance"),
    )
    return bin_stats.select("group", "bucket", "low", "high", "n", "mean", "variance")


def _clip_bins(bins: DataFrame, sigmas: float) -> DataFrame:
    """Clip whole bins and add the group's `result`, which is exact if no bin is flagged `split`."""
    added_fields = StructType.fromDDL(f"split boolean, result struct<{_RESULT_SCHEMA}>")
    result_type = to_arrow_type(added_fields["result"].dataType)

    def clip(table: pa.Table) -> pa.Table:
        table = table.sort_by("low")
        stat_columns = "low", "high", "n", "mean", "variance"
        low, high, n, mean, variance = (table[name].to_numpy() for name in stat_columns)
        counts = n
        spans_threshold = np.zeros(len(n), bool)
        rounds = 0
        while True:
            avg = counts @ mean / counts.sum()
            std = np.sqrt(
                counts @ (variance + (mean - avg) ** 2) / max(counts.sum() - 1, 1)
            )
            low_outside, high_outside = (
                np.abs([low - avg, high - avg]) > sigmas * std + TOLERANCE
            )
            is_outlier = (
                (counts > 0) & low_outside & high_outside & ((high < avg) | (low > avg))
            )
            spans_threshold |= (counts > 0) & (low_outside | high_outside) & ~is_outlier
            if not is_outlier.any():
                break
            counts, rounds = counts * ~is_outlier, rounds + 1

        has_variance = low[counts > 0].min() < high[counts > 0].max()
        size = counts.sum()
        result = (
            rounds,
            size,
            n.sum() - size,
            avg,
            std * has_variance if size > 1 else None,
        )
        near_threshold = (
            np.convolve(spans_threshold, np.ones(2 * _NEIGHBOURS + 1))[
                _NEIGHBOURS:-_NEIGHBOURS
            ]
            > 0
        )
        flagged = table.append_column("split", pa.array(near_threshold & (low < high)))
        return flagged.append_column(
            "result", pa.repeat(pa.scalar(result, result_type), len(n))
        )

    return bins.groupBy("group").applyInArrow(
        clip, StructType([*bins.schema, *added_fields])
    )


def _clip_histograms(
    rows: DataFrame, key: str, group: Sequence[str], sigmas: float
) -> DataFrame:
    """Clip large groups using a histogram, refining it until no bin spans a clipping threshold."""
    with_bounds = skew.with_group_values(
        rows, key, group, low=F.min("value"), high=F.max("value")
    )
    bucket = _bin_index(_CELLS).alias("bucket")
    values = with_bounds.select(F.struct(*group).alias("group"), bucket, "value")
    bins = _summarize_bins(values.groupBy("group", "bucket"))
    while True:
        clipped = materialize(_clip_bins(bins, sigmas))
        bins_to_split = clipped.where("split").select("group", "bucket", "low", "high")
        if bins_to_split.isEmpty():
            return clipped.select("group.*", "result.*").distinct()
        joined = skew.SizeAwareLookup(bins_to_split, ["group", "bucket"]).join(values)
        sub_bin = F.struct("low", _bin_index(_SUBCELLS))
        refined = joined.where("value BETWEEN low AND high").groupBy(
            "group", "bucket", sub_bin
        )
        bins = (
            clipped.where("NOT split")
            .select(bins.columns)
            .unionByName(_summarize_bins(refined))
        )


def sigma_clip(
    rows: DataFrame, key: str, group: Sequence[str], value: str, sigmas: float = 2.0
) -> DataFrame:
    """Iteratively remove values more than `sigmas` standard deviations from their group's mean.

    Returns one row per group with `rounds` (iterations that removed a value), `kept_count`,
    `removed_count`, and the `avg` and sample `std` of the remaining values. Values must be finite.
    """
    if sigmas < 1:
        raise ValueError("clipping at under one deviation can remove every value")
    return skew.route_by_skew(
        rows.select(*group, F.col(value).alias("value")),
        key,
        ordinary=lambda df: _clip_values(df, group, sigmas),
        hot=lambda df: _clip_histograms(df, key, group, sigmas),
    )
