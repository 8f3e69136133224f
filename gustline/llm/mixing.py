"""Mix data sources to target weights using capped water-filling.

Each source is allocated a share of the word budget in proportion to its weight, capped at
`max_epochs` repetitions. Its documents are repeated for a whole number of epochs, and a seeded
sample fills the remainder. Only per-source aggregates are shuffled, so a skewed source adds no extra
cost.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.llm.frames import (
    join_columns,
    with_row_index,
    unique_column_name,
    store,
    expand_struct,
)
from gustline.llm.text import word_count
from gustline.operators.skew import SizeAwareLookup

# A transform that adds `weight` to a DataFrame of `source` and `source_size`.
Weights = Callable[[DataFrame], DataFrame]

# Each source's sampling hashes (`draw`) are bucketed into 2**12 ranges, so only one needs sorting.
_RANGE_SHIFT = 64 - 12


def named_weights(weights: Mapping[str | None, float]) -> Weights:
    """Assign weights by source name. Unlisted sources get a null weight, which counts as zero."""
    weight = F.when(F.lit(False), 0.0)
    for name, value in weights.items():
        weight = weight.when(F.col("source").eqNullSafe(name), float(value))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_index(sources, "rank", F.col("source").asc_nulls_last())
        cycle_index = (F.col("rank") % len(cycle)).cast("int")
        return ranked.withColumn(
            "weight", F.lit([float(value) for value in cycle])[cycle_index]
        )

    return assign_weights


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's `target` word count to a DataFrame of `source_size` and `weight`.

    Allocations above their cap are clamped and the excess is redistributed among the other sources,
    until none exceeds its cap. A null or non-positive weight gets a target of 0. If the caps sum to
    less than the budget, every source is allocated its cap.
    """
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_words_per_weight = (
            (budget - (capped_words or 0.0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = next_words_per_weight


def _preceding_size_sum(order_col: str) -> Column:
    return F.sum("size").over(Window.partitionBy("key").orderBy(order_col)) - F.col(
        "size"
    )


def _find_cutoff_draws(draws: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find the `draw` cutoff at which each source's cumulative size is closest to its remainder."""
    draws = draws.withColumn("range", F.shiftright("draw", _RANGE_SHIFT))
    ranges = (
        draws.groupBy("key", "range")
        .agg(F.sum("size").alias("size"))
        .join(remainders, "key")
    )
    ranges = ranges.withColumn(
        "missing", F.col("remainder") - _preceding_size_sum("range")
    )
    cutoff_ranges = ranges.filter("missing > 0 AND missing <= size").select(
        "key", "range", "missing"
    )

    candidates = SizeAwareLookup(cutoff_ranges, ["key", "range"]).join(draws)
    candidates = candidates.groupBy("key", "missing", "draw").agg(
        F.sum("size").alias("size")
    )
    candidates = candidates.withColumn(
        "fits", _preceding_size_sum("draw") + F.col("size") / 2 <= F.col("missing")
    )
    cutoff = F.coalesce(
        F.max(F.when(F.col("fits"), F.col("draw"))),
        F.try_subtract(F.min("draw"), F.lit(1)),
    )
    return candidates.groupBy("key").agg(cutoff.alias("last_draw"))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's repetitions for a mix of `share` times the corpus word count.

    Adds `size` (word count), the source's `source_size` and `target`, `repetitions`, and `taken`
    (`size * repetitions`). Each source's total `taken` is within half a document of its target.
    Sampling depends only on the seed, ids and texts.

    A null source is treated as its own source, and null text has size 0. Sources without words are
    not sampled. Rows with the same id and text are all counted, and are sampled together.
    """
    if share < 0 or max_epochs < 0:
        raise ValueError("share and max_epochs must not be negative")
    source_key = F.struct("source")
    sample_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    draws = store(
        docs.select(
            source_key.alias("key"),
            sample_hash.alias("draw"),
            word_count("text").alias("size"),
        )
    )
    sources = draws.groupBy("key.source").agg(F.sum("size").alias("source_size"))
    sources = store(
        weights(sources).select(source_key.alias("key"), "source_size", "weight")
    )
    total_words = sources.agg(F.sum("source_size")).first()[0] or 0

    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = water_fill(sources, share * total_words, max_epochs).withColumn(
        "epochs", epochs
    )
    remainders = targets.selectExpr("key", "target - epochs * source_size AS remainder")
    quota_col = unique_column_name(docs, "_quota")
    quotas = targets.join(_find_cutoff_draws(draws, remainders), "key", "left").select(
        "key", F.struct("source_size", "target", "epochs", "last_draw").alias(quota_col)
    )

    quota = F.col(quota_col)
    with_size = expand_struct(docs, F.struct(word_count("text").alias("size")))
    repetitions = quota["epochs"] + F.when(
        sample_hash <= quota["last_draw"], 1
    ).otherwise(0)
    output_columns = {
        "source_size": quota["source_size"],
        "target": quota["target"],
        "taken": F.col("size") * repetitions,
        "repetitions": repetitions.cast("int"),
    }
    return (
        join_columns(with_size, source_key, quotas, sparse=True)
        .withColumns(output_columns)
        .drop(quota_col)
    )


def repeat(plan: DataFrame) -> DataFrame:
    """Explode each row of the plan into `repetitions` copies, numbered from 1 in `repetition`."""
    sampled = plan.filter("repetitions > 0")
    return sampled.withColumn(
        "repetition", F.explode(F.sequence(F.lit(1), "repetitions"))
    )
