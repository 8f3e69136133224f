"""Detect benchmark contamination in a corpus using spaced seeds (Ma, Tromp and Li, 2002).

A seed is the hash of the tokens at a mask's 1 positions; tokens at its 0 positions may differ.
Benchmark seeds are joined to corpus seeds, and each hit aligns a document with a benchmark item.
The surrounding tokens are then compared, so chance hits and hash collisions are filtered out.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.llm.frames import (
    join_columns,
    document_key,
    unique_column_name,
    store,
    expand_struct,
)
from gustline.llm.text import let, tokenize
from gustline.operators.skew import SizeAwareLookup


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed masks for finding overlaps of `window` tokens with up to `max_substitutions` mismatches.

    For every combination of substituted positions, at least one mask placement must avoid them all.
    This is validated on construction to guarantee that no overlap is missed.
    """

    masks: tuple[str, ...] = ("110111", "111011", "1101000011")
    window: int = 13
    max_substitutions: int = 3

    def __post_init__(self):
        if not all(
            set(mask) <= set("01") and mask[:1] + mask[-1:] == "11"
            for mask in self.masks
        ):
            raise ValueError(
                "a mask is made of ones and zeros, and starts and ends with a one"
            )
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.max_substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"no mask finds an overlap with substitutions at {mismatches}"
                )


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def _explode_seeds(df: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """Explode `tokens` into one `seed` row per `position` and mask that fits at that position."""
    tokens = F.col("tokens")
    position = F.col("position")

    def hash_seed(mask_id: int, mask: str) -> Column:
        selected = [tokens[position + offset] for offset in _mask_offsets(mask)]
        return F.when(
            position + len(mask) <= F.size(tokens),
            F.xxhash64(F.lit(mask_id), *selected),
        )

    return (
        df.withColumn("position", F.explode(F.sequence(F.lit(0), F.size(tokens))))
        .withColumn(
            "seed", F.explode(F.array(*[hash_seed(*mask) for mask in enumerate(masks)]))
        )
        .filter("seed IS NOT NULL")
        .drop("tokens")
    )


def _find_candidate_alignments(
    docs: DataFrame, items: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return the offsets at which a document and an item share a seed, with nearby item tokens."""
    item_seeds = _explode_seeds(items.select("item", "tokens"), seeds.masks)
    item_seeds = SizeAwareLookup(
        item_seeds.withColumnRenamed("position", "item_position"), ["seed"]
    )
    hits = item_seeds.join(
        _explode_seeds(
            docs.select("key", tokenize("text").alias("tokens")), seeds.masks
        )
    )
    shifts = hits.groupBy(
        "key", "item", F.expr("position - item_position").alias("shift")
    ).agg(
        F.greatest(F.min("item_position") - seeds.window, F.lit(0)).alias("start"),
        (F.max("item_position") + seeds.window).alias("end"),
    )
    alignments = SizeAwareLookup(items, ["item"]).join(shifts)
    return alignments.selectExpr(
        "key",
        "item_id",
        "size(tokens) AS item_tokens",
        "slice(tokens, start + 1, end - start) AS expected",
        "start + shift AS start",
    )


def _matched_positions(seeds: SpacedSeeds) -> Column:
    """Return positions where `seen` equals `expected`, in windows within the substitution limit."""
    start, window = F.col("start"), seeds.window
    overhang = F.least(start, F.lit(0))
    match_flags = F.transform(
        "expected",
        lambda token, i: token.eqNullSafe(F.get("seen", i + overhang)).cast("int"),
    )

    def window_sum(flags: Column, offset: Column) -> Column:
        return reduce(
            add, [F.coalesce(F.get(flags, offset + i), F.lit(0)) for i in range(window)]
        )

    def count_overlaps(matches: Column) -> Column:
        def is_overlap_start(_: Column, i: Column) -> Column:
            meets_threshold = window_sum(matches, i) >= window - seeds.max_substitutions
            return ((i + window <= F.size(matches)) & meets_threshold).cast("int")

        def count_covering_windows(starts: Column) -> Column:
            return F.transform(
                matches, lambda flag, i: flag * window_sum(starts, i - window + 1)
            )

        exact_match = F.array_repeat(F.array_min(matches), F.size(matches))
        return F.when(F.col("item_tokens") < window, exact_match).otherwise(
            let(F.transform(matches, is_overlap_start), count_covering_windows)
        )

    counts = let(match_flags, count_overlaps)
    return F.array_compact(
        F.transform(counts, lambda count, i: F.when(count > 0, start + i))
    )


def _find_verified_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    items = benchmark.select("item_id", tokenize("text").alias("tokens")).distinct()
    items = store(items.withColumn("item", F.monotonically_increasing_id()))
    keyed_docs = docs.select(document_key().alias("key"), "doc_id", "text")
    alignments = store(_find_candidate_alignments(keyed_docs, items, seeds))

    candidates = SizeAwareLookup(alignments.select("key").distinct(), ["key"]).join(
        keyed_docs, "semi"
    )
    candidates = store(
        candidates.distinct().select("key", "doc_id", tokenize("text").alias("tokens"))
    )
    # Slice first to avoid copying a long document once per alignment.
    doc_slice = F.expr("slice(tokens, greatest(start, 0) + 1, size(expected))").alias(
        "seen"
    )
    sliced_df = expand_struct(alignments.join(candidates, "key"), F.struct(doc_slice))
    verified_df = expand_struct(
        sliced_df, F.struct(_matched_positions(seeds).alias("matched"))
    )
    return verified_df.filter("size(matched) > 0").select(
        "key",
        "doc_id",
        "item_id",
        F.array_min("matched").alias("first_token"),
        F.array_max("matched").alias("last_token"),
        F.size("matched").alias("matched_tokens"),
        "item_tokens",
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per overlap between a document and a benchmark item (`item_id`, `text`).

    The output has `doc_id`, `item_id`, the zero-based `first_token` and `last_token` of the match
    in the document, and the counts `matched_tokens` and `item_tokens`. Matching ignores case and
    punctuation.

    Items shorter than the window must match exactly and in full. Items shorter than every mask
    never match, as a hit would be indistinguishable from chance. Null or empty texts never match
    either. Both inputs are deduplicated; null ids are preserved.
    """
    return _find_verified_overlaps(docs, benchmark, seeds).drop("key")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add a `contaminated` flag to every row, using the matching rules of `find_overlaps`.

    Also adds `n_overlaps` and the longest overlap's `matched_tokens`, both 0 for clean documents.
    """
    overlap_stats = _find_verified_overlaps(docs, benchmark, seeds).groupBy("key")
    overlap_stats = overlap_stats.agg(
        F.count("*").alias("n_overlaps"),
        F.max("matched_tokens").alias("matched_tokens"),
    )
    output_cols = {
        "contaminated": F.col("n_overlaps").isNotNull(),
        "n_overlaps": F.coalesce("n_overlaps", F.lit(0)),
        "matched_tokens": F.coalesce("matched_tokens", F.lit(0)),
    }
    return join_columns(docs, document_key(), overlap_stats, sparse=True).withColumns(
        output_cols
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop documents matched by `find_overlaps` and return the remaining rows unchanged."""
    flag_col = unique_column_name(docs, "_leaked")
    contaminated = (
        _find_verified_overlaps(docs, benchmark, seeds)
        .select("key", F.lit(True).alias(flag_col))
        .distinct()
    )
    return (
        join_columns(docs, document_key(), contaminated, sparse=True)
        .filter(F.isnull(flag_col))
        .drop(flag_col)
    )
