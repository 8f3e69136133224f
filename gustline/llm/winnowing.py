"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every n-gram of `gram` tokens is hashed, and the minimum of each sliding window of `window` hashes
is selected, taking the rightmost on ties. Two texts that share `gram + window - 1` consecutive
tokens therefore share a selected hash, whose positions locate the match. The implementation uses
only column expressions, so fingerprinting needs no shuffle.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.llm.frames import expand_struct
from gustline.llm.text import let, tokenize

# Karp-Rabin parameters: the largest prime under 2**40, and a base that keeps products under 2**63.
MODULUS = 2**40 - 87
BASE = 4_194_301


def _ngram_hashes(values: Column, gram: int) -> Column:
    """Return the Karp-Rabin hash of each n-gram of `gram` values, equivalent to a rolling hash."""

    def hash_at(start: Column) -> Column:
        def update_hash(acc: Column, offset: int) -> Column:
            return (
                acc * BASE + F.coalesce(F.get(values, start + offset), F.lit(0))
            ) % MODULUS

        return reduce(update_hash, range(1, gram), values[start])

    last_start = F.greatest(F.size(values) - gram, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last_start), hash_at)


def _min_hash_positions(hashes: Column, window: int) -> Column:
    """Find the position of each window's rightmost minimum hash by doubling the window width."""

    def merge_windows(positions: Column, step: int) -> Column:
        def argmin(left: Column, i: Column) -> Column:
            right = positions[F.least(i + step, F.size(positions) - 1)]
            return F.when(hashes[right] <= hashes[left], right).otherwise(left)

        return F.transform(positions, argmin)

    positions, width = F.sequence(F.lit(0), F.size(hashes) - 1), 1
    while width < window:
        step = min(width, window - width)
        positions, width = (
            let(positions, lambda prev: merge_windows(prev, step)),
            width + step,
        )
    num_windows = F.greatest(F.size(hashes) - window + 1, F.lit(1))
    return F.array_distinct(F.slice(positions, 1, num_windows))


def fingerprint(text: Column | str, gram: int = 3, window: int = 8) -> Column:
    """Return a text's selected (`hash`, `position`) pairs, ordered by n-gram start position.

    Case, whitespace and punctuation are ignored. A text shorter than an n-gram or window is treated
    as a single n-gram or window. Null text or text without tokens has an empty fingerprint.
    """
    if gram < 1 or window < 1:
        raise ValueError("gram and window must be at least 1")

    def select_min_hashes(hashes: Column) -> Column:
        return F.transform(
            _min_hash_positions(hashes, window),
            lambda position: F.struct(
                hashes[position].alias("hash"), position.alias("position")
            ),
        )

    def winnow(token_hashes: Column) -> Column:
        selected = let(_ngram_hashes(token_hashes, gram), select_min_hashes)
        return F.when(F.size(token_hashes) > 0, selected).otherwise(F.array())

    return let(
        F.transform(tokenize(text), lambda token: F.pmod(F.xxhash64(token), MODULUS)),
        winnow,
    )


def with_fingerprints(docs: DataFrame, gram: int = 3, window: int = 8) -> DataFrame:
    """Add a `fingerprint` column that depends only on each row's text."""
    return expand_struct(
        docs, F.struct(fingerprint("text", gram, window).alias("fingerprint"))
    )


def format_fingerprint(fingerprint_col: Column) -> Column:
    """Format a fingerprint as space-separated `HASH@position` entries with hexadecimal hashes."""
    entries = F.transform(
        fingerprint_col,
        lambda entry: F.concat(F.hex(entry["hash"]), F.lit("@"), entry["position"]),
    )
    return F.array_join(entries, " ")


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.when(F.size(left) + F.size(right) == 0, 1.0).otherwise(
        F.try_divide(intersection_size, union_size)
    )


def find_matches(left: Column, right: Column) -> Column:
    """Return the entries of `left` whose hash also occurs in `right`.

    Each entry gains `other_position`, the position of the first match in `right`.
    """

    def match_entries(right_hashes: Column) -> Column:
        def with_other_position(entry: Column) -> Column:
            other = F.get(
                right, F.array_position(right_hashes, entry["hash"]).cast("int") - 1
            )
            return entry.withField("other_position", other["position"])

        entries = F.transform(left, with_other_position)
        return F.filter(entries, lambda entry: entry["other_position"].isNotNull())

    return let(right["hash"], match_entries)
