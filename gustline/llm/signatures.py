"""Prefix signatures from combinations of tokens (Wang et al., 2016).

A set's tokens are sorted by ascending frequency. Similar sets share a token in their prefixes, but
frequent tokens are not selective enough to be useful. Tokens are therefore partitioned into
classes, and classes of frequent tokens use k-token combinations as signatures. The prefix is
extended to account for the k - 1 tokens per class that two sets can share without a common
signature.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from gustline.llm.arrays import run_start_mask, concat_ranges, splitmix64_finalize

# Each class holds about 1-2x this many of a set's tokens, which limits the number of combinations.
_CLASS_TOKENS = 3


def _prefix_combinations(
    tokens: np.ndarray, classes: np.ndarray, arities: np.ndarray, max_mismatches: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signature and mismatch count of each token combination in the prefix.

    The count is the number of unshared tokens if that combination is the first one two sets share.
    The prefix ends where the count would exceed `max_mismatches`.
    """
    positions = np.arange(len(tokens))
    rank_in_class = positions - np.maximum.accumulate(
        positions * run_start_mask(classes)
    )
    token_idx = np.flatnonzero(rank_in_class >= arities - 1)[: max_mismatches + 1]
    signature = tokens[token_idx]
    mismatches = np.arange(len(token_idx))
    signatures, mismatch_counts = [], []
    for arity in range(1, arities.max() + 1):
        is_complete = arities[token_idx] == arity
        signatures.append(signature[is_complete])
        mismatch_counts.append(mismatches[is_complete])
        n_extensions = rank_in_class[token_idx] * ~is_complete
        token_idx = concat_ranges(token_idx - n_extensions, n_extensions)
        mismatches = mismatches.repeat(n_extensions)
        signature = (
            splitmix64_finalize(signature).repeat(n_extensions) + tokens[token_idx]
        )
    return np.concatenate(signatures), np.concatenate(mismatch_counts)


@dataclass(frozen=True)
class PrefixScheme:
    """A prefix-filtering signature scheme based on token frequency.

    A token's *level* is floor(log2(number of sets containing it)). Signatures start as single
    tokens, and their arity increases by one at each level in `arity_levels`.
    """

    threshold: Fraction
    arity_levels: tuple[int, ...] = (4, 10)

    def sign(
        self, tokens: np.ndarray, levels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a set's signatures, each with the maximum size of a set it can match.

        `tokens` must be hashes in ascending order. Two sets that meet the similarity threshold
        share a signature for which each set's size is within the other's limit. Level-0 tokens
        occur in no other set, so they need no signature.
        """
        size = len(tokens)
        n_shareable = np.count_nonzero(levels)
        min_overlap = math.ceil(size * self.threshold)
        max_mismatches = n_shareable - min_overlap
        if max_mismatches < 0 or not size:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        order = np.argsort(levels, kind="stable")[size - n_shareable :]
        tokens, levels = tokens[order], levels[order].astype(np.uint64)
        arities = np.searchsorted(self.arity_levels, levels, "right") + 1

        # The smaller set of a pair determines the number of classes per level.
        class_bits = {
            (n // (2 * _CLASS_TOKENS)).bit_length() for n in (min_overlap, size)
        }
        combinations = [
            _prefix_combinations(
                tokens,
                levels << 32 | tokens >> 32 >> 32 - bits,
                arities,
                max_mismatches,
            )
            for bits in range(min(class_bits), max(class_bits) + 1)
        ]
        # Sets too small to extend their prefix can be similar without sharing any combination.
        # That only happens when both are this small, so fall back to single-token signatures.
        if any(
            mismatches.max(initial=-1) < max_mismatches
            for _, mismatches in combinations
        ):
            combinations.append(
                _prefix_combinations(
                    tokens, levels, np.ones_like(arities), max_mismatches
                )
            )

        signatures, mismatches = map(np.concatenate, zip(*combinations))
        order = np.lexsort((mismatches, signatures))
        best_idx = order[run_start_mask(signatures[order])]
        max_overlap = n_shareable - mismatches[best_idx]
        max_union = max_overlap * self.threshold.denominator // self.threshold.numerator
        return signatures[best_idx], max_union + max_overlap - size
