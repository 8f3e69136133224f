"""A run-length Burrows-Wheeler index of one shard's strings (Gagie, Navarro and Prezza, 2020).

The index stores a few integers per run of the Burrows-Wheeler transform (BWT), but not the text or
its suffix array. More repetitive input produces fewer runs.
"""

from dataclasses import dataclass

import numpy as np

from gustline.llm.arrays import run_start_mask

_END, _SEPARATOR = 0, 1


class _Suffixes:
    """Suffixes compared a machine word at a time. The input must end in a unique 0 sentinel."""

    def __init__(self, symbols: np.ndarray):
        self._bits = max(int(symbols.max()).bit_length(), 1)
        self._width = 63 // self._bits
        self._words = np.zeros(len(symbols), np.int64)
        for offset in range(self._width):
            self._words <<= self._bits
            self._words[: max(len(symbols) - offset, 0)] |= symbols[offset:]

    def sorted(self) -> np.ndarray:
        """Build the suffix array by prefix doubling, re-sorting only the suffixes that still tie."""
        size = len(self._words)
        prefix_length = self._width
        suffix_array = np.argsort(self._words)
        rank = np.empty(size, np.int64)
        rows = np.arange(size)
        keys = self._words[suffix_array]
        while len(rows):
            is_run_start = run_start_mask(keys)
            rank[suffix_array[rows]] = np.maximum.accumulate(rows * is_run_start)
            rows = rows[~(is_run_start & np.append(is_run_start[1:], True))]
            tied = suffix_array[rows]
            keys = rank[tied] * size + rank[tied + prefix_length]
            key_order = np.argsort(keys, kind="stable")
            suffix_array[rows], keys, prefix_length = (
                tied[key_order],
                keys[key_order],
                2 * prefix_length,
            )
        return suffix_array

    def common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each pair of distinct suffixes."""
        lengths = np.zeros(len(left), np.int32)
        active_pairs = np.arange(len(left))
        symbol_bounds = 1 << self._bits * np.arange(self._width)
        while len(active_pairs):
            diff_bits = self._words[left] ^ self._words[right]
            lengths[active_pairs] += self._width - np.searchsorted(
                symbol_bounds, diff_bits, "right"
            )
            tied = np.flatnonzero(diff_bits == 0)
            active_pairs = active_pairs[tied]
            left = left[tied] + self._width
            right = right[tied] + self._width
        return lengths


@dataclass(frozen=True)
class RunLengthIndex:
    """A run-length BWT index over a collection of strings.

    Positions are byte offsets into the concatenated strings, with one separator after each string.
    """

    # Per run: its first row, and that row's image under the last-to-first (LF) mapping.
    first_rows: np.ndarray
    mapped_rows: np.ndarray
    # Per run: the suffix preceding the mapped row, which is the LF image of another run's sampled
    # end, and the LCP length of the two suffixes.
    end_samples: np.ndarray
    shared_lengths: np.ndarray
    # Per string: its length, its separator's position and row, and the suffix preceding that row.
    lengths: np.ndarray
    ends: np.ndarray
    end_rows: np.ndarray
    above_ends: np.ndarray

    @classmethod
    def build(cls, data: np.ndarray, offsets: np.ndarray) -> "RunLengthIndex":
        """Index the strings delimited by `offsets` in the byte buffer `data`."""
        alphabet = (
            np.cumsum(np.bincount(data, minlength=256) > 0) + _SEPARATOR
        ).astype(np.int16)
        symbols = np.append(
            np.insert(alphabet[data], offsets[1:], _SEPARATOR), np.int16(_END)
        )
        suffixes = _Suffixes(symbols)
        suffix_array = suffixes.sorted()

        bwt = symbols[suffix_array - 1]
        first_rows = np.flatnonzero(run_start_mask(bwt))
        run_lengths = np.diff(first_rows, append=len(symbols))
        runs_by_symbol = np.argsort(bwt[first_rows], kind="stable")
        prev_runs = runs_by_symbol[:-1]
        next_runs = runs_by_symbol[1:]
        mapped_rows, end_samples, lcp_lengths = np.zeros((3, len(first_rows)), np.int32)
        mapped_rows[next_runs] = np.cumsum(run_lengths[prev_runs])
        end_samples[next_runs] = predecessors = (
            suffix_array[first_rows + run_lengths - 1][prev_runs] - 1
        )
        lcp_lengths[next_runs] = suffixes.common_lengths(
            predecessors, suffix_array[first_rows][next_runs] - 1
        )

        end_rows = np.argsort(suffix_array[1 : len(offsets)]) + 1
        run_fields = first_rows.astype(np.int32), mapped_rows, end_samples, lcp_lengths
        return cls(
            *run_fields,
            np.diff(offsets),
            suffix_array[end_rows],
            end_rows,
            suffix_array[end_rows - 1]
        )

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and start of each suffix's longest match among those sorted before it.

        All strings are traversed backwards through the index in parallel. Within a run, a match is
        extended by the run's symbol; at a run's first row, it restarts from a sampled run end.
        Matches never extend past the end of a string.
        """
        match_lengths, match_starts = np.zeros((2, (self.lengths + 1).sum()), np.int32)
        longest_first = np.argsort(-self.lengths)
        string_lengths = self.lengths[longest_first]
        position = self.ends[longest_first]
        row = self.end_rows[longest_first].astype(np.int32)
        start = self.above_ends[longest_first]
        length = np.zeros(len(row), np.int32)
        for step in range(1, string_lengths.max(initial=0) + 1):
            active = slice(np.count_nonzero(string_lengths >= step))
            run = np.searchsorted(self.first_rows, row[active], "right") - 1
            run_offset = row[active] - self.first_rows[run]
            length = np.where(
                run_offset,
                length[active] + 1,
                np.minimum(self.shared_lengths[run], step),
            )
            start = np.where(run_offset, start[active] - 1, self.end_samples[run])
            row = self.mapped_rows[run] + run_offset
            position = position[active] - 1
            match_lengths[position], match_starts[position] = length, start
        return match_lengths, match_starts

    def repeats(self, min_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the string index, start and end of each span of repeated `min_length`-byte windows.

        Matches of at least `min_length` link identical windows into chains. Every window in a chain
        except the earliest is a repeat.
        """
        match_lengths, match_starts = self.matching_statistics()
        matched = np.flatnonzero(match_lengths >= min_length)
        positions = np.arange(len(match_lengths))
        roots = positions.copy()
        earliest = positions.copy()
        ancestors = match_starts[matched]
        while not np.array_equal(ancestors, roots[matched]):
            roots[matched] = ancestors
            ancestors = roots[ancestors]
        np.minimum.at(earliest, ancestors, matched)

        boundaries = np.flatnonzero(np.diff(earliest[roots] < positions, prepend=False))
        starts, stops = boundaries[::2], boundaries[1::2]
        string_ids = np.searchsorted(self.ends, starts)
        string_offsets = (self.ends - self.lengths)[string_ids]
        return (
            string_ids,
            starts - string_offsets,
            stops - string_offsets + min_length - 1,
        )
