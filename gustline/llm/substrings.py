"""Exact deduplication of long substrings, keeping the first occurrence (Lee et al., 2022).

A *window* is a substring of `min_length` bytes, and its *anchor* (minimizer) is the minimum hash of
its byte n-grams. The corpus is split into *pieces* of consecutive windows with the same anchor, and
the pieces are partitioned into shards by anchor. Identical windows have the same anchor, so no
match crosses shards. Each shard builds a run-length index of its pieces and streams their matching
statistics to mark the repeats.

Three optimisations keep shards small. An exact duplicate of an earlier text is marked as a single
repeat without being split. Anchors are counted first, so pieces with a singleton anchor are dropped
before the shuffle. Pieces with a hot anchor are deduplicated and split again using longer anchors.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.llm.arrays import (
    run_start_mask,
    iter_chunk_slices,
    flatten_to_bytes,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    splitmix64_finalize,
)
from gustline.llm.frames import (
    join_columns,
    digest,
    document_key,
    unique_column_name,
    store,
    materialize_and_sum,
    expand_struct,
)
from gustline.llm.run_index import RunLengthIndex
from gustline.llm.text import let, to_utf8
from gustline.operators.skew import SizeAwareLookup

Batches = Iterator[pa.RecordBatch]

# A piece's position, in the sort order that determines which duplicate is the first occurrence.
_POSITION_COLUMNS = ["anonymous", "doc_id", "key", "start"]
_COUNTS_SCHEMA = "anchor long, n long, owner long"
_PIECES_SCHEMA = (
    "anchor long, anonymous boolean, doc_id long, key binary, start long, bytes binary"
)
_BLOCK_WINDOWS = 2**16
_SHARD_PIECES = 4096


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values by repeatedly combining overlapping halves."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ (left >> 29)) * 0x9E3779B97F4A7C15 + right


@dataclass(frozen=True)
class _AnchorSplitter:
    window: int
    anchor: int

    @property
    def _choices(self) -> int:
        return self.window - self.anchor + 1

    def _blocks(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield the start offset, n-gram hashes and per-window anchors of each block of windows.

        Windows that cross the end of a text get the sentinel anchor 0, which is never a valid hash.
        Long texts are split at fixed offsets from their start, so duplicate rows produce identical
        pieces.
        """
        byte_hashes = splitmix64_finalize(np.arange(1, 257, dtype=np.uint64))
        n_blocks = -(-np.diff(offsets) // _BLOCK_WINDOWS)
        boundaries = (
            offsets[:-1].repeat(n_blocks)
            + concat_ranges(np.zeros_like(n_blocks), n_blocks) * _BLOCK_WINDOWS
        )
        boundaries = np.append(
            boundaries[boundaries <= len(data) - self.window], len(data)
        )
        for chunk in iter_chunk_slices(np.diff(boundaries), _BLOCK_WINDOWS):
            block_start = boundaries[chunk.start]
            block = data[block_start : boundaries[chunk.stop] + self.window - 1]
            hashes = (
                _sliding_reduce(byte_hashes[block], self.anchor, _combine_hashes) | 1
            )
            anchors = _sliding_reduce(hashes, self._choices, np.minimum).copy()
            in_block = slice(
                *np.searchsorted(offsets, [block_start + 1, block_start + len(block)])
            )
            for end in (offsets[in_block] - block_start).tolist():
                anchors[max(end - self.window + 1, 0) : end] = 0
            yield block_start, hashes, anchors

    def count(self, batches: Batches) -> Batches:
        """Yield each block's anchors, with their occurrence counts and one text containing each."""
        for batch in batches:
            data, offsets = flatten_to_bytes(batch["bytes"])
            for block_start, hashes, anchors in self._blocks(data, offsets):
                max_anchors = _sliding_reduce(
                    np.pad(anchors, self._choices - 1), self._choices, np.maximum
                )
                positions = np.flatnonzero(hashes == max_anchors)
                distinct_anchors, first_idx, counts = np.unique(
                    hashes[positions], return_index=True, return_counts=True
                )
                owners = batch["owner"].take(
                    np.searchsorted(offsets[1:], block_start + positions[first_idx] + 1)
                )
                yield pa.record_batch(
                    {
                        "anchor": distinct_anchors.view(np.int64),
                        "n": counts,
                        "owner": owners,
                    }
                )

    def cut(self, batches: Batches) -> Batches:
        """Split texts into pieces, skipping the singleton anchors listed in the `lone` column."""
        for batch in batches:
            data, offsets = flatten_to_bytes(batch["bytes"])
            excluded = np.sort(
                np.append(batch["lone"].flatten().to_numpy(), 0).view(np.uint64)
            )
            for block_start, _, anchors in self._blocks(data, offsets):
                starts = np.flatnonzero(run_start_mask(anchors))
                n_windows = np.diff(starts, append=len(anchors))
                run_anchors = anchors[starts]
                keep_mask = (
                    excluded[np.searchsorted(excluded, run_anchors, "right") - 1]
                    != run_anchors
                )
                # Long runs of one anchor only occur in periodic text; split them into several pieces.
                n_pieces = keep_mask * -(-n_windows // self._choices)
                shifts = (
                    concat_ranges(np.zeros_like(n_pieces), n_pieces) * self._choices
                )
                sizes = (
                    np.minimum(n_windows.repeat(n_pieces) - shifts, self._choices)
                    + self.window
                    - 1
                )
                starts = block_start + starts.repeat(n_pieces) + shifts
                rows = np.searchsorted(offsets[1:], starts + 1)
                yield pa.record_batch(
                    {
                        "anchor": run_anchors.repeat(n_pieces).view(np.int64),
                        **{
                            name: batch[name].take(rows)
                            for name in _POSITION_COLUMNS[:-1]
                        },
                        "start": batch["start"].to_numpy()[rows]
                        + starts
                        - offsets[rows],
                        "bytes": pack_binary(
                            data[concat_ranges(starts, sizes)],
                            lengths_to_offsets(sizes),
                        ),
                    }
                )


def _shared_pieces(texts: DataFrame, anchoring: _AnchorSplitter) -> DataFrame:
    """Return the pieces of `texts` whose anchor occurs more than once."""
    texts = texts.withColumn("owner", F.xxhash64("key", "start"))
    counts = texts.select("owner", "bytes").mapInArrow(anchoring.count, _COUNTS_SCHEMA)
    counts = counts.groupBy("anchor").agg(
        F.sum("n").alias("n"), F.min("owner").alias("owner")
    )
    singletons = counts.filter("n = 1").repartition("owner").groupBy("owner")
    singletons = store(singletons.agg(F.collect_list("anchor").alias("lone")))
    return texts.join(singletons, "owner", "left").mapInArrow(
        anchoring.cut, _PIECES_SCHEMA
    )


def _mark_shard(pieces: pa.Table, min_length: int) -> pa.Table:
    """Return a shard's repeated spans. Only the first occurrence of each piece is indexed."""
    pieces = pieces.sort_by(
        [(name, "ascending") for name in _POSITION_COLUMNS]
    ).combine_chunks()
    doc_codes = pieces["key"].chunk(0).dictionary_encode().indices.to_numpy()
    pieces = pieces.filter(
        run_start_mask(doc_codes) | run_start_mask(pieces["start"].to_numpy())
    )
    encoded = pieces["bytes"].combine_chunks().dictionary_encode()
    index = RunLengthIndex.build(*flatten_to_bytes(encoded.dictionary))
    string_ids, starts, ends = index.repeats(min_length)

    piece_codes = encoded.indices.to_numpy()
    is_earliest = run_start_mask(np.maximum.accumulate(piece_codes))
    duplicate_rows = np.flatnonzero(~is_earliest)
    marked = pieces.select(["key", "start"]).take(
        np.r_[np.flatnonzero(is_earliest)[string_ids], duplicate_rows]
    )
    piece_offsets = marked["start"].to_numpy()
    return pa.table(
        {
            "key": marked["key"],
            "start": piece_offsets + np.r_[starts, np.zeros_like(duplicate_rows)],
            "end": piece_offsets
            + np.r_[ends, index.lengths[piece_codes[duplicate_rows]]],
        }
    )


def _find_exact_duplicates(texts: DataFrame, min_length: int) -> DataFrame:
    """Return `key`, `start` and `end` of each text that exactly duplicates an earlier one.

    Texts shorter than `min_length` bytes are ignored.
    """
    end = F.length("bytes").cast("long")
    texts = texts.filter(end >= min_length)
    texts = store(
        texts.select(
            *_POSITION_COLUMNS, end.alias("end"), digest(F.col("bytes")).alias("digest")
        )
    )
    first_key = F.min(F.struct(*_POSITION_COLUMNS))["key"].alias("first")
    groups = texts.groupBy("digest").agg(first_key, F.count("*").alias("n"))
    first_key_lookup = SizeAwareLookup(groups.filter("n > 1").drop("n"), ["digest"])
    return store(
        first_key_lookup.join(texts)
        .filter("key != first")
        .select("key", "start", "end")
        .distinct()
    )


def _find_repeated_spans(
    texts: DataFrame, min_length: int, max_anchor_pieces: int
) -> DataFrame:
    """Return `key`, `start` and `end` of spans that cover each repeated window exactly once."""
    exact_duplicates = _find_exact_duplicates(texts, min_length)
    texts = SizeAwareLookup(exact_duplicates.select("key"), ["key"]).join(texts, "anti")
    pieces_to_index = []
    duplicate_spans = [exact_duplicates]
    n_pieces = 0
    for eighths in (3, 7, 8):
        anchoring = _AnchorSplitter(min_length, max(min_length * eighths // 8, 1))
        pieces, count = materialize_and_sum(_shared_pieces(texts, anchoring), F.lit(1))
        n_pieces += count
        hot_anchors = (
            pieces.groupBy("anchor").count().filter(F.col("count") > max_anchor_pieces)
        )
        hot_anchors, n_hot_anchors = materialize_and_sum(
            hot_anchors.select("anchor"), F.lit(1)
        )
        if not n_hot_anchors:
            pieces_to_index.append(pieces)
            break
        hot_anchors = SizeAwareLookup(hot_anchors, ["anchor"])
        pieces_to_index.append(hot_anchors.join(pieces, "anti"))
        hot_pieces = store(hot_anchors.join(pieces, "semi"))
        earliest = hot_pieces.groupBy("anchor", "bytes").agg(
            F.min(F.struct(*_POSITION_COLUMNS)).alias("place")
        )
        texts = store(earliest.select("anchor", "place.*", "bytes"))
        hot_spans = hot_pieces.selectExpr(
            "key", "start", "start + length(bytes) AS end"
        )
        duplicate_spans.append(hot_spans.join(texts, ["key", "start"], "anti"))
    else:
        # The final anchors cover whole windows, so deduplication has left one piece per anchor.
        pieces_to_index.append(texts)

    shard_id = F.pmod(F.xxhash64("anchor"), n_pieces // _SHARD_PIECES + 1)
    shards = reduce(DataFrame.unionByName, pieces_to_index).select(
        shard_id.alias("shard"), *_POSITION_COLUMNS, "bytes"
    )
    shard_spans = shards.groupBy("shard").applyInArrow(
        lambda pieces: _mark_shard(pieces, min_length),
        "key binary, start long, end long",
    )
    return reduce(DataFrame.unionByName, duplicate_spans, shard_spans)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(left["end"] < right["start"], F.lit(True))

    first_spans = F.filter(spans, lambda span, i: has_gap(F.get(spans, i - 1), span))
    last_spans = F.filter(spans, lambda span, i: has_gap(span, F.get(spans, i + 1)))
    return F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def mark_repeats(
    docs: DataFrame,
    min_length: int = 100,
    max_anchor_pieces: int = 4096,
    name: str = "repeats",
) -> DataFrame:
    """Add a column of spans covering the `min_length`-byte substrings that also occur earlier.

    Spans are sorted, merged pairs of `start` and exclusive `end` offsets in UTF-8 bytes. An earlier
    occurrence starts in a document with a smaller `doc_id` or at a lower offset in the same one;
    matches never cross document boundaries. Anchors with more than `max_anchor_pieces` pieces are
    split to reduce skew, which never changes the result.

    Null or short texts have no spans. Null ids sort last, and different texts with the same id are
    ordered by a digest. Rows with the same id and text count as one document and all get its spans.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    texts = docs.select(
        F.isnull("doc_id").alias("anonymous"),
        F.col("doc_id").cast("long"),
        document_key().alias("key"),
        F.lit(0).cast("long").alias("start"),
        to_utf8("text").alias("bytes"),
    )
    raw_spans = (
        _find_repeated_spans(texts, min_length, max_anchor_pieces)
        .repartition("key")
        .groupBy("key")
    )
    raw_spans = raw_spans.agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("marks")
    )
    spans = store(raw_spans.select("key", _merge_spans(F.col("marks")).alias(name)))
    return join_columns(docs, document_key(), spans).withColumn(
        name, F.coalesce(name, F.array())
    )


def _segments_outside_spans(text: Column | str, spans: Column) -> Column:
    """Return the text segments outside the spans. Boundaries may split a multi-byte character."""
    starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start"], F.length(to_utf8(text)).cast("long"))

    def extract_segments(data: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    return let(to_utf8(text), extract_segments)


def bytes_outside_spans(text: Column | str, spans: Column) -> Column:
    """Return exactly the bytes of `text` that fall outside `spans`."""
    return F.array_join(_segments_outside_spans(text, spans), "").cast("binary")


def remove_repeats(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Remove the spans found by `mark_repeats` from `text`, along with any characters they split.

    Documents that become empty are dropped. Documents without spans are unchanged, even if empty.
    """

    def trim_partial_chars(segment: Column) -> Column:
        trimmed = F.btrim(
            F.make_valid_utf8(segment), F.lit("\N{REPLACEMENT CHARACTER}")
        )
        return F.when(F.is_valid_utf8(segment), segment).otherwise(trimmed)

    spans_col = unique_column_name(docs, "_repeats")
    has_no_repeats = F.size(spans_col) == 0
    remaining_text = F.array_join(
        F.transform(
            _segments_outside_spans("text", F.col(spans_col)), trim_partial_chars
        ),
        "",
    )
    text = F.when(has_no_repeats, F.col("text")).otherwise(remaining_text)
    deduplicated = expand_struct(
        mark_repeats(docs, min_length, name=spans_col), F.struct(text.alias("text"))
    )
    return deduplicated.filter(has_no_repeats | (F.col("text") != "")).drop(spans_col)
