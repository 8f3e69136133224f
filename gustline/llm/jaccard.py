"""Exact Jaccard similarity self-join of documents over word shingles.

1. Identical texts are deduplicated into one *node*, and nodes are hash-partitioned into batches of
   a few megabytes.
2. Shingle frequencies are counted across the corpus. Each batch shuffles each distinct shingle once,
   in one packed block per counting shard, and gets back only those that occur in multiple nodes.
3. `PrefixScheme` generates signatures for each node. Most nodes have too many unique shingles to
   need any.
4. Nodes that share a signature are compared: first with the hub (most central node) of their
   buckets, which connects a near-duplicate cluster in linear time, then with all nodes in other
   connected components.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.llm.arrays import (
    run_start_mask,
    hash_strings,
    lengths_to_offsets,
    pack_binary,
    splitmix64_finalize,
    unpack_binary,
)
from gustline.llm.components import connected_components
from gustline.llm.frames import (
    join_columns,
    digest,
    document_key,
    unique_column_name,
    store,
    materialize_and_sum,
    expand_struct,
)
from gustline.llm.signatures import PrefixScheme
from gustline.llm.text import has_words, null_to_empty

_BATCH_BYTES = 4 * 2**20
_HUBS_PER_NODE = 2
_BLOCKS_SCHEMA = "batch long, shard long, hashes binary, values binary"
_NODES_SCHEMA = "key binary, size long, shingles array<long>, signatures array<long>, limits array<long>"


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of `length` words."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().dictionary_encode()
    word_ids = words.indices.to_numpy()
    non_empty = (pc.binary_length(words.dictionary).to_numpy() > 0)[word_ids]
    text_indices = pc.list_parent_indices(word_lists).to_numpy()[non_empty]

    # Zero-pad each text so that one with fewer than `length` words still yields a single shingle.
    word_counts = np.bincount(text_indices, minlength=len(texts))
    starts = lengths_to_offsets(word_counts + length)
    padded = np.zeros(starts[-1] + length, np.uint64)
    padded[np.arange(len(text_indices)) + text_indices * length] = hash_strings(
        words.dictionary
    )[word_ids[non_empty]]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(length):
        hashes *= 0x9E3779B97F4A7C15
        hashes += padded[offset : offset + len(hashes)]
    hashes = splitmix64_finalize(hashes)
    ends = starts[:-1] + np.maximum(word_counts - length + 1, word_counts > 0)
    sorted_hashes = (
        np.sort(hashes[start:end]) for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [values[run_start_mask(values)] for values in sorted_hashes]


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    offsets = lengths_to_offsets([len(array) for array in arrays]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays).view(np.int64))


@dataclass(frozen=True)
class _SignatureBuilder:
    """The three stages that convert batches of texts into nodes with signatures.

    Shingle counts are keyed by shard plus 32 more bits of the hash. Key collisions inflate a
    shingle's frequency equally for every node, so at worst they add a candidate pair.
    """

    length: int
    scheme: PrefixScheme
    shards: int

    def _sets(self, texts: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
        sets = shingle_sets(texts["text"].combine_chunks(), self.length)
        hashes = np.concatenate(sets)
        return sets, ((hashes >> 32) * self.shards >> 32 << 32) | (hashes & 0xFFFFFFFF)

    def count(self, texts: pa.Table) -> pa.Table:
        """Count the shingles in a batch and pack the counts into one block per shard."""
        shingle_keys, counts = np.unique(self._sets(texts)[1], return_counts=True)
        shards = (shingle_keys >> 32).astype(np.int64)
        offsets = np.append(np.flatnonzero(run_start_mask(shards)), len(shards))
        return pa.table(
            {
                "batch": pa.repeat(texts["batch"][0], len(offsets) - 1),
                "shard": shards[offsets[:-1]],
                "hashes": pack_binary(shingle_keys.astype(np.uint32), offsets),
                "values": pack_binary(counts.astype(np.uint32), offsets),
            }
        )

    def answer(self, blocks: pa.Table) -> pa.Table:
        """Filter a shard's blocks to shingles found in multiple nodes, with their log2 frequency."""
        hashes, offsets = unpack_binary(blocks["hashes"], np.uint32)
        _, inverse = np.unique(hashes, return_inverse=True)
        totals = np.bincount(inverse, unpack_binary(blocks["values"], np.uint32)[0])[
            inverse
        ]
        shared_indices = np.flatnonzero(totals > 1)
        offsets = np.searchsorted(shared_indices, offsets)
        frequencies = {
            "batch": blocks["batch"],
            "shard": blocks["shard"],
            "hashes": pack_binary(hashes[shared_indices], offsets),
            "values": pack_binary(
                np.log2(totals[shared_indices]).astype(np.uint8), offsets
            ),
        }
        return pa.table(frequencies).filter(np.diff(offsets) > 0)

    def sign(self, texts: pa.Table, frequencies: pa.Table) -> pa.Table:
        """Compute signatures for a batch's nodes, dropping the shingles of nodes that have none."""
        frequencies = frequencies.sort_by("shard")
        hashes, offsets = unpack_binary(frequencies["hashes"], np.uint32)
        shards = (
            frequencies["shard"].to_numpy().astype(np.uint64).repeat(np.diff(offsets))
        )
        sets, shingle_keys = self._sets(texts)
        positions = (
            pc.index_in(shingle_keys, pa.array(shards << 32 | hashes))
            .fill_null(-1)
            .to_numpy()
        )
        levels = np.append(
            unpack_binary(frequencies["values"], np.uint8)[0], np.uint8(0)
        )[positions]

        sizes = [len(shingles) for shingles in sets]
        results = map(self.scheme.sign, sets, np.split(levels, np.cumsum(sizes)))
        signatures, limits = zip(*results)
        candidate_sets = [
            shingles if len(sigs) else sigs for shingles, sigs in zip(sets, signatures)
        ]
        list_columns = {
            "shingles": candidate_sets,
            "signatures": signatures,
            "limits": limits,
        }
        list_columns = {
            name: _to_list_array(arrays) for name, arrays in list_columns.items()
        }
        return pa.table({"key": texts["key"], "size": sizes, **list_columns})


def _build_signature_nodes(
    docs: DataFrame, length: int, scheme: PrefixScheme
) -> DataFrame:
    texts = docs.select(null_to_empty("text").alias("text")).distinct()
    texts = texts.select(digest(F.col("text")).alias("key"), "text")
    texts, n_bytes = materialize_and_sum(
        texts, F.octet_length("text") + F.length("key")
    )
    builder = _SignatureBuilder(length, scheme, shards=n_bytes // _BATCH_BYTES + 1)

    def group_by_batch():
        return texts.withColumn(
            "batch", F.pmod(F.xxhash64("key"), builder.shards)
        ).groupBy("batch")

    counts = group_by_batch().applyInArrow(
        lambda batch: builder.count(batch), _BLOCKS_SCHEMA
    )
    frequencies = store(
        counts.groupBy("shard").applyInArrow(
            lambda blocks: builder.answer(blocks), _BLOCKS_SCHEMA
        )
    )
    nodes = group_by_batch().cogroup(frequencies.groupBy("batch"))
    nodes = nodes.applyInArrow(
        lambda batch, blocks: builder.sign(batch, blocks), _NODES_SCHEMA
    )
    return store(nodes.withColumn("node", F.monotonically_increasing_id()))


def _hub_pairs(entries: DataFrame) -> DataFrame:
    """Pair each node with its most frequent bucket hubs. A hub has the largest `limit - size`."""
    hub = F.max(F.struct(F.expr("limit - size"), "node", "size", "limit")).alias("hub")
    hubs = entries.groupBy("signature").agg(hub, F.count("*").alias("members"))
    hubs = store(hubs.filter("members > 1 AND hub.limit >= hub.size").drop("members"))
    candidates = entries.join(hubs, "signature")
    candidates = candidates.filter(
        "node != hub.node AND size <= hub.limit AND hub.size <= limit"
    )
    pairs = candidates.groupBy(
        F.col("hub.node").alias("left"), F.col("node").alias("right")
    ).count()
    rank = F.row_number().over(
        Window.partitionBy("right").orderBy(F.desc("count"), "left")
    )
    return pairs.select("left", "right", rank.alias("rank")).filter(
        f"rank <= {_HUBS_PER_NODE}"
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = rows.join(components, "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _cross_component_pairs(entries: DataFrame) -> DataFrame:
    """Return all candidate pairs whose `component` differs, with the smaller set on the left.

    Components are joined before their members, so pairs within a component are never generated.
    """
    bounds = entries.groupBy("signature", "component").agg(
        F.min("size").alias("size"),
        F.max("limit").alias("limit"),
        F.max(F.expr("limit >= size")).alias("can_be_left"),
    )
    bounds = store(bounds)

    def add_left_prefix(rows: DataFrame) -> DataFrame:
        return rows.withColumnsRenamed(
            {name: f"left_{name}" for name in rows.columns[1:]}
        )

    size_filter = "left_size <= limit AND size <= left_limit"
    component_pairs = add_left_prefix(bounds.filter("can_be_left")).join(
        bounds, "signature"
    )
    component_pairs = component_pairs.filter(
        f"left_component != component AND {size_filter}"
    )
    right_nodes = entries.join(
        component_pairs.select("signature", "component", "left_component"),
        ["signature", "component"],
    )
    left_nodes = entries.filter("limit >= size").select(
        "signature", "component", "node", "size", "limit"
    )
    pairs = add_left_prefix(left_nodes).join(
        right_nodes, ["signature", "left_component"]
    )
    pairs = pairs.filter(
        f"{size_filter} AND (left_size < size OR left_size = size AND left_node < node)"
    )
    return pairs.selectExpr("left_node AS left", "node AS right").distinct()


def _verified(pairs: DataFrame, nodes: DataFrame, threshold: Fraction) -> DataFrame:
    sets = nodes.filter("size(shingles) > 0")
    # Join the left (hub) side last, so that its input size reflects the work it has to do.
    for side in ("right", "left"):
        pairs = pairs.join(
            sets.selectExpr(f"node AS {side}", f"shingles AS {side}_set"), side
        )
    intersection_size = F.size(F.array_intersect("left_set", "right_set")).cast("long")
    union_size = F.size("left_set") - intersection_size + F.size("right_set")
    pairs = expand_struct(
        pairs, F.struct(intersection_size.alias("shared"), union_size.alias("either"))
    )
    matches = pairs.filter(
        f"shared * {threshold.denominator} >= either * {threshold.numerator}"
    )
    return matches.selectExpr("left", "right", "shared / either AS similarity")


def _build_prefix_scheme(length: int, threshold: float) -> PrefixScheme:
    if length < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle has at least one word, and a threshold lies in (0, 1]"
        )
    return PrefixScheme(Fraction(threshold).limit_denominator(10**6))


def _explode_signatures(nodes: DataFrame) -> DataFrame:
    exploded = F.inline(F.arrays_zip("signatures", "limits")).alias(
        "signature", "limit"
    )
    return nodes.select(exploded, "node", "size")


def _cluster_distinct_texts(
    docs: DataFrame, length: int, threshold: float
) -> DataFrame:
    """Return each distinct text's digest (`key`), shingle count (`size`) and `component`."""
    scheme = _build_prefix_scheme(length, threshold)
    nodes = _build_signature_nodes(docs, length, scheme)
    entries = _explode_signatures(nodes)
    hub_components = connected_components(
        _verified(_hub_pairs(entries), nodes, scheme.threshold)
    )
    pairs = _cross_component_pairs(store(_with_component(entries, hub_components)))
    links = _verified(pairs, nodes, scheme.threshold).select("left", "right")
    components = connected_components(
        links.union(hub_components.select("node", "component"))
    )
    return store(
        _with_component(nodes.select("key", "size", "node"), components).drop("node")
    )


def _first_row_per_digest(docs: DataFrame) -> DataFrame:
    """Return each text digest's lowest `doc_id` (nulls last) and its document key as `first`."""
    first_row = F.min(
        F.struct(F.isnull("doc_id"), "doc_id", document_key().alias("key"))
    )
    return docs.groupBy(digest(F.col("text")).alias("key")).agg(
        first_row.alias("first")
    )


def _select_representatives(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    members = _first_row_per_digest(docs).join(clusters, "key")
    return store(members.groupBy("component").agg(F.min("first").alias("first")))


def similarity_classes(
    docs: DataFrame, length: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the lowest `doc_id` in the row's connected component.

    Text is ASCII-lowercased and split on ASCII whitespace. Two rows are linked if the Jaccard
    similarity of their shingles of `length` words is at least `threshold`. A shorter text forms a
    single shingle. Shingles are compared by their 64-bit hashes.

    A text that is null or has no words is never linked and keeps its own id. Linking uses only the
    text, so duplicate ids are allowed. `component_id` is null only if every member's id is null.
    """
    clusters = _cluster_distinct_texts(docs, length, threshold)
    lookup = clusters.join(_select_representatives(docs, clusters), "component")
    lookup = lookup.selectExpr(
        "key", "size AS n_shingles", "first.doc_id AS component_id"
    )
    component_id = F.expr("if(n_shingles > 0, component_id, doc_id)")
    return join_columns(docs, digest(F.col("text")), lookup).withColumn(
        "component_id", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, length: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the row with the lowest `doc_id` in each `similarity_classes` component, unchanged.

    Ties are broken by the lowest row digest. Rows without words are deduplicated only when both id
    and text match.
    """
    key_col, flag_col, rank_col = (
        unique_column_name(docs, name) for name in ("_key", "_leads", "_rank")
    )
    representatives = _select_representatives(
        docs, _cluster_distinct_texts(docs, length, threshold)
    )
    representatives = representatives.select(
        F.col("first.key").alias(key_col), F.lit(True).alias(flag_col)
    )
    tiebreaker = F.xxhash64(F.struct("*").dropFields("text").cast("string"))
    rows = docs.select("*", document_key().alias(key_col), tiebreaker.alias(rank_col))
    rows = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    )
    rows = rows.filter(F.col(rank_col) == 1).join(representatives, key_col, "left")
    return rows.filter(F.col(flag_col).isNotNull() | ~has_words("text")).drop(
        key_col, flag_col, rank_col
    )


def _find_all_links(
    docs: DataFrame, length: int, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes and all node pairs that meet the similarity threshold."""
    scheme = _build_prefix_scheme(length, threshold)
    nodes = _build_signature_nodes(docs, length, scheme)
    pairs = _cross_component_pairs(
        _explode_signatures(nodes).withColumn("component", F.col("node"))
    )
    return nodes, _verified(pairs, nodes, scheme.threshold)


def similar_pairs(
    docs: DataFrame, length: int = 5, threshold: float = 0.75
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and the input rows with `representative_id` added.

    Each text is represented by its lowest `doc_id`. Each pair appears once, with `doc_id`,
    `other_id` and `similarity`. The output is quadratic in the size of a near-duplicate cluster, so
    prefer `similarity_classes` when cluster membership is enough.
    """
    nodes, links = _find_all_links(docs, length, threshold)
    texts = store(
        _first_row_per_digest(docs).selectExpr(
            "key", "first.doc_id AS representative_id"
        )
    )
    for side, id_col in (("left", "doc_id"), ("right", "other_id")):
        ids = nodes.join(texts, "key").selectExpr(
            f"node AS {side}", f"representative_id AS {id_col}"
        )
        links = links.join(ids, side)
    members = join_columns(docs, digest(F.col("text")), texts)
    return links.select("doc_id", "other_id", "similarity"), members


def count_links(docs: DataFrame, length: int = 5, threshold: float = 0.75) -> DataFrame:
    """Add `n_links`, the number of other rows linked to each row as in `similarity_classes`.

    Exact duplicates are counted without generating pairs; near-duplicates cost as much as in
    `similar_pairs`. A text that is null or has no words gets 0. Ids are ignored, so duplicate rows
    also link to each other.
    """
    nodes, links = _find_all_links(docs, length, threshold)
    text_counts = docs.groupBy(digest(F.col("text")).alias("key")).agg(
        F.count("*").alias("copies")
    )
    texts = store(nodes.select("key", "node", "size").join(text_counts, "key"))
    directed_links = links.selectExpr(
        "stack(2, left, right, right, left) AS (node, other)"
    )
    directed_links = directed_links.join(
        texts.selectExpr("node AS other", "copies"), "other"
    )
    neighbour_counts = directed_links.groupBy("node").agg(
        F.sum("copies").alias("partners")
    )
    link_counts = texts.join(neighbour_counts, "node", "left").selectExpr(
        "key", "if(size > 0, copies - 1 + coalesce(partners, 0), 0) AS n_links"
    )
    return join_columns(docs, digest(F.col("text")), store(link_counts))
