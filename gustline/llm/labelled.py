"""Size-limited sampling of labelled documents for training classifiers."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.frames import digest, store
from gustline.llm.text import null_to_empty


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> DataFrame:
    """Sample distinct (`text`, `label`) pairs, up to `max_rows` and `max_bytes` per label.

    `labels` has columns `doc_id` and `label`. Null ids and labels other than 0 and 1 are ignored,
    and null text is treated as empty. A text with both labels is an example of both classes. Sort by
    `draw` for a deterministic order.
    """
    labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        "doc_id IS NOT NULL"
    )
    negatives, positives = (
        labels.filter(F.col("label") == label)
        .distinct()
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
        .limit(max_rows)
        for label in (0, 1)
    )
    sample = docs.select("doc_id", null_to_empty("text").alias("text"))
    sample = sample.join(F.broadcast(negatives.union(positives)), "doc_id").select(
        "text", "label"
    )
    sample_hash = digest(F.concat_ws(":", F.lit(seed), "label", "text"))
    sample = store(
        sample.distinct().withColumns(
            {"draw": sample_hash, "size": F.octet_length("text")}
        )
    )

    sample = sample.filter(F.col("size") <= max_bytes)
    within_budget = F.lit(False)
    for label in (0, 1):
        has_label = F.col("label") == label
        candidates = (
            sample.filter(has_label)
            .select("draw", "size")
            .orderBy("draw")
            .take(max_rows)
        )
        if n_selected := sum(
            total <= max_bytes for total in accumulate(row.size for row in candidates)
        ):
            within_budget |= has_label & (
                F.col("draw") <= F.lit(candidates[n_selected - 1].draw)
            )
    return sample.filter(within_budget).drop("size")
