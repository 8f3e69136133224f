"""Corpus queries over a folder that stores each input table as `<name>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm import decontamination, jaccard, licenses, mixing, quality, substrings
from gustline.llm.language import LanguageProfiles
from gustline.llm.license_catalogue import known_licenses
from gustline.llm.text import to_utf8
from gustline.llm.toxicity import fit_toxicity, score_toxicity
from gustline.session import configure

SOURCE_WEIGHTS = mixing.cyclic_weights((1, 2, 3))


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{folder}/{table_name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _training_labels(
    spark: SparkSession, folder: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, folder, "labels").filter(~held_out)
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _prediction_columns(held_out: Column, threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return ["doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")]


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that match 13 tokens of a benchmark item with at most 3 substitutions."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    flagged = decontamination.flag_contaminated(docs, benchmark)
    return flagged.select("doc_id", "contaminated", "n_overlaps", "matched_tokens")


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document after removing 100-byte substrings seen earlier in the corpus."""
    marked = substrings.mark_repeats(read_table(spark, folder, "documents"))
    n_bytes = F.length(to_utf8("text")).cast("long")
    return marked.withColumn(
        "kept", substrings.bytes_outside_spans("text", F.col("repeats"))
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect known licences that match a whole document or one of its paragraphs or lines."""
    scanned = licenses.scan_licenses(
        read_table(spark, folder, "documents"), known_licenses(spark)
    )
    return scanned.select("doc_id", "has_license", "text_license", "licenses")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality with a rule ensemble, holding out one fifth of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(0, 5)
    rules = quality.fit_quality(
        docs, _training_labels(spark, folder, "quality", held_out)
    )
    return quality.score_quality(docs, rules).select(
        *_prediction_columns(held_out, 0.3)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document toxicity with a neural network, holding out one third of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, 3)
    model = fit_toxicity(docs, _training_labels(spark, folder, "toxic", held_out))
    return score_toxicity(docs, model).select(*_prediction_columns(held_out, 0.7))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan how many words to sample per document for a corpus-sized mix of at most 3 epochs."""
    mix_plan = mixing.plan_mix(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "repetitions"
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 on 5-word shingles."""
    clusters = jaccard.similarity_classes(read_table(spark, folder, "documents"))
    return clusters.select("doc_id", "n_shingles", "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's language with profiles fitted on a two-thirds training split."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, 3)
    predictions = LanguageProfiles.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
