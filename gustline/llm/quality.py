"""Quality classifier based on a small ensemble of weighted rules over text statistics.

The rules are fitted on a size-limited sample. Features and rules are native column expressions, so
scoring a corpus takes a single scan with no shuffle or Python UDF.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.llm.frames import unique_column_name, expand_struct
from gustline.llm.labelled import labelled_sample
from gustline.llm.rules import RuleEnsemble
from gustline.llm.text import null_to_empty, words


def text_statistics(text: Column | str) -> Column:
    """Return a struct of language-agnostic features. Ratios with a zero denominator are 0."""
    text = null_to_empty(text)
    all_words = words(text)
    lines = F.array_remove(F.split(text, "\n"), "")
    n_chars = F.length(text)
    n_words = F.size(all_words)
    n_lines = F.size(lines)

    def ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / F.greatest(denominator, F.lit(1))

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    features = {
        "words": n_words,
        "chars_per_word": ratio(n_chars, n_words),
        "words_per_line": ratio(n_words, n_lines),
        "repeated_word_share": ratio(
            n_words - F.size(F.array_distinct(all_words)), n_words
        ),
        "repeated_line_share": ratio(
            n_lines - F.size(F.array_distinct(lines)), n_lines
        ),
        "upper_case_share": ratio(count_matches(r"\p{Lu}"), n_chars),
        "digit_share": ratio(count_matches(r"\p{Nd}"), n_chars),
        "symbols_per_word": ratio(count_matches(r"[\p{S}#%&*@_\\]"), n_words),
        "stops_per_word": ratio(count_matches(r"[.!?。]"), n_words),
        "finished_line_share": ratio(count_matches(r"(?m)[.!?。][\"')]?$"), n_lines),
    }
    return F.struct(
        *[value.cast("double").alias(name) for name, value in features.items()]
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 5_000,
    max_bytes: int = 2**30,
    penalty: float = 1e-3,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble on `labels` (`doc_id`, `label`), where 1 means high quality.

    `labelled_sample` selects at most `max_rows` documents and `max_bytes` of text per label. Only
    their statistics are collected to the driver.
    """
    sample = labelled_sample(docs, labels, max_rows, max_bytes, seed)
    table = (
        expand_struct(sample, text_statistics("text"))
        .drop("text")
        .toArrow()
        .sort_by("draw")
    )
    features = {
        name: table[name].to_numpy()
        for name in table.drop(["draw", "label"]).column_names
    }
    return RuleEnsemble.fit(
        features, table["label"].to_numpy(), penalty=penalty, seed=seed
    )


def score_quality(docs: DataFrame, rules: RuleEnsemble) -> DataFrame:
    """Add a `score` in [0, 1] using only each row's text. Null text is treated as empty."""
    features_col = unique_column_name(docs, "_statistics")
    with_features = expand_struct(
        docs, F.struct(text_statistics("text").alias(features_col))
    )
    return with_features.withColumn(
        "score", rules.probability(F.col(features_col))
    ).drop(features_col)
