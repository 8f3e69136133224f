"""Licence detection by hashing canonical text.

Copies of a licence differ in case, punctuation, layout, copyright lines and spelling. Text is
normalized along the lines of the SPDX matching guidelines, then joined to a catalogue of known texts
on its digest. Changing a word changes the digest, so matches are exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.llm.frames import join_columns, document_key, expand_struct
from gustline.llm.text import null_to_empty
from gustline.operators.skew import SizeAwareLookup

# Maps spellings that licences use interchangeably to a canonical form.
_SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "whilst": "while",
}
# Matches a copyright notice, but not a wrapped line that happens to start with "copyright".
_COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\r\n(©]*+"
    r"(?:copyright[ \t:]*+(?:\(c\)|©|[0-9\[<{])|©|\(c\)[ \t]*+[0-9]{4}).*+"
    r"(?:[^\p{L}\p{N}]++all rights reserved)?"
)
_SEPARATORS = r"[^\p{L}\p{N}]+"


def _strip_copyright(text: Column | str) -> Column:
    normalized = F.replace(F.lower(null_to_empty(text)), F.lit("&"), F.lit(" and "))
    return F.regexp_replace(normalized, _COPYRIGHT_LINE, "")


def _normalize_words(text: Column) -> Column:
    """Normalize spellings and concatenate the words so that hyphens and line breaks are ignored."""
    spelling_map = F.create_map(
        *[F.lit(word) for pair in _SPELLING_VARIANTS.items() for word in pair]
    )
    normalized = F.transform(
        F.split(text, _SEPARATORS),
        lambda word: F.when(
            word.isin(*_SPELLING_VARIANTS), spelling_map[word]
        ).otherwise(word),
    )
    return F.array_join(normalized, "")


def canonicalize(text: Column | str) -> Column:
    """Normalize text so that copies of the same licence compare equal."""
    return _normalize_words(_strip_copyright(text))


def _digests(docs: DataFrame) -> DataFrame:
    """Hash each full text, paragraph and line, skipping those that span their entire parent."""
    paragraphs = F.transform(
        F.split(_strip_copyright("text"), r"\n[^\p{L}\p{N}\n]*+\n"),
        lambda paragraph: F.array_remove(
            F.transform(F.split(paragraph, "\n"), _normalize_words), ""
        ),
    )
    paragraphs = F.filter(paragraphs, lambda lines: F.size(lines) > 0)
    keyed_docs = docs.select(document_key().alias("key"), "text")
    keyed_docs = expand_struct(keyed_docs, F.struct(paragraphs.alias("paragraphs")))

    def hash_segments(scope: str, texts: Column, min_segments: int) -> Column:
        digests = F.transform(
            texts,
            lambda text: F.struct(
                F.lit(scope).alias("scope"), F.sha2(text, 256).alias("sha")
            ),
        )
        return F.when(F.size(texts) >= min_segments, digests).otherwise(F.array())

    full_text = F.array(F.array_join(F.flatten("paragraphs"), ""))
    all_digests = F.concat(
        hash_segments("text", full_text, 1),
        hash_segments(
            "paragraph",
            F.transform("paragraphs", lambda lines: F.array_join(lines, "")),
            2,
        ),
        F.flatten(
            F.transform("paragraphs", lambda lines: hash_segments("line", lines, 2))
        ),
    )
    return keyed_docs.select("key", F.inline(all_digests))


def _find_catalogue_matches(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    lookup = catalogue.select("license_id", canonicalize("text").alias("text"))
    lookup = lookup.filter("license_id IS NOT NULL AND text != ''")
    lookup = lookup.select("license_id", F.sha2("text", 256).alias("sha")).distinct()
    return SizeAwareLookup(lookup, ["sha"]).join(_digests(docs))


def scan_licenses(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Match each document against a catalogue of `license_id` and `text`.

    Adds `text_license` (the id matching the full text, or null), `licenses` (the sorted ids matching
    the full text or any complete paragraph or line) and `has_license`.

    A document or catalogue text that is null, empty or only a copyright line never matches. If the
    catalogue maps one text to several ids, `licenses` contains all of them and `text_license` is the
    lowest. Returns one row per input row, regardless of its id.
    """
    is_full_text = F.col("scope") == "text"
    matches = _find_catalogue_matches(docs, catalogue).groupBy("key")
    matches = matches.agg(
        F.min(F.when(is_full_text, F.col("license_id"))).alias("text_license"),
        F.array_sort(F.collect_set("license_id")).alias("licenses"),
    )
    output_columns = {
        "licenses": F.coalesce("licenses", F.array()),
        "has_license": F.col("licenses").isNotNull(),
    }
    return join_columns(docs, document_key(), matches, sparse=True).withColumns(
        output_columns
    )
