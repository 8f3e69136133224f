"""Column expressions for text processing. All of them treat null text as an empty string."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD = r"[^\x20\x09-\x0D]+"
# Kana and ideographs are written without spaces, so each character is a token.
_CJK_RANGES = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_TOKEN_CHARACTER = rf"[\p{{L}}\p{{N}}\p{{M}}&&[^{_CJK_RANGES}]]"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def to_utf8(text: Column | str) -> Column:
    return null_to_empty(text).cast("binary")


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(_WORD), 0)


def has_words(text: Column | str) -> Column:
    return null_to_empty(text).rlike(_WORD)


def word_count(text: Column | str) -> Column:
    return F.size(words(text)).cast("long")


def tokenize(text: Column | str, max_chars: int | None = None) -> Column:
    """Split text into lowercase alphanumeric tokens, ignoring whitespace and punctuation.

    Runs longer than `max_chars` are split into multiple tokens.
    """
    quantifier = f"{{1,{max_chars}}}" if max_chars else "+"
    pattern = f"{_TOKEN_CHARACTER}{quantifier}|[{_CJK_RANGES}]"
    return F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once instead of per element inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
