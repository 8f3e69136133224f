"""Small test corpora. All texts are synthetic."""

import io
import random
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Input column names that could collide with the operators' internal columns, with case variants.
CLASHING_COLUMNS = [
    "key",
    "_key",
    "_KEY_",
    "tokens",
    "_fields",
    "start",
    "node",
    "rank",
    "_rank",
    "a.b",
]


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"z{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents(spark, rows, schema: str = "doc_id long, text string") -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(2)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit("mine") for name in CLASHING_COLUMNS})


def preserves_clashing_columns(rows) -> bool:
    return bool(rows) and all(
        row[name] == "mine" for row in rows for name in CLASHING_COLUMNS
    )


def sorted_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def plan_matches(rows: DataFrame, pattern: str) -> bool:
    with redirect_stdout(io.StringIO()) as plan:
        rows.explain()
    return re.search(pattern, plan.getvalue()) is not None
