import random

import pytest
from pyspark.sql import functions as F

from gustline.llm import winnowing
from gustline.llm.text import tokenize
from gustline.llm.winnowing import BASE, MODULUS, fingerprint
from tests.llm import corpus
from tests.llm.corpus import make_documents, random_text


def brute_force_fingerprints(
    values: list[int], ngram_size: int, window_size: int
) -> list[tuple[int, int]]:
    if not values:
        return []
    values, rolling_hash, hashes = values + [0] * (ngram_size - len(values)), 0, []
    for i, value in enumerate(values):
        outgoing_term = (
            values[i - ngram_size] * BASE**ngram_size if i >= ngram_size else 0
        )
        hashes.append(
            rolling_hash := (rolling_hash * BASE + value - outgoing_term) % MODULUS
        )
    hashes = hashes[ngram_size - 1 :]
    starts = range(max(len(hashes) - window_size + 1, 1))
    windows = [range(len(hashes))[start : start + window_size] for start in starts]
    selected_positions = {
        min(reversed(positions), key=hashes.__getitem__) for positions in windows
    }
    return [(hashes[position], position) for position in sorted(selected_positions)]


@pytest.mark.parametrize("gram, window", [(3, 8), (1, 5), (4, 1)])
def test_fingerprints_match_rolling_hash_with_rightmost_tie_break(spark, gram, window):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("ab", k=n)) for n in range(60)] + [
        "a " * 30,
        random_text(0, 60_000),
    ]
    docs = make_documents(spark, enumerate([*texts, None, "?!"]))
    docs = docs.withColumn(
        "values", F.transform(tokenize("text"), lambda token: F.xxhash64(token))
    )
    for row in winnowing.with_fingerprints(docs, gram, window).collect():
        assert list(map(tuple, row.fingerprint)) == brute_force_fingerprints(
            row["values"], gram, window
        )


def test_ten_shared_tokens_always_match_at_correct_offset(spark):
    passages = {n: random_text(n, 10) for n in range(1, 200)}
    pairs = [
        (n, f"{random_text(n + 900, n)} {p} x y", f"z, {p.upper()}")
        for n, p in passages.items()
    ]
    result = make_documents(spark, pairs, "n int, left string, right string").select(
        "n", winnowing.find_matches(fingerprint("left"), fingerprint("right"))
    )
    for n, matches in result.collect():
        assert {match.position - match.other_position for match in matches} == {n - 1}


def test_jaccard_similarity_reflects_text_overlap(spark):
    a, b, c = (random_text(seed, 3000) for seed in range(3))
    pairs = [
        (a, a.upper()),
        (f"{a} {b}", f"{a} {c}"),
        (a, b),
        (a, None),
        (None, ""),
        ("語言", "語 言"),
    ]
    similarity = winnowing.jaccard_similarity(fingerprint("left"), fingerprint("right"))
    rows = (
        make_documents(spark, pairs, "left string, right string")
        .select(similarity)
        .collect()
    )
    assert [row[0] for row in rows] == [1, pytest.approx(1 / 3, abs=0.03), 0, 0, 1, 1]


def test_handles_edge_case_rows_without_shuffle_or_python_udf(spark):
    docs = corpus.with_clashing_columns(
        make_documents(spark, [(None, "a b"), (None, "a b"), (1, None)])
    )
    fingerprinted = winnowing.with_fingerprints(
        docs.withColumn("FINGERPRINT", F.lit(1))
    )
    rows = fingerprinted.withColumn(
        "fingerprint", winnowing.format_fingerprint(F.col("fingerprint"))
    ).collect()
    assert corpus.preserves_clashing_columns(rows)
    assert [row.fingerprint[-2:] for row in rows] == ["@0", "@0", ""]
    assert not corpus.plan_matches(fingerprinted, "Exchange|Python|Arrow")
    assert winnowing.with_fingerprints(make_documents(spark, [])).collect() == []
