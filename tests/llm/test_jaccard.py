import random
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pytest

from gustline.llm import jaccard, queries, sql
from gustline.llm.components import connected_components
from gustline.llm.signatures import PrefixScheme
from tests.llm import corpus
from tests.llm.corpus import make_documents, replace_random_words, random_text


def shingle_sets(rows, length: int) -> dict[int, set]:
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - length + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + length]) for start in starts}
    return shingles


def find_similar_pairs(
    shingles: dict[int, set], threshold: float
) -> dict[tuple, float]:
    pairs = combinations(sorted(doc_id for doc_id in shingles if shingles[doc_id]), 2)
    similarities = {
        (a, b): len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        for a, b in pairs
    }
    return {pair: value for pair, value in similarities.items() if value >= threshold}


def brute_force_clusters(rows, length: int, threshold: float) -> list[tuple]:
    shingles = shingle_sets(rows, length)
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for a, b in find_similar_pairs(shingles, threshold):
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = {
            doc_id: low if old_id == high else old_id
            for doc_id, old_id in component_ids.items()
        }
    return [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id])
        for doc_id in sorted(shingles)
    ]


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(1, 3), Fraction(1)])
def test_sets_at_threshold_always_share_a_signature(threshold):
    rng = np.random.default_rng(0)
    scheme = PrefixScheme(threshold)
    for _ in range(3000):
        union_size = int(2 ** rng.uniform(0, 8))
        overlap_size = -(-union_size * threshold.numerator // threshold.denominator)
        tokens = np.sort(rng.integers(0, 2**64, union_size, dtype=np.uint64))
        levels = rng.choice(rng.integers(1, 14, rng.integers(1, 5)), union_size).astype(
            np.uint8
        )
        # The worst-case pairs differ in their rarest tokens.
        order = (
            np.argsort(levels, kind="stable")
            if rng.random() < 0.5
            else rng.permutation(union_size)
        )
        sides = []
        for excluded in np.split(
            order[: union_size - overlap_size],
            [rng.integers(union_size - overlap_size + 1)],
        ):
            signatures = scheme.sign(
                np.delete(tokens, excluded), np.delete(levels, excluded)
            )
            sides.append((union_size - len(excluded), dict(zip(*signatures))))
        (size_a, a), (size_b, b) = sides
        assert any(a[key] >= size_b and b[key] >= size_a for key in a.keys() & b.keys())


def test_signatures_combine_frequent_tokens_and_use_rare_tokens_individually():
    tokens = np.sort(np.random.default_rng(0).integers(0, 2**64, 400, dtype=np.uint64))
    scheme = PrefixScheme(Fraction(3, 4))
    rare, frequent, unique = (
        scheme.sign(tokens, np.full(400, n, np.uint8))[0] for n in (1, 12, 0)
    )
    assert list(rare) == list(tokens[:101])
    assert len(frequent) > 101 and not set(frequent) & set(tokens)
    assert not len(unique)


@pytest.mark.parametrize("length, threshold", [(5, 0.75), (1, 0.5)])
def test_clusters_match_brute_force(spark, monkeypatch, length, threshold):
    monkeypatch.setattr(jaccard, "_BATCH_BYTES", 50_000)
    rng = random.Random(1)
    base = random_text(0, 120)
    long_text = random_text(1, 20_000)
    texts = [
        None,
        "",
        " \t\n",
        "One two",
        "one\x0bTWO ",
        "É a",
        "é a",
        "one\xa0two",
        base,
        base,
    ]
    texts += [replace_random_words(base, seed, rng.randrange(7)) for seed in range(60)]
    texts += [
        f"{random_text(2, 60)} {random_text(seed, rng.randrange(25))}"
        for seed in range(100, 150)
    ]
    texts += [
        " ".join(random_text(3, 400).split()[start : start + 70])
        for start in range(0, 330, 8)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(14))) for _ in range(120)]
    texts += [
        long_text,
        replace_random_words(long_text, 0, 500),
        replace_random_words(long_text, 1, 700),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    clusters = jaccard.similarity_classes(
        make_documents(spark, rows), length, threshold
    )
    assert sorted(map(tuple, clusters.drop("text").collect())) == brute_force_clusters(
        rows, length, threshold
    )


def test_similar_pairs_returns_all_edges_between_distinct_texts(spark):
    rows = [
        (n, replace_random_words(random_text(0, 150), n, 1 + n % 4)) for n in range(80)
    ]
    edges, members = jaccard.similar_pairs(
        make_documents(spark, [*rows, (99, rows[3][1]), (98, None)])
    )
    expected = find_similar_pairs(shingle_sets(rows, 5), 0.75)
    assert 500 < len(expected) < 2500
    assert sorted((tuple(sorted(row[:2])), row[2]) for row in edges.collect()) == [
        *expected.items()
    ]
    duplicates = members.filter("doc_id != representative_id").drop("text")
    assert list(map(tuple, duplicates.collect())) == [(99, 3)]


def test_link_counts_match_brute_force_with_duplicates_and_edge_cases(spark):
    texts = [
        replace_random_words(random_text(0, 150), n % 30, 1 + n % 30 % 4)
        for n in range(70)
    ]
    texts += [None, None, "", " ", "One two", "one TWO", random_text(1, 20_000)]
    edges = find_similar_pairs(shingle_sets(enumerate(texts), 5), 0.75)
    expected = [
        (text, sum(n in pair for pair in edges)) for n, text in enumerate(texts)
    ]
    docs = make_documents(
        spark, [(n % 3 or None, text) for n, text in enumerate(texts)]
    )
    link_counts = jaccard.count_links(corpus.with_clashing_columns(docs)).collect()
    actual = [(row.text, row.n_links) for row in link_counts]
    assert corpus.sorted_rows(actual) == corpus.sorted_rows(expected)
    assert len(
        {n_links for _, n_links in actual}
    ) > 5 and corpus.preserves_clashing_columns(link_counts)
    assert jaccard.count_links(make_documents(spark, [])).collect() == []


def test_large_near_duplicate_and_template_groups_need_few_comparisons(
    spark, monkeypatch
):
    pair_counts = []
    original_verified = jaccard._verified

    def spy_verified(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", spy_verified)
    texts = [replace_random_words(random_text(0, 200), seed, 2) for seed in range(3000)]
    texts += [
        f"{random_text(1, 80)} {random_text(seed, 20)}" for seed in range(2, 3002)
    ]
    clusters = jaccard.similarity_classes(make_documents(spark, enumerate(texts)))
    assert {row.component_id for row in clusters.collect()} == {0, *range(3000, 6000)}
    assert sum(pair_counts) <= len(texts)


def test_handles_nulls_duplicate_ids_and_duplicate_rows(spark):
    text_a = random_text(1, 50)
    text_b = random_text(2, 50)
    text_c = random_text(3, 50)
    rows = [
        (None, text_a),
        (4, text_a),
        (4, text_a),
        (4, text_b),
        (None, text_c),
        (7, None),
        (8, ""),
    ]
    docs = corpus.with_clashing_columns(make_documents(spark, rows))
    clusters = jaccard.similarity_classes(docs).collect()
    assert corpus.sorted_rows((row.doc_id, row.component_id) for row in clusters) == [
        (4, 4),
        (4, 4),
        (4, 4),
        (7, 7),
        (8, 8),
        (None, 4),
        (None, None),
    ]
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert corpus.sorted_rows(
        row[:2] for row in deduplicated.collect()
    ) == corpus.sorted_rows(rows[2:])
    assert corpus.preserves_clashing_columns(clusters)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_corpus_and_null_text(spark, rows):
    clusters = jaccard.similarity_classes(make_documents(spark, rows)).collect()
    assert list(map(tuple, clusters)) == [(1, None, 0, 1)] * len(rows)


def test_connected_components_of_long_shuffled_path(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = spark.createDataFrame(
        [*zip(path, path[1:]), (900, 901), (5, 5)], "left long, right long"
    )
    expected = {**dict.fromkeys(range(1, 300), 0), 901: 900}
    assert dict(connected_components(edges).collect()) == expected


def test_query_matches_reference_sql(spark, data_root):
    connection = duckdb.connect()
    connection.read_parquet(
        str(data_root / "sf0.01" / "documents.parquet")
    ).create_view("documents")
    actual = queries.near_duplicate_classes(spark, str(data_root / "sf0.01")).collect()
    assert sorted(map(tuple, actual)) == sorted(
        connection.sql(sql.NEAR_DUPLICATE_CLASSES).fetchall()
    )
