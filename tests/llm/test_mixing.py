import random
from collections import Counter

import pytest

from gustline.llm import mixing
from tests.llm import corpus
from tests.llm.corpus import make_documents

SCHEMA = "doc_id long, text string, source string"
CYCLIC_WEIGHTS = mixing.cyclic_weights((1, 2, 3))


def targets_by_bisection(sizes: dict, weights: dict) -> dict:
    low, high = 0.0, 1e12
    for _ in range(200):
        level = (low + high) / 2
        targets = {
            source: min(3 * size, level * weights[source])
            for source, size in sizes.items()
        }
        low, high = (
            (level, high)
            if sum(targets.values()) < sum(sizes.values())
            else (low, level)
        )
    return targets


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    counts = {"B": 9000, "Z": 3, "a": 400, "é": 900, "ｚ": 1200, "😀": 30, None: 700}
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [(n, "w\t" * rng.randrange(40), source) for n, source in enumerate(sources)]


def test_sources_reach_water_filling_targets(spark, rows):
    mix_plan = mixing.plan_mix(
        make_documents(spark, rows, SCHEMA), CYCLIC_WEIGHTS
    ).collect()
    sizes, sampled_sizes = Counter(), Counter()
    for row in sorted(mix_plan):
        sizes[row.source] += len(row.text.split())
        sampled_sizes[row.source] += row.taken
    targets = targets_by_bisection(
        sizes, {source: n % 3 + 1 for n, source in enumerate(sizes)}
    )
    assert (
        1 < sum(targets[source] == 3 * sizes[source] for source in sizes) < len(sizes)
    )
    assert all(abs(sampled_sizes[source] - targets[source]) <= 20 for source in sizes)
    for row in mix_plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert abs(row.repetitions - row.target / row.source_size) < 1
        assert row.taken == row.repetitions * row.size <= 3 * row.size


def test_sampling_depends_on_seed_but_not_partitioning(spark, rows):
    def sample_mix(docs, seed):
        mix_plan = mixing.plan_mix(
            docs, mixing.named_weights({"B": 1, None: 1}), 0.2, seed=seed
        )
        return sorted(
            mixing.repeat(mix_plan).select("doc_id", "repetition", "source").collect()
        )

    docs = make_documents(spark, rows, SCHEMA)
    sample = sample_mix(docs, 0)
    assert sample == sample_mix(docs.repartition(5), 0) != sample_mix(docs, 1)
    assert {row[1:] for row in sample} == {(1, "B"), (1, None), (2, None)}


def test_handles_edge_case_rows_and_budget_exceeding_all_caps(spark):
    edge_case_rows = [
        (1, None, "void"),
        (2, " ", "void"),
        (None, "w " * 90_000, "long"),
        *[(3, "a b", None)] * 2,
    ]
    docs = corpus.with_clashing_columns(make_documents(spark, edge_case_rows, SCHEMA))
    mix_plan = mixing.plan_mix(docs, CYCLIC_WEIGHTS, share=10).collect()
    assert corpus.preserves_clashing_columns(mix_plan)
    assert sorted((row.size, row.target, row.taken) for row in mix_plan) == [
        (0, 0, 0),
        (0, 0, 0),
        (2, 12, 6),
        (2, 12, 6),
        (90_000, 270_000, 270_000),
    ]


def test_empty_corpus(spark):
    assert (
        mixing.plan_mix(make_documents(spark, [], SCHEMA), CYCLIC_WEIGHTS).collect()
        == []
    )
