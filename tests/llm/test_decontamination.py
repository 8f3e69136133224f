import random
import re
from itertools import combinations

import pytest

from gustline.llm import decontamination, queries
from gustline.llm.decontamination import SpacedSeeds, find_overlaps, flag_contaminated
from gustline.operators.skew import MAX_BROADCAST_BYTES
from tests.llm import corpus
from tests.llm.corpus import make_documents, random_text

ITEM_SCHEMA = "item_id long, text string"


def flagged_ids(docs, benchmark) -> set[int]:
    return {
        row.doc_id
        for row in flag_contaminated(docs, benchmark).collect()
        if row.contaminated
    }


def test_tolerates_three_substitutions_at_any_position_but_not_four(spark):
    item = random_text(0, 13).split()
    substitutions = [*combinations(range(13), 3), *combinations(range(13), 4)]
    texts = [
        " ".join("zz" if i in positions else word for i, word in enumerate(item))
        for positions in substitutions
    ]
    docs = make_documents(spark, enumerate(f"before {text} after" for text in texts))
    flagged = flagged_ids(
        docs, make_documents(spark, [(0, " ".join(item))], ITEM_SCHEMA)
    )
    assert flagged == {
        doc_id for doc_id, positions in enumerate(substitutions) if len(positions) == 3
    }


@pytest.mark.parametrize("max_broadcast_bytes", [2**26, 0])
def test_flags_match_brute_force_with_spurious_seed_hits(
    spark, set_conf, max_broadcast_bytes
):
    set_conf(MAX_BROADCAST_BYTES, max_broadcast_bytes)
    rng = random.Random(0)
    texts = [rng.choices("abc", k=rng.randrange(30)) for _ in range(200)]
    items = [rng.choices("abc", k=rng.randint(13, 20)) for _ in range(6)]

    def sliding_windows(tokens):
        return [tokens[start : start + 13] for start in range(len(tokens) - 12)]

    expected = {
        doc_id
        for doc_id, text in enumerate(texts)
        for doc_window in sliding_windows([None] * 3 + text + [None] * 3)
        for item in items
        for item_window in sliding_windows(item)
        if sum(a != b for a, b in zip(doc_window, item_window)) <= 3
    }
    docs = make_documents(spark, enumerate(map(" ".join, texts)))
    assert 20 < len(expected) < 180
    assert (
        flagged_ids(
            docs, make_documents(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA)
        )
        == expected
    )


def test_locates_overlap_in_long_text_ignoring_case_and_punctuation(spark):
    item = random_text(1, 30)
    near_duplicate = item.upper().split()
    near_duplicate[15] = "changed"
    docs = make_documents(
        spark, [(1, f"{random_text(2, 50_000)}\n{', '.join(near_duplicate)}!")]
    )
    overlaps = find_overlaps(
        docs, make_documents(spark, [(7, item), (7, item)], ITEM_SCHEMA)
    ).collect()
    assert list(map(tuple, overlaps)) == [(1, 7, 50_000, 50_029, 29, 30)]


def test_short_items_require_full_match(spark):
    item = random_text(3, 9)
    benchmark = make_documents(
        spark, [(1, item), (2, "yes it is"), (3, None), (None, "")], ITEM_SCHEMA
    )
    rows = [
        (1, f"so {item}."),
        (2, item.rsplit(" ", 1)[0] + " other"),
        (3, "yes it is"),
        (4, ""),
    ]
    assert flagged_ids(make_documents(spark, rows), benchmark) == {1}


def test_filters_rows_by_text_regardless_of_null_or_duplicate_ids(spark):
    item = random_text(4, 20)
    clean_text = random_text(5, 20)
    rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (2, None),
        (1, item),
        (None, item),
        (None, item),
    ]
    docs = corpus.with_clashing_columns(make_documents(spark, rows))
    decontaminated = decontamination.decontaminate(
        docs, make_documents(spark, [(None, item)], ITEM_SCHEMA)
    )
    assert decontaminated.columns == docs.columns
    assert corpus.sorted_rows(
        row[:2] for row in decontaminated.collect()
    ) == corpus.sorted_rows(rows[:4])


def test_empty_tables(spark):
    assert (
        flagged_ids(
            make_documents(spark, [(1, random_text(0, 20))]),
            make_documents(spark, [], ITEM_SCHEMA),
        )
        == set()
    )
    assert (
        flagged_ids(
            make_documents(spark, []),
            make_documents(spark, [(1, random_text(0, 20))], ITEM_SCHEMA),
        )
        == set()
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask finds"):
        SpacedSeeds(masks=("11111",))


def test_query_flags_quoted_passages_but_not_unrelated_documents(spark, data_root):
    def extract_ngrams(text: str, length: int) -> set[tuple]:
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(length))))

    def find_overlapping_ids(length: int) -> set[int]:
        benchmark_ngrams = set().union(
            *(extract_ngrams(item.text, length) for item in items)
        )
        return {
            doc.doc_id
            for doc in docs
            if extract_ngrams(doc.text, length) & benchmark_ngrams
        }

    folder = str(data_root / "sf0.01")
    docs = queries.read_table(spark, folder, "documents").collect()
    items = queries.read_table(spark, folder, "benchmark").collect()
    flagged = (
        queries.benchmark_contamination(spark, folder).filter("contaminated").collect()
    )
    assert (
        set()
        < find_overlapping_ids(10)
        <= {row.doc_id for row in flagged}
        <= find_overlapping_ids(5)
    )
