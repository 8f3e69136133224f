import hashlib
import random
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gustline.llm import queries, substrings
from gustline.llm.arrays import flatten_to_bytes
from gustline.llm.run_index import RunLengthIndex
from gustline.llm.substrings import mark_repeats, remove_repeats
from tests.llm import corpus
from tests.llm.corpus import make_documents, replace_random_words, random_text

STRINGS = st.lists(st.text("abé", max_size=40).map(str.encode), min_size=1, max_size=6)


def brute_force_duplicate_spans(
    texts: list[bytes], length: int
) -> list[list[tuple[int, int]]]:
    """Return each text's duplicate byte spans by checking every window against all earlier ones."""
    seen, spans = set(), []
    for data in texts:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        spans.append([(run[0], run[-1] + 1) for run in runs])
    return spans


def build_index(strings: list[bytes]) -> RunLengthIndex:
    return RunLengthIndex.build(*flatten_to_bytes(pa.array(strings, pa.binary())))


@given(STRINGS)
@settings(max_examples=300, deadline=None, database=None)
def test_matching_statistics_are_longest_matches_among_smaller_suffixes(strings):
    text = b"".join(string + b"\1" for string in strings)
    lengths, starts = build_index(strings).matching_statistics()
    for pos in range(len(text)):
        suffix = text[pos:].split(b"\1")[0]
        smaller_suffixes = [
            text[other_pos:]
            for other_pos in range(len(text))
            if text[other_pos:] < text[pos:]
        ]
        assert lengths[pos] == max(
            (len(commonprefix([suffix, s])) for s in smaller_suffixes), default=0
        )
        assert text[starts[pos] :].startswith(suffix[: lengths[pos]])


def test_duplicate_texts_add_at_most_two_index_runs():
    text = random_text(1, 200).encode()
    assert (
        len(build_index([text] * 50).first_rows)
        <= len(build_index([text]).first_rows) + 2
    )


@pytest.mark.parametrize("length, max_anchor_pieces", [(100, 4096), (100, 2), (7, 5)])
def test_spans_match_brute_force(spark, length, max_anchor_pieces):
    rng = random.Random(0)
    base = random_text(0, 300, "abcdéß語")
    line = random_text(1, 25)
    texts = [
        base,
        None,
        "",
        "short",
        base,
        replace_random_words(base, 1, 9),
        "a" * 99,
        "a" * 101,
        "b" * 130,
    ]
    texts += [
        "xy" * 500,
        base[:50],
        base[50:],
        base.encode()[:100].decode(errors="ignore"),
    ]
    texts += [
        f"{random_text(n, rng.randrange(40))} {line} {random_text(-n, 3)}"
        for n in range(10, 40)
    ]
    texts += [
        "".join(rng.choices("01", k=300)),
        random_text(2, 30_000) + base + random_text(2, 500),
    ]
    rows = list(enumerate(texts, -3))
    rng.shuffle(rows)
    marked = mark_repeats(
        make_documents(spark, rows), length, max_anchor_pieces
    ).orderBy("doc_id")
    actual = [[tuple(span) for span in row.repeats] for row in marked.collect()]
    assert actual == brute_force_duplicate_spans(
        [(text or "").encode() for text in texts], length
    )


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    text = random_text(3, 20_000)
    docs = make_documents(
        spark, [(None, text), (5, text), (5, text), (9, text), (9, text)]
    )
    rows = mark_repeats(corpus.with_clashing_columns(docs)).collect()
    assert corpus.preserves_clashing_columns(rows)
    assert corpus.sorted_rows((row.doc_id, len(row.repeats)) for row in rows) == [
        (5, 0),
        (5, 0),
        (9, 1),
        (9, 1),
        (None, 1),
    ]


def test_deduplicates_identical_texts_before_chunking(spark, monkeypatch):
    input_counts = []
    original_shared_pieces = substrings._shared_pieces

    def spy_shared_pieces(texts, anchoring):
        input_counts.append(texts.count())
        return original_shared_pieces(texts, anchoring)

    monkeypatch.setattr(substrings, "_shared_pieces", spy_shared_pieces)
    texts = [random_text(5, 60)] * 200 + [random_text(5, 60) + " and more"]
    marked = mark_repeats(make_documents(spark, list(enumerate(texts)))).orderBy(
        "doc_id"
    )
    actual = [[tuple(span) for span in row.repeats] for row in marked.collect()]
    assert actual == brute_force_duplicate_spans([text.encode() for text in texts], 100)
    assert input_counts == [2]


def test_removal_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    shared = random_text(4, 40)
    rows = [
        (1, f"é{shared}é"),
        (2, f"one ĩ{shared}ê two"),
        (3, shared),
        (4, None),
        (5, ""),
    ]
    deduplicated = (
        remove_repeats(make_documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert list(map(tuple, deduplicated)) == [
        rows[0],
        (2, "one  two"),
        (4, None),
        (5, ""),
    ]


def test_empty_corpus(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_full_corpus(spark, data_root):
    folder = str(data_root / "sf0.01")
    docs = queries.read_table(spark, folder, "documents").orderBy("doc_id").collect()
    texts = [doc.text.encode() for doc in docs]
    expected = []
    for doc, data, spans in zip(docs, texts, brute_force_duplicate_spans(texts, 100)):
        offsets = [0, *(offset for span in spans for offset in span), len(data)]
        deduplicated = b"".join(
            data[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )
        digest = hashlib.sha256(deduplicated).hexdigest()
        expected.append(
            (doc.doc_id, len(data), len(data) - len(deduplicated), len(spans), digest)
        )
    assert (
        sorted(map(tuple, queries.repeated_substrings(spark, folder).collect()))
        == expected
    )
