import numpy as np
import pytest

from gustline.llm import queries
from gustline.llm.language import Encoder, LanguageProfiles
from tests.llm import corpus
from tests.llm.corpus import make_documents, random_text

SCHEMA = "doc_id long, text string, lang string"
# Alphabets of synthetic languages.
ALPHABETS = {"aa": "abcdefg", "bb": "defghij", "cc": "абвгдеж"}


@pytest.fixture(scope="module")
def profiles(spark) -> LanguageProfiles:
    rows = [
        (1, random_text(n, 99, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(20)
    ]
    rows += [
        (2, random_text(0, 99, "xyz"), None),
        (3, None, "empty"),
        (None, "123", "digits"),
    ]
    return LanguageProfiles.fit(make_documents(spark, rows, SCHEMA))


def test_prototype_is_sum_of_products_of_rotated_sign_vectors(spark):
    encoder = Encoder(256)
    fitted = LanguageProfiles.fit(
        make_documents(spark, [(1, "Abab, 7é!", "aa")] * 2, SCHEMA), encoder
    )
    bits = encoder.letters(np.array([*map(ord, " abab é ")], np.uint64)).view(np.uint8)
    signs = 1 - 2 * np.unpackbits(bits, axis=1).astype(int)
    trigrams = (
        np.roll(signs[:-2], 128, axis=1) * np.roll(signs[1:-1], 64, axis=1) * signs[2:]
    )
    assert fitted.prototypes.tolist() == [(2 * trigrams.sum(axis=0)).tolist()]


def test_identify_handles_edge_case_and_long_texts(spark, profiles):
    mixed_text = f"{random_text(1, 500, ALPHABETS['aa'])} {random_text(2, 50_000, ALPHABETS['bb'])}"
    texts = [
        None,
        "",
        "12 ² _ ?!",
        random_text(99, 5, ALPHABETS["cc"]).upper(),
        mixed_text,
        mixed_text,
    ]
    docs = corpus.with_clashing_columns(
        make_documents(spark, [(None, text) for text in texts])
    )
    rows = profiles.identify(docs).collect()
    assert profiles.languages == tuple(ALPHABETS) and corpus.preserves_clashing_columns(
        rows
    )
    assert [row.lang_pred for row in rows] == ["und"] * 3 + ["cc", "bb", "bb"]
    assert [row.score for row in rows[:3]] == [0, 0, 0] and 0.9 < rows[-1].score <= 1


def test_rejects_unknown_scripts_unless_too_short_to_classify(spark, profiles):
    texts = [
        random_text(7, 20, ALPHABETS["aa"]),
        "xyz",
        random_text(8, 20, "αβγδεζηθ"),
        "1 + 2",
        None,
    ]
    filtered = profiles.keep_known(make_documents(spark, enumerate(texts)))
    assert list(map(tuple, filtered.collect())) == list(enumerate(texts[:2]))


def test_handles_empty_training_set_and_empty_input(spark, profiles):
    empty_profiles = LanguageProfiles.fit(make_documents(spark, [], SCHEMA))
    assert empty_profiles.identify(make_documents(spark, [(1, "abc")])).first()[2:] == (
        "und",
        0,
    )
    assert (
        empty_profiles.keep_known(
            make_documents(spark, [(1, random_text(0, 99)), (2, "")])
        ).count()
        == 1
    )
    assert profiles.identify(make_documents(spark, [])).collect() == []


def test_held_out_accuracy(spark, data_root):
    folder = str(data_root / "sf0.01")
    predictions = queries.document_languages(spark, folder).filter("held_out")
    rows = predictions.join(
        queries.read_table(spark, folder, "documents"), "doc_id"
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.98
