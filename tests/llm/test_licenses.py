import textwrap

from gustline.llm import queries
from gustline.llm.license_catalogue import TEXTS, known_licenses
from gustline.llm.licenses import scan_licenses
from tests.llm import corpus
from tests.llm.corpus import make_documents, random_text

# These copyright holders are fictional.
COPYRIGHT = (
    "Copyright (c) 2019-2024 Example Ltd.\r\nAll rights reserved.\r\n * © Some One\n"
)


def scan_license_texts(spark, texts) -> list[tuple]:
    scanned = scan_licenses(
        make_documents(spark, enumerate(texts)), known_licenses(spark)
    )
    return [
        (row.text_license, row.licenses) for row in scanned.orderBy("doc_id").collect()
    ]


def test_detects_all_known_licenses_despite_case_layout_and_spelling_changes(spark):
    def make_variant(text: str) -> str:
        text = (
            " ".join(text.lower().split())
            .replace("license", "licence")
            .replace(" and ", " & ")
        )
        text = (
            text.replace("holder", "owner").replace('"', "“").replace("http:", "https:")
        )
        return COPYRIGHT + textwrap.indent(textwrap.fill(text.title(), 37), "# ")

    assert scan_license_texts(spark, map(make_variant, TEXTS.values())) == [
        (key, [key]) for key in TEXTS
    ]


def test_license_with_changed_or_added_words_does_not_match(spark):
    modified_text = TEXTS["MIT"].replace("free of charge", "for a charge")
    assert (
        scan_license_texts(spark, [modified_text, TEXTS["ISC"] + " Not for profit."])
        == [(None, [])] * 2
    )


def test_detects_notices_as_whole_lines_and_paragraphs_in_long_texts(spark):
    texts = [
        f"{random_text(0, 40_000)}\nReleased under the MIT licence!\n{random_text(1, 9)}",
        f"{random_text(2, 9)}\n\n{TEXTS['MPL-2.0']}\n \nLicensed under CC BY-SA 4.0",
        "It is not released under the MIT License.",
        f"MIT License\n\n{COPYRIGHT}\n{TEXTS['MIT']}",
    ]
    assert scan_license_texts(spark, texts) == [
        (None, ["MIT"]),
        (None, ["CC-BY-SA-4.0", "MPL-2.0"]),
        (None, []),
        ("MIT", ["MIT"]),
    ]


def test_handles_edge_case_rows_in_documents_and_catalogue(spark):
    license_rows = [
        ("B", "our terms"),
        ("A", "Our Terms."),
        ("A", "our terms"),
        ("C", None),
        (None, "x"),
    ]
    catalogue = make_documents(spark, license_rows, "license_id string, text string")
    rows = [
        (1, "OUR-TERMS"),
        (1, "OUR-TERMS"),
        (1, "x"),
        (None, None),
        (2, ""),
        (3, COPYRIGHT),
    ]
    scanned = scan_licenses(
        corpus.with_clashing_columns(make_documents(spark, rows)), catalogue
    ).collect()
    assert corpus.preserves_clashing_columns(scanned)
    assert corpus.sorted_rows(
        (r.text_license, r.licenses, r.has_license) for r in scanned
    ) == ([("A", ["A", "B"], True)] * 2 + [(None, [], False)] * 4)
    assert scan_licenses(make_documents(spark, []), catalogue).collect() == []
    assert (
        not scan_licenses(make_documents(spark, rows), catalogue.limit(0))
        .filter("has_license")
        .count()
    )


def test_query_detects_every_notice_in_corpus(spark, data_root):
    folder = str(data_root / "sf0.01")
    docs = queries.read_table(spark, folder, "documents")
    for row in queries.document_licenses(spark, folder).join(docs, "doc_id").collect():
        lines = row.text.splitlines()
        assert ("MIT" in row.licenses) == ("Released under the MIT License." in lines)
        assert ("CC-BY-NC-4.0" in row.licenses) == (
            "Licensed under CC BY-NC 4.0." in lines
        )
