import pytest

import corpus_pipeline
from gustline.llm.frames import store
from tests.llm import corpus
from tests.llm.corpus import make_documents, replace_random_words, random_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = random_text(100, 20)
PASSAGE = random_text(101, 60)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark = make_documents(spark, [(0, ITEM)], "item_id long, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_removes_only_expected_documents(spark, folder):
    texts = {n: random_text(n, 200) for n in range(10)} | {
        10: None,
        11: "1234",
        12: random_text(1, 200),
        13: replace_random_words(random_text(2, 200), 0, 3),
        14: f"{PASSAGE}\n{random_text(14, 99)}",
        15: f"{random_text(15, 99)}\n{PASSAGE}",
        16: PASSAGE,
        17: f"{random_text(17, 50)} {replace_random_words(ITEM, 0, 2)}",
        None: random_text(18, 30_000),
    }
    rows = [
        (n, text, "aa" if n else None, "web" if n else None, None)
        for n, text in texts.items()
    ]
    docs = corpus.with_clashing_columns(make_documents(spark, [*rows, rows[3]], SCHEMA))
    columns, remaining_ids = docs.columns, set(texts)
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{10, 11}, {12, 13}, {16}, {17}]
    ):
        docs, remaining_ids = (
            store(stage(spark, docs, folder)),
            remaining_ids - removed_ids,
        )
        assert docs.columns == columns
        assert {row.doc_id for row in docs.collect()} == remaining_ids

    texts[15] = f"{random_text(15, 99)}\n"
    assert corpus.sorted_rows(docs.select("doc_id", "text", "n_chars").collect()) == (
        corpus.sorted_rows((n, texts[n], len(texts[n])) for n in remaining_ids)
    )
    mix = corpus_pipeline.mix_sources(spark, docs, folder).collect()
    assert corpus.preserves_clashing_columns(mix)
    assert sorted(row.repetition for row in mix if row.doc_id == 1) == [1, 2, 3]


def test_empty_corpus_produces_empty_mix(spark, folder):
    make_documents(spark, [], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
