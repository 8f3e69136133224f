import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gustline.llm import quality, queries, toxicity
from gustline.llm.arrays import sigmoid
from gustline.llm.labelled import labelled_sample
from gustline.llm.recurrent import ForwardPass, init_weights
from gustline.llm.rules import RuleEnsemble, fit_lasso_logistic
from tests.llm import corpus
from tests.llm.corpus import make_documents, random_text

LABEL_SCHEMA = "doc_id long, label int"
FAST_SETTINGS = toxicity.Settings(steps=5)
CLASSIFIERS = {
    "quality": (quality.fit_quality, quality.score_quality),
    "toxic": (
        lambda *tables: toxicity.fit_toxicity(*tables, FAST_SETTINGS),
        toxicity.score_toxicity,
    ),
}
QUERIES = {"quality": queries.quality_scores, "toxic": queries.toxicity_scores}


def test_labelled_sample_is_bounded_deduplicated_and_deterministic(spark):
    docs = make_documents(spark, [(n, random_text(n % 150, 20)) for n in range(300)])
    labels = make_documents(
        spark, [(n, n % 3) for n in range(300)] + [(None, 1), (1, None)], LABEL_SCHEMA
    )
    sample = sorted(labelled_sample(docs, labels, 30, 2_000, seed=0).collect())
    assert sample == sorted(
        labelled_sample(docs.repartition(5), labels, 30, 2_000, 0).collect()
    )
    assert len({row.text for row in sample}) == len(sample)
    assert {row.label for row in sample} == {0, 1}
    assert all(
        1_800 < sum(len(r.text) for r in sample if r.label == n) <= 2_000
        for n in (0, 1)
    )


def test_lasso_weights_satisfy_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((20, 2000)) < 0.4
    labels = rng.random(2000) < sigmoid(3.0 * features[0] - 2.0 * features[1])
    intercept, weights = fit_lasso_logistic(list(features), labels, 0.02)
    gradient = features @ (sigmoid(intercept + weights @ features) - labels) / 2000
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        gradient[:2] == pytest.approx([-0.02, 0.02], abs=1e-4)
        and abs(gradient[2:]).max() <= 0.02
    )


def test_rule_ensemble_learns_conjunction_with_few_rules_and_scores_in_spark(spark):
    rng = np.random.default_rng(0)
    features = dict(zip("xyz", rng.random((3, 3000))))
    rules = RuleEnsemble.fit(features, (features["x"] > 0.6) & (features["y"] <= 0.5))
    points = make_documents(
        spark,
        [(0.7, 0.4, 0.1), (0.7, 0.6, 0.9), (0.5, 0.4, 0.5)],
        "x double, y double, z double",
    )
    scores = [
        row[0] for row in points.select(rules.probability(F.struct("*"))).collect()
    ]
    assert scores == pytest.approx([1, 0, 0], abs=0.05)
    assert len(rules.weights) <= 10 and " and " in str(rules).splitlines()[1]


def test_quality_scoring_uses_no_shuffle_or_python_udf(spark):
    scored = quality.score_quality(
        make_documents(spark, [(1, "a")]), RuleEnsemble(0.0, {})
    )
    assert not corpus.plan_matches(scored, "Exchange|Python|Arrow")


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = init_weights(4, 3, rng)
    inputs = rng.normal(size=(6, 4, 5))
    logit_grads = rng.normal(size=5)
    weight_grads, input_grads = ForwardPass(
        weights, inputs, for_training=True
    ).gradients(logit_grads)
    for values, gradient in [
        (inputs, input_grads),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        perturbation = 1e-7 * rng.normal(size=values.shape)
        base_logits = ForwardPass(weights, inputs).logits
        values += perturbation
        finite_difference = (
            ForwardPass(weights, inputs).logits - base_logits
        ) @ logit_grads
        assert finite_difference == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=0
        )


def test_detects_single_toxic_token_anywhere_in_long_text():
    # The toxic tokens are made-up words.
    rng = random.Random(0)
    words = random_text(0, 300).split()
    toxic_tokens = ["zorkwit", "zorkface", "vexwad"]
    texts = [rng.choices(words, k=rng.randint(5, 200)) for _ in range(400)]
    for text in texts[:80]:
        text[rng.randrange(len(text))] = rng.choice(toxic_tokens)
    model = toxicity.ToxicityModel.train(
        pa.array(texts), np.arange(400) < 80, toxicity.Settings()
    )

    clean_text = rng.choices(words, k=20_001)
    positions = [*range(60), 19_999, 20_000]
    toxic_texts = [
        [*clean_text[:pos], "vexwad", *clean_text[pos + 1 :]] for pos in positions
    ]
    *toxic_results, clean_result = model.read(
        pa.array([*toxic_texts, clean_text])
    ).to_pylist()
    assert clean_result["score"] < 0.3
    assert all(
        r["score"] > 0.7 and 0 <= pos - r["worst_token"] < 24
        for pos, r in zip(positions, toxic_results)
    )


@pytest.mark.parametrize("name", CLASSIFIERS)
@pytest.mark.parametrize(
    "labels", [[], [(1, 1)], [(1, 0), (1, 1), (2, 1), (3, 0), (4, None), (9, 1)]]
)
def test_handles_edge_case_rows_and_labels(spark, name, labels):
    fit, score = CLASSIFIERS[name]
    rows = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (None, random_text(0, 30_000)),
        (4, "語😀\0"),
    ]
    docs = corpus.with_clashing_columns(make_documents(spark, rows)).withColumn(
        "label", F.lit("mine")
    )
    model = fit(docs, make_documents(spark, labels, LABEL_SCHEMA))
    scored = score(docs.withColumn("Score", F.lit("old")), model).collect()
    scores = [row.score for row in scored]
    assert corpus.preserves_clashing_columns(scored) and len(scored) == len(rows)
    assert all(0 <= value <= 1 for value in scores)
    assert scores[:4] == pytest.approx([scores[1], scores[0], scores[3], scores[2]])
    assert score(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize("name", QUERIES)
def test_held_out_recall_meets_per_class_minimum(spark, data_root, name):
    folder = str(data_root / "sf0.1")
    scored = QUERIES[name](spark, folder).filter("held_out")
    rows = scored.join(queries.read_table(spark, folder, "labels"), "doc_id").collect()
    for label, min_recall in ((0, 0.97), (1, 0.9)):
        assert (
            np.mean([row.predicted == label for row in rows if row[name] == label])
            >= min_recall
        )


@pytest.mark.parametrize("name", QUERIES)
def test_held_out_labels_do_not_leak_into_scores(spark, data_root, tmp_path, name):
    folder = data_root / "sf0.001"
    scored = QUERIES[name](spark, str(folder))
    labels = queries.read_table(spark, str(folder), "labels").join(scored, "doc_id")
    flipped = labels.withColumn(name, F.expr(f"if(held_out, 1 - {name}, {name})"))
    flipped.select("doc_id", name).write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(folder / "documents.parquet")
    assert QUERIES[name](spark, str(tmp_path)).collect() == scored.collect()
