import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from lendmill.llm.quality_classifier import (
    Examples,
    CoTrainingConfig,
    co_train,
    fit_logistic,
    score_quality,
)
from lendmill.llm.quality_views import (
    STEM_CHARS,
    select_informative_terms,
    extract_terms,
)
from lendmill.llm.tables import read_corpus_table
from tests.llm import corpus
from tests.llm.corpus import document, make_documents_df, random_words, join_word_runs

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_held_out_labels_are_predicted_with_calibrated_scores(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    model = co_train(documents, labels.where(~is_held_out))
    scores = (
        score_quality(documents.join(labels.where(is_held_out), "doc_id"), model)
        .drop("text")
        .toArrow()
        .to_pandas()
    )
    assert ((scores.quality_score > 0.5) == scores.quality).mean() >= 0.99
    assert ((scores.toxic_score > 0.5) == scores.toxic).mean() >= 0.99
    assert scores.query("quality == 1 and toxic == 0").kept.mean() >= 0.99
    assert scores.query("toxic == 1").kept.mean() <= 0.03
    for label in ("quality", "toxic"):
        assert scores[f"{label}_score"].mean() == pytest.approx(
            scores[label].mean(), abs=0.02
        )
    # Layout features predict quality but not toxicity, so they should produce no toxicity pseudo-labels.
    assert (
        min(model.pseudo_labels["quality", view] for view in ("content", "metadata"))
        > 500
    )
    assert model.pseudo_labels["toxic", "content"] == 0


def test_extract_terms_returns_words_and_repeated_stems(spark):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "Insulting insults, an Insult",
        "éééééa éééééb ééééa",
        "one one",
    ]
    documents = make_documents_df(
        spark, [document(doc_id, text) for doc_id, text in enumerate(texts)]
    )
    for text, terms in documents.select("text", extract_terms(col("text"))).collect():
        words = corpus.split_normalised_words(text)
        stem_counts = Counter(f"{word[:STEM_CHARS]}-" for word in words)
        assert sorted(terms) == sorted(
            {*words, *(stem for stem in stem_counts if stem_counts[stem] > 1)}
        )


def test_selects_shared_stem_when_word_forms_are_unique(spark):
    rows = [(f"plain insult{i}a insult{i}b", 1) for i in range(30)] + [
        ("plain kind", 0)
    ] * 20
    labelled_df = spark.createDataFrame(
        [*rows, ("plain", 0), (None, 0), ("kind", None)], "text string, toxic int"
    )
    assert select_informative_terms(labelled_df, ["toxic"], 5) == {
        "insul-": [("toxic", 1)],
        "kind": [("toxic", 0)],
    }
    assert list(select_informative_terms(labelled_df, ["toxic"], 1)) == ["insul-"]


def make_synthetic_corpus():
    """Yield (document, quality label) pairs whose classes differ only in source and indicator words."""
    rng = random.Random(3)
    for doc_id in range(600):
        is_good = doc_id % 3 > 0
        indicator_words = rng.sample(
            ["thus", "hence", "since"] if is_good else ["buy", "now", "click"], 2
        )
        yield document(
            doc_id,
            join_word_runs(random_words(doc_id, 30), indicator_words),
            source="books" if is_good else "ads",
        ), int(is_good)


def test_training_and_scoring_handle_edge_case_rows_and_labels(spark):
    examples = list(make_synthetic_corpus())
    rows = [
        *(doc for doc, _ in examples),
        *corpus.make_edge_case_documents(),
        document(900, join_word_runs(random_words(0, 100_000))),
    ]
    labels = [(doc["doc_id"], quality, 0) for doc, quality in examples[:200]]
    labels += [
        labels[0],
        (1, 0, 0),
        (None, 1, 1),
        (300, None, None),
        (301, 7, 0),
        (5_000, 1, 0),
        (1_000, 1, None),
    ]
    documents = corpus.with_conflicting_columns(
        make_documents_df(spark, rows)
    ).withColumn("quality", lit("clash"))
    model = co_train(
        documents,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        CoTrainingConfig(max_labelled=180, confidence=0.8),
    )
    assert set(model.vocabulary) >= {"buy", "thus"}
    assert min(model.pseudo_labels.values()) > 100
    result = score_quality(documents, model).collect()
    assert len(result) == len(rows)
    assert all(0 <= row.quality_score <= 1 and row.toxic_score == 0.5 for row in result)
    kept_by_id = {row.doc_id: row.kept for row in result}
    assert [kept_by_id[doc["doc_id"]] for doc, _ in examples] == [
        bool(quality) for _, quality in examples
    ]
    corpus.assert_conflicting_columns_preserved(result)


@pytest.mark.parametrize(
    "labels", [[], [(1_000 + i, 1, 0) for i in range(12)]], ids=["none", "one class"]
)
def test_keeps_all_documents_when_labels_are_empty_or_single_class(spark, labels):
    documents = make_documents_df(spark, corpus.make_edge_case_documents())
    result = score_quality(
        documents, co_train(documents, spark.createDataFrame(labels, LABELS_SCHEMA))
    )
    assert result.select(
        "quality_score", "toxic_score", "kept"
    ).distinct().collect() == [(0.5, 0.5, True)]


def test_fit_logistic_converges_to_stationary_point_of_penalised_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(500, 4))
    sample_weights = rng.uniform(0.2, 2, 500)
    labels = (features @ [2, -1, 0, 0.5] + rng.logistic(size=500) > 1).astype(float)
    model = fit_logistic(Examples(features, labels, sample_weights), ridge=2)
    residuals = sample_weights * (1 / (1 + np.exp(-model.of_rows(features))) - labels)
    assert residuals @ features + 2 * model.weights == pytest.approx(0, abs=0.1)
