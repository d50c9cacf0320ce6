"""Test models with arbitrary numbers of terms, segments, versions or features. All loans are synthetic."""

import shutil
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, size

from lendmill.models.segments import score_by_region
from lendmill.models.training import RANDOM_FOREST, CreditModel, save_and_reload, train
from lendmill.plans import evaluation, evaluation_sql, features, scoring, training
from lendmill.plans.cleaning_sql import PUBLISH_PERIOD_TABLES
from lendmill.plans.features_sql import SELECT_ENCODED_FEATURES, SELECT_NUMERIC_FEATURES
from lendmill.schema import LABEL
from tests.support import (
    assert_same_rows,
    count_jobs,
    make_table_df,
    loan,
    collect_sorted_rows,
    run_sql,
    saved_model_row,
    write_tables,
)
from tests.test_training import fit_reference_model, log_loss


def generate_synthetic_loans(n_loans, n_terms, n_regions=1):
    """Yield loans whose probability of a good label depends on term and falls with ``dti`` at a per-region rate."""
    rng = np.random.default_rng(n_loans)
    for i in range(n_loans):
        term = i % n_terms
        region = i // 7 % n_regions
        dti = rng.uniform(0, 40)
        margin = 1 + term % 3 * 0.7 - dti * (0.03 + region % 4 * 0.02)
        label_field = {LABEL: int(rng.random() < 1 / (1 + np.exp(-margin)))}
        yield loan(
            i,
            term=f"{term} months",
            region=f"r{region}",
            dti=dti,
            int_rate=rng.normal(9),
            **label_field,
        )


def test_released_model_with_three_terms_matches_trained_model_scores(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        loan_data=list(generate_synthetic_loans(900, 3)),
        saved_models=[saved_model_row(1)],
    )
    trained_scores = training.train_scoring_model(spark, data_dir).select(
        "id", "probability", "prediction"
    )
    release_dir = str(tmp_path / "released")
    training.release_trained_model(spark, data_dir, release_dir)
    shutil.copytree(f"{data_dir}/loan_data.parquet", f"{release_dir}/loan_data.parquet")
    assert len(set(scoring.current_model(spark, release_dir).term_weights)) == 3
    assert_same_rows(
        scoring.score_portfolio(spark, release_dir).drop("margin"),
        trained_scores,
        tolerance=1e-6,
    )
    comparison_df = evaluation.compare_model_versions(spark, release_dir).where(
        "new_prediction = 1"
    )
    assert (
        comparison_df.agg(F.sum("n_loans")).first()[0]
        == trained_scores.where("prediction = 1").count()
    )


def test_trains_saves_and_scores_with_two_thousand_terms(spark, tmp_path):
    loans = list(generate_synthetic_loans(16_000, 2_000))
    scores = training.train_scoring_model(
        spark, write_tables(tmp_path, loan_data=loans), str(tmp_path)
    )
    model = CreditModel.load(spark, str(tmp_path / "model"))
    assert len(model.terms) == 2_000
    features_df = model.inputs.with_vector(
        make_table_df(spark, "loan_data", [*loans[:50], loan(-1, term=None)])
    )
    mllib_scores = model.classifier.transform(features_df).collect()
    assert {len(row.features.values) for row in mllib_scores} == {12, 13}
    probability_by_id = dict(
        scores.where("id < 50").select("id", "probability").collect()
    )
    assert probability_by_id == pytest.approx(
        {row.id: row.probability[1] for row in mllib_scores if row.id >= 0}
    )


def test_one_hot_encodes_twelve_thousand_terms(spark, tmp_path):
    loans = [loan(i, term=f"{i:05}") for i in range(12_000)]
    data_dir = write_tables(
        tmp_path, loan_data=[*loans, loan(-1, term="later", issue_d=date(2018, 5, 1))]
    )
    indicators = F.slice("features", 13, 12_000)
    vector_layout_df = features.assemble_feature_vectors(spark, data_dir).select(
        size("features"), array_position(indicators, 1.0) - col("id")
    )
    assert collect_sorted_rows(vector_layout_df.distinct()) == [(12_012, 1)]


@pytest.mark.parametrize("n_models", [0, 10_500])
def test_evaluates_empty_and_large_model_registries(spark, tmp_path, n_models):
    registry = [
        saved_model_row(i, w_dti=(i % 7 - 3) / 10, w_int_rate=i / 1e4)
        for i in range(n_models)
    ]
    data_dir = write_tables(
        tmp_path, loan_data=list(generate_synthetic_loans(8, 2)), saved_models=registry
    )
    model_aucs = evaluation.saved_model_auc(spark, data_dir).toArrow()
    assert len(model_aucs) == n_models
    assert_same_rows(model_aucs, run_sql(data_dir, evaluation_sql.SAVED_MODEL_AUC))
    comparison_df = evaluation.compare_model_versions(spark, data_dir)
    assert_same_rows(
        comparison_df, run_sql(data_dir, evaluation_sql.COMPARE_MODEL_VERSIONS)
    )


def test_spark_job_count_does_not_scale_with_region_count(spark):
    n_jobs = {}
    for n_regions in (2, 200):
        loans = list(generate_synthetic_loans(140 * n_regions, 2, n_regions))
        loans_df = make_table_df(spark, "loan_data", loans)
        with count_jobs(spark) as get_job_count:
            scores = (
                score_by_region(loans_df, loans_df, min_rows=100).toArrow().to_pandas()
            )
        n_jobs[n_regions] = get_job_count()
    assert (scores.model_region == scores.region).all() and len(scores) == len(loans)
    for region in ("r0", "r77", "r199"):
        region_scores = scores[scores.region == region]
        assert region_scores.probability.to_numpy() == pytest.approx(
            fit_reference_model(region_scores)(region_scores), abs=1e-4
        )
    assert n_jobs[200] <= 2 * n_jobs[2]


def test_segment_models_handle_perfect_separation_and_extreme_values(spark):
    separable_loans = [
        loan(i, region="a", dti=i, **{LABEL: int(i < 10)}) for i in range(20)
    ]
    extreme_dti_loans = [
        loan(20 + i, region="b", dti=1e300 * (i % 3), **{LABEL: i % 2})
        for i in range(24)
    ]
    loans_df = make_table_df(
        spark,
        "loan_data",
        [*separable_loans, *extreme_dti_loans, loan(50, region=None, term=None)],
    )
    scores = {
        row.id: row for row in score_by_region(loans_df, loans_df, min_rows=5).collect()
    }
    assert [scores[i].prediction for i in range(20)] == [1] * 10 + [0] * 10
    assert [scores[20 + i].probability for i in range(24)] == pytest.approx([0.5] * 24)
    assert scores[50].model_region is None


def test_trains_on_custom_feature_columns(spark, tmp_path):
    loans_df = make_table_df(
        spark, "loan_data", list(generate_synthetic_loans(600, 3, 4))
    )
    model = save_and_reload(
        spark,
        train(loans_df, RANDOM_FOREST, ["dti"], ["term", "region"]),
        str(tmp_path / "model"),
    )
    assert (model.inputs.numeric, list(model.inputs.levels), model.inputs.width) == (
        ["dti"],
        ["term", "region"],
        8,
    )
    assert (
        model.score(loans_df.select("dti", "term", "region"))
        .where("probability BETWEEN 0 AND 1")
        .count()
        == 600
    )
    with pytest.raises(ValueError, match="has a scorecard"):
        model.scorecard()


def test_model_uses_selected_features_and_matches_reference_fit(
    spark, sample_dir, tmp_path
):
    scores = (
        training.train_on_selected_features(spark, sample_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    inputs = CreditModel.load(spark, str(tmp_path / "model")).inputs
    numeric_features, encoded_features = (
        run_sql(sample_dir, f"SELECT feature FROM ({sql}) WHERE selected")[
            "feature"
        ].to_pylist()
        for sql in (SELECT_NUMERIC_FEATURES, SELECT_ENCODED_FEATURES)
    )
    assert inputs.numeric == sorted(numeric_features)
    assert list(inputs.levels) == sorted(
        name.removesuffix("_binary").removesuffix("_encoded")
        for name in encoded_features
    )
    periods = run_sql(sample_dir, PUBLISH_PERIOD_TABLES).to_pandas()
    pd.testing.assert_frame_equal(
        *(pd.crosstab(table.period, table[LABEL]) for table in (scores, periods))
    )
    assert ((scores.period == "after_2018") == (scores.data_split == "later")).all()
    train_loans = scores.query("data_split == 'train'")
    x = np.column_stack([np.ones(len(train_loans)), np.stack(train_loans.features)])
    assert (
        x[:, 1 + len(numeric_features) :].sum(axis=1) == len(encoded_features)
    ).all()
    x, weights = x / np.maximum(np.abs(x).max(axis=0), 1), np.zeros(x.shape[1])
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.lstsq(
            x.T * (p * (1 - p)) @ x, x.T @ (train_loans[LABEL] - p), rcond=1e-13
        )[0]
    assert log_loss(train_loans, train_loans.probability) == pytest.approx(
        log_loss(train_loans, p), abs=1e-3
    )
