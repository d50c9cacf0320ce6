"""Evaluate trained models on held-out loans and against NumPy maximum-likelihood reference fits."""

import shutil
from datetime import date

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Observation
from pyspark.sql.functions import col, count

from lendmill.models.inputs import ModelInputs
from lendmill.models.scorecard import get_latest_scorecard
from lendmill.models.training import (
    CLASSIFIERS,
    CreditModel,
    save_and_reload,
    train_classifiers,
)
from lendmill.plans import exploration, scoring, training
from lendmill.plans.cleaning_sql import PUBLISH_PERIOD_TABLES
from lendmill.plans.scoring_sql import SCORE_REQUEST_BATCH
from lendmill.schema import FEATURES, LABEL
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import (
    assert_same_rows,
    make_table_df,
    is_training_period,
    is_evaluable,
    is_scorable,
    loan,
    pairwise_auc,
    read_pandas,
    collect_sorted_rows,
    run_sql,
    saved_model_row,
    write_tables,
)


def inputs(loans, terms):
    return np.column_stack(
        [
            np.ones(len(loans)),
            loans[list(FEATURES)],
            *[loans.term == term for term in terms],
        ]
    )


def fit_reference_model(loans):
    """Fit a logistic regression to ``loans`` by Newton's method and return a function that predicts probabilities."""
    terms = loans.term.dropna().unique()
    scale = np.abs(inputs(loans, terms)).max(axis=0)
    x, weights = inputs(loans, terms) / scale, np.zeros(len(scale))
    for _ in range(15):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.lstsq(
            x.T * (p * (1 - p)) @ x, x.T @ (loans[LABEL] - p), rcond=1e-13
        )[0]
    return lambda loans_to_score: 1 / (
        1 + np.exp(-(inputs(loans_to_score, terms) / scale) @ weights)
    )


def log_loss(loans, probabilities):
    return -np.log(np.where(loans[LABEL] == 1, probabilities, 1 - probabilities)).mean()


def auc(loans, score_col="probability"):
    return pairwise_auc(loans[score_col], loans[LABEL])


def compute_fico_auc(loans):
    return auc(loans, "last_fico_range_high")


def join_scores(loans, scores_df):
    """Join ``loans`` to a job's scores, asserting that the IDs match and predictions agree with probabilities."""
    scores = scores_df.toArrow().to_pandas()
    assert sorted(scores.id) == sorted(loans.id)
    assert scores.probability.between(0, 1).all()
    assert (scores.prediction == (scores.probability > 0.5)).all()
    joined = loans.merge(scores)
    assert len(joined) == len(loans)
    return joined


@pytest.fixture(scope="module")
def loans(sample_dir):
    return read_pandas(sample_dir, "loan_data")


@pytest.fixture(scope="module")
def earlier(spark, sample_dir, loans):
    return loans[is_evaluable(loans)].merge(
        exploration.split_train_test(spark, sample_dir).toArrow().to_pandas()
    )


@pytest.fixture(scope="module")
def later(loans):
    return loans[
        is_scorable(loans) & loans.issue_d.notna() & ~is_training_period(loans)
    ]


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("trained"))


@pytest.fixture(scope="module")
def scored(spark, sample_dir, earlier, model_dir):
    return join_scores(
        earlier, training.train_scoring_model(spark, sample_dir, model_dir)
    )


@pytest.fixture(scope="module")
def scored_later(spark, sample_dir, later):
    return join_scores(later, training.score_out_of_time(spark, sample_dir))


def test_scoring_model_matches_reference_fit_and_generalises_to_test_set(scored):
    train = scored.query("data_split == 'train'")
    test = scored.query("data_split == 'test'")
    assert log_loss(train, train.probability) == pytest.approx(
        log_loss(train, fit_reference_model(train)(train)), abs=1e-4
    )
    assert auc(test) >= compute_fico_auc(test) - 0.01


def test_saved_model_is_never_overwritten(spark, sample_dir, scored, model_dir):
    with pytest.raises(FileExistsError):
        training.train_scoring_model(spark, sample_dir, model_dir)


def test_out_of_time_scoring_reuses_term_encoding_from_training(
    spark, scored, scored_later, model_dir
):
    model = CreditModel.load(spark, f"{model_dir}/model")
    assert set(scored_later.term.dropna()) - set(model.terms)
    margins = inputs(scored_later, model.terms) @ [
        model.classifier.intercept,
        *model.classifier.coefficients,
    ]
    assert scored_later.probability.to_numpy() == pytest.approx(
        1 / (1 + np.exp(-margins)), abs=1e-6
    )
    assert auc(scored_later) >= compute_fico_auc(scored_later) - 0.01


def test_validation_metrics_match_model_predictions(
    spark, sample_dir, scored, scored_later
):
    splits = {
        **dict(list(scored.groupby("data_split"))),
        "later": scored_later[is_evaluable(scored_later)],
    }
    report = training.validate_scoring_model(spark, sample_dir).collect()
    assert sorted(row.data_split for row in report) == sorted(splits)
    for row in report:
        split = splits[row.data_split]
        assert row.bad_approved == ((split[LABEL] == 0) & (split.prediction == 1)).sum()
        assert (row.accuracy, row.auc) == pytest.approx(
            ((split[LABEL] == split.prediction).mean(), auc(split))
        )


def test_shadow_scoring_returns_served_and_candidate_scores(spark, sample_dir, scored):
    shadow_scores = scoring.shadow_score_requests(spark, sample_dir).toArrow()
    served_scores = shadow_scores.select(
        ["loan_data_id", "current_probability", "current_prediction"]
    )
    assert_same_rows(served_scores, run_sql(sample_dir, SCORE_REQUEST_BATCH))
    joined = scored.merge(
        shadow_scores.to_pandas(),
        left_on="id",
        right_on="loan_data_id",
        suffixes=("", "_shadow"),
    )
    assert len(joined) > 0
    assert joined.probability_shadow.to_numpy() == pytest.approx(
        joined.probability.to_numpy(), abs=1e-6
    )


@pytest.fixture(scope="module")
def comparison(spark, sample_dir):
    return {
        row.model: row
        for row in training.compare_classifiers(spark, sample_dir).collect()
    }


def test_comparison_uses_same_split_for_all_classifiers(comparison, scored):
    test = scored.query("data_split == 'test'")
    sizes = {
        name: (row.n_loans, row.train_rows, row.test_rows)
        for name, row in comparison.items()
    }
    assert sizes == dict.fromkeys(
        CLASSIFIERS, (len(scored), len(scored) - len(test), len(test))
    )
    assert comparison["Logistic Regression"].auc == pytest.approx(auc(test))


@pytest.mark.parametrize(
    ("name", "job", "shortfall"),
    [
        ("Decision Tree", training.decision_tree_scores, 0.12),
        ("Random Forest", training.random_forest_scores, 0.06),
        ("Gradient-Boosted Trees", training.boosted_tree_scores, 0.06),
    ],
)
def test_tree_models_generalise_to_test_set(
    spark, sample_dir, earlier, comparison, name, job, shortfall
):
    scores = join_scores(earlier, job(spark, sample_dir))
    test = scores.query("data_split == 'test'")
    assert auc(test) >= compute_fico_auc(test) - shortfall
    assert comparison[name].auc == pytest.approx(auc(test))
    if name == "Decision Tree":
        leaf_label_means = (
            scores.query("data_split == 'train'").groupby("probability")[LABEL].mean()
        )
        assert len(leaf_label_means) == scores.probability.nunique() <= 32
        assert leaf_label_means.to_numpy() == pytest.approx(
            leaf_label_means.index.to_numpy()
        )


def test_reported_weights_reproduce_and_minimise_log_loss(spark, sample_dir, earlier):
    report = (
        training.logistic_weights(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .set_index("input_name")
    )
    terms = earlier.term.dropna().unique()
    input_names = ["intercept", *FEATURES, *[f"term={term}" for term in terms]]
    assert sorted(report.index) == sorted(input_names)
    loss = log_loss(
        earlier,
        1
        / (1 + np.exp(-inputs(earlier, terms) @ report.weight[input_names].to_numpy())),
    )
    assert report[["n_loans", "log_loss"]].drop_duplicates().values.tolist() == [
        [len(earlier), pytest.approx(loss)]
    ]
    assert loss == pytest.approx(
        log_loss(earlier, fit_reference_model(earlier)(earlier)), abs=1e-4
    )


def test_each_region_is_scored_by_regional_model_or_global_fallback(
    spark, sample_dir, earlier, later
):
    scores = join_scores(later, training.regional_model_scores(spark, sample_dir))
    for region, region_scores in scores.groupby("region", dropna=False):
        train_loans = earlier[earlier.region == region]
        assert set(region_scores.model_region.dropna()) == (
            {region} if len(train_loans) >= 300 else set()
        )
        expected = fit_reference_model(
            train_loans if len(train_loans) >= 300 else earlier
        )(region_scores)
        assert np.median(np.abs(region_scores.probability - expected)) < 1e-3
    assert auc(scores) >= compute_fico_auc(scores) - 0.05


def test_backtest_evaluates_each_year_with_model_trained_on_prior_years(
    spark, sample_dir, loans
):
    dated_loans = loans[is_evaluable(loans) & loans.issue_d.notna()]
    years = dated_loans.issue_d.dt.year
    expected = []
    for year in sorted(set(years))[1:]:
        train = dated_loans[years < year]
        test = dated_loans[years == year]
        expected_auc = pytest.approx(
            pairwise_auc(fit_reference_model(train)(test), test[LABEL]),
            abs=0.005 if len(train) >= 500 else 0.2,
        )
        expected.append(
            (year, len(train), len(test), (test[LABEL] == 0).sum(), expected_auc)
        )
    assert (
        collect_sorted_rows(training.yearly_retraining_backtest(spark, sample_dir))
        == expected
    )


def test_builds_model_from_raw_export(spark, sample_dir, tmp_path):
    report = {
        row.period: row
        for row in training.build_model_from_raw(
            spark, sample_dir, str(tmp_path)
        ).collect()
    }
    assert {path.name for path in tmp_path.iterdir()} >= {
        "cleaned_loans",
        "before_2018",
        "after_2018",
        "model",
    }
    periods = dict(
        list(run_sql(sample_dir, PUBLISH_PERIOD_TABLES).to_pandas().groupby("period"))
    )
    assert report.keys() == periods.keys()
    for period, eval_fraction in {"before_2018": 0.2, "after_2018": 1}.items():
        row, table = report[period], periods[period]
        assert (row.n_loans, row.bad_loans) == (len(table), (table[LABEL] == 0).sum())
        assert (
            abs(row.evaluated_rows - eval_fraction * len(table))
            <= 5 * (eval_fraction * (1 - eval_fraction) * len(table)) ** 0.5
        )
        assert row.auc >= compute_fico_auc(table) - 0.05


def test_released_model_becomes_current_model(spark, sample_dir, later, tmp_path):
    registry = training.release_trained_model(spark, sample_dir, str(tmp_path))
    previous_registry = run_sql(
        sample_dir, "SELECT * EXCLUDE (saved_at) FROM saved_models"
    )
    assert collect_sorted_rows(registry)[:-1] == collect_sorted_rows(previous_registry)
    assert scoring.current_model(spark, str(tmp_path)) != scoring.current_model(
        spark, sample_dir
    )
    shutil.copyfile(f"{sample_dir}/loan_data.parquet", tmp_path / "loan_data.parquet")
    scores = later.merge(
        scoring.score_portfolio(spark, str(tmp_path)).toArrow().to_pandas()
    )
    assert auc(scores) >= compute_fico_auc(scores) - 0.01


def test_save_and_reload_preserves_edge_case_terms_and_scores_for_all_classifiers(
    spark, tmp_path
):
    session = spark.newSession()
    # Once a session has used an Observation, Spark cannot serialise a model that still holds its training summary.
    session.range(1).observe(Observation(), count("*")).collect()
    terms = [*EDGE_CASE_TEXTS, None]
    rows = [
        loan(
            i, term=terms[i % len(terms)], dti=i % 7, **{LABEL: int(i % 7 + i % 3 < 6)}
        )
        for i in range(120)
    ]
    scoring_df = make_table_df(session, "loan_data", [*rows, loan(-1, term="unseen")])
    for name, model in train_classifiers(
        make_table_df(session, "loan_data", rows).coalesce(1), list(CLASSIFIERS)
    ).items():
        reloaded = save_and_reload(session, model, str(tmp_path / name))
        assert sorted(reloaded.terms) == sorted(EDGE_CASE_TEXTS)
        mllib_scores = reloaded.classifier.transform(
            reloaded.inputs.with_vector(scoring_df)
        )
        expected = mllib_scores.select(
            "id", vector_to_array(col("probability"))[1], "prediction"
        )
        assert_same_rows(
            model.score(scoring_df).select("id", "probability", "prediction"), expected
        )
        with pytest.raises(ValueError, match="does not fit"):
            CreditModel(model.classifier, ModelInputs.of_terms(model.terms[1:]))


@pytest.mark.parametrize(
    "job", [training.train_scoring_model, training.random_forest_scores]
)
def test_edge_case_loans_are_filtered_or_scored_without_error(spark, odd_dir, job):
    loans = read_pandas(odd_dir, "loan_data")
    join_scores(
        loans[is_evaluable(loans) & is_training_period(loans)], job(spark, odd_dir)
    )


@pytest.fixture(scope="module")
def only_good_dir(tmp_path_factory):
    loans = [loan(i, issue_d=date(2015 + i % 4, 1, 1)) for i in range(40)]
    return write_tables(tmp_path_factory.mktemp("only-good"), loan_data=loans)


@pytest.mark.parametrize(
    "job",
    [
        training.train_scoring_model,
        training.score_out_of_time,
        training.validate_scoring_model,
        training.boosted_tree_scores,
        training.logistic_weights,
        training.regional_model_scores,
        training.yearly_retraining_backtest,
    ],
)
def test_single_class_training_data_yields_empty_result(spark, only_good_dir, job):
    assert job(spark, only_good_dir).collect() == []


def test_reports_return_zero_count_rows_for_empty_input(spark, empty_dir):
    comparison_rows = collect_sorted_rows(
        training.compare_classifiers(spark, empty_dir)
    )
    assert comparison_rows == [(name, 0, 0, 0, None) for name in sorted(CLASSIFIERS)]
    build_report_rows = collect_sorted_rows(
        training.build_model_from_raw(spark, empty_dir)
    )
    assert build_report_rows == [
        ("after_2018", 0, 0, 0, None),
        ("before_2018", 0, 0, 0, None),
    ]


def test_incomplete_or_missing_saved_model_raises(spark):
    with pytest.raises(ValueError, match="mort_acc"):
        get_latest_scorecard(
            make_table_df(
                spark,
                "saved_models",
                [saved_model_row(1), saved_model_row(2, w_mort_acc=None)],
            )
        )
    with pytest.raises(LookupError):
        get_latest_scorecard(make_table_df(spark, "saved_models", []))
