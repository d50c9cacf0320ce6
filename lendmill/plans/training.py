"""Jobs that train, compare, save and release models.

If the training set does not contain both classes, no model is fitted and jobs that score return no rows.
"""

import logging
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, explode, lit
from pyspark.sql.types import StructType

from lendmill.functions.loans import (
    LATER_PERIOD,
    TRAINING_PERIOD,
    in_training_period,
    is_bad,
    is_labelled,
    is_scorable,
    period,
)
from lendmill.functions.numeric import log_loss
from lendmill.functions.parsing import parse_month
from lendmill.models.inputs import ModelInputs
from lendmill.models.scorecard import build_next_version_row
from lendmill.models.segments import backtest_by_year, score_by_region
from lendmill.models.training import (
    BOOSTED_TREES,
    CLASSIFIERS,
    DECISION_TREE,
    RANDOM_FOREST,
    CreditModel,
    fit,
    has_both_labels,
    predict,
    save_and_reload,
    train,
    train_classifiers,
)
from lendmill.operators.metrics import confusion_metrics, exact_auc
from lendmill.operators.sampling import is_train, random_split, split_by_id
from lendmill.plans.cleaning import PERIODS, clean_accepted_loans, write_period_tables
from lendmill.plans.features import materialize_candidate_features, select_model_inputs
from lendmill.schema import FEATURES, LABEL, empty_table, single_row_df
from lendmill.sources.folders import require_paths_absent, write_table
from lendmill.sources.tables import read_table, table_path
from lendmill.sources.workspace import Scratch, unique_folder_path

log = logging.getLogger(__name__)

_SPLIT_SCORES = ("id", "data_split", LABEL, "probability", "prediction")
_WEIGHTS = "input_name string, weight double, n_loans bigint, log_loss double"


def _read_modelling_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled, scorable loans from the training period and assign each a ``data_split``."""
    loans = read_table(spark, data_dir, "loan_data")
    return split_by_id(
        loans.filter(in_training_period() & is_labelled() & is_scorable())
    )


def _prepare_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the modelling columns and sort each partition by split, so a scan of one split skips the other's pages."""
    projected = _read_modelling_loans(spark, data_dir).select(
        "id", "data_split", LABEL, *FEATURES, "term"
    )
    return projected.sortWithinPartitions("data_split")


def _read_out_of_time_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_data").filter(
        ~in_training_period() & is_scorable()
    )


def _model_path(spark: SparkSession, output_dir: str | None) -> str:
    path = f"{output_dir or unique_folder_path(spark, 'scoring-model')}/model"
    require_paths_absent(spark, path)
    return path


def train_and_save_model(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> CreditModel | None:
    """Fit the scoring model on the train split of the stored loans, save it and return the reloaded model."""
    path = _model_path(spark, output_dir)
    return save_and_reload(
        spark, train(_read_modelling_loans(spark, data_dir).filter(is_train())), path
    )


def train_scoring_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the logistic regression, save it to ``model`` and score both splits with the reloaded model.

    Raises ``RuntimeError`` if the reloaded model scores any loan differently from the fitted model.
    """
    path = _model_path(spark, output_dir)
    with Scratch() as scratch:
        loans = scratch.pin(_prepare_model_inputs(spark, data_dir))
        fitted_model = train(loans.filter(is_train()))
        fitted_scores = (
            predict(fitted_model, loans)
            .withColumnRenamed("probability", "as_fitted")
            .drop("prediction")
        )
        reloaded_model = save_and_reload(spark, fitted_model, path)
        scores = scratch.keep(
            predict(reloaded_model, fitted_scores).select(*_SPLIT_SCORES, "as_fitted")
        )
    if not scores.filter(
        F.abs(col("probability") - col("as_fitted")) > 1e-12
    ).isEmpty():
        raise RuntimeError(
            f"the model in {path} does not score like the one that was fitted"
        )
    test_auc = exact_auc(scores.filter(~is_train()), "probability").first().auc
    log.info("area under the ROC curve on test loans: %s", test_auc)
    return scores.select(*_SPLIT_SCORES)


def score_out_of_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model, then score the out-of-time loans (those issued after the training period)."""
    scored = predict(
        train_and_save_model(spark, data_dir, output_dir),
        _read_out_of_time_loans(spark, data_dir),
    )
    return scored.select("id", LABEL, "probability", "prediction")


def validate_scoring_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and compute its confusion matrix and ROC AUC on the train, test and out-of-time splits.

    A drop from train to test indicates overfitting; a drop from test to out-of-time (``later``) indicates drift.
    """
    loans = _read_modelling_loans(spark, data_dir)
    out_of_time = (
        _read_out_of_time_loans(spark, data_dir)
        .filter(is_labelled())
        .withColumn("data_split", lit("later"))
    )
    scores = predict(train(loans.filter(is_train())), loans.unionByName(out_of_time))
    auc_by_split = exact_auc(scores, "probability", ["data_split"]).select(
        "data_split", "auc"
    )
    return confusion_metrics(scores, col("prediction") == 1, ["data_split"]).join(
        auc_by_split, "data_split"
    )


def _train_and_score(spark: SparkSession, data_dir: str, classifier: str) -> DataFrame:
    loans = _read_modelling_loans(spark, data_dir)
    return predict(train(loans.filter(is_train()), classifier), loans).select(
        *_SPLIT_SCORES
    )


def decision_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree on the train split and score the train and test splits."""
    return _train_and_score(spark, data_dir, DECISION_TREE)


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the train split and score the train and test splits."""
    return _train_and_score(spark, data_dir, RANDOM_FOREST)


def boosted_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees on the train split and score the train and test splits."""
    return _train_and_score(spark, data_dir, BOOSTED_TREES)


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all four classifiers on the same training set and compare their test ROC AUC.

    The loan table is read once, and all models score the test split in a single pass.
    """
    with Scratch() as scratch:
        loans = scratch.pin(_prepare_model_inputs(spark, data_dir))
        models = train_classifiers(loans.filter(is_train()), list(CLASSIFIERS))
        train_rows, test_rows = loans.agg(
            count_if(is_train()), count_if(~is_train())
        ).first()
        scored = loans.filter(~is_train())
        for name in CLASSIFIERS:
            scored = (
                predict(models.get(name), scored)
                .withColumnRenamed("probability", name)
                .drop("prediction")
            )
        scores = scratch.keep(scored.select(LABEL, *CLASSIFIERS)).unpivot(
            LABEL, None, "model", "probability"
        )
    row_counts = {
        "n_loans": train_rows + test_rows,
        "train_rows": train_rows,
        "test_rows": test_rows,
    }
    summary = single_row_df(spark).select(
        explode(lit(list(CLASSIFIERS))).alias("model")
    )
    summary = summary.withColumns(
        {name: lit(count).cast("bigint") for name, count in row_counts.items()}
    )
    return summary.join(
        exact_auc(scores, "probability", ["model"]).select("model", "auc"),
        "model",
        "left",
    )


def logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on the full training period and return its weights and log loss."""
    loans = _read_modelling_loans(spark, data_dir)
    model = train(loans)
    if model is None:
        return empty_table(spark, StructType.fromDDL(_WEIGHTS))
    scorecard = model.scorecard()
    weights = {"intercept": scorecard.intercept, **scorecard.weights}
    weights |= {f"term={term}": weight for term, weight in scorecard.slots()}
    n_loans, loss = (
        scorecard.score(loans)
        .agg(F.count("*"), avg(log_loss(col("margin"), col(LABEL))))
        .first()
    )
    weights_df = spark.createDataFrame(
        pa.table({"input_name": list(weights), "weight": list(weights.values())})
    )
    return weights_df.withColumns(
        {"n_loans": lit(n_loans).cast("bigint"), "log_loss": lit(loss)}
    )


def train_on_selected_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the export and run feature selection, then train, save, reload and apply a model on those features.

    The features are the selected numeric columns plus a one-hot encoding of the selected categorical columns, using
    the categories seen in the training period. Returns every loan with an issue date, with its features and split.
    """
    path = _model_path(spark, output_dir)
    cleaned = materialize_candidate_features(spark, data_dir)
    numeric, categorical = select_model_inputs(cleaned)
    loans = cleaned.select(
        period(issued=parse_month(col("issue_d"))).alias("period"),
        LABEL,
        *numeric,
        *categorical,
    )
    in_time = random_split(loans.filter(col("period") == TRAINING_PERIOD))
    out_of_time = loans.filter(col("period") == LATER_PERIOD).withColumn(
        "data_split", lit("later")
    )
    inputs = ModelInputs.learn(in_time, numeric, categorical)
    train_loans = in_time.filter(is_train())
    model = save_and_reload(
        spark, fit(train_loans, inputs) if has_both_labels(train_loans) else None, path
    )
    test_auc = (
        exact_auc(predict(model, in_time.filter(~is_train())), "probability")
        .first()
        .auc
    )
    log.info(
        "inputs: %s; area under the ROC curve on test loans: %s",
        ", ".join([*numeric, *categorical]),
        test_auc,
    )
    scores = inputs.with_array(predict(model, in_time.unionByName(out_of_time)))
    return scores.select(
        "period", "data_split", "features", LABEL, "probability", "prediction"
    )


def regional_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression per region and score each out-of-time loan with its region's model."""
    scored = score_by_region(
        _read_modelling_loans(spark, data_dir), _read_out_of_time_loans(spark, data_dir)
    )
    return scored.select("id", "model_region", "probability", "prediction")


def yearly_retraining_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest yearly retraining by evaluating each issue year with a model trained on all earlier years."""
    return backtest_by_year(
        read_table(spark, data_dir, "loan_data").filter(is_labelled() & is_scorable())
    )


def build_model_from_raw(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline from raw export to saved model and return evaluation metrics per period.

    Writes ``cleaned_loans``, both period tables and ``model``; each step reads the previous step's output.
    The training period is evaluated on its 20% holdout, and the out-of-time period on all of its loans.
    """
    output_dir = output_dir or unique_folder_path(spark, "model-build")
    path = _model_path(spark, output_dir)
    require_paths_absent(spark, *[f"{output_dir}/{name}" for name in PERIODS])
    tables = write_period_tables(
        clean_accepted_loans(spark, data_dir, output_dir), output_dir
    )
    in_time = random_split(tables[TRAINING_PERIOD].select(LABEL, *FEATURES, "term"))
    model = save_and_reload(spark, train(in_time.filter(is_train())), path)

    def evaluate_period(period_name: str, loans: DataFrame) -> DataFrame:
        auc = (
            exact_auc(predict(model, loans.filter(~is_train())), "probability")
            .first()
            .auc
        )
        return loans.agg(
            lit(period_name).alias("period"),
            F.count("*").alias("n_loans"),
            count_if(is_bad()).alias("bad_loans"),
            count_if(~is_train()).alias("evaluated_rows"),
            lit(auc).cast("double").alias("auc"),
        )

    out_of_time = tables[LATER_PERIOD].withColumn("data_split", lit("test"))
    return evaluate_period(TRAINING_PERIOD, in_time).union(
        evaluate_period(LATER_PERIOD, out_of_time)
    )


def release_trained_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    saved_at: datetime | None = None,
) -> DataFrame:
    """Train a model, register it as the current version in a copy of ``saved_models`` and return that registry.

    The result omits ``saved_at`` and ``further_terms`` (the loan terms after each model's first two).
    """
    path = table_path(
        output_dir or unique_folder_path(spark, "model-release"), "saved_models"
    )
    require_paths_absent(spark, path)
    registry = read_table(spark, data_dir, "saved_models")
    if model := train(_read_modelling_loans(spark, data_dir).filter(is_train())):
        registry = registry.union(
            build_next_version_row(
                registry, model.scorecard(), saved_at or datetime.now(UTC)
            )
        )
    return write_table(registry, path).drop("saved_at", "further_terms")
