"""Jobs that evaluate how well the saved models classify stored loans as good or bad."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, trunc

from lendmill.functions.loans import (
    in_training_period,
    is_bad,
    is_good,
    is_labelled,
    is_scorable,
    period,
)
from lendmill.models.scorecard import get_latest_scorecard, score_with_all_models
from lendmill.operators.metrics import (
    approx_auc,
    confusion_metrics,
    exact_auc,
    roc_curve,
)
from lendmill.sources.tables import read_table


def _read_evaluation_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_data").filter(
        is_labelled() & is_scorable()
    )


def _score_with_current_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_scorecard(read_table(spark, data_dir, "saved_models")).score(
        _read_evaluation_loans(spark, data_dir)
    )


def saved_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each saved model for the training and later periods."""
    dated = (
        _read_evaluation_loans(spark, data_dir)
        .filter(col("issue_d").isNotNull())
        .withColumn("period", period())
    )
    scored = score_with_all_models(dated, read_table(spark, data_dir, "saved_models"))
    return exact_auc(scored, "margin", ["model_id", "period"])


def approx_segment_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the current model's ROC AUC per region and term, to within 0.001."""
    segment_auc = approx_auc(
        _score_with_current_model(spark, data_dir), "margin", ["region", "term"]
    )
    return segment_auc.withColumnRenamed("auc", "approx_auc")


def roc_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's later-period ROC curve, with good and bad approvals at each percent cutoff."""
    return roc_curve(
        _score_with_current_model(spark, data_dir).filter(~in_training_period())
    )


def monthly_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's confusion matrix, precision, recall and ROC AUC by issue month."""
    dated = _score_with_current_model(spark, data_dir).filter(
        col("issue_d").isNotNull()
    )
    scored = dated.withColumn("issue_month", trunc("issue_d", "month"))
    metrics = confusion_metrics(scored, col("prediction") == 1, ["issue_month"]).drop(
        "accuracy"
    )
    return metrics.join(
        exact_auc(scored, "margin", ["issue_month"]).select("issue_month", "auc"),
        "issue_month",
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each older model's predictions against the current model's, with actual loan outcomes."""
    registry = read_table(spark, data_dir, "saved_models")
    is_current = col("model_id") == registry.agg(F.max("model_id")).first()[0]
    loans = read_table(spark, data_dir, "loan_data").filter(is_scorable())
    prediction = col("prediction").cast("int")
    current_scores = score_with_all_models(loans, registry.filter(is_current))
    current_predictions = current_scores.select(
        *loans.columns, prediction.alias("new_prediction")
    )
    return (
        score_with_all_models(current_predictions, registry.filter(~is_current))
        .groupBy("model_id", prediction.alias("old_prediction"), "new_prediction")
        .agg(
            count("*").alias("n_loans"),
            count_if(is_bad()).alias("bad_loans"),
            count_if(is_good()).alias("good_loans"),
            F.sum("loan_amnt").alias("loan_amnt_total"),
        )
    )
