"""Training, persistence and scoring of MLlib classifiers that predict whether a loan is good or bad."""

import json
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    ProbabilisticClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lendmill.functions.loans import is_bad, is_good
from lendmill.models.inputs import ModelInputs
from lendmill.models.scorecard import Scorecard
from lendmill.operators.sampling import DEFAULT_SEED
from lendmill.schema import FEATURES, LABEL, single_row_df
from lendmill.sources.folders import require_paths_absent
from lendmill.sources.workspace import get_shared_folder

LOGISTIC_REGRESSION = "Logistic Regression"
DECISION_TREE = "Decision Tree"
RANDOM_FOREST = "Random Forest"
BOOSTED_TREES = "Gradient-Boosted Trees"

CLASSIFIERS = {
    LOGISTIC_REGRESSION: partial(
        LogisticRegression, family="binomial", maxIter=100, regParam=0.0
    ),
    DECISION_TREE: partial(
        DecisionTreeClassifier, maxDepth=5, impurity="gini", seed=DEFAULT_SEED
    ),
    RANDOM_FOREST: partial(
        RandomForestClassifier,
        numTrees=20,
        maxDepth=5,
        impurity="gini",
        seed=DEFAULT_SEED,
    ),
    BOOSTED_TREES: partial(
        GBTClassifier,
        maxIter=20,
        stepSize=0.1,
        maxDepth=5,
        lossType="logistic",
        seed=DEFAULT_SEED,
    ),
}

CONCURRENT_FITS = 8

Key = TypeVar("Key")
Result = TypeVar("Result")


@dataclass(frozen=True)
class CreditModel:
    """A fitted classifier and the specification of its input features."""

    classifier: ProbabilisticClassificationModel
    inputs: ModelInputs

    def __post_init__(self) -> None:
        if self.classifier.numFeatures != self.inputs.width:
            raise ValueError(
                f"a model of {self.classifier.numFeatures} inputs does not fit {self.inputs.width} slots"
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CreditModel":
        """Load a model written to ``path`` by ``save``."""
        inputs = ModelInputs(
            **json.loads(spark.read.text(f"{path}/inputs").first().value)
        )
        return cls(
            DefaultParamsReader.loadParamsInstance(f"{path}/classifier", spark), inputs
        )

    @property
    def terms(self) -> Sequence[str]:
        """The one-hot encoded loan terms, in feature vector order."""
        return self.inputs.levels.get("term", [])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new directory, with ``classifier`` in MLlib format and ``inputs`` as JSON."""
        require_paths_absent(spark, path)
        self.classifier.save(f"{path}/classifier")
        single_row_df(spark).select(lit(json.dumps(asdict(self.inputs)))).write.text(
            f"{path}/inputs"
        )

    def has_scorecard(self) -> bool:
        """Return whether this is a logistic regression on ``FEATURES`` and ``term``, which the registry can store."""
        return isinstance(
            self.classifier, LogisticRegressionModel
        ) and self.inputs == ModelInputs.of_terms(self.terms)

    def scorecard(self) -> Scorecard:
        """Export the logistic regression coefficients as a ``Scorecard`` for serving and review."""
        if not self.has_scorecard():
            raise ValueError(
                "only a logistic regression on the twelve features and the term has a scorecard"
            )
        weights = self.classifier.coefficients.toArray().tolist()
        return Scorecard(
            intercept=self.classifier.intercept,
            weights=dict(zip(FEATURES, weights, strict=False)),
            terms=tuple(self.terms),
            term_weights=tuple(weights[len(FEATURES) :]),
            threshold=self.classifier.getThreshold(),
        )

    def score(self, loans: DataFrame) -> DataFrame:
        """Add the ``probability`` of a good loan and the ``prediction`` (1 or 0) to scorable loans."""
        if self.has_scorecard():
            # The column expression matches MLlib's output without building a feature vector for each loan.
            return (
                self.scorecard()
                .score(loans)
                .select(*loans.columns, "probability", "prediction")
            )
        model = self.classifier
        param_overrides = {
            model.featuresCol: "_inputs",
            model.rawPredictionCol: "",
            model.predictionCol: "",
        }
        scored_df = model.transform(
            self.inputs.with_vector(loans, "_inputs"), param_overrides
        )
        probability_df = scored_df.select(
            *loans.columns, vector_to_array(col("probability"))[1].alias("probability")
        )
        return probability_df.withColumn(
            "prediction", (col("probability") > 0.5).cast("double")
        )


def run_in_parallel(
    spark: SparkSession, func: Callable[[Key], Result], keys: Iterable[Key]
) -> dict[Key, Result]:
    """Call ``func`` for each key in a thread pool, so one fit can use executors that another leaves idle."""
    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(func), key)
            for key in keys
        }
    return {key: future.result() for key, future in futures.items()}


def has_both_labels(loans: DataFrame) -> bool:
    """Return whether both good and bad loans are present. Usually scans only the first few rows."""
    return not (loans.filter(is_bad()).isEmpty() or loans.filter(is_good()).isEmpty())


def fit(
    loans: DataFrame, inputs: ModelInputs, classifier: str = LOGISTIC_REGRESSION
) -> CreditModel:
    """Fit one of the ``CLASSIFIERS`` on labelled loans. Inputs must be finite and both classes must be present."""
    # Gradient boosting only truncates its growing lineage if a checkpoint directory is set.
    get_shared_folder(loans.sparkSession)
    train_df = inputs.with_vector(loans).select("features", LABEL)
    return CreditModel(CLASSIFIERS[classifier](labelCol=LABEL).fit(train_df), inputs)


def train_classifiers(
    loans: DataFrame, classifiers: Sequence[str]
) -> dict[str, CreditModel]:
    """Learn the term encoding and fit the classifiers in parallel. Return an empty dict if either class is missing."""
    if not has_both_labels(loans):
        return {}
    return run_in_parallel(
        loans.sparkSession, partial(fit, loans, ModelInputs.learn(loans)), classifiers
    )


def train(
    loans: DataFrame,
    classifier: str = LOGISTIC_REGRESSION,
    numeric_cols: Sequence[str] = FEATURES,
    text_cols: Sequence[str] = ("term",),
) -> CreditModel | None:
    """Fit one classifier on the given numeric and text columns. Return None if either class is missing."""
    return (
        fit(loans, ModelInputs.learn(loans, numeric_cols, text_cols), classifier)
        if has_both_labels(loans)
        else None
    )


def predict(model: CreditModel | None, loans: DataFrame) -> DataFrame:
    """Score loans with ``model``, or return an empty DataFrame with the output schema if it is None."""
    if model is None:
        return loans.limit(0).withColumns(
            dict.fromkeys(["probability", "prediction"], lit(None).cast("double"))
        )
    return model.score(loans)


def save_and_reload(
    spark: SparkSession, model: CreditModel | None, path: str
) -> CreditModel | None:
    """Save the model to a new directory and reload it as a downstream job would. Return None if there is no model."""
    if model is None:
        return None
    model.save(spark, path)
    return CreditModel.load(spark, path)
