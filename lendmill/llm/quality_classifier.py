"""A quality classifier co-trained on two views of a document: its content and its page metadata.

Each view has its own logistic regression, calibrated on held-out labelled documents. In every co-training round,
both score all unlabelled documents, and each passes a sample of its confident predictions to the other as
pseudo-labels. A view with no signal for a label is never confident, so it contributes no pseudo-labels. Finally, a
third, small regression combines the two calibrated views.

Spark computes the views and scores the corpus; the regressions are fitted on a bounded number of fixed-width rows.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    array_min,
    broadcast,
    col,
    concat,
    exp,
    from_json,
    inline,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from lendmill.llm import columns
from lendmill.llm.quality_views import (
    METADATA_SLOTS,
    VIEW_TYPE,
    Vocabulary,
    as_matrix,
    content_view,
    metadata_view,
    select_informative_terms,
)
from lendmill.sources.workspace import Scratch

VIEWS = ("content", "metadata")
HOLDOUT_MODULUS = 4
PSEUDO_LABEL_WEIGHT = 0.25

_ROW_BATCH_SIZE = 2_048


@dataclass(frozen=True)
class CoTrainingConfig:
    """The labels to learn and the limits on training set size."""

    # Maps each binary label column to the value a document needs in order to be kept.
    wanted: Mapping[str, int] = field(
        default_factory=lambda: {"quality": 1, "toxic": 0}
    )
    categories: Sequence[str] = ("source", "lang")
    max_labelled: int = 20_000
    terms_per_label: int = 256
    exchanges: int = 2
    confidence: float = 0.95
    # Approximate number of documents per round, view, label and class; capped at twice this on average.
    pseudo_labels: int = 250


class LinearModel(NamedTuple):
    """A model that predicts log-odds as a weighted sum of features plus a bias."""

    weights: np.ndarray
    bias: float

    def of_rows(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias

    def of_view(self, view: Column, n_slots: int) -> Column:
        weights = from_json(lit(json.dumps(self.weights.tolist())), "array<double>")
        sparse_terms = transform(view["slots"], lambda slot: weights[slot])
        dense_terms = transform(
            view["numbers"], lambda value, i: value * weights[i + n_slots]
        )
        return aggregate(
            concat(sparse_terms, dense_terms),
            lit(self.bias),
            lambda acc, term: acc + term,
        )


class Examples(NamedTuple):
    """The feature matrix of one view, with binary targets and sample weights."""

    rows: np.ndarray
    outcomes: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier per label and view, plus a model per label that combines the views.

    ``pseudo_labels`` counts the pseudo-labelled examples each classifier received from the other view.
    """

    settings: CoTrainingConfig
    vocabulary: Vocabulary
    classifiers: Mapping[tuple[str, str], LinearModel]
    combiners: Mapping[str, LinearModel]
    pseudo_labels: Mapping[tuple[str, str], int]


def co_train(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Train a model from ``labels`` (``doc_id`` and the ``config.wanted`` columns) and all unlabelled documents.

    At most ``max_labelled`` labels are used, sampled by a hash of their id. Null labels, conflicting labels and
    labels with no matching document are ignored, and duplicate texts count once. A label is skipped unless both of
    its classes occur in both the training and the holdout set.
    """
    with Scratch() as scratch:
        sample = scratch.pin(_sample_labelled(documents, labels, config))
        vocabulary = select_informative_terms(
            sample.filter(~col("held_out")), list(config.wanted), config.terms_per_label
        )
        views = content_view(vocabulary).alias("content"), metadata_view(
            config.categories
        ).alias("metadata")
        labelled = (
            sample.select("text_hash", "held_out", *config.wanted, *views)
            .toArrow()
            .sort_by("text_hash")
        )
        learnable = [label for label in config.wanted if _is_learnable(labelled, label)]
        learners = {
            (label, view): _ViewLearner(
                labelled, label, view, _n_slots(view, vocabulary)
            )
            for label in learnable
            for view in VIEWS
        }
        if learners and config.exchanges:
            pool = documents.select(xxhash64("text").alias("text_hash"), *views)
            pool = scratch.pin(
                pool.join(
                    broadcast(sample.select("text_hash")), "text_hash", "left_anti"
                )
            )
            for round_index in range(config.exchanges):
                pseudo_labels = _select_pseudo_labels(
                    pool, learners, config, round_index
                )
                for (label, view), learner in learners.items():
                    learner.learn(
                        pseudo_labels.filter(
                            (pc.field("label") == label) & (pc.field("teacher") != view)
                        )
                    )
    return QualityModel(
        config,
        vocabulary,
        {key: learner.classifier for key, learner in learners.items()},
        {
            label: _fit_view_combiner([learners[label, view] for view in VIEWS])
            for label in learnable
        },
        {key: learner.n_pseudo_labels for key, learner in learners.items()},
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``<label>_score``, the probability of class 1, and ``kept``, true if no unwanted class is more likely.

    A label that was skipped in training scores 0.5 and rejects nothing. Null text is treated as empty and a null
    category as its own category. Each row is scored independently on its full text, without a shuffle.
    """

    def score_labels(content: Column) -> Column:
        def combine_views(metadata: Column, label: str) -> Column:
            if label not in model.combiners:
                return lit(0.5)
            weights, log_odds = model.combiners[label]
            for name, view, weight in zip(
                VIEWS, (content, metadata), weights.tolist(), strict=True
            ):
                log_odds += weight * model.classifiers[label, name].of_view(
                    view, _n_slots(name, model.vocabulary)
                )
            return 1 / (1 + exp(-log_odds))

        return columns.bind(
            metadata_view(model.settings.categories),
            lambda metadata: struct(
                *[
                    combine_views(metadata, label).alias(label)
                    for label in model.settings.wanted
                ]
            ),
        )

    scored = columns.add_struct_fields(
        documents,
        content_view(model.vocabulary),
        lambda content: {"kept": score_labels(content)},
    )
    scores_by_label = {label: col("kept")[label] for label in model.settings.wanted}
    keep_conditions = [
        F.abs(scores_by_label[label] - value) <= 0.5
        for label, value in model.settings.wanted.items()
    ]
    score_cols = {f"{label}_score": score for label, score in scores_by_label.items()}
    return scored.withColumns(score_cols | {"kept": array_min(array(*keep_conditions))})


def fit_logistic(examples: Examples, ridge: float = 1.0) -> LinearModel:
    """Fit a weighted logistic regression by Newton's method with step halving. The L2 ``ridge`` excludes the bias."""
    features = examples.rows.astype(np.float32, copy=False)
    penalty = np.append(np.full(features.shape[1], ridge), 1e-3)

    def compute_margins(coefficients: np.ndarray) -> np.ndarray:
        return features @ coefficients[:-1].astype(np.float32) + coefficients[-1]

    def compute_loss(coefficients: np.ndarray) -> float:
        margin = compute_margins(coefficients)
        return (
            examples.weights @ (np.logaddexp(0, margin) - examples.outcomes * margin)
            + penalty @ coefficients**2 / 2
        )

    params = np.zeros(len(penalty))
    while True:
        probability = (1 + np.tanh(compute_margins(params) / 2)) / 2
        residuals = (examples.weights * (probability - examples.outcomes)).astype(
            np.float32
        )
        sqrt_weights = np.sqrt(
            examples.weights * probability * (1 - probability)
        ).astype(np.float32)[:, None]
        gradient = np.append(residuals @ features, residuals.sum()) + penalty * params
        hessian = np.diag(penalty)
        for batch in (
            slice(start, start + _ROW_BATCH_SIZE)
            for start in range(0, len(features), _ROW_BATCH_SIZE)
        ):
            scaled = np.hstack(
                [features[batch] * sqrt_weights[batch], sqrt_weights[batch]]
            )
            hessian += scaled.T @ scaled
        step = np.linalg.solve(hessian, gradient)
        loss_threshold = compute_loss(params) - 1e-4
        next_params = next(
            (
                trial
                for halvings in range(12)
                if compute_loss(trial := params - step / 2**halvings) < loss_threshold
            ),
            None,
        )
        if next_params is None:
            return LinearModel(params[:-1], float(params[-1]))
        params = next_params


class _ViewLearner:
    """The classifier for one label and view, with its accumulated training examples."""

    def __init__(self, labelled: pa.Table, label: str, view: str, n_slots: int):
        self.view = view
        self.n_slots = n_slots
        self.n_pseudo_labels = 0
        valid_rows = labelled.filter(pc.field(label).is_valid())
        self.held_out = self._examples(
            self._lessons(valid_rows.filter(pc.field("held_out")), label, 1.0)
        )
        self._learned = self._lessons(
            valid_rows.filter(~pc.field("held_out")), label, 1.0
        )
        self.classifier = self._fit()

    def learn(self, pseudo_labels: pa.Table) -> None:
        if len(pseudo_labels):
            self.n_pseudo_labels += len(pseudo_labels)
            self._learned = pa.concat_tables(
                [
                    self._learned,
                    self._lessons(pseudo_labels, "outcome", PSEUDO_LABEL_WEIGHT),
                ]
            )
            self.classifier = self._fit()

    def _lessons(self, table: pa.Table, target_col: str, weight: float) -> pa.Table:
        view = table[self.view].cast(VIEW_TYPE)
        targets = table[target_col].cast(pa.float64())
        return pa.table(
            {"view": view, "outcome": targets, "weight": np.full(len(table), weight)}
        )

    def _examples(self, table: pa.Table) -> Examples:
        features = as_matrix(table["view"].combine_chunks(), self.n_slots)
        return Examples(
            features, table["outcome"].to_numpy(), table["weight"].to_numpy()
        )

    def _fit(self) -> LinearModel:
        """Fit on standardised dense features, calibrate on the holdout set, and fold both steps into the weights."""
        examples = self._examples(self._learned)
        dense_features = examples.rows[:, self.n_slots :]
        mean = np.pad(dense_features.mean(axis=0), (self.n_slots, 0))
        std = np.pad(
            np.maximum(dense_features.std(axis=0), 1e-3),
            (self.n_slots, 0),
            constant_values=1,
        )
        dense_features[:] = (dense_features - mean[self.n_slots :]) / std[
            self.n_slots :
        ]
        weights, bias = fit_logistic(examples)
        uncalibrated = LinearModel(weights / std, bias - float(weights / std @ mean))
        (slope,), intercept = _fit_platt_scaling(
            uncalibrated.of_rows(self.held_out.rows)[:, None], self.held_out.outcomes
        )
        return LinearModel(
            slope * uncalibrated.weights, float(slope * uncalibrated.bias + intercept)
        )


def _fit_platt_scaling(log_odds: np.ndarray, targets: np.ndarray) -> LinearModel:
    """Fit Platt scaling. Targets are smoothed away from 0 and 1, more so for classes with few examples."""
    n_positive = targets.sum()
    n_negative = len(targets) - targets.sum()
    smoothed_targets = np.where(
        targets == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    return fit_logistic(
        Examples(log_odds, smoothed_targets, np.ones(len(smoothed_targets)))
    )


def _fit_view_combiner(learners: Sequence[_ViewLearner]) -> LinearModel:
    log_odds = np.column_stack(
        [learner.classifier.of_rows(learner.held_out.rows) for learner in learners]
    )
    return _fit_platt_scaling(log_odds, learners[0].held_out.outcomes)


def _n_slots(view: str, vocabulary: Vocabulary) -> int:
    return len(vocabulary) if view == "content" else METADATA_SLOTS


def _is_learnable(labelled: pa.Table, label: str) -> bool:
    return (
        len(
            labelled.select(["held_out", label])
            .drop_null()
            .group_by(["held_out", label])
            .aggregate([])
        )
        == 4
    )


def _sample_labelled(
    documents: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> DataFrame:
    """Sample at most ``max_labelled`` distinct texts with their categories, labels and a ``held_out`` flag."""
    label_cols = list(config.wanted)
    consensus_aggs = [
        when((F.min(name) == F.max(name)) & F.min(name).isin(0, 1), F.min(name)).alias(
            name
        )
        for name in label_cols
    ]
    valid_labels = (
        labels.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(*consensus_aggs)
        .dropna(how="all", subset=label_cols)
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        config.max_labelled
    )
    matched = documents.select("doc_id", "text", *config.categories).join(
        broadcast(sampled_labels), "doc_id"
    )
    page = struct("text", *config.categories)
    by_id = matched.groupBy("doc_id", *label_cols).agg(F.min(page).alias("page"))
    by_text = by_id.groupBy(xxhash64("page.text").alias("text_hash")).agg(
        F.min("page").alias("page"), *consensus_aggs
    )
    return by_text.select(
        "text_hash",
        "page.*",
        *label_cols,
        (pmod("text_hash", HOLDOUT_MODULUS) == 0).alias("held_out"),
    )


def _select_pseudo_labels(
    pool: DataFrame,
    learners: Mapping[tuple[str, str], _ViewLearner],
    config: CoTrainingConfig,
    round_index: int,
) -> pa.Table:
    """Score the unlabelled pool with every classifier and sample its confident predictions uniformly per class."""
    predictions = [
        struct(
            lit(label).alias("label"),
            lit(view).alias("teacher"),
            learner.classifier.of_view(col(view), learner.n_slots).alias("log_odds"),
        )
        for (label, view), learner in learners.items()
    ]
    confident = (
        pool.select("*", inline(array(*predictions)))
        .filter(
            F.abs("log_odds")
            >= float(np.log(config.confidence / (1 - config.confidence)))
        )
        .withColumn("outcome", (col("log_odds") > 0).cast("int"))
    )
    strata_cols = ["label", "teacher", "outcome"]
    strata_sizes = confident.groupBy(*strata_cols).agg(
        approx_count_distinct("text_hash").alias("n_sure")
    )
    sample_key = (
        pmod(xxhash64("text_hash", lit(round_index)), 2**53) / 2**53 * col("n_sure")
    )
    sampled = (
        confident.join(broadcast(strata_sizes), strata_cols)
        .withColumn("lot", sample_key)
        .filter(col("lot") < config.pseudo_labels)
    )
    deduplicated = sampled.groupBy("lot", *strata_cols).agg(
        *[F.min(view).alias(view) for view in VIEWS]
    )
    return (
        deduplicated.orderBy("lot", *strata_cols)
        .limit(4 * len(learners) * config.pseudo_labels)
        .toArrow()
    )
