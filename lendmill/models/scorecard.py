"""Logistic regression coefficients and scoring with native column expressions."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, from_json, lit, when

from lendmill.functions.loans import is_scorable
from lendmill.functions.numeric import sigmoid
from lendmill.operators.joins import add_mapped_column, broadcast_if_small
from lendmill.schema import FEATURES, SAVED_MODELS, conform_to_schema


@dataclass(frozen=True)
class Scorecard:
    """Linear model of the log odds of a good loan, with an intercept and a weight per feature and known term.

    Terms are stored with the model in feature vector order, so a loan's score never depends on the rest of its batch.
    """

    intercept: float
    weights: Mapping[str, float]
    terms: Sequence[str]
    term_weights: Sequence[float]
    threshold: float = 0.5

    def __post_init__(self) -> None:
        params = {
            "intercept": self.intercept,
            "threshold": self.threshold,
            **{feature: self.weights.get(feature) for feature in FEATURES},
            **{f"term {term!r}": weight for term, weight in self.slots()},
        }
        invalid_params = [
            name
            for name, value in params.items()
            if value is None or not math.isfinite(value)
        ]
        if invalid_params:
            raise ValueError(
                f"the model has no usable value for {', '.join(invalid_params)}"
            )

    @classmethod
    def from_row(cls, row: Row) -> "Scorecard":
        """Build a scorecard from a row of the ``saved_models`` registry."""
        record = row.asDict()
        extra_terms = record.get("further_terms") or []
        return cls(
            intercept=record.get("intercept"),
            weights={feature: record.get(f"w_{feature}") for feature in FEATURES},
            terms=(
                record.get("term_a"),
                record.get("term_b"),
                *(t.term for t in extra_terms),
            ),
            term_weights=(
                record.get("term_a_weight"),
                record.get("term_b_weight"),
                *(t.weight for t in extra_terms),
            ),
            threshold=record.get("threshold"),
        )

    def slots(self) -> list[tuple[str, float]]:
        """Return a ``(term, weight)`` pair for each known term."""
        return list(zip(self.terms, self.term_weights, strict=True))

    def score(self, loans: DataFrame) -> DataFrame:
        """Add ``margin``, ``probability`` and ``prediction`` (1 or 0); all are null for unscorable loans.

        A null or unknown term contributes zero to the margin.
        """
        weight_by_term = dict.fromkeys(self.terms, 0.0)
        for term, weight in self.slots():
            weight_by_term[term] += weight
        weight_by_term.pop(None, None)
        feature_exprs = [
            f"{float(self.weights[feature])!r}D * {feature}" for feature in FEATURES
        ]
        margin = expr(
            " + ".join(
                [
                    f"{float(self.intercept)!r}D",
                    *feature_exprs,
                    "coalesce(_term_weight, 0D)",
                ]
            )
        )
        weighted_df = add_mapped_column(
            loans, "term", "_term_weight", weight_by_term, "double"
        )
        return _add_predictions(weighted_df, margin, lit(self.threshold)).drop(
            "_term_weight"
        )


def score_with_all_models(loans: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Score like ``Scorecard.score`` against a registry of any size, returning one row per loan and ``model_id``."""
    feature_exprs = [f"w_{feature} * {feature}" for feature in FEATURES]
    term_exprs = [
        f"if(term = {term_col}, {term_col}_weight, 0D)"
        for term_col in ("term_a", "term_b")
    ]
    extra_terms_expr = "coalesce(get(further_terms, int(array_position(further_terms.term, term)) - 1).weight, 0D)"
    margin = expr(
        " + ".join(["intercept", *feature_exprs, *term_exprs, extra_terms_expr])
    )
    scored_df = _add_predictions(
        loans.crossJoin(broadcast_if_small(saved_models)), margin, col("threshold")
    )
    return scored_df.select(
        *loans.columns, "model_id", "margin", "probability", "prediction"
    )


def _add_predictions(loans: DataFrame, margin: Column, threshold: Column) -> DataFrame:
    return (
        loans.withColumn("margin", when(is_scorable(), margin))
        .withColumn("probability", sigmoid(col("margin")))
        .withColumn("prediction", (col("probability") > threshold).cast("double"))
    )


def get_latest_scorecard(saved_models: DataFrame) -> Scorecard:
    """Return the scorecard with the highest ``model_id`` in the registry."""
    latest_row = saved_models.orderBy(desc("model_id")).first()
    if latest_row is None:
        raise LookupError("no model has been saved")
    return Scorecard.from_row(latest_row)


def build_next_version_row(
    saved_models: DataFrame, scorecard: Scorecard, saved_at: datetime
) -> DataFrame:
    """Build a registry row with the next ``model_id``. Appending it makes ``scorecard`` the current model."""
    term_pairs = scorecard.slots() + [("", 0.0)] * (2 - len(scorecard.terms))
    values = {
        "saved_at": saved_at,
        "threshold": scorecard.threshold,
        "intercept": scorecard.intercept,
    }
    values |= {f"w_{feature}": scorecard.weights[feature] for feature in FEATURES}
    for term_col, (term, weight) in zip(("term_a", "term_b"), term_pairs, strict=False):
        values |= {term_col: term, f"{term_col}_weight": weight}
    extra_terms_json = json.dumps(
        [{"term": term, "weight": weight} for term, weight in term_pairs[2:]]
    )
    values["further_terms"] = from_json(
        lit(extra_terms_json), SAVED_MODELS["further_terms"].dataType
    )
    id_df = saved_models.agg(coalesce(F.max("model_id") + 1, lit(1)).alias("model_id"))
    return conform_to_schema(
        id_df.withColumns({name: lit(value) for name, value in values.items()}),
        SAVED_MODELS,
    )
