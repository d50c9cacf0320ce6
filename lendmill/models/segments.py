"""Distributed training of one logistic regression per loan segment, such as a region or a year.

Each Newton iteration is a single aggregation that sums gradients and Hessians per cell, i.e. per (segment, term)
pair. The number of Spark jobs is therefore independent of the number of segments, and no segment's loans need to fit
in one task. Models are stored as a DataFrame with one row per cell, and each term has its own intercept.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from lendmill.functions.loans import is_bad, is_good
from lendmill.functions.numeric import log_loss, sigmoid
from lendmill.operators.joins import join_lookup
from lendmill.operators.metrics import exact_auc
from lendmill.schema import FEATURES, LABEL
from lendmill.sources.workspace import Scratch, pin, pin_columnar

# Regions with fewer training loans fall back to the global model.
MIN_REGION_ROWS = 300
# Training stops when the expected log loss reduction per loan falls below TOLERANCE, or after MAX_STEPS iterations.
TOLERANCE = 1e-6
MAX_STEPS = 100

_CELL_KEY_EXPR = "struct(segment, term)"
_MARGIN_EXPR = " + ".join(
    ["weights[0]", *(f"weights[{i}] * {name}" for i, name in enumerate(FEATURES, 1))]
)


def fit_segments(train_df: DataFrame) -> DataFrame:
    """Fit an unregularised model per ``segment`` on labelled, scorable loans, treating null as its own segment.

    Returns ``segment``, ``term`` and ``weights`` (the intercept followed by one weight per feature). The null-term
    row is also the fallback for unseen terms. If no training row has a null term, its intercept is the mean of the
    segment's intercepts, weighted by loan count.
    """
    with Scratch() as scratch:
        train_df = train_df.select(expr(_CELL_KEY_EXPR).alias("cell"), LABEL, *FEATURES)
        max_abs = [F.max(F.max(F.abs(col(name).cast("double")))) for name in FEATURES]
        scales = [
            greatest(value.over(Window.partitionBy("cell.segment")), lit(1e-150))
            for value in max_abs
        ]
        zeros = array_repeat(lit(0.0), 1 + len(FEATURES))
        state = train_df.groupBy("cell").agg(
            count("*").alias("n_loans"), array(lit(1.0), *scales).alias("scales")
        )
        state = pin(
            state.withColumns(
                {
                    "weights": zeros,
                    "step": zeros,
                    "best": lit(np.inf),
                    "done": lit(False),
                }
            )
        )
        for _ in range(MAX_STEPS):
            if (unconverged_df := state.where(~col("done"))).isEmpty():
                break
            next_state = _newton_step(train_df, unconverged_df).unionByName(
                state.where("done")
            )
            state = pin(next_state.hint("rebalance"))
        fitted_df = state.select("cell.*", "weights", "n_loans")
        mean_intercept = F.sum(col("weights")[0] * col("n_loans")) / F.sum("n_loans")
        intercept = coalesce(
            F.max(when(isnull("term"), col("weights")[0])), mean_intercept
        )
        weights = array_prepend(
            F.slice(first("weights"), 2, len(FEATURES)), intercept
        ).alias("weights")
        fallback_df = fitted_df.groupBy("segment").agg(
            lit(None).cast("string").alias("term"), weights
        )
        return scratch.keep(
            fitted_df.dropna(subset=["term"]).drop("n_loans").unionByName(fallback_df)
        )


def with_segment_margin(loans: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``margin`` using the model for each loan's ``segment``, or null if the segment has no model."""
    term_weights_df = models.select(
        expr(_CELL_KEY_EXPR).alias("_cell"), col("weights").alias("_own")
    )
    fallback_df = models.where(isnull("term")).select(
        struct("segment").alias("_segment"), "weights"
    )
    keyed_df = loans.withColumns(
        {"_cell": expr(_CELL_KEY_EXPR), "_segment": struct("segment")}
    )
    joined_df = join_lookup(
        join_lookup(keyed_df, term_weights_df, "_cell"), fallback_df, "_segment"
    )
    weighted_df = joined_df.withColumn("weights", coalesce("_own", "weights"))
    return weighted_df.select(*loans.columns, expr(_MARGIN_EXPR).alias("margin"))


def score_by_region(
    train_df: DataFrame, loans: DataFrame, min_rows: int = MIN_REGION_ROWS
) -> DataFrame:
    """Train one model per region and add ``probability``, ``prediction`` and ``model_region`` to the loans.

    Regions without a model fall back to a global model fitted on all training loans, with a null ``model_region``.
    """
    train_df = pin_columnar(train_df.select("region", LABEL, *FEATURES, "term"))
    exploded_df = train_df.withColumn(
        "segment", explode(array_distinct(array("region", lit(None))))
    )
    n_good = col("good")
    n_bad = col("bad")
    key = struct("segment")
    has_enough_rows = isnull("segment") | (n_good + n_bad >= min_rows)
    eligible_df = pin(
        _label_counts(exploded_df, "segment").where(
            (n_good > 0) & (n_bad > 0) & has_enough_rows
        )
    )
    joined_df = join_lookup(
        exploded_df.withColumn("_key", key),
        eligible_df.select(key.alias("_key"), "good"),
        "_key",
    )
    models = fit_segments(joined_df.dropna(subset=["good"]))
    segmented_df = join_lookup(
        loans, eligible_df.select(col("segment").alias("region"), "segment"), "region"
    )
    return (
        with_segment_margin(segmented_df, models)
        .where(col("margin").isNotNull())
        .select(
            *loans.columns,
            col("segment").alias("model_region"),
            sigmoid(col("margin")).alias("probability"),
        )
        .withColumn("prediction", (col("probability") > 0.5).cast("double"))
    )


def backtest_by_year(loans: DataFrame) -> DataFrame:
    """Compute the ROC AUC for each issue year, using a model trained on all prior years."""
    year = col("test_year")
    dated_df = loans.select(
        F.year("issue_d").alias("test_year"), LABEL, *FEATURES, "term"
    )
    dated_df = pin_columnar(dated_df.where(year.isNotNull()))
    prior_years = Window.orderBy(year).rowsBetween(Window.unboundedPreceding, -1)
    n_good = F.sum("good").over(prior_years)
    n_bad = F.sum("bad").over(prior_years)
    train_rows = when((n_good > 0) & (n_bad > 0), n_good + n_bad).alias("train_rows")
    years_df = pin(
        _label_counts(dated_df, "test_year").select(year, train_rows).dropna()
    )
    test_years = lit([row.test_year for row in years_df.collect()]).cast("array<int>")
    models = fit_segments(
        dated_df.withColumn("segment", explode(test_years)).where(year < col("segment"))
    )
    scored_df = with_segment_margin(dated_df.withColumn("segment", year), models).where(
        col("margin").isNotNull()
    )
    return years_df.join(
        exact_auc(scored_df, "margin", ["test_year"]), "test_year"
    ).select(
        year,
        "train_rows",
        (col("good_loans") + col("bad_loans")).alias("test_rows"),
        col("bad_loans").alias("test_bad"),
        "auc",
    )


def _label_counts(loans: DataFrame, segment_col: str) -> DataFrame:
    return loans.groupBy(segment_col).agg(
        count_if(is_good()).alias("good"), count_if(is_bad()).alias("bad")
    )


def _newton_step(train_df: DataFrame, state: DataFrame) -> DataFrame:
    """Run one Newton iteration per segment in ``state``, backtracking by half the last step if the loss increased.

    Features are divided by ``scales``, their maximum absolute values within the segment, to prevent overflow.
    """
    n_weights = 1 + len(FEATURES)
    arrow_schema = to_arrow_schema(state.schema.toNullable())
    upper_indices = np.triu_indices(n_weights)
    inputs = [
        f"{name} / scales[{i}] AS x{i}" for i, name in enumerate(["1", *FEATURES])
    ]
    df = join_lookup(
        train_df, state.select("cell", "scales", "weights"), "cell"
    ).dropna(subset=["weights"])
    df = df.selectExpr("cell", LABEL, f"{_MARGIN_EXPR} AS margin", *inputs).withColumn(
        "p", sigmoid(col("margin"))
    )
    gradient_sql = ", ".join(f"sum((p - {LABEL}) * x{i})" for i in range(n_weights))
    hessian_sql = ", ".join(
        f"sum(p * (1 - p) * x{i} * x{j})" for i, j in zip(*upper_indices, strict=True)
    )
    sums_df = df.groupBy("cell").agg(
        F.sum(log_loss(col("margin"), col(LABEL))).alias("loss"),
        expr(f"array({gradient_sql})").alias("gradient"),
        expr(f"array({hessian_sql})").alias("hessian"),
    )

    def update_segment(segment: pa.Table) -> pa.Table:
        columns = "weights", "step", "scales", "gradient", "hessian"
        weights, step, scales, gradients, hessians = (
            np.array(segment[name].to_pylist()) for name in columns
        )
        loss = segment["loss"].to_numpy().sum()
        best = segment["best"][0].as_py()
        if loss <= best:
            # The intercept block of the Hessian is diagonal, so eliminate the intercepts first (Schur complement).
            curvature = np.maximum(hessians[:, :1], 1e-12)
            cross_terms = hessians[:, 1:n_weights]
            hessian = np.zeros((n_weights, n_weights))
            hessian[upper_indices] = hessian[upper_indices[::-1]] = hessians.sum(axis=0)
            diag_scale = np.sqrt(np.maximum(hessian.diagonal()[1:], 1e-300))
            schur = (
                (hessian[1:, 1:] - cross_terms.T @ (cross_terms / curvature))
                / diag_scale
                / diag_scale[:, None]
            )
            rhs = (gradients[:, 1:] - cross_terms * gradients[:, :1] / curvature).sum(
                axis=0
            ) / diag_scale
            slope_steps = (
                np.linalg.solve(schur + 1e-11 * np.eye(n_weights - 1), rhs) / diag_scale
            )
            intercept_steps = (gradients[:, 0] - cross_terms @ slope_steps) / curvature[
                :, 0
            ]
            scaled_step = np.column_stack(
                [intercept_steps, np.tile(slope_steps, (len(segment), 1))]
            )
            done = (scaled_step * gradients).sum() / 2 < TOLERANCE * segment[
                "n_loans"
            ].to_numpy().sum()
            best, step = loss, scaled_step / scales
            weights = weights - step
        else:
            step, done = step / 2, False
            weights = weights + step
        updates = {
            "weights": list(weights),
            "step": list(step),
            "best": [best] * len(step),
            "done": [done] * len(step),
        }
        return pa.table(
            {name: segment[name] for name in ("cell", "n_loans", "scales")} | updates
        ).cast(arrow_schema)

    by_segment = state.join(sums_df, "cell").groupBy(
        col("cell.segment").alias("segment")
    )
    return by_segment.applyInArrow(update_segment, state.schema.toNullable())
