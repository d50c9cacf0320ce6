"""Test ROC AUC and correlations against reference implementations."""

import random

import numpy as np
import pytest

from lendmill.operators.correlation import correlation_matrix, target_correlations
from lendmill.operators.metrics import approx_auc, exact_auc, roc_curve
from lendmill.schema import LABEL
from tests.support import pairwise_auc


@pytest.fixture(scope="module")
def groups():
    """Return (score, label) pairs by group. Binning cannot separate the scores within "crowded" or "extreme"."""
    rng = random.Random(5)
    labels = [int(rng.random() < 0.7) for _ in range(900)]
    return {
        "spread": [(rng.gauss(label, 1), label) for label in labels],
        "tied": [(float(rng.randint(0, 2) + label), label) for label in labels],
        "crowded": [
            (0.3 + 1e-9 * rng.gauss(label, 1), label) for label in labels[:200]
        ],
        "extreme": [(1e6 + rng.gauss(label, 1), label) for label in labels[:200]],
        None: [(1.0, 0), (1.0 + 1e-12, 1)],
        "signed zeros": [(-0.0, 0), (0.0, 1), (0.0, 0)],
        "only good": [(0.0, 1), (1.0, 1)],
    }


@pytest.mark.parametrize(("auc", "error"), [(exact_auc, 1e-12), (approx_auc, 0.001)])
def test_auc_matches_pairwise_definition(spark, groups, auc, error):
    rows = [(name, *loan) for name, loans in groups.items() for loan in loans]
    aucs = auc(
        spark.createDataFrame(rows, f"name string, margin double, {LABEL} int"),
        "margin",
        ["name"],
    ).collect()
    assert len(aucs) == len(groups)
    for row in aucs:
        scores, labels = zip(*groups[row.name], strict=True)
        assert (row.good_loans, row.bad_loans) == (labels.count(1), labels.count(0))
        assert row.auc == pytest.approx(pairwise_auc(scores, labels), abs=error)


def test_roc_curve_treats_probability_equal_to_cutoff_as_declined(spark):
    cutoffs = np.arange(101) / 100
    probabilities = np.concatenate(
        [cutoffs, np.nextafter(cutoffs, 0), np.nextafter(cutoffs, 1)]
    )
    scored_df = spark.createDataFrame(
        [(p, 1) for p in probabilities.tolist()], f"probability double, {LABEL} int"
    )
    approved_counts = dict(
        roc_curve(scored_df).select("cutoff_percent", "good_approved").collect()
    )
    assert approved_counts == {
        percent: (probabilities > cutoff).sum()
        for percent, cutoff in enumerate(cutoffs)
    }


def test_correlations_handle_large_offsets_and_constant_columns(spark):
    x, noise = np.random.default_rng(2).normal(size=(2, 500))
    columns = {"x": x, "far": 1e9 + x + noise, "constant": np.full(500, 0.1)}
    df = spark.createDataFrame(
        np.column_stack(list(columns.values())).tolist(), list(columns)
    )
    expected = {"x": 1.0, "far": np.corrcoef(x, columns["far"])[0, 1], "constant": None}
    matrix_rows = correlation_matrix(df, df.columns).collect()
    matrix = {(row.column_a, row.column_b): row.correlation for row in matrix_rows}
    assert all(matrix[a, b] == matrix[b, a] for a in columns for b in columns)
    assert {name: matrix["x", name] for name in columns} == pytest.approx(
        expected, abs=1e-12
    )
    target_corr_df = target_correlations(df, ["far", "constant"], "x").select(
        "feature", "correlation"
    )
    assert dict(target_corr_df.collect()) | {"x": 1.0} == pytest.approx(
        expected, abs=1e-6
    )
