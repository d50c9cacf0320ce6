"""Model and service monitoring that needs no outcome labels: drift, daily anomalies and adverse action reasons."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    lit,
    log,
    posexplode,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from lendmill.functions.sqltext import array_of, string_array_literal
from lendmill.operators.ordering import exact_quantiles
from lendmill.sources.workspace import Scratch

N_BINS = 10
BASELINE_DAYS, MIN_BASELINE_DAYS = 14, 7
ALERT_DEVIATIONS = 3


def population_stability_index(
    baseline: DataFrame, current: DataFrame, variables: Sequence[str], by: str
) -> DataFrame:
    """Compute the population stability index (``psi``) and ``n_loans`` per ``variable`` and group of ``current``.

    Bin edges are the baseline's exact deciles. Each bin count is smoothed by adding 0.5, so that none is zero.
    Returns no rows if the baseline is empty.
    """

    def unpivot_variables(df: DataFrame, *id_cols: str) -> DataFrame:
        return df.select(
            *id_cols, posexplode(array_of(variables, "double")).alias("place", "value")
        )

    with Scratch():
        deciles = sorted(
            exact_quantiles(
                unpivot_variables(baseline), "value", ["place"], N_BINS
            ).collect()
        )
    bin_edges, baseline_shares = [], []
    for start in range(0, len(deciles), N_BINS - 1):
        variable_deciles = deciles[start : start + N_BINS - 1]
        cum_counts = [
            0,
            *(decile.n_at_most for decile in variable_deciles),
            variable_deciles[0].n_values,
        ]
        bin_edges.append([decile.value for decile in variable_deciles])
        baseline_shares.append(
            [
                (cum_counts[i + 1] - cum_counts[i] + 0.5)
                / (cum_counts[-1] + N_BINS / 2)
                for i in range(N_BINS)
            ]
        )
    variable_edges, expected_shares = (
        _matrix_literal(matrix)[col("place")] for matrix in (bin_edges, baseline_shares)
    )
    bin_number = sum(
        (col("value") > variable_edges[i]).cast("int") for i in range(N_BINS - 1)
    )
    counts = (
        unpivot_variables(current.filter(lit(bool(deciles))), by)
        .groupBy(by, "place", bin_number.alias("bin"))
        .count()
    )
    terms = []
    for i in range(N_BINS):
        actual_share = (
            F.sum(when(col("bin") == i, col("count")).otherwise(0)) + 0.5
        ) / (F.sum("count") + N_BINS / 2)
        terms.append(
            (actual_share - expected_shares[i]) * log(actual_share / expected_shares[i])
        )
    psi = counts.groupBy("place", by).agg(
        F.sum("count").alias("n_loans"), sum(terms).alias("psi")
    )
    return psi.select(
        string_array_literal(variables)[col("place")].alias("variable"),
        by,
        "n_loans",
        "psi",
    )


def with_alerts(daily_metrics: DataFrame) -> DataFrame:
    """Add ``baseline`` and ``alert`` to a gapless series of ``scoring_day``, ``metric`` and ``metric_value``.

    The baseline is the rolling mean of the preceding days, or null if too few of them have a value.
    """
    value = col("metric_value")
    baseline_window = (
        Window.partitionBy("metric")
        .orderBy("scoring_day")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    baseline = when(
        count(value).over(baseline_window) >= MIN_BASELINE_DAYS,
        avg(value).over(baseline_window),
    )
    is_anomaly = (
        F.abs(value - baseline)
        > ALERT_DEVIATIONS * stddev_samp(value).over(baseline_window) + 1e-9
    )
    return daily_metrics.withColumns(
        {"baseline": baseline, "alert": is_anomaly.eqNullSafe(True)}
    )


def adverse_reasons(
    loans: DataFrame,
    weights: Mapping[str, float],
    typical_values: Mapping[str, float | None],
) -> DataFrame:
    """For each loan (``id``), rank the features that lower its margin relative to a typical loan, most negative first.

    Contributions are compared to nine decimals, with ties broken by feature name. The ranking needs no shuffle.
    """
    reasons = []
    for feature, weight in weights.items():
        value = col(feature).cast("double")
        typical_value = lit(typical_values[feature]).cast("double")
        contribution = weight * (value - typical_value)
        fields = {
            "feature": lit(feature),
            "feature_value": value,
            "typical_value": typical_value,
            "contribution": contribution,
        }
        reasons.append(
            struct(
                F.round(contribution, 9).alias("rounded"),
                *[v.alias(k) for k, v in fields.items()],
            )
        )
    adverse = sort_array(
        F.filter(array(*reasons), lambda reason: reason["rounded"] < 0)
    )
    ranked = loans.select("id", posexplode(adverse).alias("place", "reason")).select(
        "id", "place", "reason.*"
    )
    rank = (col("place") + 1).alias("reason_rank")
    return ranked.select(
        "id", "feature", rank, "feature_value", "typical_value", "contribution"
    )


def _matrix_literal(rows: Sequence[Sequence[float]]) -> Column:
    arrays = [
        "array(" + ", ".join(f"'{number!r}'" for number in row) + ")" for row in rows
    ]
    return expr(f"array({', '.join(arrays)})").cast("array<array<double>>")
