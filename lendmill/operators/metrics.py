"""Binary classification metrics for loan scores and decisions. All inputs must be labelled loans."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    rint,
    spark_partition_id,
    try_divide,
    when,
)

from lendmill.functions.loans import is_bad, is_good
from lendmill.functions.numeric import sum_or_zero
from lendmill.operators.joins import broadcast_if_small
from lendmill.operators.ordering import (
    BLOCK,
    PLACE,
    assign_block_positions,
    sum_of_preceding_blocks,
)
from lendmill.sources.workspace import pin

# Margins are binned on an asinh scale: bins are narrow near 0 and widen outward, up to about +/-1500.
_BINS_PER_UNIT = 2048
_MAX_BIN = 8 * _BINS_PER_UNIT


def _label_counts() -> list[Column]:
    return [count_if(is_good()).alias("good"), count_if(is_bad()).alias("bad")]


def _share_of_pairs(pair_count_col: str) -> Column:
    return try_divide(
        F.sum(pair_count_col), F.sum("good").cast("double") * F.sum("bad")
    )


def _auc_aggregates() -> list[Column]:
    return [
        sum_or_zero("good").alias("good_loans"),
        sum_or_zero("bad").alias("bad_loans"),
        _share_of_pairs("wins").alias("auc"),
    ]


def exact_auc(scored: DataFrame, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``good_loans``, ``bad_loans`` and ``auc`` per group. AUC is null unless both labels occur.

    ROC AUC is the probability that a good loan scores higher than a bad one, with ties counting as half.
    Pairs are counted without being materialised. Loans are sorted by score, with each bad loan emitted twice:
    before and after the good loans it ties with. A good loan then contributes half a concordant pair for each
    preceding bad entry, a count derived from its position. The sorted rows are range-partitioned into blocks
    of similar size, so neither a group nor a set of tied scores has to fit in one task.
    """
    tie_offsets = when(is_good(), lit([0])).otherwise(lit([-1, 1]))
    # Break ties by source partition id so that equal entries can be split across blocks.
    entries = scored.select(
        *by,
        score,
        explode(tie_offsets).alias("side"),
        spark_partition_id().alias("origin"),
    )
    is_good_entry = col("side") == 0
    block_stats = (
        assign_block_positions(entries, *entries.columns)
        .groupBy(BLOCK, *by)
        .agg(
            count_if(is_good_entry).alias("good"),
            count_if(col("side") == 1).alias("bad"),
            count_if(~is_good_entry).alias("bad_entries"),
            (
                sum_or_zero(when(is_good_entry, col(PLACE)))
                - count_if(is_good_entry) * F.min(PLACE)
            ).alias("entries_ahead"),
        )
    )
    in_block_pairs = col("entries_ahead") - col("good") * (col("good") - 1) / 2
    cross_block_pairs = col("good").cast("double") * sum_of_preceding_blocks(
        "bad_entries", by
    )
    return (
        block_stats.withColumn("wins", (in_block_pairs + cross_block_pairs) / 2)
        .groupBy(*by)
        .agg(*_auc_aggregates())
    )


def approx_auc(
    scored: DataFrame, margin: str, by: Sequence[str], max_error: float = 0.001
) -> DataFrame:
    """Approximate ``exact_auc`` for log odds within ``max_error``, shuffling only a bounded histogram per group.

    Only pairs in the same bin can be misranked, by half a pair each, so the histogram also gives an error
    bound. Groups whose bound reaches ``max_error`` fall back to the exact computation.
    """
    raw_bin = floor(asinh(margin) * _BINS_PER_UNIT)
    clamped_bin = greatest(least(raw_bin, lit(_MAX_BIN)), lit(-_MAX_BIN))
    bins = scored.groupBy(*by, clamped_bin.alias("level")).agg(
        *_label_counts(), (F.min(margin) < F.max(margin)).alias("mixed")
    )
    concordant_pairs = col("good") * (
        F.sum("bad").over(Window.partitionBy(*by).orderBy("level")) - col("bad") / 2
    )
    max_pair_error = when(col("mixed"), col("good") / 2 * col("bad")).otherwise(0.0)
    needs_exact = coalesce(_share_of_pairs("in_doubt") >= max_error, lit(False))
    estimates = pin(
        bins.withColumns({"wins": concordant_pairs, "in_doubt": max_pair_error})
        .groupBy(*by)
        .agg(*_auc_aggregates(), needs_exact.alias("too_coarse"))
    )
    within_tolerance = estimates.filter(~col("too_coarse")).drop("too_coarse")
    fallback_groups = estimates.filter("too_coarse").select(
        *[col(name).alias(f"_{name}") for name in by]
    )
    if fallback_groups.isEmpty():
        return within_tolerance
    join_condition = [col(name).eqNullSafe(col(f"_{name}")) for name in by]
    fallback_loans = scored.join(
        broadcast_if_small(fallback_groups), join_condition, "left_semi"
    )
    return within_tolerance.unionByName(exact_auc(fallback_loans, margin, by))


def confusion_metrics(
    decisions: DataFrame, approved: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix, accuracy, and the precision and recall of approvals per group."""
    good_approved = count_if(is_good() & approved)
    bad_declined = count_if(is_bad() & ~approved)
    return decisions.groupBy(*by).agg(
        good_approved.alias("good_approved"),
        count_if(is_bad() & approved).alias("bad_approved"),
        count_if(is_good() & ~approved).alias("good_declined"),
        bad_declined.alias("bad_declined"),
        try_divide(good_approved + bad_declined, count("*")).alias("accuracy"),
        try_divide(good_approved, count_if(approved)).alias("precision_good"),
        try_divide(good_approved, count_if(is_good())).alias("recall_good"),
    )


def roc_curve(scored: DataFrame) -> DataFrame:
    """Compute a ROC point for each ``cutoff_percent`` from 0 to 100, approving loans with ``probability`` above it.

    Each loan is counted once, at the lowest cutoff that declines it; the curve is a cumulative sum of
    those 101 counts.
    """
    probability = col("probability")
    nearest_cutoff = rint(probability * 100).cast("int")
    min_decline_cutoff = nearest_cutoff + (probability > nearest_cutoff / 100).cast(
        "int"
    )
    counts = scored.groupBy(min_decline_cutoff.alias("cutoff_percent")).agg(
        *_label_counts()
    )
    cutoffs = scored.sparkSession.range(101, numPartitions=1).select(
        col("id").cast("int").alias("cutoff_percent")
    )
    cutoff_window = Window.orderBy("cutoff_percent")
    following_window = cutoff_window.rowsBetween(1, Window.unboundedFollowing)
    full_window = cutoff_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    good_approved, bad_approved = (
        coalesce(F.sum(name).over(following_window), lit(0)) for name in ("good", "bad")
    )
    return cutoffs.join(counts, "cutoff_percent", "left").select(
        "cutoff_percent",
        good_approved.alias("good_approved"),
        bad_approved.alias("bad_approved"),
        try_divide(good_approved, F.sum("good").over(full_window)).alias(
            "true_positive_rate"
        ),
        try_divide(bad_approved, F.sum("bad").over(full_window)).alias(
            "false_positive_rate"
        ),
        try_divide(bad_approved, good_approved + bad_approved).alias(
            "approved_bad_rate"
        ),
    )
