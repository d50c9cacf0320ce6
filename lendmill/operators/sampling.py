"""Deterministic samples and splits that are stable across reruns, retries, row order and file layout."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    log,
    rand,
    sequence,
    struct,
    to_json,
    when,
)

from lendmill.functions.numeric import uniform_hash
from lendmill.sources.workspace import pin_columnar

DEFAULT_SEED = 42
TRAIN_FRACTION = 0.8
SAMPLE_FRACTION = 0.01


def _uniform_hash_by_id(salt: str, seed: int) -> Column:
    # Salt the hash so that a sample and a split with the same seed are independent.
    return uniform_hash(lit(salt), col("id").cast("bigint"), seed=seed)


def _assign_split(uniform_value: Column, train_share: float) -> Column:
    return when(uniform_value < train_share, "train").otherwise("test")


def is_train() -> Column:
    """Return whether the row is in the training split."""
    return col("data_split") == "train"


def is_sampled(share: float = SAMPLE_FRACTION, seed: int = DEFAULT_SEED) -> Column:
    """Return true with probability ``share``, determined only by the row's ``id`` and the seed."""
    return _uniform_hash_by_id("sample", seed) < share


def sample_by_id(
    rows: DataFrame, share: float = SAMPLE_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the rows selected by ``is_sampled``."""
    return rows.filter(is_sampled(share, seed))


def split_by_id(
    rows: DataFrame, train_share: float = TRAIN_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``data_split``, "train" or "test", determined only by the row's ``id`` and the seed."""
    return rows.withColumn(
        "data_split", _assign_split(_uniform_hash_by_id("split", seed), train_share)
    )


def random_split(
    rows: DataFrame, train_share: float = TRAIN_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``data_split`` to rows that have no key.

    The random assignment depends on partitioning, so it is materialised immediately. Otherwise training
    and testing could each see a different split.
    """
    return pin_columnar(
        rows.withColumn("data_split", _assign_split(rand(seed), train_share))
    )


def sample_fixed_size(
    rows: DataFrame, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``size`` rows (all, if there are fewer) uniformly without replacement. No key is required.

    Each row gets an exponentially distributed arrival time from a hash of its values, and the earliest rows
    are selected. Duplicate rows need separate arrival times. With k duplicates remaining, the interarrival
    time is exponential with rate k (Renyi, 1953), so the earliest ``size`` arrivals of any number of
    duplicates are generated directly. Later ones could never be selected.
    """
    columns = rows.columns

    def interarrival_time(copy_number: Column) -> Column:
        return -log(uniform_hash(to_json(struct(*columns)), copy_number, seed=seed)) / (
            col("_copies") - copy_number + 1
        )

    row_counts = rows.groupBy(*columns).agg(count("*").alias("_copies"))
    candidates = (
        row_counts.withColumn("_arrival", interarrival_time(lit(1)))
        .orderBy("_arrival", *columns)
        .limit(size)
    )
    copies = candidates.withColumn(
        "_copy", explode(sequence(lit(1), least("_copies", lit(size)).cast("int")))
    )
    arrival_time = F.sum(interarrival_time(col("_copy"))).over(
        Window.partitionBy(*columns).orderBy("_copy")
    )
    return (
        copies.withColumn("_arrival", arrival_time)
        .orderBy("_arrival", *columns)
        .limit(size)
        .select(*columns)
    )
