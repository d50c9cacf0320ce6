"""Grouping of very many small records, which Spark shuffles as one list for each bucket and not as a row each."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendmill.llm.texts import CHUNK_BYTES, iter_chunk_slices, run_start_mask

# About this many bytes of records make a bucket, and a task holds this many before it sends them off.
BUCKET_BYTES = 2**24
_SHUFFLE_BATCH_BYTES = 2**23


def bucket_count(spark: SparkSession, record_bytes: int) -> int:
    """Enough buckets to keep each one small, given the size of all records, and to give every task a few."""
    return max(
        record_bytes // BUCKET_BYTES + 1,
        4 * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def salt_hashes(hashes: np.ndarray, anywhere: np.ndarray) -> np.ndarray:
    """The hashes, changed so that the records which may go ``anywhere`` spread over the buckets."""
    return hashes + np.arange(len(hashes)) * anywhere


def to_buckets(
    rows: DataFrame,
    function: Callable[..., tuple],
    schema: str,
    count: int,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like ``map_chunks``, but the results are lists of ``records``, each list in one ``bucket`` out of ``count``.

    Before the columns of ``schema``, ``function`` returns a hash. Records with equal hashes share their bucket.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def listed(load: list[tuple[np.ndarray, pa.Array]]) -> pa.RecordBatch:
        buckets, records = zip(*load, strict=True)
        buckets = np.concatenate(buckets)
        order = np.argsort(buckets)
        firsts = np.flatnonzero(run_start_mask(buckets[order]))
        lists = pa.ListArray.from_arrays(
            np.append(firsts, len(order)), pa.concat_arrays(records).take(order)
        )
        return pa.record_batch([buckets[order[firsts]], lists], ["bucket", "records"])

    def in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load, size = [], 0
        for batch in batches:
            for part in iter_chunk_slices(batch.column(0), chunk_bytes):
                hashes, *fields = function(*batch[part].columns)
                records = pa.record_batch(fields, arrow_schema.names).cast(arrow_schema)
                load.append(
                    ((hashes % count).astype(np.int32), records.to_struct_array())
                )
                size += records.nbytes
                if size >= _SHUFFLE_BATCH_BYTES:
                    yield listed(load)
                    load, size = [], 0
        if load:
            yield listed(load)

    in_chunks.__name__ = function.__name__
    return rows.mapInArrow(in_chunks, f"bucket int, records array<struct<{schema}>>")


def map_buckets(
    buckets: DataFrame, function: Callable[..., tuple], schema: str
) -> DataFrame:
    """Turn all the records of each bucket of ``to_buckets`` into any number of rows, column by column."""
    declared = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(declared)

    def in_bucket(lists: pa.Table) -> pa.Table:
        fields = lists["records"].combine_chunks().flatten().flatten()
        return pa.table(list(function(*fields)), arrow_schema.names).cast(arrow_schema)

    in_bucket.__name__ = function.__name__
    return buckets.groupBy("bucket").applyInArrow(in_bucket, declared)
