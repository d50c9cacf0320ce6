"""Parquet tables with atomic batch writes, so a failed write leaves no partial data.

Each batch is written to a hidden staging folder and then renamed. Like Spark's streaming checkpoints, this
requires a file system with atomic renames and a single writer per table.
"""

from collections.abc import Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import LongType, StructField, StructType

from lendmill.schema import empty_table
from lendmill.sources.folders import StagingFolder, Folder, write_atomically

# A keyed table is compacted once its pending changes reach this fraction of its size, or this many batches.
MERGE_SHARE = 0.25
MAX_PENDING_BATCHES = 288


class BatchTable:
    """An append-only table with one ``batch=<id>`` partition per batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._written_here: dict[int, StagingFolder] = {}

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(
            int(name.removeprefix("batch="))
            for name in Folder(self._spark, self._path).names("batch=*")
        )

    def last_before(self, batch_id: int) -> list[int]:
        """Return the last committed ID before ``batch_id`` as a list (empty if none), without a directory listing."""
        return list(islice(filter(self.holds, reversed(range(batch_id))), 1))

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return Folder(self._spark, self._folder(batch_id)).exists()

    def size(self, batch_id: int) -> int:
        """Return the size of a committed batch in bytes."""
        return Folder(self._spark, self._folder(batch_id)).size()

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Append a new batch atomically."""
        self._written_here[batch_id] = write_atomically(
            rows.select(self._schema.names), self._folder(batch_id)
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        if batch_ids is None and Folder(self._spark, self._path).exists():
            return (
                self._spark.read.schema(self._schema)
                .parquet(self._path)
                .select(self._schema.names)
            )
        return self.read_numbered(batch_ids or []).drop("batch")

    def read_numbered(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        schema = StructType([*self._schema, StructField("batch", LongType())])
        if not batch_ids:
            return empty_table(self._spark, schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._path)
            .parquet(*map(self._folder, batch_ids))
        )

    def discard_before(self, batch_id: int) -> None:
        """Delete the batches before ``batch_id`` that this instance wrote. Batches from previous runs are retained."""
        for old_id in [
            written_id for written_id in self._written_here if written_id < batch_id
        ]:
            self._written_here.pop(old_id).remove()

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/batch={batch_id}"


class KeyedTable:
    """A merge-on-read table with one row per key, where each batch is an upsert.

    A batch writes only its own rows, so its cost is proportional to its size. Readers apply pending changes
    until enough have accumulated to justify compacting them into the base table.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        self._merged = BatchTable(spark, f"{path}/merged", schema)
        self._changes = BatchTable(spark, f"{path}/changes", schema)
        self._keys = keys

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch has been committed, either compacted or still pending."""
        merged_ids, pending_ids = self._current()
        return batch_id <= max(merged_ids + pending_ids, default=-1)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows``. Their keys must be unique, and ``batch_id`` must be greater than all committed IDs."""
        merged_ids, pending_ids = self._current()
        if not merged_ids:
            self._merged.write(rows, batch_id)
            return
        self._changes.write(rows, batch_id)
        pending_ids.append(batch_id)
        pending_bytes = sum(map(self._changes.size, pending_ids))
        if len(
            pending_ids
        ) >= MAX_PENDING_BATCHES or pending_bytes >= MERGE_SHARE * self._merged.size(
            merged_ids[0]
        ):
            self._merged.write(self.read(), batch_id)
            self._merged.discard_before(merged_ids[0])
            self._changes.discard_before(pending_ids[0])

    def read(self) -> DataFrame:
        """Return the latest row for each key. The base table is not shuffled while the pending changes are small."""
        merged_ids, pending_ids = self._current()
        base = self._merged.read(merged_ids)
        if not pending_ids:
            return base
        changes = self._changes.read_numbered(pending_ids)
        unchanged = base.join(
            changes,
            [base[key].eqNullSafe(changes[key]) for key in self._keys],
            "left_anti",
        )
        values = struct(*[name for name in base.columns if name not in self._keys])
        latest_changes = changes.groupBy(*self._keys).agg(
            max_by(values, "batch").alias("_values")
        )
        return unchanged.unionByName(latest_changes.select(*self._keys, "_values.*"))

    def _current(self) -> tuple[list[int], list[int]]:
        """Return the latest merged batch ID (as a list, initially empty) and the pending batch IDs after it."""
        merged_ids = self._merged.batches()[-1:]
        return merged_ids, [
            batch_id for batch_id in self._changes.batches() if batch_id > merged_ids[0]
        ]
