"""Materialize intermediate results in the cluster's shared storage so that they survive executor loss."""

import tempfile
import uuid
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lendmill.sources.folders import Checkpoint, StagingFolder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_active_scratch: ContextVar["Scratch | None"] = ContextVar("open_scratch", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without that setting."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="lendmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/lendmill/{prefix}-{uuid.uuid4().hex}"


def pin(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in a reliable checkpoint, preserving its partitions."""
    get_shared_folder(df.sparkSession)
    checkpoint = Checkpoint(df)
    if scratch := _active_scratch.get():
        scratch.folders[checkpoint.rows] = checkpoint
    return checkpoint.rows


def pin_columnar(df: DataFrame, compression: str = "zstd") -> DataFrame:
    """Materialize ``df`` as Parquet. Prefer this to ``pin`` for large tables that benefit from column pruning."""
    spark = df.sparkSession
    folder = StagingFolder(spark, unique_folder_path(spark, "pinned"), prefix="pinned")
    try:
        df.write.parquet(folder.path, compression=compression)
    except Exception:
        folder.remove()
        raise
    materialized_df = spark.read.schema(df.schema).parquet(folder.path)
    if scratch := _active_scratch.get():
        scratch.folders[materialized_df] = folder
    return materialized_df


class Scratch:
    """A context manager that deletes materialized DataFrames on exit: ``with Scratch() as scratch: ...``.

    It tracks only DataFrames pinned by the current thread inside the block, directly or through other operators.
    """

    def __enter__(self) -> "Scratch":
        self.folders: dict[DataFrame, Checkpoint | StagingFolder] = {}
        self._outer = _active_scratch.get()
        _active_scratch.set(self)
        return self

    def __exit__(self, *exc_info: object) -> None:
        _active_scratch.set(self._outer)
        self.release(*self.folders)

    def pin(self, df: DataFrame, compression: str = "zstd") -> DataFrame:
        """Run ``pin_columnar`` and have Spark delete the shuffle files without waiting for garbage collection."""
        conf = df.sparkSession.conf
        previous_value = conf.get(SHUFFLE_CLEANUP)
        conf.set(SHUFFLE_CLEANUP, "true")
        try:
            return pin_columnar(df, compression)
        finally:
            conf.set(SHUFFLE_CLEANUP, previous_value)

    def keep(self, df: DataFrame, compression: str = "zstd") -> DataFrame:
        """Materialize a result that outlives this block. The enclosing ``Scratch``, if any, takes ownership."""
        materialized_df = self.pin(df, compression)
        folder = self.folders.pop(materialized_df)
        if self._outer:
            self._outer.folders[materialized_df] = folder
        return materialized_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files backing ``dfs`` immediately, ignoring any DataFrame not pinned in this block."""
        for df in dfs:
            if folder := self.folders.pop(df, None):
                folder.remove()
