"""Helpers for writing tables to folders on any Hadoop file system. Existing data is never overwritten."""

import posixpath
import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession


class Folder:
    """A Hadoop path wrapper for file system operations that DataFrame readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(hadoop_path)

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._location.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def matches(self, pattern: str) -> list[str]:
        """List the paths under this folder that match a glob pattern; empty if the folder does not exist."""
        escaped_path = re.sub(r"([][{}*?\\])", r"\\\1", self._location.toString())
        statuses = self._files.globStatus(
            getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(
                f"{escaped_path}/{pattern}"
            )
        )
        return [status.getPath().toString() for status in statuses or []]

    def names(self, pattern: str = "*") -> list[str]:
        """List the base names of the entries that match a glob pattern."""
        return [posixpath.basename(path) for path in self.matches(pattern)]

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._files.getContentSummary(self._location).getLength()

    def move_to(self, path: str) -> None:
        """Rename the folder to ``path``, which must not exist."""
        require_paths_absent(self._spark, path)
        target = Folder(self._spark, path)
        self._files.mkdirs(target._location.getParent())
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {path}")
        self.path, self._location = target.path, target._location


class StagingFolder(Folder):
    """A uniquely named sibling of ``path`` for staging output, hidden by default.

    Only staging folders created by this process can be removed, which protects pre-existing data.
    """

    def __init__(self, spark: SparkSession, path: str, prefix: str = "_draft"):
        parent = posixpath.dirname(path.rstrip("/"))
        super().__init__(spark, posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}"))

    def remove(self) -> None:
        """Recursively delete the folder, even if it has been moved."""
        self._files.delete(self._location, True)


class Checkpoint:
    """A new reliable checkpoint of a DataFrame, stored in its own folder."""

    def __init__(self, rows: DataFrame):
        self.rows = rows.checkpoint()

    def remove(self) -> None:
        """Delete the checkpoint folder. The checkpointed DataFrame is unreadable afterwards."""
        path = self.rows._jdf.logicalPlan().rdd().getCheckpointFile().get()
        folder = Folder(self.rows.sparkSession, path)
        folder._files.delete(folder._location, True)


def require_paths_absent(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` if any of the paths already exists."""
    for path in paths:
        if Folder(spark, path).exists():
            raise FileExistsError(f"refusing to overwrite {path}")


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    require_paths_absent(rows.sparkSession, path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_atomically(rows: DataFrame, path: str, **options: str | int) -> StagingFolder:
    """Stage a new Parquet table and atomically rename it to ``path``. ``options`` are passed to the writer."""
    staging = StagingFolder(rows.sparkSession, path)
    try:
        rows.write.save(staging.path, "parquet", **options)
        staging.move_to(path)
    except Exception:
        staging.remove()
        raise
    return staging


def write_split_tables(
    rows: DataFrame,
    split_col: Column,
    paths: Mapping[str, str],
    columns: Sequence[str] = ("*",),
) -> dict[str, DataFrame]:
    """Split ``rows`` into new Parquet tables of the selected ``columns`` in one pass, and read them back.

    ``paths`` maps each value of ``split_col`` to an output path. A value with no rows produces an empty table.
    """
    spark = rows.sparkSession
    require_paths_absent(spark, *paths.values())
    empty_df = rows.select(*columns).limit(0)
    staging = StagingFolder(spark, next(iter(paths.values())))
    try:
        rows.select(*columns, split_col.alias("_part")).write.partitionBy(
            "_part"
        ).parquet(staging.path)
        written_splits = {
            name.removeprefix("_part=") for name in staging.names("_part=*")
        }
        if unmapped_splits := written_splits - set(paths):
            raise ValueError(
                f"no table is named for the parts {sorted(unmapped_splits)}"
            )
        for name, path in paths.items():
            if name in written_splits:
                Folder(spark, f"{staging.path}/_part={name}").move_to(path)
            else:
                empty_df.write.parquet(path)
    finally:
        staging.remove()
    return {
        name: spark.read.schema(empty_df.schema).parquet(path)
        for name, path in paths.items()
    }


def write_csv_report(rows: DataFrame, sort_cols: list[Column], path: str) -> DataFrame:
    """Write a small report as a single sorted CSV file with a header, and read it back."""
    require_paths_absent(rows.sparkSession, path)
    rows.repartition(1).sortWithinPartitions(*sort_cols).write.csv(path, header=True)
    return rows.sparkSession.read.csv(
        path, schema=rows.schema, header=True, mode="FAILFAST"
    )
