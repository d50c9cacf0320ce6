"""A Parquet snapshot table. Its path contains only the current version, so any Parquet reader can open it.

Changes are staged in the sibling folder ``_<name>_versions`` and committed by renaming. A change interrupted
during staging has no effect; one interrupted between renames is rolled forward on the next access.
This requires a file system with atomic renames and a single writer.

Replaced files are deleted only if the same instance wrote them. Files from earlier runs are moved to
``_<name>_versions/retired``, which should have a retention policy.
"""

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from lendmill.schema import empty_table
from lendmill.sources.folders import StagingFolder, Folder, write_atomically

# Limits write amplification: updating one row rewrites at most this many rows.
ROWS_PER_FILE = 250_000

_NOTE = "_note-"
_FILE = "replaces"


class SnapshotTable:
    """A table that supports full replacement and file-level copy-on-write updates."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._path = path.rstrip("/")
        self._schema = schema
        parent, name = posixpath.split(self._path)
        self._versions = posixpath.join(parent, f"_{name}_versions")
        self._files_written_here: set[str] = set()

    def read(self) -> DataFrame:
        """Return the current snapshot, valid until the next change. It is empty before the first write."""
        self._complete_changes()
        if not self._folder(self._path).exists():
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(self._path)

    def replace(self, rows: DataFrame) -> None:
        """Publish a new snapshot. The previous snapshot's metadata note is not carried over."""
        self._complete_changes()
        staging = write_atomically(
            rows.select(self._schema.names),
            f"{self._versions}/whole",
            maxRecordsPerFile=ROWS_PER_FILE,
        )
        self._publish(staging)
        self._files_written_here = set(staging.names("*.parquet"))

    def update(
        self,
        filter_fn: Callable[[DataFrame], DataFrame],
        update_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the files with rows matching ``filter_fn``. ``update_fn`` must keep all their rows and columns."""
        file_name_col = col("_metadata.file_name").alias(_FILE)
        file_names = (
            filter_fn(self.read().select("*", file_name_col))
            .select(_FILE)
            .distinct()
            .collect()
        )
        if file_names:
            df = self._spark.read.schema(self._schema).parquet(
                *[f"{self._path}/{name}" for (name,) in file_names]
            )
            updated_df = update_fn(df.select("*", file_name_col)).select(
                *self._schema.names, _FILE
            )
            staging = write_atomically(
                updated_df.repartition(len(file_names), _FILE),
                f"{self._versions}/files",
                partitionBy=_FILE,
            )
            self._swap_files(staging)
            staging.remove()
            self._files_written_here.update(name for (name,) in file_names)

    def note(self) -> str | None:
        """Return the current snapshot's metadata note, or ``None`` if it has none."""
        self._complete_changes()
        return next(
            (
                name.removeprefix(_NOTE)
                for name in self._folder(self._path).names(f"{_NOTE}*")
            ),
            None,
        )

    def set_note(self, text: str) -> None:
        """Attach a short metadata note to the current snapshot, stored in the name of a hidden empty folder."""
        path = f"{self._path}/{_NOTE}{text}"
        previous_note = self.note()
        if previous_note is None:
            self._folder(path).create()
        elif previous_note != text:
            self._folder(f"{self._path}/{_NOTE}{previous_note}").move_to(path)

    def _complete_changes(self) -> None:
        if (pending_snapshot := self._folder(f"{self._versions}/whole")).exists():
            self._publish(pending_snapshot)
        if (pending_files := self._folder(f"{self._versions}/files")).exists():
            self._swap_files(pending_files)
            pending_files.move_to(self._retired())

    def _publish(self, snapshot: Folder) -> None:
        previous = self._folder(self._path)
        trash = StagingFolder(self._spark, f"{self._versions}/spent")
        if previous.exists():
            is_owned = self._files_written_here and self._files_written_here == set(
                previous.names("[^_.]*")
            )
            previous.move_to(trash.path if is_owned else self._retired())
        snapshot.move_to(self._path)
        trash.remove()

    def _swap_files(self, staging: Folder) -> None:
        """Replace data files with their staged versions. Safe to retry after a failure at any step."""
        retired_path = self._retired()
        trash = StagingFolder(self._spark, f"{self._versions}/spent")
        for partition_dir in staging.names(f"{_FILE}=*"):
            name = partition_dir.partition("=")[2]
            for staged_name in self._folder(f"{staging.path}/{partition_dir}").names(
                "*.parquet"
            ):
                is_owned = name in self._files_written_here
                if (old_file := self._folder(f"{self._path}/{name}")).exists():
                    old_file.move_to(
                        f"{trash.path if is_owned else retired_path}/{name}"
                    )
                self._folder(f"{staging.path}/{partition_dir}/{staged_name}").move_to(
                    f"{self._path}/{name}"
                )
        trash.remove()

    def _retired(self) -> str:
        return f"{self._versions}/retired/{uuid.uuid4().hex}"

    def _folder(self, path: str) -> Folder:
        return Folder(self._spark, path)
