"""Working copies of tables in a job's output folder, so that jobs never modify their input tables."""

from pyspark.sql import SparkSession

from lendmill.sources.folders import Folder, write_atomically
from lendmill.sources.stores import REPORT_FOLDER, FolderStore
from lendmill.sources.tables import read_table, table_path


def open_working_store(
    spark: SparkSession, data_dir: str, output_dir: str, changing: str | None = None
) -> FolderStore:
    """Open a store over ``data_dir``, with its report and a writable copy of the ``changing`` table in ``output_dir``.

    The table is copied on first use, so a rerun with the same ``output_dir`` resumes from the previous run's state.
    """
    paths = {
        table: table_path(data_dir, table) for table in ("loan_data", "pred_loan_data")
    }
    if changing is not None:
        paths[changing] = table_path(output_dir, changing)
        if not Folder(spark, paths[changing]).exists():
            write_atomically(read_table(spark, data_dir, changing), paths[changing])
    return FolderStore(
        spark,
        paths["loan_data"],
        paths["pred_loan_data"],
        f"{output_dir}/{REPORT_FOLDER}",
    )
