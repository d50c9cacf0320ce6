"""Storage backends for the scoring service's loans, its prediction log and the report that joins them."""

import re
from collections.abc import Mapping, Sequence
from contextlib import closing
from typing import Protocol

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructField, StructType

from lendmill.operators.joins import MAX_LISTED_IDS, id_filter
from lendmill.operators.loading import next_id
from lendmill.operators.ordering import with_row_number
from lendmill.operators.predictions import (
    merge_latest_predictions,
    with_latest_prediction,
)
from lendmill.schema import LOAN_DATA, PREDICTION_LOG, conform_to_schema, empty_table
from lendmill.sources.folders import Folder
from lendmill.sources.snapshots import SnapshotTable
from lendmill.sources.tables import SCHEMAS, table_path
from lendmill.sources.workspace import Scratch, pin

REPORT = StructType(
    [
        *LOAN_DATA,
        StructField("prediction_id", LongType()),
        PREDICTION_LOG["prediction"],
        PREDICTION_LOG["created_at"],
    ]
)

# Names of the report's Parquet folder and of its materialized view in the database.
REPORT_FOLDER = "loans_with_predictions"
REPORT_VIEW = "loan_data_with_predictions_mv"

# Limits for batched id lookups in the database: the number of ids, and the fraction of their range they cover.
MAX_FETCHED_IDS = 1_000_000
MAX_FETCHED_SHARE = 0.1


class LoanStore(Protocol):
    """The storage interface used for loading and scoring."""

    def loans(self) -> DataFrame:
        """Return the loan table with its declared schema."""

    def loans_with_ids(self, ids: DataFrame) -> DataFrame:
        """Return the loans whose id is in the single-column DataFrame ``ids``."""

    def predictions(self) -> DataFrame:
        """Return the prediction log with its declared schema."""

    def append_loans(self, loans: DataFrame) -> None:
        """Append loans. Their ids must not already be in the store."""

    def append_predictions(self, predictions: DataFrame) -> None:
        """Append rows of ``loan_data_id``, ``prediction`` and ``created_at``; the store assigns their ids."""

    def refresh_report(self) -> None:
        """Refresh the loans-with-predictions report, keeping the previous version on failure."""


class FolderStore:
    """A ``LoanStore`` backed by Parquet folders. Supports one writer at a time.

    The report's metadata note records the loan table's size and the next prediction id as of the last refresh.
    If the loans are unchanged, the refresh is incremental: it reads only log rows from that high-water mark
    onwards and rewrites only the report files containing the affected loans.
    """

    def __init__(
        self, spark: SparkSession, loans_path: str, log_path: str, report_path: str
    ):
        self._spark = spark
        self._loans_path = loans_path
        self._log_path = log_path
        self._report = SnapshotTable(spark, report_path, REPORT)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "FolderStore":
        """Open the store in ``folder``, creating empty tables for any that are missing."""
        paths = {
            table: table_path(folder, table)
            for table in ("loan_data", "pred_loan_data")
        }
        for table, path in paths.items():
            empty_table(spark, SCHEMAS[table]).write.parquet(path, mode="ignore")
        return cls(
            spark,
            paths["loan_data"],
            paths["pred_loan_data"],
            f"{folder}/{REPORT_FOLDER}",
        )

    def loans(self) -> DataFrame:
        return self._spark.read.schema(LOAN_DATA).parquet(self._loans_path)

    def loans_with_ids(self, ids: DataFrame) -> DataFrame:
        return self.loans().transform(id_filter(ids))

    def predictions(self) -> DataFrame:
        return self._spark.read.schema(PREDICTION_LOG).parquet(self._log_path)

    def report(self) -> DataFrame:
        return self._report.read()

    def append_loans(self, loans: DataFrame) -> None:
        conform_to_schema(loans, LOAN_DATA).write.parquet(
            self._loans_path, mode="append"
        )

    def append_predictions(self, predictions: DataFrame) -> None:
        numbered_df = with_row_number(
            predictions, "id", ["loan_data_id"], start=self.next_prediction_id()
        )
        conform_to_schema(numbered_df, PREDICTION_LOG).write.parquet(
            self._log_path, mode="append"
        )

    def next_prediction_id(self) -> int:
        """Return the log's maximum id plus one. Parquet statistics let the scan skip already reported rows."""
        _, high_water_mark = self._reported()
        if high_water_mark is None:
            return next_id(self.predictions())
        return max(
            high_water_mark,
            next_id(self.predictions().filter(col("id") >= high_water_mark)),
        )

    def refresh_report(self, whole: bool = False) -> None:
        loan_bytes = Folder(self._spark, self._loans_path).size()
        next_prediction_id = self.next_prediction_id()
        previous_loan_bytes, high_water_mark = self._reported()
        if whole or loan_bytes != previous_loan_bytes:
            self._report.replace(
                with_latest_prediction(self.loans(), self.predictions())
            )
        elif next_prediction_id > high_water_mark:
            new_df = self.predictions().filter(col("id") >= high_water_mark)
            with Scratch():
                self._report.update(
                    id_filter(new_df.select("loan_data_id")),
                    lambda rows: merge_latest_predictions(rows, new_df),
                )
        self._report.set_note(f"{loan_bytes}_{next_prediction_id}")

    def _reported(self) -> tuple[int | None, int | None]:
        note = self._report.note()
        return tuple(map(int, note.split("_"))) if note else (None, None)


def refresh_view_statement(view: str = REPORT_VIEW) -> str:
    """Build the PostgreSQL statement that refreshes a materialized view."""
    if not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", view):
        raise ValueError(f"not a view name: {view!r}")
    return f"REFRESH MATERIALIZED VIEW {view}"


class DatabaseStore:
    """A ``LoanStore`` backed by the JDBC tables ``loan_data`` and ``pred_loan_data``.

    The database must generate the prediction log's ids. ``properties`` are JDBC options, such as user and
    password. ``refresh_statements`` run in a single transaction. Reads are partitioned by id range, and reads and
    writes use at most ``connections`` connections.

    Appends are at-least-once: each task commits its own transaction, and Spark retries the task if its executor is
    lost just after the commit. The log then contains duplicate predictions, which do not affect the report.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        refresh_statements: Sequence[str] = (refresh_view_statement(),),
        connections: int = 16,
    ):
        self._spark = spark
        self._url = url
        self._properties = dict(properties or {})
        self._refresh_statements = refresh_statements
        self._connections = connections

    def loans(self) -> DataFrame:
        return self._read("loan_data", LOAN_DATA)

    def loans_with_ids(self, ids: DataFrame) -> DataFrame:
        """Fetch loans using batched index lookups for sparse ids, or a range scan for dense ids."""
        unique_ids = pin(ids.toDF("id").dropna().distinct())
        count, min_id, max_id = unique_ids.agg(
            F.count("*"), F.min("id"), F.max("id")
        ).first()
        if count <= MAX_LISTED_IDS or count > min(
            MAX_FETCHED_IDS, MAX_FETCHED_SHARE * (max_id - min_id)
        ):
            return self.loans().transform(id_filter(unique_ids))
        id_literals = [
            f"{loan_id:d}" for loan_id in sorted(unique_ids.toArrow()["id"].to_pylist())
        ]
        predicates = [
            f"id IN ({', '.join(id_literals[i : i + MAX_LISTED_IDS])})"
            for i in range(0, count, MAX_LISTED_IDS)
        ]
        matched_df = self._spark.read.jdbc(
            self._url, "loan_data", predicates=predicates, properties=self._properties
        )
        return conform_to_schema(matched_df, LOAN_DATA).coalesce(self._connections)

    def predictions(self) -> DataFrame:
        return self._read("pred_loan_data", PREDICTION_LOG)

    def append_loans(self, loans: DataFrame) -> None:
        self._append(conform_to_schema(loans, LOAN_DATA), "loan_data")

    def append_predictions(self, predictions: DataFrame) -> None:
        self._append(
            conform_to_schema(predictions, PREDICTION_LOG[1:]), "pred_loan_data"
        )

    def refresh_report(self) -> None:
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in self._refresh_statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except Exception:
                connection.rollback()
                raise

    def _connect(self) -> JavaObject:
        """Open a raw connection for statements that read and write no rows, which Spark's JDBC source cannot run."""
        jvm = self._spark._jvm
        if "driver" in self._properties:
            # DriverManager cannot find a driver from ``--packages`` or ``--jars`` until Spark has registered it.
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self._properties["driver"]
            )
        properties = jvm.java.util.Properties()
        properties.putAll(self._properties)
        return jvm.java.sql.DriverManager.getConnection(self._url, properties)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        # Without a fetch size, PostgreSQL sends each task its entire result set at once.
        options = {"url": self._url, "fetchsize": "10000", **self._properties}
        bounds_query = f"SELECT min(id) AS lowest, max(id) AS highest FROM {table}"
        min_id, max_id = self._spark.read.load(
            format="jdbc", query=bounds_query, **options
        ).first()
        if min_id is not None:
            options |= {
                "partitionColumn": "id",
                "lowerBound": min_id,
                "upperBound": max_id,
            }
        rows = self._spark.read.load(
            format="jdbc", dbtable=table, numPartitions=self._connections, **options
        )
        return conform_to_schema(rows, schema)

    def _append(self, rows: DataFrame, table: str) -> None:
        writer = rows.write.options(numPartitions=self._connections, batchsize=10_000)
        writer.jdbc(self._url, table, mode="append", properties=self._properties)
