"""Incrementally update the loans-with-predictions report from new prediction log rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from lendmill.operators.joins import id_filter
from lendmill.operators.predictions import get_latest_predictions
from lendmill.sources.batches import KeyedTable
from lendmill.sources.stores import REPORT
from lendmill.streaming.job import StreamJob

LOAN_COLUMNS = ("region", "purpose", "term", "loan_amnt")
_REPORT_SCHEMA = StructType(
    [
        REPORT[name]
        for name in ("id", *LOAN_COLUMNS, "prediction_id", "prediction", "created_at")
    ]
)


class IncrementalReport:
    """A sink that consumes prediction log rows and stores each scored loan with its latest prediction."""

    def __init__(self, loans: DataFrame, path: str):
        self._loans = loans.select("id", *LOAN_COLUMNS)
        self._table = KeyedTable(loans.sparkSession, path, _REPORT_SCHEMA, ["id"])

    def holds(self, batch_id: int) -> bool:
        return self._table.holds(batch_id)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert the loans for which ``rows`` contains a first or newer prediction.

        If ``rows`` already includes all ``LOAN_COLUMNS``, the loan table is not read.
        """
        included_cols = LOAN_COLUMNS if set(LOAN_COLUMNS) <= set(rows.columns) else ()
        filter_affected = id_filter(rows.select("loan_data_id"))
        recency = struct("created_at", "prediction_id")
        existing_df = filter_affected(self._table.read()).select(
            "id", recency.alias("shown")
        )
        candidates_df = get_latest_predictions(rows, included_cols).join(
            existing_df, "id", "left"
        )
        upsert_df = candidates_df.filter(
            col("shown").isNull() | (recency > col("shown"))
        )
        self._table.write(
            (
                upsert_df
                if included_cols
                else filter_affected(self._loans).join(upsert_df, "id")
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._table.read()


def report_job(log: DataFrame, loans: DataFrame, folder: str) -> StreamJob:
    """Build a job that merges the ``log`` stream into the report. Late rows never overwrite newer predictions."""
    return StreamJob(log, IncrementalReport(loans, f"{folder}/report"), folder)
