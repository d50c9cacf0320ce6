"""Named consumer groups that score the request topic, each with its own start time and committed offsets."""

import re
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, unix_micros, when
from pyspark.sql.types import StructType

from lendmill.models.scorecard import Scorecard
from lendmill.operators.joins import join_lookup
from lendmill.operators.messages import decode_requests
from lendmill.operators.scoring import score_requests
from lendmill.schema import MESSAGE_KEY, single_row_df
from lendmill.sources.batches import BatchTable
from lendmill.sources.folders import Folder, write_atomically
from lendmill.sources.workspace import pin
from lendmill.streaming.job import StreamJob
from lendmill.streaming.requests import deduplicate_messages

_REQUEST_SCHEMA = "msg_partition int, msg_offset bigint, loan_id bigint"
_COUNT_COLUMNS = ("n_consumed", "n_scored", "approved")
_OFFSETS_SCHEMA = ", ".join(
    [
        "msg_partition int",
        *(
            f"{name} bigint"
            for name in ("start_offset", "next_offset", *_COUNT_COLUMNS)
        ),
    ]
)


class ConsumerGroupLog:
    """A group's ``predictions`` and its committed positions. Its input is decoded messages, each of them once.

    In each partition the group begins at the lowest offset that was sent at or after its start. Messages below
    that are not scored but noted in ``passed``, in case a late delivery shows that the beginning lies before them.
    """

    def __init__(
        self, loans: DataFrame, scorecard: Scorecard, folder: str, start_micros: int
    ):
        self._loans = loans
        self._scorecard = scorecard
        self._start_micros = start_micros
        schemas = {
            "predictions": f"{_REQUEST_SCHEMA}, prediction double",
            "passed": _REQUEST_SCHEMA,
            "positions": _OFFSETS_SCHEMA,
        }
        self.predictions, self._passed, self._positions = (
            BatchTable(loans.sparkSession, f"{folder}/{name}", StructType.fromDDL(ddl))
            for name, ddl in schemas.items()
        )

    def holds(self, batch_id: int) -> bool:
        return self._positions.holds(batch_id)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Score a micro-batch, committing its offsets only after the results are written."""
        rows = pin(rows)
        previous_offsets = self._positions.read(self._positions.last_before(batch_id))
        offset = col("msg_offset")
        start = col("start_offset")
        sent_since_start = unix_micros("sent_at") >= self._start_micros
        batch_offsets = rows.select(
            "msg_partition",
            when(sent_since_start, offset).alias("start_offset"),
            (offset + 1).alias("next_offset"),
        )
        bounds = pin(
            batch_offsets.unionByName(
                previous_offsets.withColumn("old_start", start),
                allowMissingColumns=True,
            )
            .groupBy("msg_partition")
            .agg(
                F.min(start).alias("start_offset"),
                *[F.max(name).alias(name) for name in ("next_offset", "old_start")],
            )
        )
        batch_df = join_lookup(rows.drop("sent_at"), bounds, "msg_partition")
        consumed_df = batch_df.filter(offset >= start)
        if (
            batch_id
            and not bounds.filter(~start.eqNullSafe(col("old_start"))).isEmpty()
        ):
            skipped_df = self._passed.read(
                [
                    stored_id
                    for stored_id in self._passed.batches()
                    if stored_id < batch_id
                ]
            )
            is_unconsumed = ~(offset >= col("old_start")).eqNullSafe(True)
            backfill_df = join_lookup(skipped_df, bounds, "msg_partition").filter(
                (offset >= start) & is_unconsumed
            )
            consumed_df = consumed_df.unionByName(backfill_df)
        results_df = score_requests(
            consumed_df.select(*MESSAGE_KEY, "loan_id"), self._loans, self._scorecard
        )
        is_scored = col("outcome") == "scored"
        if not self.predictions.holds(batch_id):
            self.predictions.write(results_df.filter(is_scored), batch_id)
        if not self._passed.holds(batch_id):
            self._passed.write(
                batch_df.filter(~(offset >= start).eqNullSafe(True)), batch_id
            )
        counts = results_df.groupBy("msg_partition").agg(
            count("*").alias("n_consumed"),
            count_if(is_scored).alias("n_scored"),
            count_if(col("prediction") == 1).alias("approved"),
        )
        totals = counts.unionByName(previous_offsets.select(counts.columns)).groupBy(
            "msg_partition"
        )
        new_offsets = bounds.join(
            totals.agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS]),
            "msg_partition",
            "left",
        )
        self._positions.write(new_offsets.fillna(0, list(_COUNT_COLUMNS)), batch_id)

    def read(self) -> DataFrame:
        """The committed positions, and what has been consumed up to them."""
        committed_offsets = self._positions.read(self._positions.batches()[-1:])
        return committed_offsets.withColumn(
            "start_offset", coalesce("start_offset", "next_offset")
        )


def group_job(
    messages: DataFrame,
    loans: DataFrame,
    scorecard: Scorecard,
    folder: str,
    group: str,
    start: datetime | None = None,
) -> StreamJob:
    """Build a job that scores messages for ``group``, keeping its tables and checkpoint in a dedicated subfolder.

    A new group requires ``start`` to prevent accidental reprocessing. An existing group ignores it and resumes.
    """
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", group, re.ASCII):
        raise ValueError(f"not a group name: {group!r}")
    spark = messages.sparkSession
    folder = f"{folder}/groups/{group}"
    if not Folder(spark, f"{folder}/start").exists():
        if start is None:
            raise LookupError(
                f"the group {group} has no committed positions, and no start was given"
            )
        write_atomically(
            single_row_df(spark).select(unix_micros(lit(start)).alias("micros")),
            f"{folder}/start",
        )
    sink = ConsumerGroupLog(
        loans,
        scorecard,
        folder,
        spark.read.schema("micros bigint").parquet(f"{folder}/start").first()[0],
    )
    return StreamJob(
        deduplicate_messages(
            decode_requests(messages).select(*MESSAGE_KEY, "sent_at", "loan_id")
        ),
        sink,
        folder,
    )
