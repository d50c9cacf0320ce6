"""Streaming metrics for the request topic: loan demand and consumer progress.

By default each message is counted exactly once, no matter how late it or a duplicate arrives, at the cost of
one small state entry per message. Setting ``max_lateness`` (such as "7 days") adds a watermark: state is
evicted after that delay, and messages that arrive later are dropped.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    expr,
    max_by,
    shiftright,
    struct,
    window,
)

from lendmill.functions.numeric import sum_or_zero
from lendmill.operators.messages import decode_requests, requests_with_id
from lendmill.schema import MESSAGE_KEY
from lendmill.sources.batches import BatchTable, KeyedTable
from lendmill.streaming.job import StreamJob

RUN_INTERVAL = "5 minutes"


def deduplicate_messages(
    deliveries: DataFrame, max_lateness: str | None = None
) -> DataFrame:
    """Deduplicate by message key, keeping the first delivery of each message.

    In a stream, ``dropDuplicates`` shuffles all duplicates of a message to the same task. Each Arrow batch
    is therefore deduplicated locally first, to avoid shuffling a burst of redeliveries.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    locally_deduped = deliveries.mapInArrow(
        deduplicate_batches, deliveries.schema.toNullable()
    )
    if max_lateness is None:
        return locally_deduped.dropDuplicates(list(MESSAGE_KEY))
    return locally_deduped.withWatermark("sent_at", max_lateness).dropDuplicates(
        [*MESSAGE_KEY, "sent_at"]
    )


def _create_totals_table(totals: DataFrame, folder: str, keys: list[str]) -> KeyedTable:
    return KeyedTable(totals.sparkSession, f"{folder}/table", totals.schema, keys)


def parsing_job(
    messages: DataFrame, folder: str, max_lateness: str | None = None
) -> StreamJob:
    """Parse each message into a typed row. Invalid messages are kept, with the reason in ``parse_status``."""
    parsed_columns = ("parse_status", "loan_id", "loan_amnt", "purpose")
    decoded = decode_requests(messages).select(*MESSAGE_KEY, "sent_at", *parsed_columns)
    table = BatchTable(messages.sparkSession, f"{folder}/table", decoded.schema)
    return StreamJob(deduplicate_messages(decoded, max_lateness), table, folder)


def demand_job(
    messages: DataFrame, folder: str, max_lateness: str | None = None
) -> StreamJob:
    """Aggregate request counts and amounts per run and purpose. Amounts that overflow 32 bits count as missing."""
    amount = col("loan_amnt").try_cast("int")
    demand = (
        deduplicate_messages(requests_with_id(messages), max_lateness)
        .groupBy(window("sent_at", RUN_INTERVAL), "purpose")
        .agg(
            count("*").alias("n_requests"),
            sum_or_zero(amount).alias("amount_total"),
            count_if(amount.isNull()).alias("n_without_amount"),
        )
        .select(
            col("window.start").alias("run_start"),
            "purpose",
            "n_requests",
            "amount_total",
            "n_without_amount",
        )
    )
    return StreamJob(
        demand,
        _create_totals_table(demand, folder, ["run_start", "purpose"]),
        folder,
        "update",
    )


def requested_loans_job(
    messages: DataFrame, folder: str, max_lateness: str | None = None
) -> StreamJob:
    """Track each loan's request count, first and last request times, and latest purpose."""
    loan_stats = (
        deduplicate_messages(requests_with_id(messages), max_lateness)
        .groupBy("loan_id")
        .agg(
            count("*").alias("n_requests"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
            max_by("purpose", struct("sent_at", *MESSAGE_KEY)).alias("last_purpose"),
        )
    )
    return StreamJob(
        loan_stats,
        _create_totals_table(loan_stats, folder, ["loan_id"]),
        folder,
        "update",
    )


def progress_job(messages: DataFrame, folder: str) -> StreamJob:
    """Track the next offset and the number of redeliveries and missing offsets per topic partition.

    The state is a bitmap with one bit per offset. Splitting it into 64-bit words also spreads a hot
    partition across all tasks.
    """
    words = messages.groupBy(
        "msg_partition", shiftright("msg_offset", 6).alias("word")
    ).agg(
        expr("bit_or(shiftleft(1L, int(msg_offset & 63)))").alias("seen"),
        count("*").alias("n_deliveries"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.max("sent_at").alias("latest_sent_at"),
    )
    table = _create_totals_table(words, folder, ["msg_partition", "word"])
    return StreamJob(
        words, table, folder, "update", summarise=_aggregate_partition_progress
    )


def _aggregate_partition_progress(words: DataFrame) -> DataFrame:
    n_deliveries = F.sum("n_deliveries")
    n_messages = F.sum(bit_count("seen"))
    first_offset = F.min("first_offset")
    next_offset = F.max("last_offset") + 1
    return words.groupBy("msg_partition").agg(
        n_deliveries.alias("n_deliveries"),
        n_messages.alias("n_messages"),
        (n_deliveries - n_messages).alias("n_redelivered"),
        first_offset.alias("first_offset"),
        next_offset.alias("next_offset"),
        (next_offset - first_offset - n_messages).alias("n_missing"),
        F.max("latest_sent_at").alias("latest_sent_at"),
    )
