"""Replay a growing source through a streaming job in several runs, stopping and restarting the job between them."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from lendmill.sources.folders import Folder, write_atomically
from lendmill.sources.topics import stream_parquet
from lendmill.streaming.job import StreamJob, start_writer


def replay(
    source: DataFrame,
    build_job: Callable[[DataFrame], StreamJob],
    folder: str,
    num_runs: int = 2,
) -> DataFrame:
    """Process new data from the ``source`` stream in ``num_runs`` runs, and return the job's result.

    A file stream cannot stop partway through a file, so a staging query with its own checkpoint hash-partitions
    each new batch and writes it atomically under its batch id. The job is rebuilt for each run and recovers only
    from its checkpoint and tables. If a call is interrupted at any point, the next call with the same ``folder``
    resumes from there and also picks up any files that have arrived since.
    """
    spark = source.sparkSession
    pending = Folder(spark, f"{folder}/waiting")

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not Folder(spark, f"{pending.path}/{batch_id}").exists():
            bucketed_df = batch_df.withColumn(
                "sitting", pmod(xxhash64(*batch_df.columns), num_runs)
            )
            write_atomically(
                bucketed_df, f"{pending.path}/{batch_id}", partitionBy="sitting"
            )

    start_writer(
        source.writeStream.foreachBatch(stage_batch), f"{folder}/staging", every=None
    ).awaitTermination()
    for run_index in range(num_runs):
        for partition_path in pending.matches(f"[0-9]*/sitting={run_index}"):
            Folder(spark, partition_path).move_to(
                f"{folder}/delivered/{partition_path.split('/')[-2]}-{run_index}"
            )
        job = build_job(stream_parquet(spark, f"{folder}/delivered/*", source.schema))
        job.start().awaitTermination()
    return job.result()
