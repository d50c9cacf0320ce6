"""Tests that batch-updated tables commit batches atomically and delete only their own staging files."""

import contextlib
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import LongType, StructType

from lendmill.sources import batches
from lendmill.sources.batches import BatchTable, KeyedTable
from lendmill.sources.folders import Folder, write_split_tables
from lendmill.sources.snapshots import SnapshotTable
from lendmill.sources.workspace import Scratch, pin, pin_columnar, get_shared_folder
from tests.support import collect_sorted_rows

IDS_SCHEMA = StructType().add("id", LongType())
VALUES_SCHEMA = StructType().add("id", LongType()).add("value", LongType())


def make_failing_df(spark):
    return spark.range(8, numPartitions=4).selectExpr(
        "if(id < 7, id, raise_error('lost')) AS id"
    )


def list_folder(folder):
    return sorted(path.name for path in folder.iterdir())


def test_failed_batch_is_not_committed(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), IDS_SCHEMA)
    table.write(spark.range(2), 0)
    with pytest.raises(PySparkException, match="lost"):
        table.write(make_failing_df(spark), 1)
    assert (table.batches(), collect_sorted_rows(table.read())) == ([0], [(0,), (1,)])
    table.write(spark.range(1), 1)
    assert collect_sorted_rows(table.read()) == [(0,), (0,), (1,)]


def test_committed_batch_cannot_be_overwritten(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), IDS_SCHEMA)
    table.write(spark.range(1), 0)
    with pytest.raises(FileExistsError):
        table.write(spark.range(5), 0)
    assert (list_folder(tmp_path), collect_sorted_rows(table.read())) == (
        ["batch=0"],
        [(0,)],
    )


def test_failed_replace_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), IDS_SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    table.replace(spark.range(1))
    with pytest.raises(PySparkException, match="lost"):
        table.replace(make_failing_df(spark))
    assert collect_sorted_rows(table.read()) == [(0,)]


def get_parquet_file_inodes(folder):
    return {path.name: path.stat().st_ino for path in folder.rglob("*.parquet")}


def test_direct_parquet_read_returns_only_latest_snapshot(spark, tmp_path):
    for start in range(4):
        SnapshotTable(spark, str(tmp_path / "table"), IDS_SCHEMA).replace(
            spark.range(start, start + 2)
        )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "table"))) == [
        (3,),
        (4,),
    ]


def test_cleanup_deletes_only_snapshots_from_current_run(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path / "table"), IDS_SCHEMA).replace(spark.range(1))
    previous_run_inodes = get_parquet_file_inodes(tmp_path)
    reopened_table = SnapshotTable(spark, str(tmp_path / "table"), IDS_SCHEMA)
    for start in range(4):
        reopened_table.replace(spark.range(start, start + 1))
        reopened_table.update(lambda df: df, lambda df: df.withColumn("id", -col("id")))
    assert (
        get_parquet_file_inodes(tmp_path / "_table_versions"),
        collect_sorted_rows(reopened_table.read()),
    ) == (previous_run_inodes, [(-3,)])


@pytest.mark.parametrize("moves_before_crash", [0, 1, 2, 3, 4])
@pytest.mark.parametrize("whole", [True, False], ids=["replace", "update"])
def test_commit_interrupted_between_renames_is_rolled_back_or_completed(
    spark, tmp_path, monkeypatch, whole, moves_before_crash
):
    def open_table():
        return SnapshotTable(spark, str(tmp_path / "table"), VALUES_SCHEMA)

    def apply_update(df):
        return df.withColumn(
            "value", when(col("id").isin(0, 5), 1).otherwise(0).cast("bigint")
        )

    def move_or_crash(folder, path):
        if next(remaining_moves, None) is None:
            raise OSError("crashed")
        original_move_to(folder, path)

    initial_df = spark.range(6, numPartitions=3).withColumn(
        "value", lit(0).cast("bigint")
    )
    open_table().replace(initial_df)
    initial_inodes = get_parquet_file_inodes(tmp_path / "table")
    original_move_to = Folder.move_to
    remaining_moves = iter(range(moves_before_crash))
    with monkeypatch.context() as patch, contextlib.suppress(OSError):
        patch.setattr(Folder, "move_to", move_or_crash)
        if whole:
            open_table().replace(apply_update(initial_df))
        else:
            open_table().update(lambda df: df.filter("id IN (0, 5)"), apply_update)
    assert collect_sorted_rows(open_table().read()) == collect_sorted_rows(
        apply_update(initial_df) if moves_before_crash else initial_df
    )
    unchanged_files = (
        initial_inodes.items() & get_parquet_file_inodes(tmp_path / "table").items()
    )
    assert len(unchanged_files) == (3 if not moves_before_crash else 0 if whole else 1)


def test_scratch_context_deletes_only_its_own_intermediate_files(spark):
    def list_part_files():
        return {
            path
            for path in Path(get_shared_folder(spark).removeprefix("file:")).rglob(
                "part-*"
            )
        }

    unscoped_dfs = pin(spark.range(1)), pin_columnar(spark.range(1))
    initial_files = list_part_files()
    with Scratch() as outer:
        with Scratch() as inner:
            retained_df = inner.keep(pin(pin_columnar(spark.range(2))))
        result = outer.keep(retained_df.coalesce(1))
    assert len(list_part_files() - initial_files) == 1
    assert [df.count() for df in (*unscoped_dfs, result)] == [1, 1, 2]


def test_keyed_table_upserts_by_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "MERGE_SHARE", 2.5)
    rng, expected = random.Random(4), {}
    for batch_id in range(6):
        table = KeyedTable(spark, str(tmp_path), VALUES_SCHEMA, ["id"])
        assert not table.holds(batch_id)
        upserts = {
            key: rng.choice([None, batch_id])
            for key in rng.sample([None, *range(6)], 4)
        }
        table.write(
            spark.createDataFrame(list(upserts.items()), VALUES_SCHEMA).repartition(1),
            batch_id,
        )
        expected |= upserts
        assert table.holds(batch_id)
        assert sorted(collect_sorted_rows(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
    assert list_folder(tmp_path / "merged") == ["batch=0", "batch=3"]


def test_write_split_tables_raises_on_rows_without_target_table(spark, tmp_path):
    with pytest.raises(ValueError, match="no table is named"):
        write_split_tables(
            spark.range(3),
            when(col("id") > 0, "kept"),
            {"kept": str(tmp_path / "kept")},
        )
    assert list_folder(tmp_path) == []
