"""Test that table writes are atomic and that all table state can be recovered from the table's folder."""

from __future__ import annotations

from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from starlot import Warehouse
from starlot.schemas import BIGINT, INT, schema
from starlot.session import run_concurrently
from starlot.storage import batch_names
from starlot.storage.catalog import CatalogEntry, flatten_folders
from starlot.storage.files import Folder
from starlot.storage.periods import PERIOD_COLUMN
from starlot.storage.scratch import materialize, scratch_scope, get_shared_folder
from starlot.storage.table import (
    BATCH_COLUMN,
    LEAST_FILE_ROWS,
    WRITE_PARALLELISM,
    Table,
)
from tests.support import SimulatedCrash, make_df, rows, force_task_count, values

NUMBERS_SCHEMA = schema(id=BIGINT)


def make_period_df(spark, *records):
    return make_df(spark, records, schema(NUMBERS_SCHEMA, period=INT))


def add(table, *records, replacing=()):
    table.amend(table.stage(make_period_df(table.spark, *records)), replacing=replacing)


def test_failed_write_leaves_existing_rows_readable(spark, warehouse):
    table = warehouse.table("gold", "numbers", NUMBERS_SCHEMA)
    table.overwrite(spark.range(3))
    with pytest.raises(Exception, match="broken row"):
        table.overwrite(
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('broken row'), id) AS id"
            )
        )
    assert (
        values(spark.table(table.name), "id") == values(table.read(), "id") == [0, 1, 2]
    )


def test_self_overwrite_preserves_reader_snapshot(spark, warehouse):
    table = warehouse.table("gold", "numbers", NUMBERS_SCHEMA)
    table.overwrite(spark.range(2))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.withColumn("id", F.col("id") + 10))
    assert (values(snapshot_df, "id"), values(spark.table(table.name), "id")) == (
        [0, 1],
        [10, 11],
    )


def test_version_file_stays_small_with_sequential_micro_batches(spark, warehouse):
    table = warehouse.table("gold", "numbers", NUMBERS_SCHEMA)
    table.overwrite(spark.range(1), "history")
    for batch_id in range(100):
        table.amend({}, f"sales-{batch_id}")
    assert len(table.folder.read_text("_versions/0000000101.json")) < 200
    reopened = Table(spark, table.name, table.folder.uri, NUMBERS_SCHEMA)
    assert reopened.version.batches == [
        "history",
        *(f"sales-{batch_id}" for batch_id in range(100)),
    ]


def test_batch_name_compression_round_trips():
    names = [
        "history",
        "a-1",
        "a-2",
        "a-4",
        "b-5",
        "a-3",
        "a-04",
        "a--1",
        "a--2",
        "through-",
        "through-DT00001",
    ]
    assert batch_names.compress_ranges(names)[:3] == [
        "history",
        ["a-", 1, 2],
        ["a-", 4, 4],
    ]
    assert (
        batch_names.expand_ranges(batch_names.compress_ranges(names))
        == batch_names.expand_ranges(names)
        == names
    )


def test_task_retries_do_not_duplicate_rows(spark, warehouse):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost task")

    table = warehouse.table("gold", "numbers", NUMBERS_SCHEMA, PERIOD_COLUMN)
    table.overwrite(
        spark.range(50)
        .mapInArrow(fail_once, NUMBERS_SCHEMA)
        .withColumn(PERIOD_COLUMN, F.expr("int(id % 3)"))
    )
    assert values(table.read_by_name(), "id") == list(range(50))


def test_batch_append_is_idempotent(spark, warehouse):
    table = warehouse.table("bronze", "numbers", NUMBERS_SCHEMA, BATCH_COLUMN)
    table.append(spark.range(1), "first")
    table.append_all({"first": spark.range(5), "007": spark.range(1, 2)})
    assert (
        rows(table.read_by_name()) == rows(table.read()) == [(0, "first"), (1, "007")]
    )


def test_single_partition_batch_is_split_into_multiple_files(spark, warehouse):
    table = warehouse.table("bronze", "numbers", NUMBERS_SCHEMA, BATCH_COLUMN)
    table.append(spark.range(3 * LEAST_FILE_ROWS, numPartitions=1), "first")
    assert len(table.read().inputFiles()) == 3


def test_amend_rewrites_only_replaced_partitions(spark, warehouse):
    table = warehouse.table("gold", "numbers", NUMBERS_SCHEMA, PERIOD_COLUMN)
    add(table, (1, -1), (2, 2), (3, 3))
    folders_before = table.version.folders
    add(table, (4, 2), (5, 4), replacing=["3"])
    assert rows(spark.table(table.name)) == [(1, -1), (2, 2), (4, 2), (5, 4)]
    assert warehouse.unused_folders() == [table.folder / folders_before["3"][0]]

    table.compact()
    assert rows(spark.table(table.name)) == [(1, -1), (2, 2), (4, 2), (5, 4)]
    assert (
        table.version.folders["-1"] == folders_before["-1"]
        and len(table.version.folders["2"]) == 1
    )
    assert set(warehouse.unused_folders()) > {
        table.folder / folders_before["2"][0],
        table.folder / folders_before["3"][0],
    }
    assert not set(warehouse.unused_folders()) & {
        table.folder / name for name in flatten_folders(table.version.folders)
    }


def test_large_partition_is_written_by_multiple_tasks(spark, warehouse):
    table = warehouse.table("gold", "numbers", NUMBERS_SCHEMA, PERIOD_COLUMN)
    with force_task_count(spark, 31):
        table.overwrite(
            spark.range(1000, numPartitions=16).withColumn(PERIOD_COLUMN, F.lit(1))
        )
    assert 1 < len(table.read().inputFiles()) <= WRITE_PARALLELISM


def test_read_in_small_tasks_returns_all_rows_without_affecting_other_reads(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("starlot.storage.table.SMALL_TASK_BYTES", 1000)
    table = warehouse.table("gold", "numbers", NUMBERS_SCHEMA, PERIOD_COLUMN)
    table.overwrite(spark.range(20_000).withColumn(PERIOD_COLUMN, F.lit(1)))
    result_df = table.read_in_small_tasks(["1"])
    assert result_df.rdd.getNumPartitions() > 10 > table.read().rdd.getNumPartitions()
    assert values(result_df, "id") == list(range(20_000))


def test_overwrite_rejects_schema_mismatch(spark, warehouse):
    with pytest.raises(TypeError, match="id:bigint"):
        warehouse.table("gold", "numbers", NUMBERS_SCHEMA).overwrite(
            spark.range(1).selectExpr("string(id) AS id")
        )


@pytest.mark.parametrize("folder", ["plain", "it's 100% odd"])
def test_dropped_catalog_entry_is_restored_from_table_folder(spark, tmp_path, folder):
    def open_table():
        return Warehouse(spark, str(tmp_path / folder)).table(
            "gold", "numbers", NUMBERS_SCHEMA, PERIOD_COLUMN
        )

    add(open_table(), (1, 1))
    add(open_table(), (2, 1), (3, 2))
    spark.sql(f"DROP VIEW {open_table().name}")
    spark.sql(f"DROP TABLE {open_table().name.replace('.', '_files.')}")
    assert rows(open_table().read_by_name()) == [(1, 1), (2, 1), (3, 2)]


def test_warehouse_rejects_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        Warehouse(spark, str(tmp_path / "it's 100% [odd] {x}"))


def test_overwrite_rejects_catalog_table_owned_by_another_warehouse(spark, tmp_path):
    first, second = (
        Warehouse(spark, str(tmp_path / folder), "taken").table(
            "gold", "numbers", NUMBERS_SCHEMA
        )
        for folder in "ab"
    )
    first.overwrite(spark.range(1))
    with pytest.raises(ValueError, match="does not belong"):
        second.overwrite(spark.range(2))
    assert values(spark.table("taken_gold.numbers"), "id") == [0]


@pytest.mark.parametrize("statements", [0, 1, 2])
def test_interrupted_catalog_swap_is_atomic_and_recoverable(
    spark, output_dir, statements
):
    def open_table():
        return Warehouse(spark, output_dir).table(
            "gold", "numbers", NUMBERS_SCHEMA, PERIOD_COLUMN
        )

    def run_or_crash(entry, statement):
        if next(counter) == statements:
            raise SimulatedCrash
        spark.sql(statement)

    old_rows = [(1, 1), (2, 2)]
    new_rows = [(3, 2), (4, 3)]
    counter = count()
    open_table().overwrite(make_period_df(spark, *old_rows))
    table = open_table()
    table.register()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(CatalogEntry, "_run", run_or_crash)
        table.overwrite(make_period_df(spark, *new_rows))
    assert rows(spark.table(table.name)) == (new_rows if statements == 2 else old_rows)
    assert rows(open_table().read_by_name()) == new_rows


@pytest.mark.parametrize("moves", [0, 1])
def test_interrupted_folder_swap_recovers_without_duplicates_in_path_reads(
    spark, output_dir, moves
):
    def open_table():
        return Warehouse(spark, output_dir).table(
            "silver", "numbers", NUMBERS_SCHEMA, BATCH_COLUMN
        )

    def move_or_crash(*args):
        if next(counter) == moves:
            raise SimulatedCrash
        original_move(*args)

    original_move = Folder.move
    counter = count()
    path = f"{output_dir}/silver/numbers"
    open_table().append_all({"kept": spark.range(1), "replaced": spark.range(1, 2)})
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "move", move_or_crash)
        open_table().replace_batch(spark.range(1, 3), "replaced")
    assert values(spark.read.parquet(path), "id") == [[0, 1], [0]][moves]
    assert (
        values(open_table().read_by_name(), "id")
        == values(spark.read.parquet(path), "id")
        == [0, 1, 2]
    )
    assert len(Warehouse(spark, output_dir).unused_folders()) == 1


def test_scratch_scope_cleans_up_only_its_own_intermediate_results(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        [[scoped_file]] = run_concurrently(
            spark, lambda: materialize(spark.range(1, numPartitions=1)).inputFiles()
        )
    assert not Path(scoped_file.removeprefix("file:")).exists()
    assert values(unscoped_df, "id") == values(materialize(unscoped_df), "id") == [0]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        uri.startswith(checkpoint_uri)
        for uri in materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
