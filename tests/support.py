"""Helpers for building test data and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starlot.jobs import Job, load_reference_sql
from starlot.schemas import SALES_SCHEMA
from starlot.sources.dataset import TABLE_SCHEMAS
from starlot.storage.table import Table

DEFAULT_SALE = {
    "branch_id": "BR1",
    "dealer_id": "DLR1",
    "model_id": "Kev-M1",
    "revenue": 100,
    "units_sold": 1,
    "date_id": "DT00100",
    "sale_day": 1,
    "sale_month": 1,
    "sale_year": 2023,
    "branch_name": "North Lot",
    "dealer_name": "Able Cars",
    "product_name": "Kevra",
}

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
HAS_VALID_DATE_ID = "coalesce(regexp_full_match(date_id, 'DT[0-9]{5}'), false)"


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the entire application."""


def make_sale(**changes) -> dict:
    return DEFAULT_SALE | changes


def make_distinct_sales(count: int) -> list[dict]:
    """Build sales with unique grain keys over low-cardinality dimensions, using the list index as revenue."""
    return [
        make_sale(
            branch_id=f"BR{n % 20}",
            dealer_id=f"DLR{n // 20 % 20}",
            date_id=f"DT{100 + n // 400:05d}",
            revenue=n,
        )
        for n in range(count)
    ]


def make_arrow_table(records: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    row_dicts = [
        record if isinstance(record, dict) else dict(zip(schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(
    spark: SparkSession,
    records: Iterable[dict | tuple],
    schema: StructType = SALES_SCHEMA,
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def write_dataset(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write the given tables to a dataset directory and return its path. Omitted tables are created empty."""
    for name in TABLE_SCHEMAS:
        add_file(folder, name, tables.get(name, []))
    return str(folder)


def add_file(
    folder: Path | str, table_name: str, records: Iterable[dict | tuple]
) -> None:
    """Append records to a dataset table as a new Parquet file."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(records, TABLE_SCHEMAS[table_name]),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def sort_records(records: Iterable[Iterable]) -> list[tuple]:
    """Return the records as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, records),
        key=lambda record: [(value is not None, value) for value in record],
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_records((df.select(*columns) if columns else df).collect())


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def query_duckdb(data_dir: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a dataset directory."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(conn.sql(sql))


def arrow_to_records(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def query_sorted_rows(data_dir: Path | str, sql: str) -> list[tuple]:
    return sort_records(arrow_to_records(query_duckdb(data_dir, sql)))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def track_shuffled_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track shuffle write records per stage. The yielded list is populated when the block exits."""
    return _track_stage_metric(spark, "shuffleWriteRecords")


def track_scanned_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track records read from files per stage. The yielded list is populated when the block exits."""
    return _track_stage_metric(spark, "inputRecords")


@contextmanager
def _track_stage_metric(spark: SparkSession, counter: str) -> Iterator[list[int]]:
    sc = spark.sparkContext
    tag = uuid4().hex
    counts = []
    sc.addJobTag(tag)
    try:
        yield counts
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if sc.statusTracker().getStageInfo(stage_id):
            counts.append(
                getattr(jvm_sc.statusStore().lastStageAttempt(stage_id), counter)()
            )


def assert_matches_sql(result_df: DataFrame, job: Job, data_dir: Path | str) -> None:
    """Assert that types and rows match the job's reference SQL, comparing only the columns the SQL selects."""
    expected = query_duckdb(data_dir, load_reference_sql(job))
    actual = result_df.toArrow().select(expected.column_names)
    assert actual.schema.types == expected.schema.types
    actual_rows = sort_records(arrow_to_records(actual))
    expected_rows = sort_records(arrow_to_records(expected))
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(x, rel=1e-12) if isinstance(x, float) else x
                for x in expected_row
            )


@contextmanager
def settings(spark: SparkSession, changes: dict[str, object]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def force_task_count(
    spark: SparkSession, num_tasks: int
) -> AbstractContextManager[None]:
    """Pin the shuffle partition count so AQE does not coalesce small test data into one task."""
    no_coalescing = {"spark.sql.adaptive.coalescePartitions.enabled": False}
    return settings(spark, no_coalescing | {"spark.sql.shuffle.partitions": num_tasks})


@contextmanager
def crash_at(table_name: str, nth: int = 1, after: bool = False) -> Iterator[None]:
    """Inject a crash at the ``nth`` publish of a table and assert that the enclosed job fails with it.

    The crash occurs just before the publish, or just after it if ``after`` is true.
    """
    original_publish = Table.publish
    matching_calls = []

    def publish_or_crash(table: Table, *args, **kwargs) -> None:
        is_target = table.name.endswith(table_name)
        matching_calls.extend([table.name] * is_target)
        should_crash = is_target and len(matching_calls) == nth
        if after or not should_crash:
            original_publish(table, *args, **kwargs)
        if should_crash:
            raise SimulatedCrash(f"crash at {table.name}")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="crash at"
    ):
        patch.setattr(Table, "publish", publish_or_crash)
        yield
