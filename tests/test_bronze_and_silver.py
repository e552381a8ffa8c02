"""Tests for the output of watermark loads, compaction and Silver loads, including reruns and crash recovery."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from starlot.operators.windows import MAX_LISTED_DAYS, LoadWindow
from starlot.plans.lookback import bronze_lookback_loads
from starlot.plans.silver import (
    silver_incremental_append,
    silver_quarantine,
    silver_refresh,
)
from starlot.schemas import SALES_SCHEMA
from starlot.sources.dataset import Dataset
from tests.awkward_data import INVALID_DATE_IDS
from tests.support import (
    add_file,
    assert_matches_sql,
    crash_at,
    make_df,
    sort_records,
    get_query_plan,
    rows,
    make_sale,
    query_sorted_rows,
    values,
    write_dataset,
)


@pytest.fixture
def source_dir(tmp_path) -> str:
    date_ids = ["DT00099", "DT00100", "DT00101", "DT00101", "DT00102", "DT001030", None]
    watermarks = [("car_sales", "DT00100"), ("other", "DT00007")]
    return write_dataset(
        tmp_path / "source",
        car_sales=[make_sale(date_id=date_id) for date_id in date_ids],
        load_control=watermarks,
    )


@pytest.mark.parametrize(
    "window",
    [
        LoadWindow(None, "DT00003"),
        LoadWindow(None, "DT02700"),
        LoadWindow("DT026", "DT02700"),
        LoadWindow("DT02700", "DT02700"),
        LoadWindow("DT02700", None),
        *(
            LoadWindow(f"DT{2700 - MAX_LISTED_DAYS + offset:05d}", "DT02700")
            for offset in (-1, 0, 1)
        ),
    ],
    ids=str,
)
def test_load_window_excludes_start_and_includes_end(spark, window):
    date_ids = [f"DT{day:05d}" for day in range(2800)]
    sales_df = make_df(
        spark, [make_sale(date_id=date_id) for date_id in date_ids + INVALID_DATE_IDS]
    )
    expected = [
        date_id
        for date_id in date_ids
        if (window.last_load or "") < date_id <= (window.current_load or "")
    ]
    assert values(window.rows_of(sales_df), "date_id") == expected


def test_load_window_predicate_is_pushed_down(spark, source_dir):
    sales_df = Dataset(spark, source_dir).sales()
    assert "In(date_id, [DT00101,DT00102])" in get_query_plan(
        LoadWindow("DT00100", "DT00102").rows_of(sales_df)
    )
    assert "GreaterThan(date_id,DT00100)" in get_query_plan(
        LoadWindow("DT00100", "DT09000").rows_of(sales_df)
    )


@pytest.mark.parametrize(
    ("job", "table", "nth"),
    [
        (bronze_lookback_loads, "control.lookback_runs", 2),
        (bronze_lookback_loads, "bronze.sales", 3),
        (silver_incremental_append, "silver.sales", 3),
    ],
)
def test_incremental_loads_resume_after_crash(
    spark, awkward_dir, output_dir, warehouse, job, table, nth
):
    with crash_at(table, nth):
        job(spark, awkward_dir, output_dir)
    job(spark, awkward_dir, output_dir)
    versions_before_rerun = warehouse.bronze.version, warehouse.silver.version
    assert_matches_sql(job(spark, awkward_dir, output_dir), job, awkward_dir)
    assert (warehouse.bronze.version, warehouse.silver.version) == versions_before_rerun


def test_silver_refresh_is_idempotent(spark, awkward_dir, output_dir):
    silver_refresh(spark, awkward_dir, output_dir)
    assert_matches_sql(
        silver_refresh(spark, awkward_dir, output_dir), silver_refresh, awkward_dir
    )
    parquet_df = spark.sql(f"SELECT * FROM parquet.`{output_dir}/silver/sales`")
    assert_matches_sql(parquet_df, silver_refresh, awkward_dir)


def test_delivery_is_appended_without_rewriting_silver(
    spark, source_dir, output_dir, warehouse
):
    silver_incremental_append(spark, source_dir, output_dir)
    existing_files = set(warehouse.silver.read().inputFiles())
    add_file(source_dir, "car_sales_increments", [make_sale(delivery_no=1)])
    assert values(
        silver_incremental_append(spark, source_dir, output_dir), "delivery_no"
    ) == [None] * 7 + [1]
    assert existing_files < set(warehouse.silver.read().inputFiles())


def test_each_sale_lands_either_in_silver_or_in_quarantine(
    spark, awkward_dir, output_dir, warehouse
):
    columns = [name for name in SALES_SCHEMA.names if name != "units_sold"]
    quarantined_rows = rows(silver_quarantine(spark, awkward_dir, output_dir), *columns)
    valid_rows = rows(warehouse.silver.read_by_name(), *columns)
    assert quarantined_rows and valid_rows
    assert sort_records(quarantined_rows + valid_rows) == query_sorted_rows(
        awkward_dir, f"SELECT {', '.join(columns)} FROM car_sales"
    )
