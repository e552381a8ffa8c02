"""Test that streaming results are independent of micro-batch boundaries, arrival order and restarts."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from starlot import read_star
from starlot.schemas import DEALER, DIMENSIONS
from starlot.sources import dataset
from starlot.sources.dataset import CSV_TABLE, INCREMENTS_TABLE, SALES_TABLE
from starlot.streaming.layers import (
    stream_csv_to_silver,
    stream_dim_dealer,
    stream_first_arrivals,
    stream_star,
)
from starlot.streaming.reports import (
    stream_units_by_year_branch,
    stream_unknown_members,
    stream_weekly_category_sales,
)
from tests.support import add_file, rows, make_sale, values, write_dataset

# Maps each job to its source table and a target table that its micro-batches write to.
STREAMING_JOBS = {
    stream_csv_to_silver: (CSV_TABLE, "bronze.sales"),
    stream_first_arrivals: (INCREMENTS_TABLE, "bronze.sales"),
    stream_dim_dealer: (INCREMENTS_TABLE, "gold.dim_dealer"),
    stream_star: (INCREMENTS_TABLE, "gold.fact_sales"),
    stream_units_by_year_branch: (SALES_TABLE, "reports.live_units_by_year_branch"),
    stream_weekly_category_sales: (INCREMENTS_TABLE, "reports.weekly_category_sales"),
    stream_unknown_members: (INCREMENTS_TABLE, "reports.unknown_members"),
}


def test_backlog_is_processed_in_bounded_micro_batches(
    spark, tmp_path, output_dir, warehouse, monkeypatch
):
    monkeypatch.setattr(dataset, "MICRO_BATCH_BYTES", 1)
    data_dir = write_dataset(
        tmp_path / "source", car_sales_increments=[make_sale(delivery_no=2, revenue=2)]
    )
    add_file(
        data_dir,
        INCREMENTS_TABLE,
        [make_sale(delivery_no=1, revenue=1), make_sale(delivery_no=1, date_id="soon")],
    )
    assert values(stream_star(spark, data_dir, output_dir), "revenue") == [2]
    assert warehouse.facts.version.batches == ["star-0", "star-1"]
    assert values(warehouse.undated_sales.read_by_name(), "date_id") == ["soon"]


def test_stream_star_assigns_one_key_per_id_and_uses_default_period_length(
    spark, typical_dir, output_dir, warehouse
):
    stream_star(spark, typical_dir, output_dir)
    for dimension in DIMENSIONS:
        members = rows(
            warehouse.dimensions[dimension].read_by_name(), dimension.id, dimension.key
        )
        assert (
            len(members)
            == len(dict(members))
            == len({key for _, key in members if key > 0})
        )
    assert warehouse.facts.version.notes["period_days"] == 28


def test_stream_dim_dealer_preserves_key_and_latest_name(spark, tmp_path, output_dir):
    data_dir = write_dataset(
        tmp_path / "source",
        stored_dim_dealer=[(2**40, "DLR7", "Stored")],
        car_sales_increments=[make_sale(delivery_no=2, dealer_name="Newer")],
    )
    before = rows(
        stream_dim_dealer(spark, data_dir, output_dir), DEALER.key, DEALER.label
    )
    add_file(
        data_dir,
        INCREMENTS_TABLE,
        [
            make_sale(delivery_no=1, dealer_name="Older"),
            make_sale(delivery_no=1, dealer_id=""),
        ],
    )
    after = rows(
        stream_dim_dealer(spark, data_dir, output_dir), DEALER.key, DEALER.label
    )
    assert after[:2] == before
    assert [name for _, name in after] == ["Stored", "Newer", "Able Cars"]


@pytest.mark.parametrize("order", [(1, 2), (2, 1)])
def test_stream_star_keeps_latest_names_regardless_of_arrival_order(
    spark, tmp_path, output_dir, warehouse, order
):
    data_dir = write_dataset(tmp_path / "source")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_dirs_before = set(checkpoint_dir.glob("starlot-*"))
    for delivery_no in order:
        add_file(
            data_dir,
            INCREMENTS_TABLE,
            [make_sale(delivery_no=delivery_no, dealer_name=f"Name {delivery_no}")],
        )
        stream_star(spark, data_dir, output_dir)
    assert values(read_star(warehouse), DEALER.label) == ["Name 2"]
    assert set(checkpoint_dir.glob("starlot-*")) == scratch_dirs_before


def test_stream_first_arrivals_deduplicates_against_matching_partitions_only(
    spark, tmp_path, output_dir, warehouse
):
    data_dir = write_dataset(
        tmp_path / "source",
        car_sales=[make_sale(date_id="DT00010"), make_sale(date_id="DT00500")],
    )
    stream_first_arrivals(spark, data_dir, output_dir)
    [old_partition_file] = Path(output_dir).glob(
        "bronze/sales/*/batch=days28_0/*.parquet"
    )
    # Corrupt the file so that the test fails if this partition is read.
    old_partition_file.write_bytes(b"not Parquet")
    add_file(
        data_dir,
        INCREMENTS_TABLE,
        [
            make_sale(date_id="DT00500", revenue=revenue, delivery_no=1)
            for revenue in (100, 7)
        ],
    )
    stream_first_arrivals(spark, data_dir, output_dir)
    assert rows(warehouse.bronze.read(["days28_17"]), "revenue", "delivery_no") == [
        (7, 1),
        (100, None),
    ]
