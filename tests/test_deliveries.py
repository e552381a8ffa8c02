"""Tests for delivery backlog processing: data scanned and preservation of unaffected facts. Sales are synthetic."""

from __future__ import annotations

import pytest

from starlot.plans.star import star_delivery_runs
from starlot.storage.periods import MOST_PERIOD_FOLDERS
from tests.support import add_file, make_sale, values, write_dataset


@pytest.mark.parametrize("most_folders", [1, MOST_PERIOD_FOLDERS])
def test_unchanged_sales_are_not_duplicated_and_can_be_updated_later(
    spark, tmp_path, output_dir, monkeypatch, most_folders
):
    monkeypatch.setattr("starlot.plans.facts.MOST_PERIOD_FOLDERS", most_folders)
    unchanged = make_sale(revenue=1, branch_id=None)
    replaced = make_sale(revenue=2, dealer_id=None)
    data_dir = write_dataset(
        tmp_path / "source",
        car_sales=[
            unchanged,
            unchanged,
            replaced,
            replaced,
            make_sale(revenue=3, date_id=None),
        ],
        car_sales_increments=[
            replaced | {"revenue": 10 * delivery_no, "delivery_no": delivery_no}
            for delivery_no in (1, 2, 2)
        ],
    )
    assert values(star_delivery_runs(spark, data_dir, output_dir), "revenue") == [
        1,
        1,
        20,
        20,
    ]
    add_file(
        data_dir,
        "car_sales_increments",
        [unchanged | {"revenue": 30, "delivery_no": 3}],
    )
    assert values(star_delivery_runs(spark, data_dir, output_dir), "revenue") == [
        20,
        20,
        30,
    ]
