"""Test the units report's sort order and its incremental refresh from deliveries."""

from __future__ import annotations

from starlot.operators.silver import transform_sales
from starlot.reports.units import sum_units_by_year_and_branch, units_report_refresh
from tests.support import (
    assert_matches_sql,
    crash_at,
    make_df,
    rows,
    make_sale,
    force_task_count,
    write_dataset,
)


def test_report_is_sorted_by_year_then_units_descending(spark):
    expected = [
        (None, "A", 1),
        (2022, "B", 5),
        (2022, None, 2),
        (2022, "A", -1),
        (2022, "C", None),
        (2023, "A", 9),
    ]
    sales_df = make_df(
        spark,
        [
            make_sale(sale_year=year, branch_name=name, units_sold=n)
            for year, name, n in reversed(expected)
        ],
    )
    with force_task_count(spark, 3):
        assert [
            tuple(row)
            for row in sum_units_by_year_and_branch(transform_sales(sales_df)).collect()
        ] == expected


def test_refresh_resumes_after_crash_and_is_idempotent(spark, awkward_dir, output_dir):
    with crash_at("reports.units_by_year_branch", nth=2, after=True):
        units_report_refresh(spark, awkward_dir, output_dir)
    units_report_refresh(spark, awkward_dir, output_dir)
    assert_matches_sql(
        units_report_refresh(spark, awkward_dir, output_dir),
        units_report_refresh,
        awkward_dir,
    )


def test_refresh_retracts_replaced_grain_from_every_branch_name(spark, tmp_path):
    history = [make_sale(branch_name=f"Lot {i}") for i in range(500)]
    redelivered = [sale | {"delivery_no": 1} for sale in history] + [
        make_sale(units_sold=None, delivery_no=2)
    ]
    data_dir = write_dataset(
        tmp_path, car_sales=history, car_sales_increments=redelivered
    )
    assert rows(units_report_refresh(spark, data_dir)) == [(2023, "North Lot", 1, None)]
