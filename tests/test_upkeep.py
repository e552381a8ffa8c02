"""Tests for individual tasks, delivery rollback and quarantine replay, including crash recovery and idempotency."""

from __future__ import annotations

import pytest

from starlot import read_star, run_star
from starlot.operators.frames import with_lineage
from starlot.operators.merges import replace_grains
from starlot.operators.silver import transform_sales
from starlot.plans.control import read_watermark
from starlot.plans.facts import build_keyed_facts, merge_keyed_facts, replace_facts
from starlot.plans.recovery import replay_quarantine
from starlot.plans.rollback import star_delivery_rollback, roll_back_delivery
from starlot.plans.tasks import TASKS, run_task, get_table_sizes, get_table_versions
from starlot.schemas import DEALER, FACT_KEYS
from starlot.storage.periods import PERIOD_COLUMN
from starlot.storage.scratch import materialize
from tests.support import (
    NO_BROADCAST,
    add_file,
    crash_at,
    make_distinct_sales,
    make_df,
    rows,
    make_sale,
    track_scanned_rows,
    settings,
    track_shuffled_rows,
    values,
    write_dataset,
)


def dealers(warehouse) -> list[tuple]:
    return rows(warehouse.dimensions[DEALER].read_by_name(), DEALER.id, DEALER.key)


def count_merge_shuffle_rows(warehouse, sales: list[dict]) -> int:
    facts_df = materialize(
        build_keyed_facts(warehouse, transform_sales(make_df(warehouse.spark, sales)))
    )
    with settings(warehouse.spark, NO_BROADCAST), track_shuffled_rows(
        warehouse.spark
    ) as shuffled:
        merge_keyed_facts(warehouse, facts_df, replace_grains)
    return sum(shuffled)


def test_tasks_write_only_their_own_table_and_preserve_referential_integrity(
    spark, warehouse
):
    tables = [
        warehouse.bronze,
        warehouse.silver,
        *warehouse.dimensions.values(),
        warehouse.facts,
    ]

    def run_tasks(*tasks: str, incremental: bool = True) -> None:
        for task in tasks:
            versions_before = [table.version for table in tables]
            run_task(warehouse, task, incremental)
            assert all(
                task in table.name
                for table, version in zip(tables, versions_before)
                if table.version != version
            )

    warehouse.bronze.append(
        with_lineage(make_df(spark, [make_sale(revenue=1)])), "first"
    )
    run_tasks(*TASKS, incremental=False)
    initial_keys = dealers(warehouse)
    second_batch = [
        make_sale(revenue=2, dealer_name="Renamed", date_id="DT00101"),
        make_sale(revenue=3, dealer_id="DLR2"),
    ]
    warehouse.bronze.append(with_lineage(make_df(spark, second_batch)), "second")
    with pytest.raises(ValueError, match="dim_dealer"):
        run_tasks("silver", "fact_sales")
    run_tasks(*TASKS[1:], "dim_dealer", "fact_sales")
    expected = [(1, "Renamed"), (2, "Renamed"), (3, "Able Cars")]
    assert rows(read_star(warehouse), "revenue", "dealer_name") == expected
    assert dealers(warehouse)[:1] == initial_keys

    run_tasks("dim_dealer", incremental=False)
    run_tasks("fact_sales")
    assert rows(read_star(warehouse), "revenue", "dealer_name") == expected
    assert dealers(warehouse)[:1] != initial_keys


def test_get_table_sizes_scans_only_modified_tables_once(spark, warehouse):
    # Synthetic data: three copies of a sale with null dealer_id, date_id and revenue.
    warehouse.bronze.append(
        with_lineage(
            make_df(spark, [make_sale(dealer_id=None, date_id=None, revenue=None)] * 3)
        ),
        "first",
    )
    assert get_table_sizes(warehouse) == {}
    sizes, rows_read = {}, []
    for task in TASKS:
        versions_before = get_table_versions(warehouse)
        run_task(warehouse, task, incremental=False)
        with track_scanned_rows(spark) as scanned:
            sizes |= get_table_sizes(warehouse, since=versions_before)
        rows_read.append(sum(scanned))
    assert rows_read == [3, 1, 1, 1, 1, 3]
    assert sizes == get_table_sizes(warehouse)
    assert list(sizes.values()) == [3, 1, 1, 1, 1, 3, 0]


def test_remerging_all_sales_shuffles_source_and_target_once(spark, warehouse):
    history = make_distinct_sales(4000)
    run_star(make_df(spark, history), warehouse)
    assert count_merge_shuffle_rows(warehouse, [*history[1:], history[-1]]) < 2.5 * len(
        history
    )
    assert values(warehouse.facts.read(), "revenue") == [*range(4000), 3999]


def test_corrections_do_not_shuffle_unchanged_facts_in_affected_partitions(
    spark, warehouse
):
    history = make_distinct_sales(8000)
    run_star(make_df(spark, history), warehouse)
    corrections = [history[0] | {"revenue": -1}, history[-1] | {"revenue": 8000}]
    assert count_merge_shuffle_rows(warehouse, corrections) < len(history) / 10
    assert values(warehouse.facts.read_by_name(), "revenue") == [
        -1,
        *range(1, 7999),
        8000,
    ]


def test_rollback_restores_sales_and_dimension_attributes_after_crashes(
    spark, tmp_path, output_dir, warehouse
):
    bad_overrides = [
        {"dealer_name": "Wrong"},
        {"dealer_id": "Ghost"},
        {"model_id": "Other"},
    ]
    increments = [
        make_sale(delivery_no=2, revenue=revenue, **override)
        for revenue, override in enumerate(bad_overrides, start=20)
    ]
    data_dir = write_dataset(
        tmp_path / "source",
        car_sales=[make_sale(revenue=1)] * 2,
        car_sales_increments=increments,
    )
    assert values(
        star_delivery_rollback(spark, data_dir, output_dir, delivery_no=9), "revenue"
    ) == [20, 21, 22]
    dealer_keys = dealers(warehouse)

    for table, occurrence in (
        ("silver.sales", 1),
        ("gold.fact_sales", 2),
        ("gold.dim_dealer", 1),
    ):
        with crash_at(table, occurrence):
            roll_back_delivery(warehouse, 2)
    result_df = star_delivery_rollback(spark, data_dir, output_dir, delivery_no=2)
    assert (
        rows(result_df, "revenue", "dealer_name", "restored")
        == [(1, "Able Cars", True)] * 2
    )
    assert values(warehouse.silver.read_by_path(), "revenue") == [1, 1]
    assert dealers(warehouse) == dealer_keys[:1]

    add_file(
        data_dir,
        "car_sales_increments",
        [make_sale(revenue=3, dealer_id="Ghost", delivery_no=3)],
    )
    assert values(
        star_delivery_rollback(spark, data_dir, output_dir, delivery_no=2), "revenue"
    ) == [1, 1, 3]
    assert dealers(warehouse)[1][1] > max(key for _, key in dealer_keys)


def test_rollback_does_not_shuffle_sales_of_unaffected_grains(
    spark, tmp_path, output_dir, warehouse
):
    history = [*make_distinct_sales(4000), make_sale(date_id="DT00900", revenue=4000)]
    bad_delivery = [make_sale(date_id="DT00900", revenue=-1, delivery_no=1)]
    data_dir = write_dataset(
        tmp_path / "source", car_sales=history, car_sales_increments=bad_delivery
    )
    star_delivery_rollback(spark, data_dir, output_dir, delivery_no=9)
    with settings(spark, NO_BROADCAST), track_shuffled_rows(spark) as shuffled:
        roll_back_delivery(warehouse, 1)
    assert max(shuffled) < len(history) / 4
    assert values(warehouse.facts.read(), "revenue") == list(range(4001))


def test_rollback_scans_silver_and_facts_once_for_affected_grains(
    spark, tmp_path, output_dir
):
    # Synthetic data: the overwritten sale has a null dealer_id and is duplicated.
    history = [*make_distinct_sales(4000), *[make_sale(dealer_id=None, revenue=-1)] * 2]
    bad_delivery = [make_sale(dealer_id=None, revenue=-2, delivery_no=1)]
    data_dir = write_dataset(
        tmp_path / "source", car_sales=history, car_sales_increments=bad_delivery
    )
    assert (
        star_delivery_rollback(spark, data_dir, output_dir, delivery_no=9)
        .filter("restored")
        .isEmpty()
    )
    with track_scanned_rows(spark) as scanned:
        result_df = star_delivery_rollback(spark, data_dir, output_dir, delivery_no=1)
    # Allow for two lookup scans, one partition rewrite and one scan per dimension.
    assert sum(scanned) < 7.5 * len(history)
    assert (
        rows(result_df.filter("restored"), "dealer_id", "revenue") == [(None, -1)] * 2
    )


def test_replace_facts_upserts_sales_outside_the_deleted_grains(spark, warehouse):
    resent_sale = make_sale(dealer_id=None, revenue=1)
    cancelled_sale = make_sale(branch_id=None, revenue=2)
    run_star(
        make_df(
            spark, [resent_sale, resent_sale, cancelled_sale, make_sale(revenue=3)]
        ),
        warehouse,
    )
    delete_keys_df = build_keyed_facts(
        warehouse, transform_sales(make_df(spark, [cancelled_sale]))
    ).select(*FACT_KEYS, PERIOD_COLUMN)
    replace_facts(
        warehouse,
        transform_sales(make_df(spark, [resent_sale | {"revenue": 4}])),
        delete_keys_df,
    )
    assert values(warehouse.facts.read(), "revenue") == [3, 4]


def test_quarantine_replay_is_idempotent_across_crashes_and_reloads(spark, warehouse):
    undated_sales = [make_sale(revenue=2, date_id=None, dealer_name="Zed")] * 2 + [
        make_sale(revenue=3, date_id="?", dealer_id="DLR2")
    ]
    source_df = make_df(
        spark,
        [
            make_sale(revenue=1),
            *undated_sales,
            make_sale(revenue=4, date_id=None, sale_day=9),
        ],
    )
    run_star(source_df, warehouse)
    for table in (
        "bronze.sales",
        "gold.fact_sales",
        "quarantine.undated_sales",
        "quarantine.recovered_sales",
    ):
        with crash_at(table):
            replay_quarantine(warehouse)
    with pytest.raises(ValueError, match="replay"):
        run_star(source_df, warehouse)
    replay_quarantine(warehouse)
    replay_quarantine(run_star(source_df, warehouse))

    for layer_df in (
        warehouse.bronze.read(),
        warehouse.silver.read_by_path(),
        read_star(warehouse),
    ):
        assert rows(layer_df, "revenue", "date_id") == [
            (revenue, "DT00100") for revenue in (1, 2, 2, 3)
        ]
    assert set(rows(read_star(warehouse), *DEALER.attributes)) == {
        ("DLR1", "Able Cars"),
        ("DLR2", "Able Cars"),
    }
    assert values(warehouse.undated_sales.read_by_name(), "revenue") == [4]
    assert read_watermark(warehouse) == "DT00100"
