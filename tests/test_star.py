"""Test star schema loads end to end: stable surrogate keys, incremental processing and crash recovery at any table."""

from __future__ import annotations

import pytest

from starlot import Warehouse, read_star, run_star
from starlot.operators.dimensions import ConflictingLabelsError, unambiguous_members
from starlot.plans.control import read_watermark
from starlot.plans.star import (
    star_full_refresh,
    star_incremental_run,
    star_initial_run,
    star_run_restart,
)
from starlot.schemas import DEALER, DIMENSIONS
from tests.support import (
    HAS_VALID_DATE_ID,
    crash_at,
    make_df,
    rows,
    make_sale,
    query_sorted_rows,
    values,
)

HISTORY_SALES = [
    make_sale(revenue=1),
    make_sale(revenue=1),
    make_sale(revenue=2, dealer_id=None),
    make_sale(revenue=3, date_id="DT100"),
]
INCREMENTAL_SALES = [
    make_sale(revenue=4, date_id="DT00101", dealer_name="Renamed"),
    make_sale(revenue=5, date_id="DT00900", dealer_id="DLR0", dealer_name="Newcomer"),
]
EXPECTED_REVENUES_AND_NAMES = [
    (1, "Renamed"),
    (1, "Renamed"),
    (2, None),
    (4, "Renamed"),
    (5, "Newcomer"),
]


def read_dealer_keys(warehouse) -> dict:
    return dict(
        rows(warehouse.dimensions[DEALER].read_by_name(), DEALER.id, DEALER.key)
    )


def get_versions(warehouse) -> list:
    tables = (
        warehouse.load_control,
        warehouse.bronze,
        warehouse.silver,
        *warehouse.dimensions.values(),
        warehouse.facts,
    )
    return [table.version for table in tables]


def test_initial_run_assigns_one_key_per_id_and_persists_state(
    spark, awkward_dir, output_dir, warehouse
):
    facts = star_initial_run(spark, awkward_dir, output_dir).collect()
    for dimension in DIMENSIONS:
        id_key_pairs = {(fact[dimension.id], fact[dimension.key]) for fact in facts}
        assert (
            len(id_key_pairs)
            == len(dict(id_key_pairs))
            == len({key for _, key in id_key_pairs})
        )
        assert all(
            key is None if member_id is None else key > 0
            for member_id, key in id_key_pairs
        )

    state_sql = f"SELECT max(date_id) FILTER ({HAS_VALID_DATE_ID}), count_if(NOT {HAS_VALID_DATE_ID}) FROM car_sales"
    assert [
        (read_watermark(warehouse), warehouse.undated_sales.read().count())
    ] == query_sorted_rows(awkward_dir, state_sql)
    gold_tables = values(
        spark.sql(f"SHOW TABLES IN {warehouse.name}_gold"), "tableName"
    )
    assert gold_tables == [
        "dim_branch",
        "dim_date",
        "dim_dealer",
        "dim_model",
        "fact_sales",
    ]


def test_incremental_run_appends_files_and_is_noop_without_new_days(spark, warehouse):
    run_star(make_df(spark, HISTORY_SALES), warehouse)
    layers = warehouse.bronze, warehouse.silver, warehouse.facts
    files_before = [set(table.read().inputFiles()) for table in layers]

    extended_df = make_df(spark, HISTORY_SALES + INCREMENTAL_SALES[1:])
    versions = get_versions(run_star(extended_df, warehouse))
    assert all(
        files < set(table.read().inputFiles())
        for files, table in zip(files_before, layers)
    )
    assert get_versions(run_star(extended_df, warehouse)) == versions


@pytest.mark.parametrize(
    "table",
    [
        "bronze.sales",
        "silver.sales",
        "gold.dim_dealer",
        "gold.fact_sales",
        "control.load_control",
    ],
)
def test_next_run_recovers_from_crash_at_any_table(spark, output_dir, table):
    initial_keys = read_dealer_keys(run_star(make_df(spark, HISTORY_SALES), output_dir))
    with crash_at(table):
        run_star(make_df(spark, HISTORY_SALES + INCREMENTAL_SALES[:1]), output_dir)
    rows_after_crash = rows(
        read_star(Warehouse(spark, output_dir)), "revenue", "dealer_id"
    )
    assert rows_after_crash[:3] == [(1, "DLR1"), (1, "DLR1"), (2, None)]

    warehouse = run_star(make_df(spark, HISTORY_SALES + INCREMENTAL_SALES), output_dir)
    assert (
        rows(read_star(warehouse), "revenue", "dealer_name")
        == EXPECTED_REVENUES_AND_NAMES
    )
    assert (
        values(warehouse.bronze.read(), "revenue")
        == values(warehouse.silver.read(), "revenue")
        == [1, 1, 2, 4, 5]
    )
    assert initial_keys.items() < read_dealer_keys(warehouse).items()
    assert read_watermark(warehouse) == "DT00900"


@pytest.mark.parametrize("table", ["silver.sales", "gold.fact_sales"])
def test_incremental_run_completes_interrupted_full_refresh(spark, output_dir, table):
    future_dated_sale = make_sale(date_id="DT90000", dealer_id="DLR9")
    run_star(make_df(spark, [*HISTORY_SALES, future_dated_sale]), output_dir)
    with crash_at(table):
        run_star(make_df(spark, HISTORY_SALES), output_dir, incremental=False)

    warehouse = run_star(make_df(spark, HISTORY_SALES + INCREMENTAL_SALES), output_dir)
    assert (
        rows(read_star(warehouse), "revenue", "dealer_name")
        == EXPECTED_REVENUES_AND_NAMES
    )
    assert "DLR9" not in read_dealer_keys(warehouse)
    assert read_watermark(warehouse) == "DT00900"


@pytest.mark.parametrize("table", ["silver.sales", "gold.fact_sales"])
def test_lookback_loads_late_arriving_sales_exactly_once_after_crash(
    spark, warehouse, table
):
    def run_load(*days: int, **options) -> None:
        sales_df = make_df(
            spark, [make_sale(date_id=f"DT{day:05d}", revenue=day) for day in days]
        )
        run_star(sales_df, warehouse, lookback_days=10, **options)

    def assert_loaded(*days: int) -> None:
        for layer in (warehouse.bronze, warehouse.silver, warehouse.facts):
            assert values(layer.read_by_name(), "revenue") == list(days)

    run_load(50, 95, 100)
    with crash_at(table):
        run_load(50, 95, 100, 90, 91, 95, 107)
    run_load(50, 95, 100, 90, 91, 95, 107, 97, 98)
    assert_loaded(50, 91, 95, 95, 98, 100, 107)
    run_load(
        50, 95, 100, 90, 91, 95, 107, 97, 98, 107, reprocess=table == "silver.sales"
    )
    assert_loaded(50, 91, 95, 95, 98, 100, 107, 107)


def test_new_days_and_unchanged_grains_do_not_rewrite_fact_or_dealer_files(
    spark, warehouse
):
    def list_data_files() -> list[set[str]]:
        return [
            set(table.read().inputFiles())
            for table in (warehouse.facts, warehouse.dimensions[DEALER])
        ]

    run_star(make_df(spark, HISTORY_SALES), warehouse)
    fact_files, dealer_files = list_data_files()
    same_period_df = make_df(
        spark, [*HISTORY_SALES, make_sale(revenue=4, date_id="DT00101")]
    )
    run_star(same_period_df, warehouse)
    files_after = list_data_files()
    assert fact_files < files_after[0] and dealer_files == files_after[1]
    run_star(same_period_df, warehouse, reprocess=True)
    assert list_data_files() == files_after
    assert values(warehouse.facts.read_by_name(), "revenue") == [1, 1, 2, 4]


def test_fragmented_period_partition_is_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr("starlot.plans.facts.MOST_PERIOD_FOLDERS", 2)
    sales = [make_sale(revenue=day, date_id=f"DT0010{day}") for day in range(3)]
    folder_counts = []
    for num_sales in (1, 2, 3):
        run_star(make_df(spark, sales[:num_sales]), warehouse)
        folder_counts += map(len, warehouse.facts.version.folders.values())
    assert folder_counts == [1, 2, 1]
    assert values(warehouse.facts.read_by_name(), "revenue") == [0, 1, 2]


@pytest.mark.parametrize("table", ["silver.sales", "gold.fact_sales"])
def test_corrections_and_cancellations_within_lookback_propagate_to_gold(
    spark, warehouse, table
):
    sale_before_lookback = make_sale(date_id="DT00001", revenue=9)
    latest_sale = make_sale(date_id="DT00150", revenue=2)
    cancelled_sale = make_sale(date_id="DT00070", revenue=3)
    run_star(
        make_df(
            spark,
            [
                sale_before_lookback,
                make_sale(revenue=1, branch_id="Typo"),
                cancelled_sale,
                latest_sale,
            ],
        ),
        warehouse,
        lookback_days=90,
    )
    corrected_df = make_df(
        spark,
        [make_sale(revenue=1), latest_sale, make_sale(date_id="DT00170", revenue=4)],
    )
    with crash_at(table):
        run_star(corrected_df, warehouse, lookback_days=90)
    run_star(corrected_df, warehouse, lookback_days=90)
    for layer_df in (
        warehouse.bronze.read(),
        warehouse.silver.read_by_path(),
        read_star(warehouse),
    ):
        assert rows(layer_df, "revenue", "branch_id") == [
            (1, "BR1"),
            (2, "BR1"),
            (4, "BR1"),
            (9, "BR1"),
        ]


def test_lookback_can_be_enabled_but_not_omitted_afterwards(spark, warehouse):
    run_star(make_df(spark, HISTORY_SALES), warehouse)
    run_star(
        make_df(spark, HISTORY_SALES + INCREMENTAL_SALES), warehouse, lookback_days=1000
    )
    with pytest.raises(ValueError, match="lookback"):
        run_star(make_df(spark, HISTORY_SALES + INCREMENTAL_SALES), warehouse)
    assert (
        rows(read_star(warehouse), "revenue", "dealer_name")
        == EXPECTED_REVENUES_AND_NAMES
    )


def test_strict_run_fails_on_conflicting_labels(spark, warehouse):
    with pytest.raises(ConflictingLabelsError, match="DLR1"):
        run_star(
            make_df(spark, HISTORY_SALES + INCREMENTAL_SALES),
            warehouse,
            members=unambiguous_members,
        )
    assert not warehouse.facts.exists()
    assert read_watermark(warehouse) is None


def test_incremental_run_preserves_existing_keys_and_is_idempotent(
    spark, awkward_dir, output_dir, warehouse
):
    facts = rows(star_incremental_run(spark, awkward_dir, output_dir))
    for dimension in DIMENSIONS:
        stored_members = dict(
            query_sorted_rows(
                awkward_dir,
                f"SELECT {dimension.key}, {dimension.id} FROM stored_{dimension.table}",
            )
        )
        [(max_fact_key,)] = query_sorted_rows(
            awkward_dir, f"SELECT max({dimension.key}) FROM stored_fact_sales"
        )
        members = rows(
            warehouse.dimensions[dimension].read_by_name(), dimension.key, dimension.id
        )
        assert len(dict(members)) == len(members)
        assert stored_members.items() <= set(members)
        assert all(
            key in stored_members or key > max(*stored_members, max_fact_key)
            for key, _ in members
        )
    assert rows(star_incremental_run(spark, awkward_dir, output_dir)) == facts


def test_full_refresh_assigns_new_keys_and_preserves_referential_integrity(
    spark, awkward_dir, output_dir, warehouse
):
    star_full_refresh(spark, awkward_dir, output_dir)
    facts = warehouse.facts.read_by_name().collect()
    for dimension in DIMENSIONS:
        keys = set(
            values(warehouse.dimensions[dimension].read_by_name(), dimension.key)
        )
        assert {fact[dimension.key] for fact in facts} - {None} <= keys
        assert keys.isdisjoint(
            key
            for (key,) in query_sorted_rows(
                awkward_dir, f"SELECT {dimension.key} FROM stored_{dimension.table}"
            )
        )


def test_restart_preserves_surrogate_keys(spark, typical_dir):
    dealers = star_run_restart(spark, typical_dir).collect()
    existing_keys = {
        dealer["key_after"]: dealer["key_before"]
        for dealer in dealers
        if not dealer["is_new"]
    }
    new_keys = {
        dealer["key_after"]: dealer["key_before"]
        for dealer in dealers
        if dealer["is_new"]
    }
    assert len(existing_keys) + len(new_keys) == len(dealers)
    assert list(existing_keys) == list(existing_keys.values())
    assert set(new_keys.values()) == {None}
    assert min(new_keys) > max(existing_keys)
