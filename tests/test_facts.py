"""Tests for fact loads and repairs: rejected and pending rows, partition rewrites and crash recovery."""

from __future__ import annotations

import pytest

from starlot.operators.facts import find_orphan_keys, keep_latest_delivery
from starlot.operators.silver import transform_sales
from starlot.plans.adoption import adopt_stored_star
from starlot.plans.dimensions import dim_dealer_merge
from starlot.plans.facts import (
    AmbiguousMatchError,
    fact_initial_load,
    fact_merge,
    fact_merge_preview,
    fact_range_backfill,
    fact_replace_grain,
    fact_waiting_release,
    merge_facts,
    rejected_facts_table,
    waiting_sales_table,
)
from starlot.plans.repairs import dim_duplicate_repair, dim_placeholder_repair
from starlot.schemas import DEALER, DIMENSIONS, FACTS, INT, TEXT, schema
from starlot.sources.dataset import Dataset
from tests.support import (
    assert_matches_sql,
    crash_at,
    make_df,
    rows,
    make_sale,
    query_sorted_rows,
    values,
    write_dataset,
)


@pytest.fixture(scope="module")
def star_dir(tmp_path_factory) -> str:
    """Write a star schema dataset with four dates that are years apart.

    The dates cover an update, an ambiguous match, a fact absent from the source, and new sales.
    """
    return write_dataset(
        tmp_path_factory.mktemp("star"),
        stored_dim_branch=[(1, "BR1", "North Lot")],
        stored_dim_dealer=[(1, "DLR1", "Able Cars")],
        stored_dim_model=[(1, "Kev-M1", "Kev")],
        stored_dim_date=[(day, f"DT0{day}000") for day in (1, 2, 3, 4)],
        stored_fact_sales=[
            (1, 1, day, 1, day * 10, "1", day * 10.0) for day in (1, 2, 3)
        ],
        car_sales=[
            *(
                make_sale(date_id=f"DT0{revenue // 10}000", revenue=revenue)
                for revenue in (11, 21, 22, 41)
            ),
            make_sale(date_id="DT04000", revenue=42, dealer_id="DLR2"),
        ],
    )


def dangling_rows(warehouse) -> list[list[tuple]]:
    facts_df = warehouse.facts.read_by_name()
    return [
        rows(find_orphan_keys(facts_df, table.read_by_name(), dim))
        for dim, table in warehouse.dimensions.items()
    ]


def test_merge_writes_ambiguous_matches_to_rejected_table(
    spark, star_dir, output_dir, warehouse
):
    assert values(fact_merge(spark, star_dir, output_dir), "revenue") == [
        11,
        20,
        30,
        41,
        42,
    ]
    assert values(rejected_facts_table(warehouse).read_by_name(), "revenue") == [21, 22]
    merge_facts(warehouse, transform_sales(make_df(spark, [])))
    assert rejected_facts_table(warehouse).read_by_name().isEmpty()


def test_strict_merge_raises_on_ambiguous_match_and_leaves_facts_unchanged(
    spark, star_dir, warehouse
):
    dataset = Dataset(spark, star_dir)
    adopt_stored_star(warehouse, dataset)
    with pytest.raises(AmbiguousMatchError):
        merge_facts(warehouse, transform_sales(dataset.sales()), strict=True)
    assert values(warehouse.facts.read_by_name(), "revenue") == [10, 20, 30]


def test_merge_preview_matches_actual_merge(spark, awkward_dir, output_dir, warehouse):
    [(initial_count, initial_revenue)] = query_sorted_rows(
        awkward_dir, "SELECT count(*), sum(revenue) FROM stored_fact_sales"
    )
    preview_totals_df = (
        fact_merge_preview(spark, awkward_dir)
        .groupBy()
        .sum("inserted_rows", "rejected_rows", "revenue_change")
    )
    inserted_count, rejected_count, revenue_change = preview_totals_df.first()
    merged_totals_df = fact_merge(spark, awkward_dir, output_dir).selectExpr(
        "count(*)", "sum(revenue)"
    )
    assert rows(merged_totals_df) == [
        (initial_count + inserted_count, initial_revenue + revenue_change)
    ]
    assert rejected_facts_table(warehouse).read().count() == rejected_count


def test_upsert_does_not_rewrite_unaffected_partitions(
    spark, star_dir, output_dir, warehouse
):
    adopt_stored_star(warehouse, Dataset(spark, star_dir))
    folders_before = warehouse.facts.version.folders
    fact_replace_grain(spark, star_dir, output_dir)
    unchanged_periods = [
        period
        for period, folders in warehouse.facts.version.folders.items()
        if folders_before.get(period) == folders
    ]
    assert values(warehouse.facts.read(unchanged_periods), "revenue") == [30]


def test_early_arriving_facts_are_deferred_until_dimension_keys_exist(
    spark, star_dir, output_dir, warehouse
):
    assert values(fact_replace_grain(spark, star_dir, output_dir), "revenue") == [
        11,
        21,
        22,
        30,
        41,
    ]
    assert values(waiting_sales_table(warehouse).read_by_name(), "revenue") == [42]
    assert values(fact_waiting_release(spark, star_dir, output_dir), "revenue") == [
        11,
        21,
        22,
        30,
        41,
        42,
    ]
    assert waiting_sales_table(warehouse).read_by_name().isEmpty()


def test_backfill_clears_partition_with_no_source_rows(spark, star_dir, output_dir):
    assert values(
        fact_range_backfill(spark, star_dir, output_dir, "DT02000", "DT03000"),
        "revenue",
    ) == [10, 21, 22]


@pytest.mark.parametrize(
    ("job", "nth"),
    [(fact_initial_load, 1), (fact_replace_grain, 2), (fact_range_backfill, 2)],
)
def test_rerun_after_crash_is_idempotent(spark, awkward_dir, output_dir, job, nth):
    with crash_at("gold.fact_sales", nth, after=True):
        job(spark, awkward_dir, output_dir)
    assert_matches_sql(job(spark, awkward_dir, output_dir), job, awkward_dir)


def test_any_delivery_supersedes_historical_rows(spark):
    expected = [
        (None, 2),
        (None, 2),
        ("old", None),
        ("old", None),
        ("once", 1),
        ("resent", -5),
    ]
    deliveries_df = make_df(
        spark,
        [*expected, (None, 1), ("resent", None)],
        schema(grain=TEXT, delivery_no=INT),
    )
    assert rows(keep_latest_delivery(deliveries_df, ["grain"])) == expected


@pytest.mark.parametrize("table", ["gold.fact_sales", "gold.dim_dealer"])
def test_interrupted_repair_creates_no_orphan_keys(
    spark, awkward_dir, output_dir, warehouse, table
):
    adopt_stored_star(warehouse, Dataset(spark, awkward_dir))
    orphans_before = dangling_rows(warehouse)
    with crash_at(table):
        dim_duplicate_repair(spark, awkward_dir, output_dir)
    assert dangling_rows(warehouse) == orphans_before


def test_repair_deduplicates_dimensions_by_id_and_is_idempotent(
    spark, awkward_dir, output_dir, warehouse
):
    repaired = rows(dim_duplicate_repair(spark, awkward_dir, output_dir), *FACTS.names)
    assert rows(dim_duplicate_repair(spark, awkward_dir, output_dir)) == [
        (*row, False) for row in repaired
    ]
    for dim in DIMENSIONS:
        dedup_sql = f"FROM stored_{dim.table} QUALIFY {dim.key} = min({dim.key}) OVER (PARTITION BY {dim.id})"
        assert rows(warehouse.dimensions[dim].read_by_name()) == query_sorted_rows(
            awkward_dir, dedup_sql
        )


def test_placeholder_repair_resolves_all_orphan_keys(
    spark, awkward_dir, output_dir, warehouse
):
    assert not dim_placeholder_repair(spark, awkward_dir, output_dir).isEmpty()
    assert dangling_rows(warehouse) == [[]] * len(DIMENSIONS)
    assert warehouse.facts.version.number == 1


def test_placeholder_keeps_key_and_null_name_across_merges_and_repairs(
    spark, tmp_path, output_dir
):
    data_dir = write_dataset(
        tmp_path / "source",
        stored_dim_dealer=[(1, None, "Old")],
        stored_fact_sales=[(None, 7, None, None, 10, "1", 10.0)],
        car_sales=[make_sale(dealer_id=None, dealer_name="Real")],
    )
    dim_placeholder_repair(spark, data_dir, output_dir)
    assert rows(
        dim_dealer_merge(spark, data_dir, output_dir), DEALER.key, DEALER.label
    ) == [(1, "Real"), (7, None)]
    assert values(dim_duplicate_repair(spark, data_dir, output_dir), DEALER.key) == [7]
