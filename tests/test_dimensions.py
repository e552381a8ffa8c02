"""Tests for Gold dimension upserts: surrogate keys, idempotency and failure handling."""

from __future__ import annotations

import pytest

from starlot.operators.dimensions import classify_members, latest_members
from starlot.operators.silver import transform_sales
from starlot.plans.adoption import import_gold
from starlot.plans.dimensions import (
    dim_branch_merge,
    dim_date_merge,
    dim_dealer_merge,
    dim_model_merge,
    dims_initial_load,
    upsert_dimension,
    upsert_dimensions,
)
from starlot.schemas import BOOKING_DATE, BRANCH, DEALER, DIMENSIONS, FACTS, MODEL
from starlot.sources.dataset import Dataset
from tests.support import (
    crash_at,
    make_df,
    get_query_plan,
    rows,
    make_sale,
    track_shuffled_rows,
    query_sorted_rows,
    values,
)

MERGE_JOBS = {
    BRANCH: dim_branch_merge,
    DEALER: dim_dealer_merge,
    MODEL: dim_model_merge,
    BOOKING_DATE: dim_date_merge,
}


@pytest.mark.parametrize("dimension", MERGE_JOBS, ids=lambda dimension: dimension.name)
def test_merge_preserves_existing_keys_assigns_higher_keys_and_is_idempotent(
    spark, typical_dir, output_dir, dimension
):
    merged = rows(MERGE_JOBS[dimension](spark, typical_dir, output_dir))
    existing_keys = {
        key: prior_key for key, prior_key, *_ in merged if prior_key is not None
    }
    new_keys = [key for key, prior_key, *_ in merged if prior_key is None]
    assert all(key == prior_key for key, prior_key in existing_keys.items())
    assert len(set(new_keys)) == len(new_keys) > 0
    assert min(new_keys) > max(existing_keys)
    assert rows(MERGE_JOBS[dimension](spark, typical_dir, output_dir)) == merged


def test_failed_merge_leaves_dimension_unchanged(
    spark, awkward_dir, output_dir, warehouse
):
    with crash_at("gold.dim_dealer", nth=2):
        dim_dealer_merge(spark, awkward_dir, output_dir)
    assert rows(spark.table(warehouse.dimensions[DEALER].name)) == query_sorted_rows(
        awkward_dir, "FROM stored_dim_dealer"
    )


def test_initial_load_treats_empty_dimensions_as_missing(
    spark, awkward_dir, output_dir, warehouse
):
    import_gold(
        warehouse,
        {dimension: make_df(spark, [], dimension.schema) for dimension in DIMENSIONS},
    )
    members = rows(dims_initial_load(spark, awkward_dir, output_dir))
    assert members == rows(dims_initial_load(spark, awkward_dir))
    assert len({(dimension, key) for dimension, *_, key in members if key > 0}) == len(
        members
    )


def test_new_keys_are_positive_and_do_not_collide_with_orphan_fact_keys(
    spark, warehouse
):
    existing_dims = {
        dimension: make_df(spark, [{dimension.key: -9000}], dimension.schema)
        for dimension in DIMENSIONS
    }
    import_gold(warehouse, existing_dims, make_df(spark, [{BRANCH.key: 2**50}], FACTS))
    upsert_dimensions(warehouse, transform_sales(make_df(spark, [make_sale()])))
    assert max(values(warehouse.dimensions[BRANCH].read(), BRANCH.key)) > 2**50
    assert max(values(warehouse.dimensions[DEALER].read(), DEALER.key)) > 0


def test_null_id_keeps_surrogate_key_and_null_name_overwrites(spark, warehouse):
    dealer_table = warehouse.dimensions[DEALER]
    upsert_dimensions(
        warehouse,
        transform_sales(
            make_df(spark, [make_sale(dealer_id=None), make_sale(dealer_id="DLR2")])
        ),
    )
    original_keys = rows(dealer_table.read(), DEALER.id, DEALER.key)
    upsert_dimensions(
        warehouse,
        transform_sales(make_df(spark, [make_sale(dealer_id=None, dealer_name=None)])),
    )
    assert rows(dealer_table.read(), DEALER.id, DEALER.key) == original_keys
    assert rows(dealer_table.read(), *DEALER.attributes) == [
        (None, None),
        ("DLR2", "Able Cars"),
    ]


def test_latest_members_prunes_unused_columns(spark, typical_dir):
    silver_df = transform_sales(Dataset(spark, typical_dir).sales())
    assert (
        "struct<dealer_id:string,date_id:string,dealer_name:string>"
        in get_query_plan(latest_members(silver_df, DEALER))
    )
    assert "struct<model_id:string>" in get_query_plan(latest_members(silver_df, MODEL))


def test_classify_members_with_unique_ids_matches_default(spark):
    existing_df = make_df(
        spark, [(1, None, "Old"), (2, "same", None), (3, "away", "Old")], DEALER.schema
    )
    incoming_df = make_df(
        spark, [(None, None), ("same", None), ("", "New")], DEALER.attribute_schema
    )
    expected = rows(classify_members(existing_df, incoming_df, DEALER))
    assert (
        rows(classify_members(existing_df, incoming_df, DEALER, unique_ids=True))
        == expected
    )


def test_upsert_shuffles_existing_members_once(spark, warehouse):
    members = [(f"DLR{number}", "Able Cars") for number in range(1000)]
    upsert_dimension(
        warehouse, DEALER, make_df(spark, members, DEALER.attribute_schema)
    )
    with track_shuffled_rows(spark) as shuffle_counts:
        upsert_dimension(
            warehouse, DEALER, make_df(spark, members[:1], DEALER.attribute_schema)
        )
    assert sum(shuffle_counts) < 1.5 * len(members)
    assert warehouse.dimensions[DEALER].version.number == 1
