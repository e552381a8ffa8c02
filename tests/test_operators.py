"""Test distributed key generation, running totals, medians and connected components against plain Python."""

from __future__ import annotations

import random
from datetime import date
from itertools import accumulate, product
from statistics import median

import pytest
from pyspark.sql import functions as F

from starlot.functions.dates import sale_date
from starlot.operators.components import find_linked_components
from starlot.operators.keys import gap_free_keys, interleaved_keys
from starlot.operators.median import exact_medians, approx_medians
from starlot.operators.running import running_totals
from starlot.operators.silver import transform_sales
from starlot.schemas import BIGINT, DEALER, DOUBLE, TEXT, schema
from tests.support import (
    make_df,
    sort_records,
    get_query_plan,
    rows,
    make_sale,
    force_task_count,
)

IDS = [None, "", " ", "\uffff", "\U0001f697", *(f"DLR{i}" for i in range(9000))]


def test_transform_sales_handles_edge_case_values(spark):
    cases = {
        ("Kev-M1-EV", 300, 2): ("Kev", "2", 150.0),
        ("Tor", 300, 0): ("Tor", "0", None),
        ("-M1", -300, -1): ("", "-1", 300.0),
        ("", None, 1): ("", "1", None),
        (None, 300, None): (None, None, None),
    }
    sales_df = make_df(
        spark,
        [
            make_sale(model_id=model, revenue=revenue, units_sold=units)
            for model, revenue, units in cases
        ],
    )
    assert rows(
        transform_sales(sales_df), "model_category", "units_sold", "rev_per_unit"
    ) == sort_records(cases.values())


def test_sale_date_accepts_only_valid_dates_in_range(spark):
    def get_expected_date(year, month, day) -> date | None:
        try:
            return date(year, month, day) if 1900 <= year <= 2099 else None
        except (TypeError, ValueError):
            return None

    edge_cases = [None, -(2**31), 2**31 - 1]
    date_parts = list(
        product(
            [*edge_cases, 23, 1899, 1900, 2000, 2023, 2099, 2100],
            [*edge_cases, *range(14)],
            [*edge_cases, *range(33)],
        )
    )
    sales_df = make_df(
        spark,
        [
            make_sale(sale_year=year, sale_month=month, sale_day=day)
            for year, month, day in date_parts
        ],
    )
    actual = rows(sales_df.select("sale_year", "sale_month", "sale_day", sale_date()))
    assert actual == sort_records(
        (*parts, get_expected_date(*parts)) for parts in date_parts
    )


@pytest.mark.parametrize("scheme", [interleaved_keys, gap_free_keys])
def test_surrogate_keys_are_unique_and_deterministic(spark, scheme):
    def assign_keys(ids: list, num_tasks: int) -> dict:
        with force_task_count(spark, num_tasks):
            keyed_df = scheme(
                make_df(
                    spark, [(dealer_id,) for dealer_id in ids], schema(dealer_id=TEXT)
                ),
                DEALER,
                2**40,
            )
            assert "SinglePartition" not in get_query_plan(keyed_df)
            return dict(rows(keyed_df))

    keys = assign_keys(IDS, 2)
    assert keys == assign_keys(IDS[::-1], 7)
    assert len(set(keys.values())) == len(IDS)
    assert min(keys.values()) > 2**40


def test_gap_free_keys_follow_code_point_order(spark):
    sorted_ids = sort_records((dealer_id,) for dealer_id in IDS)
    with force_task_count(spark, 5):
        keyed_df = gap_free_keys(
            make_df(spark, sorted_ids[::-1], schema(dealer_id=TEXT)), DEALER, 10
        )
        assert rows(keyed_df) == [
            (dealer_id, key) for key, (dealer_id,) in enumerate(sorted_ids, start=11)
        ]


def test_running_totals_accumulate_across_range_partitions(spark):
    amounts = random.Random(0).choices(range(-(2**40), 2**40), k=500)
    amounts_df = make_df(
        spark, reversed(list(enumerate(amounts))), schema(place=BIGINT, amount=BIGINT)
    )
    with force_task_count(spark, 6):
        result_df, totals = running_totals(
            amounts_df, ["place"], so_far=F.col("amount")
        )
        assert rows(result_df, "place", "so_far") == list(
            enumerate(accumulate(amounts))
        )
    assert totals == {"so_far": sum(amounts)}


@pytest.mark.parametrize("sortable_rows", [1_000_000, 3])
def test_medians_handle_dispersed_clustered_and_tied_values(spark, sortable_rows):
    rng = random.Random(0)
    groups = {
        "single": [5.0],
        "far apart": [1e-9, 1e15],
        "tied": [7.0] * 300 + [8.0] * 300,
        "spread": [rng.lognormvariate(10, 2) for _ in range(501)],
        "crowded": [1000 + rng.random() * 1e-7 for _ in range(600)] + [1000.5, 999.9],
    }
    prices_df = make_df(
        spark,
        [(name, x) for name, xs in groups.items() for x in xs],
        schema(name=TEXT, price=DOUBLE),
    )
    expected = {name: median(xs) for name, xs in groups.items()}
    assert (
        dict(rows(exact_medians(prices_df, "name", "price", sortable_rows))) == expected
    )
    assert dict(rows(approx_medians(prices_df, "name", "price"))) == pytest.approx(
        expected, rel=0.003
    )


def test_connected_components_handle_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [
        (f"chain{n}", f"step{n + offset}") for n in range(300) for offset in (0, 1)
    ]
    edges += [(f"ray{n}", "centre") for n in range(300)] + [
        ("alone", None),
        ("apart", None),
        ("centre", "ray1"),
    ]
    edges += [(f"m{rng.randrange(200)}", f"l{rng.randrange(300)}") for _ in range(250)]

    expected = {member: frozenset([member]) for member, _ in edges}
    first_member_by_link = {}
    for member, link in edges:
        if link is not None:
            merged = (
                expected[member]
                | expected[first_member_by_link.setdefault(link, member)]
            )
            expected |= dict.fromkeys(merged, merged)

    actual = rows(
        find_linked_components(
            make_df(spark, edges, schema(member=TEXT, link=TEXT)), "member", "link"
        )
    )
    assert len(actual) == len(expected)
    assert {
        member: {other for other, other_label in actual if other_label == label}
        for member, label in actual
    } == expected
