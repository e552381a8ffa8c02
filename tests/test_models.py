"""Test fitted models against brute-force solutions and held-out sales."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starlot.analytics.demand import category_demand_forecast
from starlot.analytics.price_index import like_for_like_price_index
from starlot.analytics.price_model import unit_price_model
from starlot.analytics.segments import dealer_segments
from tests.support import (
    rows,
    make_sale,
    settings,
    query_sorted_rows,
    values,
    write_dataset,
)

IS_PRICED = "revenue > 0 AND units_sold > 0"
MONTHLY_UNITS_SQL = """
SELECT string_split(model_id, '-')[1], sale_year, sale_month, sum(units_sold)::BIGINT
FROM car_sales
WHERE model_id IS NOT NULL AND units_sold > 0 AND sale_year BETWEEN 1900 AND 2099 AND sale_month BETWEEN 1 AND 12
GROUP BY ALL
"""
DEALER_FEATURES_SQL = f"""
SELECT dealer_id, ln(count(*)), avg(ln(revenue / units_sold)), ln(avg(units_sold))
FROM car_sales
WHERE dealer_id IS NOT NULL AND {IS_PRICED}
GROUP BY ALL
"""
SCORED_SALES_SQL = """
SELECT branch_id, dealer_id, date_id, model_id, units_sold, revenue
FROM car_sales
WHERE sale_year >= 2024 AND units_sold > 0
"""


@pytest.fixture(params=["typical_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_price_index_matches_least_squares_solution(spark, tmp_path):
    rng = random.Random(0)
    samples = [
        (int(rng.paretovariate(0.5)) % 150, rng.randrange(10), rng.randrange(1, 10**6))
        for _ in range(1500)
    ]
    item, month, revenue = np.array(samples + samples[:100]).T
    design_matrix = np.hstack([np.eye(10)[month][:, 1:], np.eye(150)[item]])
    month_effects = np.linalg.lstsq(design_matrix, np.log(revenue / 2), rcond=None)[0][
        :9
    ]

    sales = [
        make_sale(
            dealer_id=f"DLR{i % 7}",
            model_id=f"M{i // 7}",
            sale_month=m + 1,
            revenue=r,
            units_sold=2,
        )
        for i, m, r in samples + samples[:100]
    ]
    disconnected = [
        make_sale(model_id="Rare", sale_month=11),
        make_sale(model_id="Rare", sale_month=12),
    ]
    invalid = [
        make_sale(dealer_id=None),
        make_sale(model_id=None),
        make_sale(revenue=-1),
        make_sale(units_sold=0),
        make_sale(sale_year=23),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 16}):
        index = rows(
            like_for_like_price_index(
                spark, write_dataset(tmp_path, car_sales=sales + disconnected + invalid)
            )
        )
    assert [row[:3] for row in index] == [
        (2023, m, n) for m, n in enumerate([*np.bincount(month), 1, 1], start=1)
    ]
    assert [row[3] for row in index[:10]] == pytest.approx(
        [100, *(100 * np.exp(month_effects))], rel=1e-9
    )
    assert [row[3] for row in index[10:]] == [None, None]


def test_price_model_predicts_positive_price_for_every_recent_sale(spark, data_dir):
    scored = rows(unit_price_model(spark, data_dir))
    assert [row[:-1] for row in scored] == query_sorted_rows(data_dir, SCORED_SALES_SQL)
    assert all(0 < row[-1] < np.inf for row in scored)


def test_price_model_halves_baseline_error_without_target_leakage(
    spark, typical_dir, tmp_path
):
    scored_df = unit_price_model(spark, typical_dir)
    revenue, units, predicted = np.array(
        rows(scored_df.filter(IS_PRICED), "revenue", "units_sold", "expected_price")
    ).T
    baseline_sql = f"SELECT median(revenue / units_sold) FROM car_sales WHERE sale_year < 2024 AND {IS_PRICED}"
    [(baseline_price,)], price = (
        query_sorted_rows(typical_dir, baseline_sql),
        revenue / units,
    )
    assert (
        np.median(abs(predicted - price) / price)
        <= np.median(abs(baseline_price - price) / price) / 2
    )

    masked_sales = query_sorted_rows(
        typical_dir,
        "SELECT * REPLACE (if(sale_year >= 2024, 1, revenue) AS revenue) FROM car_sales",
    )
    rescored_df = unit_price_model(
        spark, write_dataset(tmp_path, car_sales=masked_sales)
    )
    assert values(rescored_df, "expected_price") == pytest.approx(
        values(scored_df, "expected_price"), rel=1e-9
    )


def test_price_model_learns_dealer_premium_and_is_robust_to_outliers(spark, tmp_path):
    training = (
        [make_sale()] * 300
        + [make_sale(dealer_id="Dear", revenue=220)] * 200
        + [make_sale(dealer_id="Typo", revenue=10_000)]
    )
    holdout = [
        make_sale(dealer_id=dealer, sale_year=2024)
        for dealer in ("DLR1", "Dear", "Typo")
    ]
    scored_df = unit_price_model(
        spark, write_dataset(tmp_path, car_sales=training + holdout)
    )
    prices = dict(rows(scored_df, "dealer_id", "expected_price"))
    assert (prices["DLR1"], prices["Dear"]) == pytest.approx((100, 220), rel=0.04)
    assert 100 < prices["Typo"] < 120


@pytest.mark.parametrize(
    ("training", "price"),
    [([], None), ([make_sale(model_id=None, sale_month=None)], 100)],
)
def test_expected_price_is_null_only_without_training_data(
    spark, tmp_path, training, price
):
    data_dir = write_dataset(
        tmp_path, car_sales=[*training, make_sale(sale_year=2024, revenue=None)]
    )
    assert values(unit_price_model(spark, data_dir), "expected_price") == pytest.approx(
        [price]
    )


def test_forecast_covers_six_months_per_known_category(spark, data_dir):
    monthly_units = {
        tuple(key): units
        for *key, units in query_sorted_rows(data_dir, MONTHLY_UNITS_SQL)
    }
    known_categories = sorted(
        {
            category
            for category, year, month in monthly_units
            if (year, month) <= (2024, 6)
        }
    )
    expected_keys = [
        (category, 2024, month)
        for category in known_categories
        for month in range(7, 13)
    ]
    forecasts = rows(category_demand_forecast(spark, data_dir))
    assert [(row[:3], row[4]) for row in forecasts] == [
        (key, monthly_units.get(key, 0)) for key in expected_keys
    ]
    assert all(0 <= row[3] < np.inf for row in forecasts)


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(
    spark, typical_dir, tmp_path
):
    monthly_units = {
        tuple(key): units
        for *key, units in query_sorted_rows(typical_dir, MONTHLY_UNITS_SQL)
    }
    forecasts = rows(category_demand_forecast(spark, typical_dir))
    error = sum(abs(forecast - actual) for *_, forecast, actual in forecasts)
    assert error < sum(
        abs(monthly_units.get((category, 2023, month), 0) - actual)
        for category, _, month, _, actual in forecasts
    )

    training = query_sorted_rows(
        typical_dir, "FROM car_sales WHERE (sale_year, sale_month) <= (2024, 6)"
    )
    training_only_forecasts = rows(
        category_demand_forecast(spark, write_dataset(tmp_path, car_sales=training))
    )
    assert [row[3] for row in training_only_forecasts] == pytest.approx(
        [row[3] for row in forecasts], rel=1e-9
    )


def test_forecast_ignores_single_month_spike_of_duplicates(spark, tmp_path):
    baseline_sales = [
        make_sale(sale_month=month, units_sold=10) for month in range(1, 13)
    ]
    duplicates = [
        make_sale(sale_month=8),
        make_sale(sale_month=8, model_id="Once"),
    ] * 500
    forecasts_df = category_demand_forecast(
        spark, write_dataset(tmp_path, car_sales=baseline_sales + duplicates)
    )
    assert values(forecasts_df, "forecast_units") == pytest.approx(
        [0] * 6 + [10] * 6, abs=1e-4
    )


def test_forecast_captures_yearly_seasonal_peak(spark, tmp_path):
    months = [(year, month) for year in range(2021, 2025) for month in range(1, 13)]
    sales = [
        make_sale(
            sale_year=y, sale_month=m, units_sold=400 if m == 12 else 100 + (y + m) % 5
        )
        for y, m in months
    ]
    forecasts = rows(
        category_demand_forecast(spark, write_dataset(tmp_path, car_sales=sales))
    )
    assert [row[3] for row in forecasts] == pytest.approx([102] * 5 + [400], rel=0.03)


def test_segments_are_compact_and_deterministic(spark, data_dir):
    dealers = rows(dealer_segments(spark, data_dir))
    for actual, expected in zip(
        dealers, query_sorted_rows(data_dir, DEALER_FEATURES_SQL), strict=True
    ):
        assert actual[:4] == pytest.approx(expected)

    features = np.array([row[1:4] for row in dealers])
    labels = np.array([row[4] for row in dealers])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    unique_labels, assignments = np.unique(labels, return_inverse=True)
    distances = np.column_stack(
        [
            ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in unique_labels
        ]
    )
    assert set(unique_labels) <= set(range(5))
    assert np.mean(distances.argmin(axis=1) == assignments) >= 0.95
    assert distances[np.arange(len(points)), assignments].sum() <= (points**2).sum() / 2
    with settings(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": False}
    ):
        assert [
            row[4] for row in rows(dealer_segments(spark, data_dir))
        ] == labels.tolist()


def test_dealers_with_identical_features_form_one_segment(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path, car_sales=[make_sale(dealer_id=f"DLR{i}") for i in range(7)]
    )
    assert values(dealer_segments(spark, data_dir), "segment") == [0] * 7
