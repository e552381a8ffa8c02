"""Tests that sketch estimates match exact results within their error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from starlot.reports.estimates import (
    PERCENTILES,
    approx_active_members,
    approx_price_quantiles,
)
from tests.support import rows, query_sorted_rows

EXACT_MEMBERS_SQL = """
SELECT sale_year, sale_month, count(*), count(DISTINCT branch_id), count(DISTINCT dealer_id),
       count(DISTINCT (branch_id, dealer_id, date_id, model_id))
FROM car_sales
WHERE sale_year BETWEEN 1900 AND 2099 AND sale_month BETWEEN 1 AND 12
GROUP BY ROLLUP (sale_year, sale_month)
"""
ALL_PRICES_SQL = """
SELECT sale_year, string_split(model_id, '-')[1], list(revenue / units_sold)
FROM car_sales
WHERE revenue > 0 AND units_sold > 0
GROUP BY ALL
"""


@pytest.fixture(params=["typical_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_member_estimates_are_within_five_percent(spark, data_dir):
    estimates = rows(approx_active_members(spark, data_dir))
    for estimated, exact in zip(
        estimates, query_sorted_rows(data_dir, EXACT_MEMBERS_SQL), strict=True
    ):
        assert estimated[:3] == exact[:3]
        assert estimated[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_price_quantiles_are_within_rank_error_bound(spark, data_dir):
    estimates = rows(approx_price_quantiles(spark, data_dir))
    for estimated, (year, category, prices) in zip(
        estimates, query_sorted_rows(data_dir, ALL_PRICES_SQL), strict=True
    ):
        num_prices = len(prices)
        quantiles = list(estimated[3:])
        assert estimated[:3] == (year, category, num_prices)
        assert quantiles == sorted(quantiles)
        for percentile, quantile in zip(PERCENTILES, quantiles, strict=True):
            assert quantile in prices
            assert (
                np.sum(np.less(prices, quantile))
                <= (percentile / 100 + 0.002) * num_prices + 1
            )
            assert (
                np.sum(np.less_equal(prices, quantile))
                >= (percentile / 100 - 0.002) * num_prices - 1
            )
