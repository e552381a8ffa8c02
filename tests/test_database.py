"""Tests for relational database extraction, using an embedded in-process database."""

from __future__ import annotations

import pytest
from starlot.sources.sales import conform_to_sales_schema
from tests.support import make_df, rows, values

EXPORTED_NAMES = {
    "date_id": "Date_ID",
    "revenue": "Revenue",
    "sale_year": "Year",
    "branch_name": "BranchName",
}


def test_rejects_source_with_missing_columns(spark):
    with pytest.raises(ValueError, match="revenue, date_id"):
        conform_to_sales_schema(make_df(spark, []).drop("date_id", "revenue"))
