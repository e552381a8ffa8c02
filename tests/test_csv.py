"""Tests for CSV line parsing and file ingestion. All malformed lines are synthetic."""

from __future__ import annotations

import csv
import gzip
import random
from io import StringIO
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starlot.functions.csv_lines import (
    BAD_NUMBER,
    BAD_QUOTE,
    BAD_WIDTH,
    EMPTY,
    GOOD,
    classify_line,
)
from starlot.plans.star import load_csv_fetch, read_star
from starlot.schemas import BIGINT, CSV_LINES_SCHEMA, INT, SALES_SCHEMA, TEXT, schema
from starlot.sources.csv_files import parse_valid_sales, read_lines
from tests.support import (
    crash_at,
    make_df,
    sort_records,
    rows,
    make_sale,
    settings,
    values,
)


def format_csv_line(record: dict, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = StringIO()
    csv.writer(buffer, quoting=quoting).writerow(record.values())
    return buffer.getvalue().removesuffix("\n")


def write_csv(path: Path, *lines: str) -> None:
    path.parent.mkdir(exist_ok=True)
    content = "\n".join([",".join(SALES_SCHEMA.names), *lines]).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def get_line_verdicts(spark, lines, csv_schema) -> dict[str, str]:
    lines_df = make_df(spark, [(line,) for line in lines], schema(text=TEXT))
    return dict(
        rows(lines_df.withColumn("verdict", classify_line(F.col("text"), csv_schema)))
    )


def test_classify_line_detects_each_error_type(spark):
    long_lines = ["x" * 100_000 + ",1", '"' + 'x""' * 100_000 + '",1']
    lines_by_verdict = {
        EMPTY: ["", "\r"],
        GOOD: ["a,1", "a,1\r", ",", '"",""', '"a,""b""","-1"\r', "\\,007", *long_lines],
        BAD_QUOTE: ['a"b,1', '"a,1', '"a" ,1', 'a,"1"\r\r', '"a"b"'],
        BAD_WIDTH: ["a", "a,1,", '"a,1"', " ", "\r\r"],
        BAD_NUMBER: [
            "a,+1",
            "a, 1",
            "a,1.0",
            "a,-",
            "a,1\r\r",
            'a,"1""2"',
            "a,\u0663",
            "a,1\n",
        ],
    }
    expected = {
        line: verdict
        for verdict in lines_by_verdict
        for line in lines_by_verdict[verdict]
    }
    assert get_line_verdicts(spark, expected, schema(name=TEXT, number=INT)) == expected


@pytest.mark.parametrize(("data_type", "bound"), [(INT, 2**31), (BIGINT, 2**63)])
def test_numbers_are_validated_against_type_range(spark, data_type, bound):
    boundary_values = [
        bound + step * 10**exponent for exponent in range(21) for step in range(-9, 10)
    ]
    numbers = {
        f"{sign}{zeros}{abs(number)}"
        for number in [0, *boundary_values]
        for sign in ("", "-")
        for zeros in ("", "0" * 25)
    }
    expected = {
        text: GOOD if -bound <= int(text) < bound else BAD_NUMBER for text in numbers
    }
    assert get_line_verdicts(spark, numbers, schema(number=data_type)) == expected


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_special_characters_round_trip(spark, quoting):
    rng = random.Random(0)

    def generate_text() -> str | None:
        return (
            "".join(rng.choices('a ,""\\\r\0\uffff\U0001f697', k=rng.randrange(5)))
            or None
        )

    sales = [
        make_sale(
            branch_id=generate_text(),
            dealer_id=generate_text(),
            product_name=generate_text(),
            revenue=-(2**63),
        )
        for _ in range(1000)
    ]
    lines_df = make_df(
        spark,
        [
            ("a.csv", n, format_csv_line(sale, quoting))
            for n, sale in enumerate(sales, start=2)
        ],
        CSV_LINES_SCHEMA,
    )
    assert rows(parse_valid_sales(lines_df), *SALES_SCHEMA.names) == sort_records(
        sale.values() for sale in sales
    )


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    lines = [
        f"{line_no}" * (line_no % 40) + "\r" * (line_no % 2)
        for line_no in range(2, 400)
    ]
    for filename in ("a.csv", "b.csv"):
        write_csv(tmp_path / filename, *lines)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 4000,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        lines_df = read_lines(spark, str(tmp_path)).filter("line_no > 1")
        assert rows(lines_df, "line_no", "line_text") == sorted(
            2 * list(enumerate(lines, start=2))
        )


def test_each_fetch_loads_to_gold_exactly_once_regardless_of_filename(spark, warehouse):
    def load_fetch(fetch_name: str, *date_ids: str) -> None:
        lines = [
            ("sales.csv", line_no, format_csv_line(make_sale(date_id=date_id)))
            for line_no, date_id in enumerate(date_ids, start=2)
        ]
        load_csv_fetch(warehouse, make_df(spark, lines, CSV_LINES_SCHEMA), fetch_name)

    load_fetch("monday", "DT00001", "undated")
    with crash_at("gold.fact_sales"):
        load_fetch("tuesday", "DT00002", "undated", "DT00001")
    load_fetch("tuesday", "DT00002", "undated", "DT00001")
    version_before_rerun = warehouse.undated_sales.version
    load_fetch("monday", "DT00001", "undated")
    assert values(read_star(warehouse), "date_id") == ["DT00001", "DT00002"]
    assert values(warehouse.undated_sales.read(), "date_id") == ["undated", "undated"]
    assert warehouse.undated_sales.version == version_before_rerun
