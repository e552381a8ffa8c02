"""Test that source data quality checks detect injected anomalies."""

from __future__ import annotations

import numpy as np

from starlot.quality.source import booking_day_volumes, member_id_variants
from tests.support import rows, make_sale, write_dataset


def test_daily_volume_anomalies_are_flagged_with_few_false_positives(spark, tmp_path):
    counts = (
        np.random.default_rng(0)
        .poisson([150, 200, 200, 220, 260, 300, 90] * 40)
        .tolist()
    )
    anomalies = {
        day: ("high", "low", "missing")[day // 5 % 3] for day in range(30, 275, 5)
    }
    multipliers = {"high": 2, "low": 0.5, "missing": 0, None: 1}
    sales = [
        [make_sale(date_id=f"DT{day:05d}")]
        * int(count * multipliers[anomalies.get(day)])
        for day, count in enumerate(counts)
    ]
    actual = rows(
        booking_day_volumes(spark, write_dataset(tmp_path, car_sales=sum(sales, []))),
        "date_id",
        "volume",
    )
    assert (
        np.mean([actual[day][1] == anomaly for day, anomaly in anomalies.items()])
        >= 0.95
    )
    assert (
        np.mean(
            [
                volume != "usual"
                for day, (_, volume) in enumerate(actual)
                if day not in anomalies
            ]
        )
        <= 0.02
    )


def test_id_variants_include_blanks_and_exclude_nulls(spark, tmp_path):
    dealer_ids = [
        "DLR1",
        "DLR1",
        "dlr1",
        "DLR1 ",
        "DLR10",
        "",
        "",
        " ",
        None,
        None,
        None,
    ]
    variants_df = member_id_variants(
        spark,
        write_dataset(
            tmp_path,
            car_sales=[make_sale(dealer_id=dealer_id) for dealer_id in dealer_ids],
        ),
    )
    actual = rows(variants_df, "member_id", "usual_id", "usual_rows")
    assert actual == [(" ", "", 2), ("DLR1 ", "DLR1", 2), ("dlr1", "DLR1", 2)]
