"""A small dataset sampled from a few edge-case values, so that nulls, ties, duplicates and boundary values co-occur.

All data here, including the malformed text, is synthetic.
"""

from __future__ import annotations

import random
from pathlib import Path

from starlot.schemas import DIMENSIONS, SALES_SCHEMA
from tests.support import write_dataset

NAMES = [None, "", " ", "Able", "ABLE", " able ", "x" * 3000]
NAMES += ["\u00c1ble", "A\u0301ble", 'B, "the" \\', "\uffff", "\U0001f697"]
VALID_DATE_IDS = [
    "DT00000",
    "DT02557",
    "DT02558",
    "DT02600",
    "DT02647",
    "DT02648",
    "DT03469",
    "DT03470",
    "DT03684",
]
INVALID_DATE_IDS = [
    None,
    "",
    "DT0260",
    "DT026000",
    "DT02600 ",
    "dt03999",
    "DT99999\n",
    "DT0\u0663999",
]
LATER_DATE_IDS = [
    "DT03654",
    "DT03655",
    "DT03685",
    "DT03699",
    "DT03700",
    "DT03715",
    "DT03730",
]

COLUMN_VALUES = {
    "branch_id": [None, "", " ", "BR1", "BR1", "BR1", "BR1 ", "br1", "BR2", "X", "\t"],
    "dealer_id": [
        None,
        "",
        "DLR1",
        "DLR1",
        "DLR1",
        "DLR2",
        "X",
        "\U0001f697",
        "\uffff",
    ],
    "model_id": [
        None,
        "",
        "-M1",
        "Kev-M1",
        "Kev-M1",
        "Kev-M1",
        "kev-M1",
        "Kev-M2-EV",
        "Tor",
    ],
    "revenue": [None, 0, -300, 100, 100, 300, 301, 900, 5_000_000_000],
    "units_sold": [None, 0, -1, 1, 1, 1, 2, 3, 2**31 - 1],
    "date_id": VALID_DATE_IDS * 3 + INVALID_DATE_IDS,
    "sale_day": [None, 0, 1, 1, 2, 28, 29, 31, -(2**31)],
    "sale_month": [None, 0, 1, 1, 2, 2, 7, 12, 13],
    "sale_year": [
        None,
        -(2**31),
        23,
        1899,
        1900,
        2023,
        2023,
        2024,
        2024,
        2099,
        2100,
        2**31 - 1,
    ],
    "branch_name": NAMES,
    "dealer_name": NAMES,
    "product_name": [None, "", "Kevra", "Kevra\r"],
    "model_category": [None, "", "Kev", "edited"],
}
NUMERIC_STRINGS = [
    "+1",
    " 1",
    "1.0",
    "-",
    "-0",
    "0" * 30 + "7",
    "2147483648",
    "-2147483648",
    "9" * 19,
    "\u0663",
    "1e3",
]


def write_edge_case_dataset(folder: Path, seed: int, size: int = 600) -> str:
    rng = random.Random(seed)

    def generate_sale() -> dict:
        return {name: rng.choice(COLUMN_VALUES[name]) for name in SALES_SCHEMA.names}

    sales = [generate_sale() for _ in range(size)]
    sales += rng.sample(sales, size // 10)
    later_sales = [
        generate_sale() | {"date_id": rng.choice(LATER_DATE_IDS)}
        for _ in range(size // 3)
    ]
    duplicates = rng.choices(sales + later_sales, k=size // 2)
    corrections = [
        row | {"revenue": 7, "branch_name": "Moved"}
        for row in rng.choices(sales + later_sales, k=size // 4)
    ]
    increments = [
        row | {"delivery_no": rng.choice([-1, 0, 5])}
        for row in later_sales + duplicates + corrections
    ]
    increments.append(generate_sale() | {"date_id": None, "delivery_no": 3})

    dimensions = {}
    for dimension in DIMENSIONS:
        keys = rng.sample([*range(-2, 20), 2**40], 14)
        dimensions[f"stored_{dimension.table}"] = [
            (key, *(rng.choice(COLUMN_VALUES[name]) for name in dimension.attributes))
            for key in keys
        ]
    facts = [
        (
            *(
                rng.choice([None, 2**41, *(member[0] for member in members)])
                for members in dimensions.values()
            ),
            rng.choice(COLUMN_VALUES["revenue"]),
            rng.choice([None, "", "1", "1", "2", "-1", "007", "1\n", *NUMERIC_STRINGS]),
            rng.choice([None, 0.5, 100.0]),
        )
        for _ in range(size * 10)
    ]
    return write_dataset(
        folder,
        car_sales=sales,
        car_sales_increments=increments,
        car_sales_csv=_generate_csv_lines(sales, rng),
        load_control=[
            ("other", "DT99999"),
            ("car_sales", rng.choice(["DT03469", "DT03469", None, "DT026", ""])),
        ],
        stored_fact_sales=facts + facts[:size],
        **dimensions,
    )


def _generate_csv_lines(sales: list[dict], rng: random.Random) -> list[tuple]:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        if isinstance(value, int) and rng.random() < 0.05:
            text = rng.choice(NUMERIC_STRINGS)
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set(',"') or rng.random() < 0.2
            else text
        )

    header = ",".join(SALES_SCHEMA.names)
    lines = [
        ("a.csv", 1, header + "\r"),
        ("b.csv", 1, "\ufeff" + header),
        ("c.csv", 1, header.upper()),
    ]
    for line_no, row in enumerate(sales, start=2):
        line = ",".join(map(format_field, row.values()))
        offset = rng.randrange(len(line))
        malformed_lines = [
            "",
            header,
            line[:offset],
            line + ",",
            line + "\r",
            line[:offset] + '"' + line[offset:],
        ]
        line = rng.choice(malformed_lines) if rng.random() < 0.2 else line
        lines.append(
            (
                rng.choice(["a.csv", "b.csv", "headless.csv"]),
                line_no,
                line + rng.choice(["", "\r"]),
            )
        )
    return lines
