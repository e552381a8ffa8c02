"""Tests for the ``starlot`` CLI, run in the shared test Spark session."""

from __future__ import annotations

import json

import pytest

from starlot.__main__ import main
from starlot.jobs import all_jobs
from tests.support import add_file, rows, make_sale, values, write_dataset


def test_parquet_loads_update_named_warehouse_incrementally(
    spark, tmp_path, output_dir, capsys
):
    data_dir = write_dataset(
        tmp_path / "source",
        car_sales=[make_sale(dealer_id="DLR2"), make_sale(dealer_id="DLR3")],
    )
    load_args = [
        "load",
        output_dir,
        "--parquet",
        f"{data_dir}/car_sales.parquet",
        "--name",
        "lot",
        "--gap-free-keys",
    ]
    main(load_args)
    add_file(data_dir, "car_sales", [make_sale(date_id="DT00101")])
    main(load_args)
    assert capsys.readouterr().out.endswith("facts: done\nwatermark: DT00101\n")
    dealers_df = spark.sql("SELECT dim_dealer_key, dealer_id FROM lot_gold.dim_dealer")
    assert rows(dealers_df) == [(1, "DLR2"), (2, "DLR3"), (3, "DLR1")]

    main(["unused", output_dir])
    assert "gold/dim_dealer/write=v1-" in capsys.readouterr().out


def test_maintenance_commands_run_on_loaded_warehouse(warehouse, tmp_path, output_dir):
    data_dir = write_dataset(
        tmp_path / "source",
        car_sales=[make_sale(revenue=1), make_sale(revenue=2, date_id=None)],
    )
    main(
        [
            "load",
            output_dir,
            "--parquet",
            f"{data_dir}/car_sales.parquet/part-0.parquet",
        ]
    )
    for command in (["replay"], ["compact"], ["task", "silver"]):
        main([command[0], output_dir, *command[1:]])
    for table in (warehouse.bronze, warehouse.silver, warehouse.facts):
        assert values(table.read(), "revenue") == [1, 2]
        assert len(table.read().inputFiles()) == 1


def test_csv_load_populates_gold(warehouse, tmp_path, output_dir):
    # Synthetic sale record.
    line = 'BR1,DLR1,Kev-M1,900,3,DT00100,1,1,2023,North Lot,"Able, Baker",Kevra'
    (tmp_path / "sales.csv").write_bytes(f"any header\r\n{line}\r\n".encode())
    main(["load", output_dir, "--csv", str(tmp_path / "sales.csv")])
    assert rows(warehouse.facts.read(), "revenue", "units_sold", "rev_per_unit") == [
        (900, "3", 300.0)
    ]


def test_run_parses_typed_parameters_and_saves_result(spark, typical_dir, tmp_path):
    main(
        [
            "run",
            "star_top_models_per_dealer",
            typical_dir,
            "top=1",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert rows(
        spark.read.parquet(str(tmp_path / "result")).select("model_rank").distinct()
    ) == [(1,)]


def test_unknown_parameter_error_lists_valid_parameters(typical_dir):
    with pytest.raises(SystemExit, match="for: top"):
        main(["run", "star_top_models_per_dealer", typical_dir, "limit=1"])


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_jobs().keys()
    assert all(description.endswith(".") for description in descriptions.values())
