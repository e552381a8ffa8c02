"""Command-line interface for loading and maintaining a warehouse and running built-in jobs."""

from __future__ import annotations

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from starlot.jobs import Job, all_jobs
from starlot.operators.dimensions import latest_members, unambiguous_members
from starlot.operators.keys import gap_free_keys, interleaved_keys
from starlot.plans.bronze import compact_bronze
from starlot.plans.control import read_watermark
from starlot.plans.ingest import ingest_files
from starlot.plans.recovery import replay_quarantine
from starlot.plans.star import run_star
from starlot.plans.tasks import TASKS, run_task
from starlot.session import build_session
from starlot.sources.database import DatabaseTable
from starlot.sources.parquet_files import ParquetFiles
from starlot.sources.sales import SalesSource
from starlot.storage.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="starlot", description="A car-sales warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    load = subparsers.add_parser(
        "load", help="load new sales through Bronze and Silver into the Gold star"
    )
    load.set_defaults(command=_load)
    load.add_argument("warehouse", help="the warehouse's folder")
    source = load.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--parquet", metavar="PATH", help="Parquet files with all sales so far"
    )
    source.add_argument("--csv", metavar="PATH", help="CSV files with a header line")
    source.add_argument(
        "--jdbc",
        metavar="FILE",
        help="a JSON file with url, dbtable and other Spark JDBC options",
    )
    load.add_argument(
        "--name", help="the prefix of the warehouse's schemas in the catalog"
    )
    mode = load.add_mutually_exclusive_group()
    mode.add_argument(
        "--full", action="store_true", help="replace all layers and give out new keys"
    )
    mode.add_argument(
        "--reprocess",
        action="store_true",
        help="merge all of Bronze again, keeping the keys",
    )
    load.add_argument(
        "--lookback",
        type=int,
        metavar="DAYS",
        help="keep so many days open for late sales",
    )
    load.add_argument(
        "--gap-free-keys",
        action="store_true",
        help="number new members consecutively, in id order",
    )
    load.add_argument(
        "--strict-names",
        action="store_true",
        help="fail the load if an id comes with several names",
    )

    task = subparsers.add_parser(
        "task", help="bring one table up to date from the layer before it"
    )
    task.set_defaults(command=_task)
    task.add_argument("warehouse", help="the warehouse's folder")
    task.add_argument("task", choices=TASKS)
    task.add_argument(
        "--name", help="the prefix of the warehouse's schemas in the catalog"
    )
    task.add_argument(
        "--full", action="store_true", help="replace the table instead of upserting"
    )

    for name, step, help_text in (
        (
            "replay",
            replay_quarantine,
            "date the quarantined sales by their calendar columns and load them",
        ),
        (
            "compact",
            _compact,
            "gather the small files that loads have added to Bronze and the facts",
        ),
    ):
        maintenance = subparsers.add_parser(name, help=help_text)
        maintenance.set_defaults(
            command=lambda arguments, step=step: step(_build_warehouse(arguments))
        )
        maintenance.add_argument("warehouse", help="the warehouse's folder")
        maintenance.add_argument(
            "--name", help="the prefix of the warehouse's schemas in the catalog"
        )

    run = subparsers.add_parser("run", help="run a ready-made job on a data folder")
    run.set_defaults(command=_run)
    run.add_argument(
        "job", choices=all_jobs(), metavar="job", help="a name from 'starlot jobs'"
    )
    run.add_argument("data_dir", help="the folder of the input tables")
    run.add_argument(
        "parameters",
        nargs="*",
        metavar="name=value",
        help="such as output_dir=/data/warehouse",
    )
    run.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to this new Parquet folder instead of showing it",
    )

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_jobs
    )

    unused = subparsers.add_parser(
        "unused", help="list the folders that no table of a warehouse uses any more"
    )
    unused.set_defaults(command=_unused)
    unused.add_argument("warehouse", help="the warehouse's folder")
    return parser


def _build_warehouse(arguments: Namespace) -> Warehouse:
    return Warehouse(build_session(), arguments.warehouse, arguments.name)


def _load(arguments: Namespace) -> None:
    warehouse = _build_warehouse(arguments)
    run_star(
        _build_source(arguments, warehouse),
        warehouse,
        incremental=not arguments.full,
        lookback_days=arguments.lookback,
        reprocess=arguments.reprocess,
        keys=gap_free_keys if arguments.gap_free_keys else interleaved_keys,
        members=unambiguous_members if arguments.strict_names else latest_members,
        after_step=lambda step: print(f"{step.value}: done"),
    )
    print(f"watermark: {read_watermark(warehouse)}")


def _build_source(
    arguments: Namespace, warehouse: Warehouse
) -> DataFrame | SalesSource | ParquetFiles:
    if arguments.parquet:
        return ParquetFiles(warehouse.spark, arguments.parquet)
    if arguments.csv:
        return ingest_files(warehouse, arguments.csv).read()
    options = {
        name: str(value)
        for name, value in json.loads(Path(arguments.jdbc).read_text()).items()
    }
    return DatabaseTable(
        warehouse.spark, options.pop("url"), options.pop("dbtable"), options
    )


def _task(arguments: Namespace) -> None:
    run_task(
        _build_warehouse(arguments), arguments.task, incremental=not arguments.full
    )


def _compact(warehouse: Warehouse) -> None:
    compact_bronze(warehouse)
    warehouse.facts.compact()


def _run(arguments: Namespace) -> None:
    job = all_jobs()[arguments.job]
    parameters = _parse_job_parameters(job, arguments.parameters)
    result = job(build_session(), arguments.data_dir, **parameters)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show()


def _parse_job_parameters(job: Job, assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` arguments, casting each value to the type of the parameter's default."""
    defaults = {
        name: param.default
        for name, param in list(inspect.signature(job).parameters.items())[2:]
    }
    parameters = {}
    for name, separator, raw_value in (
        assignment.partition("=") for assignment in assignments
    ):
        if name not in defaults or not separator:
            raise SystemExit(
                f"{job.__name__} takes name=value for: {', '.join(defaults) or 'nothing'}"
            )
        parameters[name] = (
            raw_value if defaults[name] is None else type(defaults[name])(raw_value)
        )
    return parameters


def _jobs(arguments: Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _unused(arguments: Namespace) -> None:
    for path in Warehouse(build_session(), arguments.warehouse).unused_folders():
        print(path)


if __name__ == "__main__":
    main()
