"""Command-line interface: ``python -m ledgersift`` or ``spark-submit ledgersift/__main__.py``."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import fields
from datetime import date
from decimal import Decimal, InvalidOperation

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

import ledgersift
from ledgersift import batch, catalog, erasure
from ledgersift.config import USD_RATE, Settings
from ledgersift.session import build_session
from ledgersift.sources import compaction, csv_feed, tables
from ledgersift.sources.receipts import StoredDataMismatch
from ledgersift.streaming.ingest import CsvIngest
from ledgersift.streaming.job import StreamJob

_DATE_OPTION = {"type": date.fromisoformat, "metavar": "DAY"}

# Built-in job parameters exposed as command-line options.
_JOB_OPTIONS = {
    "as_of": {
        **_DATE_OPTION,
        "help": "the day that ages count up to, instead of today",
    },
    "customer_files": {
        "type": int,
        "help": "split the customer export into this many files",
    },
    "region": {"nargs": "+", "metavar": "STATE", "help": "the states to report on"},
    "states": {"nargs": "+", "metavar": "STATE", "help": "the states to backfill"},
    "loaded_until": {**_DATE_OPTION, "help": "where the load before a backfill ends"},
    "cutoffs": {
        **_DATE_OPTION,
        "nargs": "+",
        "help": "the days on which a new delivery starts",
    },
    "days": {
        **_DATE_OPTION,
        "nargs": "+",
        "help": "the days to keep a version of the ledger for",
    },
    "cutoff": {
        **_DATE_OPTION,
        "help": "the first day that a model does not learn from",
    },
    "first_day": {**_DATE_OPTION, "help": "the first day of a report"},
    "last_day": {**_DATE_OPTION, "help": "the last day of a report"},
    "start": {**_DATE_OPTION, "help": "the first day of a forecast"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(ledgersift.__name__).setLevel(logging.INFO)
    try:
        options.action(options)
    except (AnalysisException, csv_feed.HeaderError, StoredDataMismatch) as error:
        parser.exit(1, f"{error}\n")


def _run_batch(options: Namespace) -> None:
    spark = build_session()
    settings = Settings(
        usd_rate=options.usd_rate,
        exact_quantile=options.exact_quantile,
        as_of=options.as_of,
        customer_files=options.customer_files,
    )
    types = {} if options.standard_types else None
    layout = csv_feed.CsvLayout(
        types=types,
        date_format=options.date_format,
        numbers_by_value=not options.plain_numbers,
    )
    batch.run(spark, options.input, options.output, settings, layout).show(
        vertical=True
    )


def _list_jobs(options: Namespace) -> None:
    lines = (
        f"{name:32}{catalog.get_job_description(job)}\n"
        for name, job in catalog.discover_jobs().items()
    )
    sys.stdout.write("".join(lines))


def _run_job(options: Namespace) -> None:
    job = catalog.discover_jobs()[options.name]
    if options.output and not catalog.has_parameter(job, "output_dir"):
        raise SystemExit(
            f"{options.name} keeps no files. Use --save to store its result."
        )
    output_kwargs = {"output_dir": options.output} if options.output else {}
    result = job(
        build_session(),
        options.data,
        **output_kwargs,
        **_get_job_arguments(job, options),
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show()


def _get_job_arguments(job: catalog.Job, options: Namespace) -> dict:
    """Build the job's kwargs from the supplied ``_JOB_OPTIONS``. ``as_of`` defaults to today."""
    kwargs = {
        name: value
        for name in _JOB_OPTIONS
        if (value := getattr(options, name)) is not None
    }
    if catalog.has_parameter(job, "as_of"):
        kwargs.setdefault("as_of", date.today())
    if catalog.has_parameter(job, "settings"):
        setting_names = kwargs.keys() & {field.name for field in fields(Settings)}
        kwargs["settings"] = Settings(
            **{name: kwargs.pop(name) for name in setting_names}
        )
    if unsupported := [
        _to_cli_flag(name) for name in kwargs if not catalog.has_parameter(job, name)
    ]:
        raise SystemExit(f"{options.name} does not take {', '.join(unsupported)}.")
    return kwargs


def _to_cli_flag(parameter: str) -> str:
    return "--" + parameter.replace("_", "-")


def _run_erasure(options: Namespace) -> None:
    customers = build_session().read.parquet(options.customers)
    erasure.erase(options.output, customers, options.customer_files).show()


def _run_compaction(options: Namespace) -> None:
    compaction.compact(
        build_session(), options.table, options.column, options.target_bytes
    )


def _run_stream(options: Namespace) -> None:
    job_class = catalog.STREAMS[options.name]
    if len(options.landing) != len(job_class.feeds):
        raise SystemExit(
            f"{options.name} needs one landing folder for each of {job_class.feeds}."
        )
    spark = build_session()
    streams = [
        tables.stream(spark, *feed) for feed in zip(job_class.feeds, options.landing)
    ]
    _run_streaming_job(job_class(spark, options.output), streams, options.every)


def _run_ingest(options: Namespace) -> None:
    _run_streaming_job(
        CsvIngest(build_session(), options.landing, options.output), [], options.every
    )


def _run_streaming_job(
    job: StreamJob | CsvIngest, streams: list[DataFrame], trigger_interval: str | None
) -> None:
    if trigger_interval:
        job.start(*streams, processingTime=trigger_interval).awaitTermination()
    else:
        job.catch_up(*streams)
        job.read().show()


def rate(text: str) -> Decimal:
    """Parse an exchange rate from a command-line argument."""
    try:
        return Decimal(text)
    except InvalidOperation:
        raise ValueError(text) from None


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ledgersift", description=ledgersift.__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    run = commands.add_parser("run", help="run the batch job on CSV files")
    run.set_defaults(action=_run_batch)
    run.add_argument("input", help="a header CSV file, or a folder of them")
    run.add_argument(
        "output", help="the folder for the five outputs, which are replaced"
    )
    run.add_argument("--as-of", **_JOB_OPTIONS["as_of"])
    run.add_argument("--customer-files", default=1, **_JOB_OPTIONS["customer_files"])
    run.add_argument(
        "--usd-rate", type=rate, default=USD_RATE, help="dollars per local unit"
    )
    run.add_argument(
        "--exact-quantile", action="store_true", help="find large amounts exactly"
    )
    run.add_argument(
        "--standard-types", action="store_true", help="numeric ids, no inference"
    )
    run.add_argument(
        "--plain-numbers", action="store_true", help="read 700.0 and 1.5E7 as null"
    )
    run.add_argument("--date-format", help="a Spark pattern, such as dd/MM/yyyy")

    commands.add_parser("list", help="list the ready-made jobs").set_defaults(
        action=_list_jobs
    )

    job = commands.add_parser(
        "job", help="run a ready-made job on a folder of Parquet tables"
    )
    job.set_defaults(action=_run_job)
    job.add_argument(
        "name",
        choices=catalog.discover_jobs(),
        metavar="name",
        help="see the list command",
    )
    job.add_argument("data", help="the folder that holds the tables")
    job.add_argument(
        "--output", help="the folder in which a job that writes files keeps them"
    )
    job.add_argument(
        "--save", help="a new folder for the result as Parquet, instead of a preview"
    )
    for name, arg_spec in _JOB_OPTIONS.items():
        job.add_argument(_to_cli_flag(name), **arg_spec)

    erase = commands.add_parser(
        "erase", help="erase customers from the batch job's outputs"
    )
    erase.set_defaults(action=_run_erasure)
    erase.add_argument("output", help="the folder that the batch job wrote")
    erase.add_argument(
        "customers", help="a Parquet table that lists each customer_id to erase"
    )
    erase.add_argument("--customer-files", default=1, **_JOB_OPTIONS["customer_files"])

    compact = commands.add_parser(
        "compact", help="merge the small files of a partitioned table"
    )
    compact.set_defaults(action=_run_compaction)
    compact.add_argument("table", help="the table's folder")
    compact.add_argument(
        "--column", default="state", help="the column that names its folders"
    )
    compact.add_argument(
        "--target-bytes", type=int, default=compaction.TARGET_FILE_BYTES
    )

    stream = commands.add_parser(
        "stream", help="keep a table current from landing Parquet files"
    )
    stream.set_defaults(action=_run_stream)
    stream.add_argument("name", choices=catalog.STREAMS)
    stream.add_argument("output", help="the folder for the table and its checkpoint")
    stream.add_argument(
        "landing", nargs="+", help="where transactions, then amendments, land"
    )

    ingest = commands.add_parser(
        "ingest", help="load landing CSV files into a table, each once"
    )
    ingest.set_defaults(action=_run_ingest)
    ingest.add_argument("output", help="the folder for the table and its checkpoint")
    ingest.add_argument("landing", help="where the CSV files land")

    for command in (stream, ingest):
        command.add_argument(
            "--every", help="keep running, at an interval such as '1 minute'"
        )
    return parser
