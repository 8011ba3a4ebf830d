"""Command-line interface. Each job is a subcommand, with its keyword arguments exposed as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from courselake.jobs import Job, discover_jobs
from courselake.plans.compaction import CompactionError
from courselake.plans.fetch import fetch_course_details
from courselake.plans.paging import INITIAL_WAVE_SIZE, crawl_listings, get_next_crawl_id
from courselake.plans.refresh import InputCheckError
from courselake.plans.worklists import BATCH_SIZE
from courselake.schemas import PAGE_SIZE
from courselake.session import build_session
from courselake.sources.transports import Transport, http_get, live_transport
from courselake.sources.warehouse import MissingTableError, Warehouse
from courselake.views import register_views

# argparse settings by type annotation. Parameters of other types are only available to Python callers.
_OPTION_TYPES = {
    "str": {"type": str},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "date": {"type": date.fromisoformat},
    "datetime": {"type": datetime.fromisoformat},
    "Sequence[str]": {"nargs": "+"},
}

_OPTION_HELP = {
    "data_dir": "a folder of <table>.parquet entries, or a warehouse",
    "warehouse_dir": "the warehouse to publish to; without one, a throwaway folder is used",
    "as_of": "the day on which ages and upcoming runs are judged; without one, today",
    "stage": "extract, model or all",
    "start_row": "start with the listing page that holds this row",
    "resume_key": "start with this course reference",
    "batch_size": "courses in each batch; a crash loses only the batches under way",
    "refetch": "begin a new crawl, instead of fetching only what the last one has not",
    "first_wave": "pages to request at first; each later wave is as large as all before it",
    "buckets": "file the warehouse's tables in so many buckets from now on, or whole if 0",
    "rebuild": "build the models whole, instead of only the records that new rows reach",
    "concurrency": "requests in flight at once",
    "headers": 'request headers, each as "Name: value"',
    "interval": 'keep running and look for new files this often, such as "1 minute"',
    "count": "rows to keep for each area, role, course or query",
}


def crawl_listing_endpoint(
    spark: SparkSession,
    warehouse_dir: str,
    url: str,
    *,
    start_row: int = 0,
    page_size: int = PAGE_SIZE,
    first_wave: int = INITIAL_WAVE_SIZE,
    concurrency: int = 8,
    headers: Sequence[str] = (),
) -> DataFrame:
    """Crawl a live listing endpoint into the warehouse, or resume an interrupted crawl.

    The URL template must contain {page_offset} and may contain {page_size}.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    transport = _build_http_transport(url, headers, concurrency)
    start_df = spark.createDataFrame(
        [(get_next_crawl_id(warehouse), start_row)], "crawl_id long, start_row long"
    )
    return crawl_listings(
        start_df, transport, warehouse, page_size=page_size, first_wave=first_wave
    )


def crawl_detail_endpoint(
    spark: SparkSession,
    warehouse_dir: str,
    url: str,
    *,
    resume_key: str | None = None,
    batch_size: int = BATCH_SIZE,
    refetch: bool = False,
    concurrency: int = 8,
    headers: Sequence[str] = (),
) -> DataFrame:
    """Ingest details for every loaded course from a live endpoint. The URL template must contain {request_key}."""
    return fetch_course_details(
        spark,
        warehouse_dir,
        warehouse_dir,
        transport=_build_http_transport(url, headers, concurrency),
        resume_key=resume_key,
        batch_size=batch_size,
        refetch=refetch,
    )


def sql(spark: SparkSession, warehouse_dir: str, statement: str) -> DataFrame:
    """Run Spark SQL against a warehouse, with tables exposed as views such as model_courses and raw_trainers."""
    register_views(Warehouse(spark, warehouse_dir))
    return spark.sql(statement)


def _build_http_transport(
    url: str, headers: Sequence[str], concurrency: int
) -> Transport:
    parsed_headers = {
        name.strip(): value.strip()
        for name, _, value in (header.partition(":") for header in headers)
    }
    return live_transport(
        http_get(url, headers=parsed_headers), concurrency=concurrency
    )


def build_parser(jobs: Sequence[Job] = ()) -> argparse.ArgumentParser:
    """Build an argument parser for the given jobs, defaulting to all catalogue jobs."""
    parser = argparse.ArgumentParser(
        prog="courselake", description="Load and analyse a training-course catalogue."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs or (
        crawl_listing_endpoint,
        crawl_detail_endpoint,
        sql,
        *discover_jobs().values(),
    ):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows of the result to show (default: 20)",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        type_kwargs = _OPTION_TYPES.get(parameter.annotation.removesuffix(" | None"))
        if type_kwargs is None:
            continue
        help_text = _OPTION_HELP.get(name, "")
        if parameter.default is inspect.Parameter.empty:
            parser.add_argument(name, help=help_text, **type_kwargs)
        else:
            option_help = (
                f"{help_text} (default: %(default)s)"
                if parameter.default
                else help_text
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=parameter.default,
                help=option_help,
                **type_kwargs,
            )


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Sequence[Job] = (),
) -> int:
    """Run one job and return the exit status."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    num_rows = options.pop("show")
    spark_conf = {
        key: value
        for key, _, value in (pair.partition("=") for pair in options.pop("conf"))
    }
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("courselake").setLevel(logging.INFO)
    try:
        result_df = job(spark or build_session(settings=spark_conf), **options)
    except (
        AnalysisException,
        CompactionError,
        InputCheckError,
        MissingTableError,
        ValueError,
    ) as error:
        print(f"courselake: {error}", file=sys.stderr)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=40)
    return 0
