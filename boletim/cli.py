"""The command line: `python -m boletim COMMAND`. A failed command exits with status 1."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from boletim.errors import BoletimError, MissingInputError, SettingError
from boletim.plans import all_jobs
from boletim.runs import CensusRun
from boletim.session import build_session, remove_scratch_root
from boletim.sources import storage
from boletim.sources.archives import MemberRules, find_archives
from boletim.sources.files import list_files_recursive
from boletim.sources.landing import read_manifest
from boletim.streaming.ingest import ArchiveIngest, LandingToStaging
from boletim.warehouse.catalog import Warehouse, drop_scratch_namespaces
from boletim.warehouse.mapping import star_mappings
from boletim.warehouse.staging import purge_year
from boletim.warehouse.views import create_views, has_star_tables

logger = logging.getLogger("boletim")

Options = argparse.Namespace


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return its exit status. A session that is passed in is left as it is."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    if options.command is _list:
        _list()
        return 0
    session = spark or build_session()
    try:
        options.command(session, options)
    except (BoletimError, AnalysisException) as error:
        logger.error("%s", error)
        return 1
    except Exception:
        logger.exception("The command failed.")
        return 1
    finally:
        if spark is None:
            drop_scratch_namespaces()
            remove_scratch_root(session)
    return 0


def _run(spark: SparkSession, options: Options) -> None:
    """Load years from the archives, or from the landing area alone, up to the views."""
    run = _create_census_run(spark, options)
    if options.raw:
        archives = find_archives(spark, options.raw)
        run.from_archives(archives, options.landing, options.years, options.reset)
    else:
        run.from_landing(
            read_manifest(spark, options.landing), options.years, options.reset
        )
    logger.info("The views over %s are up to date.", run.warehouse.root)


def _backfill(spark: SparkSession, options: Options) -> None:
    """Load every year of the landing area, carrying on where an earlier backfill stopped."""
    manifest = read_manifest(spark, options.landing)
    for phase, years in _create_census_run(spark, options).backfill(
        manifest, options.years_per_step
    ):
        logger.info("%s %s", phase.capitalize(), years)


def _model(spark: SparkSession, options: Options) -> None:
    """Reload years of the star model from staging as it is; a year without rows is cleared."""
    run = CensusRun(
        _open_warehouse(spark, options), mappings=star_mappings(options.mappings)
    )
    run.model(options.years)


def _sync(spark: SparkSession, options: Options) -> None:
    """Land and stage only the archives and files that have arrived since the last sync."""
    warehouse = _open_warehouse(spark, options)
    if options.raw:
        location = warehouse.folder("streams", "archives")
        rules = MemberRules.from_settings(spark)
        archives = ArchiveIngest(spark, location, options.landing, rules)
        archives.deliver_unseen(find_archives(spark, options.raw))
        archives.catch_up()
    files = LandingToStaging(
        warehouse, options.landing, widen=not options.fixed_columns
    )
    files.deliver_unseen(list_files_recursive(spark, options.landing))
    files.catch_up()


def _purge(spark: SparkSession, options: Options) -> None:
    """Delete a year from a staging table."""
    purge_year(_open_warehouse(spark, options), options.table, options.year)


def _retired(spark: SparkSession, options: Options) -> None:
    """List the folders that reloads and resets have left unused, for a retention job to remove."""
    for folder in _open_warehouse(spark, options).retired_folders():
        print(folder)


def _sql(spark: SparkSession, options: Options) -> None:
    """Run a query on the warehouse's tables and views."""
    warehouse = _open_warehouse(spark, options)
    if has_star_tables(warehouse):
        create_views(warehouse)
    _output_result(spark.sql(options.query), options)


def _job(spark: SparkSession, options: Options) -> None:
    """Run a ready-made job on a folder of Parquet tables."""
    jobs = all_jobs()
    if options.name not in jobs:
        raise SettingError(f"There is no job {options.name}; `list` shows them.")
    _output_result(jobs[options.name](spark, options.data), options)


def _list() -> None:
    """List the ready-made jobs."""
    for name, function in all_jobs().items():
        print(f"{name:34}{function.__doc__.splitlines()[0]}")


def _output_result(result: DataFrame, options: Options) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)


def _open_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    """Only the commands that load landing files may create a warehouse."""
    if "landing" not in options and not storage.exists(options.warehouse):
        raise MissingInputError(f"There is no warehouse at {options.warehouse}.")
    return Warehouse(spark, options.warehouse, options.prefix)


def _create_census_run(spark: SparkSession, options: Options) -> CensusRun:
    return CensusRun(
        _open_warehouse(spark, options),
        mappings=star_mappings(options.mappings),
        widen=not options.fixed_columns,
    )


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError("must be a whole number from 1 up")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    stored, landed, modelled, shown = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    stored.add_argument(
        "--warehouse", required=True, help="storage root of the warehouse"
    )
    stored.add_argument(
        "--prefix", default="", help="put before the names of both namespaces"
    )
    landed.add_argument("--landing", required=True, help="root of the landing area")
    landed.add_argument(
        "--fixed-columns",
        action="store_true",
        help="reject a file with a column that its table lacks, instead of adding the column",
    )
    modelled.add_argument(
        "--mappings", help="JSON file of mappings, in place of the bundled one"
    )
    shown.add_argument("--output", help="new folder for the whole result, as Parquet")
    shown.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(prog="boletim", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        function: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = function.__name__.lstrip("_")
        purpose = function.__doc__
        added = commands.add_parser(
            name, parents=parents, help=purpose, description=purpose
        )
        added.set_defaults(command=function)
        return added

    raw_help = (
        "folder with one subfolder of ZIP files per dataset, each named with its year"
    )
    run = command(_run, stored, landed, modelled)
    run.add_argument("--raw", help=raw_help)
    run.add_argument("--reset", action="store_true", help="empty the warehouse first")
    for loader in (run, command(_model, stored, modelled)):
        loader.add_argument(
            "--years", type=int, nargs="+", help="years to load; all by default"
        )
    steps = command(_backfill, stored, landed, modelled)
    steps.add_argument(
        "--years-per-step", type=_positive, default=1, help="years to load at once"
    )
    command(_sync, stored, landed).add_argument("--raw", help=raw_help)
    purge = command(_purge, stored)
    purge.add_argument("table")
    purge.add_argument("year", type=int)
    command(_retired, stored)
    command(_sql, stored, shown).add_argument("query")
    named = command(_job, shown)
    named.add_argument("name")
    named.add_argument(
        "--data", required=True, help="folder with one TABLE.parquet per input"
    )
    command(_list)
    return parser
