"""The command line. A command exits with status 1 if its data fails a check."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoplake.changes.history import merge_snapshot
from hoplake.changes.snapshots import dated_silver_table, replace_countries
from hoplake.changes.updates import apply_updates
from hoplake.errors import StageError
from hoplake.marts.locations import GOLD_VIEW, register_gold_view
from hoplake.marts.sketches import store_id_sketches
from hoplake.marts.star import load_pulls
from hoplake.monitoring.run_table import extract_runs, merge_run_events, store_runs
from hoplake.plans import daily, stages
from hoplake.plans.lake import Lake
from hoplake.plans.ledger import Ledger, Stage
from hoplake.plans.quarantine import publish_with_quarantine, quarantine_summary
from hoplake.reports import all_reports
from hoplake.schemas import INPUT_TABLES
from hoplake.session import build_session
from hoplake.sources.api import LiveApi, PagedApi, RecordedApi
from hoplake.sources.jdbc import Database
from hoplake.streaming import layers, runs

log = logging.getLogger(__name__)

PASSWORD_ENV_VAR = "HOPLAKE_JDBC_PASSWORD"
STREAM_JOBS = {
    job.name: job
    for job in (
        layers.BronzeToSilver,
        layers.SilverUpsert,
        layers.GoldCounts,
        layers.ValidationWindows,
        runs.LatestStatus,
        runs.OutcomeWindows,
        runs.RunCompletion,
        runs.FailureIncidents,
    )
}

_Args = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hoplake").setLevel(logging.INFO)
    spark = spark or build_session(
        f"hoplake {args.command}", args.master, dict(args.conf)
    )
    try:
        args.run(spark, args)
    except StageError as error:
        log.error("%s", error)
        return 1
    return 0


def _bronze(spark: SparkSession, args: _Args) -> None:
    """Fetch every page and replace bronze."""
    lake = Lake(spark, args.lake)
    api = _create_api(spark, args)
    _raise_failures(
        [daily.refresh(lake, api, args.date or _today(), until=Stage.BRONZE)]
    )


def _silver(spark: SparkSession, args: _Args) -> None:
    """Replace silver by the refined records of bronze."""
    stages.build_silver(Lake(spark, args.lake))


def _validate(spark: SparkSession, args: _Args) -> None:
    """Fail if a silver row lacks a required field."""
    stages.validate_silver(Lake(spark, args.lake))


def _gold(spark: SparkSession, args: _Args) -> None:
    """Replace gold by the counts of silver."""
    stages.build_gold(Lake(spark, args.lake))


def _refresh(spark: SparkSession, args: _Args) -> None:
    """Run all four stages for a date, or for every date of a recording, and store run reports."""
    api = _create_api(spark, args)
    dates = (
        api.run_dates() if args.recording and not args.date else [args.date or _today()]
    )
    _raise_failures(daily.backfill(Lake(spark, args.lake), api, dates))


def _restart(spark: SparkSession, args: _Args) -> None:
    """Go on with a stopped run from its first unfinished stage."""
    _raise_failures([daily.restart(Lake(spark, args.lake), args.date)])


def _ledger(spark: SparkSession, args: _Args) -> None:
    """Show which stages each run has finished, and why the others failed."""
    _write_or_show(
        Ledger(Lake(spark, args.lake)).entries().orderBy(F.desc("run_date")), args
    )


def _apply_updates(spark: SparkSession, args: _Args) -> None:
    """Merge re-fetched and deleted listings into silver and gold."""
    apply_updates(
        Lake(spark, args.lake), _read_table(spark, "brewery_updates", args.updates)
    )


def _quarantine(spark: SparkSession, args: _Args) -> None:
    """Publish silver and gold from landed pages, setting invalid records aside."""
    lake = Lake(spark, args.lake)
    publish_with_quarantine(lake, _read_table(spark, "bronze_pages", args.pages))
    _write_or_show(quarantine_summary(lake), args)


def _load_pull(spark: SparkSession, args: _Args) -> None:
    """Load a full pull into the version history, id sketches, star schema and silver."""
    lake = Lake(spark, args.lake)
    pull = _read_table(spark, "brewery_records", args.pull).withColumn(
        "snapshot_date", F.lit(args.date)
    )
    merge_snapshot(lake, pull, args.date)
    store_id_sketches(lake, pull)
    load_pulls(lake, pull)
    replace_countries(lake, pull)


def _compact(spark: SparkSession, args: _Args) -> None:
    """Rewrite the countries of silver that have too many or too large files."""
    dated_silver_table(Lake(spark, args.lake)).compact(args.rows_per_file)


def _merge_runs(spark: SparkSession, args: _Args) -> None:
    """Merge the scheduler's state changes into the stored copy of the run history."""
    lake = Lake(spark, args.lake)
    if args.start_from:
        store_runs(lake, _read_table(spark, "dag_run", args.start_from))
    merge_run_events(lake, _read_table(spark, "run_events", args.events))


def _sql(spark: SparkSession, args: _Args) -> None:
    """Query stored gold in SQL."""
    register_gold_view(Lake(spark, args.lake))
    _write_or_show(spark.sql(args.statement), args)


def _stream(spark: SparkSession, args: _Args) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    job = STREAM_JOBS[args.job](Lake(spark, args.lake))
    job.start(args.inbox, args.every).awaitTermination()


def _stream_result(spark: SparkSession, args: _Args) -> None:
    """Read the current rows of the table that a streaming job keeps."""
    _write_or_show(STREAM_JOBS[args.job](Lake(spark, args.lake)).result(), args)


def _extract_runs(spark: SparkSession, args: _Args) -> None:
    """Read runs and their catalog entries out of the scheduler's database."""
    options = dict(args.option)
    if PASSWORD_ENV_VAR in os.environ:
        options["password"] = os.environ[PASSWORD_ENV_VAR]
    _write_or_show(extract_runs(spark, Database(args.jdbc_url, options)), args)


def _report(spark: SparkSession, args: _Args) -> None:
    """Run a ready-made query on the tables of a data folder."""
    _write_or_show(all_reports()[args.name](spark, args.data), args)


def _create_api(spark: SparkSession, args: _Args) -> PagedApi:
    if args.recording:
        return RecordedApi(_read_table(spark, "api_responses", args.recording))
    if args.url_file:
        urls = spark.read.text(args.url_file).select(F.trim("value").alias("url"))
        return LiveApi(urls.filter(F.col("url") != ""), concurrency=args.concurrency)
    urls = spark.createDataFrame([(url,) for url in args.url], "url string")
    return LiveApi(urls, concurrency=min(args.concurrency, len(args.url)))


def _read_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    return spark.read.schema(INPUT_TABLES[table]).parquet(path)


def _write_or_show(df: DataFrame, args: _Args) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.rows, truncate=100)


def _raise_failures(outcomes: list[daily.RunOutcome]) -> None:
    failures = [
        f"{run.run_date} at {run.failed_stage}" for run in outcomes if run.failed_stage
    ]
    if failures:
        raise StageError(f"failed runs: {', '.join(failures)}")


def _today() -> date:
    return datetime.now(UTC).date()


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    settings = {
        "action": "append",
        "type": _setting,
        "default": [],
        "metavar": "KEY=VALUE",
    }
    parser = argparse.ArgumentParser(prog="hoplake", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument("--conf", help="a Spark setting", **settings)
    commands = parser.add_subparsers(dest="command", required=True)

    lake, source, output = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    lake.add_argument("--lake", required=True, help="the folder that holds the layers")
    pages = source.add_mutually_exclusive_group(required=True)
    pages.add_argument(
        "--url", action="append", help="a page to fetch; may be repeated"
    )
    pages.add_argument("--url-file", help="text files with one URL per line")
    pages.add_argument(
        "--recording", help="a Parquet table of recorded answers to replay"
    )
    source.add_argument(
        "--date", type=date.fromisoformat, help="the run's date; default today"
    )
    source.add_argument("--concurrency", type=int, default=16, help="calls at a time")
    output.add_argument("--out", help="a new folder for the whole result as Parquet")
    output.add_argument(
        "--rows", type=int, default=20, help="rows to print without --out"
    )

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, parents=parents, help=run.__doc__)
        added.description = run.__doc__
        added.set_defaults(run=run)
        return added

    command(_bronze, lake, source)
    command(_silver, lake)
    command(_validate, lake)
    command(_gold, lake)
    command(_refresh, lake, source)
    command(_restart, lake).add_argument(
        "--date", type=date.fromisoformat, required=True
    )
    command(_ledger, lake, output)
    command(_apply_updates, lake).add_argument(
        "updates", help="a Parquet table of updates"
    )
    command(_sql, lake, output).add_argument(
        "statement", help=f"gold is called {GOLD_VIEW}"
    )
    command(_quarantine, lake, output).add_argument(
        "pages", help="a Parquet table of pages"
    )
    command(_compact, lake).add_argument("--rows-per-file", type=int, default=2_000_000)

    load_pull = command(_load_pull, lake)
    load_pull.add_argument("pull", help="a Parquet table of raw records")
    load_pull.add_argument("--date", type=date.fromisoformat, required=True)

    merge_runs = command(_merge_runs, lake)
    merge_runs.add_argument("events", help="a Parquet table of state changes")
    merge_runs.add_argument(
        "--start-from", help="a Parquet table of runs that replaces the copy"
    )

    stream = command(_stream, lake)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--inbox", required=True, help="the folder in which files arrive"
    )
    stream.add_argument(
        "--every", help='such as "1 minute"; without it, catch up and stop'
    )
    command(_stream_result, lake, output).add_argument("job", choices=STREAM_JOBS)

    extract = command(_extract_runs, output)
    extract.add_argument(
        "jdbc_url", help=f"a password is taken from ${PASSWORD_ENV_VAR}"
    )
    extract.add_argument(
        "--option", help="a JDBC option, such as user=NAME", **settings
    )

    reports = all_reports()
    report = command(_report, output)
    report.add_argument(
        "name", choices=reports, metavar="NAME", help="one of the reports below"
    )
    report.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    report.formatter_class = argparse.RawDescriptionHelpFormatter
    report.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(run)}" for name, run in reports.items()
    )
    return parser
