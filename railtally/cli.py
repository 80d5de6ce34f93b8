"""Run railtally's jobs, streams and queries from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.analysis import queries as analysis_queries
from railtally.config import DEFAULT, Config
from railtally.jobs import audit, building, daily, loading, raw_tables, serving
from railtally.jobs import queries as job_queries
from railtally.learning import queries as learning_queries
from railtally.operators.summaries import summarize
from railtally.plans import queries as plan_queries
from railtally.plans.load_runs import FEEDS
from railtally.plans.staging import stage_stations
from railtally.session import get_spark_session
from railtally.sources import landing
from railtally.sources.archive import Archive
from railtally.sources.lake import Lake
from railtally.sources.scratch import Scratch
from railtally.streaming import ingest, monitoring, traffic
from railtally.streaming import queries as stream_queries
from railtally.streaming.views import LiveView

Arguments = argparse.Namespace

LAYOUTS = ("envelopes", "files", "lines")
VIEWS = {
    view.name: view
    for view in (
        traffic.DailySummary,
        traffic.DepartureBoards,
        traffic.DelayAlerts,
        traffic.TrainPositions,
        traffic.SlidingPunctuality,
        monitoring.FeedVolume,
        monitoring.StationSilences,
    )
}


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions that run against an archive folder, keyed by name."""
    modules = (
        plan_queries,
        job_queries,
        analysis_queries,
        stream_queries,
        learning_queries,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "days_back" in args:
        try:
            args.window = loading.LoadWindow(
                args.from_date, args.to_date, args.days_back
            )
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(levelname)s %(message)s")
    if args.run is _list:
        _list()
    else:
        args.run(get_spark_session(), args)


def _import(spark: SparkSession, args: Arguments) -> None:
    """Initialize a lake from the raw tables in an archive folder."""
    lake = _open_lake(spark, args)
    archive = Archive(spark, args.archive)
    raw_tables.import_announcements(lake, archive.announcements(), archive.children())
    raw_tables.import_stations(lake, archive.stations())


def _load(spark: SparkSession, args: Arguments) -> None:
    """Merge saved responses into the raw tables."""
    lake = _open_lake(spark, args)
    if args.feeds != "stations":
        responses = _read_responses(spark, args, "announcements")
        merged = loading.load_announcements(
            lake, responses, args.window, args.all_fields
        )
        _show(merged.written.groupBy("outcome").count())
    if args.feeds != "announcements":
        loading.load_stations(lake, _read_responses(spark, args, "stations"))


def _audit(spark: SparkSession, args: Arguments) -> None:
    """Classify the saved announcement responses and quarantine what can't be loaded."""
    lake = _open_lake(spark, args)
    polls = audit.audit_responses(lake, _read_responses(spark, args, "announcements"))
    totals = {name: F.sum(name) for name in ("n_records", "n_rejected")}
    _show(summarize(polls, ["status"], n_responses=F.count("*"), **totals))
    if args.layout == "envelopes":
        malformed = landing.read_malformed_lines(
            spark, f"{args.landing}/announcements", args.since
        )
        _show(
            summarize(
                audit.quarantine_lines(lake, malformed), [], n_torn_lines=F.count("*")
            )
        )


def _build(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the marts from the raw tables and run data quality checks."""
    lake = _open_lake(spark, args)
    raw_tables.recover_interrupted_merge(lake)
    _show(building.build_marts(lake, lake.raw()))


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Copy the marts and the active stations to the serving folder."""
    lake = _open_lake(spark, args)
    _show(serving.publish(lake, stage_stations(lake.stations.read()), args.serving))


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Load both feeds, then build, validate and publish the marts."""
    responses = (
        _read_responses(spark, args, name) for name in ("announcements", "stations")
    )
    options = (args.window, args.all_fields, args.loaded_days_only)
    report = daily.daily_refresh(
        _open_lake(spark, args), *responses, args.serving, *options
    )
    _show(report.checks)
    _show(report.published)


def _dashboard(spark: SparkSession, args: Arguments) -> None:
    """Write a station's nine reports from the serving folder."""
    options = (args.station, args.days, _build_config(args))
    _show(serving.refresh_dashboard(spark, args.serving, args.reports, *options))


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run Spark SQL over the published tables."""
    serving.register_served_views(spark, args.serving)
    _output_result(spark.sql(args.statement), args)


def _follow_responses(spark: SparkSession, args: Arguments) -> None:
    """Stream responses from a landing folder into the current announcement table."""
    trigger = ingest.Pace(args.files_per_batch, args.interval)
    ingest.follow_responses(
        _open_lake(spark, args), args.folder, trigger
    ).awaitTermination()


def _follow_polls(spark: SparkSession, args: Arguments) -> None:
    """Stream polls from a landing folder to update the live views."""
    lake = _open_lake(spark, args)
    views = [_create_view(lake, name) for name in args.views]
    trigger = ingest.Pace(args.files_per_batch, args.interval)
    ingest.follow_polls(lake, args.folder, views, trigger).awaitTermination()


def _live(spark: SparkSession, args: Arguments) -> None:
    """Read the current state of a live view."""
    _output_result(_create_view(_open_lake(spark, args), args.view).read(), args)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query against an archive folder."""
    _output_result(named_queries()[args.name](spark, args.archive), args)


def _list() -> None:
    """List the named queries."""
    for name, function in named_queries().items():
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")


def _build_config(args: Arguments) -> Config:
    return replace(
        DEFAULT,
        time_zone=args.time_zone,
        stations=tuple(args.watch),
        county=args.county,
    )


def _open_lake(spark: SparkSession, args: Arguments) -> Lake:
    return Lake(spark, args.lake, _build_config(args))


def _read_responses(spark: SparkSession, args: Arguments, feed_name: str) -> DataFrame:
    path = f"{args.landing}/{feed_name}"
    if args.layout == "envelopes":
        return landing.read_responses(spark, path, args.since)
    return landing.read_documents(spark, path, args.layout == "lines", args.since)


def _create_view(lake: Lake, name: str) -> LiveView:
    if not any(field.name == "stations" for field in fields(VIEWS[name])):
        return VIEWS[name](lake)
    # Snapshot the stations, since the table may be reloaded while the stream is running.
    return VIEWS[name](
        lake, Scratch(lake.spark).keep(stage_stations(lake.stations.read()))
    )


def _output_result(df: DataFrame, args: Arguments) -> None:
    """Write the full result to Parquet if ``--output`` is set, otherwise print the first rows."""
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _show(df: DataFrame) -> None:
    df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    config, lake, source, window, served, stream, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    config.add_argument(
        "--time-zone", default=DEFAULT.time_zone, help="zone of the operating days"
    )
    config.add_argument(
        "--watch", nargs="+", default=DEFAULT.stations, help="station codes to keep"
    )
    config.add_argument(
        "--county", type=int, default=DEFAULT.county, help="county to keep"
    )
    lake.add_argument("--lake", required=True, help="root folder of the stored tables")
    source.add_argument(
        "--landing", required=True, help="holds announcements/ and stations/"
    )
    source.add_argument(
        "--layout",
        choices=LAYOUTS,
        default=LAYOUTS[0],
        help="a response with its status per line, or a bare body per file or per line",
    )
    source.add_argument(
        "--since", type=datetime.fromisoformat, help="skip files saved before then"
    )
    window.add_argument(
        "--from", dest="from_date", type=date.fromisoformat, help="first day"
    )
    window.add_argument(
        "--to", dest="to_date", type=date.fromisoformat, help="last day, inclusive"
    )
    window.add_argument(
        "--days-back", type=int, help="catch up on so many days, not just one"
    )
    window.add_argument(
        "--all-fields", action="store_true", help="store undeclared fields too"
    )
    served.add_argument(
        "--serving", required=True, help="folder of the published tables"
    )
    stream.add_argument("folder", help="the folder to watch")
    stream.add_argument(
        "--interval", help="keep running and look this often, as in '5 minutes'"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="the most files in one batch"
    )
    output.add_argument("--output", help="write all rows as Parquet to this new folder")
    output.add_argument(
        "--rows", type=int, default=20, help="otherwise print so many rows"
    )

    parser = argparse.ArgumentParser(prog="railtally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser

    add_command("import", _import, config, lake).add_argument("archive")
    load = add_command("load", _load, config, lake, source, window)
    load.add_argument("feeds", nargs="?", choices=FEEDS, default=FEEDS[0])
    add_command("audit", _audit, config, lake, source)
    add_command("build", _build, config, lake)
    add_command("publish", _publish, config, lake, served)
    refresh = add_command("refresh", _refresh, config, lake, source, window, served)
    refresh.add_argument(
        "--loaded-days-only", action="store_true", help="rebuild no other days"
    )
    dashboard = add_command("dashboard", _dashboard, config, served)
    dashboard.add_argument("--reports", required=True, help="folder for the reports")
    dashboard.add_argument(
        "--station", default=DEFAULT.home_name, help="the station's name"
    )
    dashboard.add_argument(
        "--days", help="a LIKE pattern for YYYY-MM-DD; else the newest day"
    )
    add_command("sql", _sql, served, output).add_argument("statement")
    add_command("follow-responses", _follow_responses, config, lake, stream)
    follow = add_command("follow-polls", _follow_polls, config, lake, stream)
    follow.add_argument("--views", nargs="+", choices=VIEWS, default=list(VIEWS))
    add_command("live", _live, config, lake, output).add_argument("view", choices=VIEWS)
    query = add_command("query", _query, output)
    query.add_argument("name", choices=named_queries(), metavar="name")
    query.add_argument("archive")
    add_command("list", _list)
    return parser
