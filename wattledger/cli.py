"""Command-line interface for loads, maintenance, reports, streams and ad-hoc queries."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit

from wattledger.functions import utc
from wattledger.jobs import loads, maintenance, reporting
from wattledger.operators.facilities import resolve_facilities
from wattledger.operators.questions import resolve_periods
from wattledger.operators.reports import Period
from wattledger.operators.sql_functions import register_sql_functions
from wattledger.operators.targets import Goal
from wattledger.plans.catalog import discover_queries
from wattledger.portfolio import Portfolio
from wattledger.session import build_session
from wattledger.sources.namespace import Namespace
from wattledger.sources.readers import read_table
from wattledger.streaming.catalog import STREAMS, start_named_stream

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], DataFrame | None]

_QUERY_OPTIONS = ("as_of", "start", "end", "facility")
_SOURCE_HELP = "a catalog namespace, or a folder of <table>.parquet"
_parse_date = dt.date.fromisoformat
_parse_datetime = dt.datetime.fromisoformat


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show or write its result."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = options.command(
        SparkSession.getActiveSession() or build_session(), options
    )
    if result is None:
        return
    if options.output:
        result.write.format(options.format).option("header", True).save(options.output)
    else:
        result.show(options.show, truncate=False)


def _load(spark: SparkSession, options: Options) -> DataFrame:
    """Seed the five stored tables from full history, or append new hours from the feeds."""
    inputs, namespace = _open_portfolio(spark, options)
    return loads.run_load(
        options.mode, inputs, namespace, options.as_of, options.history_start
    )


def _targets(spark: SparkSession, options: Options) -> DataFrame:
    """Rebuild the stored targets from measured baseline-year emissions."""
    goal = Goal(options.baseline_year, options.target_year, options.reduction_pct)
    return loads.rebuild_targets(*_open_portfolio(spark, options), goal)


def _validate(spark: SparkSession, options: Options) -> DataFrame:
    """Validate the meter feed, splitting it into accepted and quarantined deliveries."""
    portfolio, namespace = _open_portfolio(spark, options)
    deliveries = _read_meter_feed(spark, options)
    validated_df = maintenance.validate_reading_feed(
        deliveries, portfolio.facilities, namespace
    )
    return validated_df.groupBy("verdict").count()


def _merge_late(spark: SparkSession, options: Options) -> DataFrame:
    """Upsert late and corrected deliveries into the stored readings."""
    _, namespace = _open_portfolio(spark, options)
    return maintenance.merge_late_readings(_read_meter_feed(spark, options), namespace)


def _refresh_totals(spark: SparkSession, options: Options) -> DataFrame:
    """Refresh the stored monthly energy totals from the meter feed."""
    portfolio, namespace = _open_portfolio(spark, options)
    deliveries = _read_meter_feed(spark, options)
    return maintenance.refresh_monthly_totals(portfolio.readings, deliveries, namespace)


def _repair_weather(spark: SparkSession, options: Options) -> DataFrame:
    """Deduplicate the stored weather and list the hours that had duplicates."""
    _, namespace = _open_portfolio(spark, options)
    return maintenance.deduplicate_weather(namespace).where("n_rows > 1")


def _compact(spark: SparkSession, options: Options) -> None:
    """Compact the small files written by hourly loads for one month."""
    _, namespace = _open_portfolio(spark, options)
    maintenance.compact_month(namespace, options.month)


def _report(spark: SparkSession, options: Options) -> DataFrame:
    """Write the draft report for one site or all sites."""
    portfolio, namespace = _open_portfolio(spark, options)
    facility_id = options.facility and _resolve_facility_id(
        options.facility, portfolio.facilities
    )
    period = options.period and _resolve_period(spark, options.period, options.as_of)
    write_report = (
        reporting.write_narratives
        if options.narrative
        else reporting.write_facility_reports
    )
    return write_report(portfolio, namespace, options.as_of, facility_id, period)


def _review(spark: SparkSession, options: Options) -> DataFrame:
    """Review the whole portfolio: ranking, worst offenders, anomalies and data gaps."""
    review = reporting.write_portfolio_review(
        *_open_portfolio(spark, options), options.as_of
    )
    return review.orderBy(asc_nulls_last("gap_rank"), "facility_id")


def _esg(spark: SparkSession, options: Options) -> DataFrame:
    """Write the draft quarterly emissions statement."""
    return reporting.write_esg_summary(*_open_portfolio(spark, options)).orderBy(
        "quarter_start"
    )


def _sign_off(spark: SparkSession, options: Options) -> DataFrame:
    """Record a reviewer's approval of a report's stored drafts."""
    portfolio, namespace = _open_portfolio(spark, options)
    facility_id = options.facility and _resolve_facility_id(
        options.facility, portfolio.facilities
    )
    return reporting.sign_off(
        namespace, options.report, options.approver, options.as_of, facility_id
    )


def _close_quarters(spark: SparkSession, options: Options) -> DataFrame:
    """Record the site-quarters whose days are all approved, and list those that await sign-off."""
    portfolio, namespace = _open_portfolio(spark, options)
    reporting.write_closed_quarters(portfolio, namespace)
    return namespace.read("quarters_awaiting_signoff")


def _answer(spark: SparkSession, options: Options) -> DataFrame:
    """Answer the questions in the source table, across all intents."""
    return reporting.write_answers(*_open_portfolio(spark, options), options.as_of)


def _reconcile(spark: SparkSession, options: Options) -> DataFrame:
    """Reconcile every site's baseline-year emissions."""
    portfolio, namespace = _open_portfolio(spark, options)
    reporting.write_reconciliation(portfolio, namespace)
    summary = namespace.read("reconciliation_summary")
    if options.strict and not summary.where("NOT passed").isEmpty():
        raise SystemExit("Reconciliation failed")
    return summary


def _stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job until all available data is processed, or indefinitely with --every."""
    portfolio, namespace = _open_portfolio(spark, options)
    query = start_named_stream(
        options.name, _get_feed_source(options), portfolio, namespace, options.every
    )
    query.awaitTermination()


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a predefined query."""
    query = discover_queries()[options.name]
    query_kwargs = {
        name: getattr(options, name)
        for name in _QUERY_OPTIONS
        if getattr(options, name)
    }
    unsupported = sorted(set(query_kwargs) - set(inspect.signature(query).parameters))
    if unsupported:
        raise SystemExit(f"{options.name} doesn't take: {', '.join(unsupported)}")
    return query(spark, options.source, **query_kwargs)


def _sql(spark: SparkSession, options: Options) -> DataFrame:
    """Run a SQL statement that can call the five lookup functions."""
    register_sql_functions(Portfolio.load(spark, options.source), options.precompute)
    return spark.sql(options.statement)


def _open_portfolio(
    spark: SparkSession, options: Options
) -> tuple[Portfolio, Namespace]:
    namespace = Namespace(spark, options.namespace, options.location, options.daily)
    source = options.source or str(namespace.location)
    return Portfolio.load(spark, source, options.dated_factors), namespace


def _get_feed_source(options: Options) -> str:
    if not (options.feeds or options.source):
        raise SystemExit("This job needs --feeds or --source")
    return options.feeds or options.source


def _read_meter_feed(spark: SparkSession, options: Options) -> DataFrame:
    return read_table(spark, _get_feed_source(options), "reading_feed")


def _resolve_facility_id(text: str, facilities: DataFrame) -> str:
    if not facilities.where(col("facility_id") == text).isEmpty():
        return text
    search_df = facilities.sparkSession.range(1).select(
        lit(text).alias("facility_text")
    )
    resolved = resolve_facilities(search_df, facilities).first()
    if resolved.status != "matched":
        raise SystemExit(
            f"{text!r} fits {resolved.n_candidates} sites; name exactly one"
        )
    return resolved.facility_id


def _resolve_period(spark: SparkSession, text: str, as_of: dt.datetime) -> Period:
    question_df = spark.range(1).withColumns(
        {
            "period_text": lit(text),
            "asked_at": utc.timestamp_lit(as_of),
            "intent": lit("report"),
        }
    )
    resolved = resolve_periods(question_df).select("start_date", "end_date").first()
    if resolved.start_date is None:
        raise SystemExit(
            f"{text!r} is not a period such as 2025, Q1 2025 or March 2025"
        )
    return resolved.start_date, resolved.end_date


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wattledger", description=__doc__)
    parser.set_defaults(dated_factors=False)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--output", help="a new folder to write the result to, instead of showing"
        )
        subparser.add_argument(
            "--format", default="parquet", choices=("parquet", "csv", "json")
        )
        subparser.add_argument("--show", type=int, default=20, metavar="ROWS")
        return subparser

    job_handlers = {
        "load": _load,
        "targets": _targets,
        "validate": _validate,
        "merge-late": _merge_late,
        "repair-weather": _repair_weather,
        "compact": _compact,
        "refresh-totals": _refresh_totals,
        "report": _report,
        "review": _review,
        "esg": _esg,
        "sign-off": _sign_off,
        "close-quarters": _close_quarters,
        "answer": _answer,
        "reconcile": _reconcile,
        "stream": _stream,
    }
    _add_job_arguments(
        {name: add_command(name, handler) for name, handler in job_handlers.items()}
    )
    _add_query_arguments(add_command("query", _query))
    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--source", required=True, help=_SOURCE_HELP)
    sql_parser.add_argument(
        "--precompute", action="store_true", help="for calls on many sites"
    )
    return parser


def _add_job_arguments(job_parsers: dict[str, argparse.ArgumentParser]) -> None:
    def add(job_names: str, flag: str, **kwargs: object) -> None:
        for name in job_names.split():
            job_parsers[name].add_argument(flag, **kwargs)

    all_jobs = " ".join(job_parsers)
    now = dt.datetime.now(dt.timezone.utc)
    add(
        all_jobs, "--namespace", required=True, help="where the job's tables are stored"
    )
    add(
        all_jobs, "--location", help="the namespace's folder; default: in the warehouse"
    )
    add(
        all_jobs,
        "--daily",
        action="store_true",
        help="partition a new namespace by day",
    )
    add(all_jobs, "--source", help=f"{_SOURCE_HELP}; default: the namespace itself")
    as_of_jobs = "load report review sign-off answer"
    add(
        as_of_jobs,
        "--as-of",
        type=_parse_datetime,
        default=now,
        help="in UTC; default: now",
    )
    add(
        "validate merge-late refresh-totals stream",
        "--feeds",
        help="the folder in which deliveries arrive; default: --source",
    )
    add(
        "targets report review esg close-quarters answer reconcile stream",
        "--dated-factors",
        action="store_true",
        help="use the source's factor_history",
    )
    add("load", "--mode", required=True, choices=loads.LOAD_MODES)
    add("load", "--history-start", type=_parse_date, default=loads.HISTORY_START)
    add("targets", "--baseline-year", type=int, default=Goal.baseline_year)
    add("targets", "--target-year", type=int, default=Goal.target_year)
    add("targets", "--reduction-pct", type=float, default=Goal.reduction_pct)
    add("compact", "month", type=_parse_date, help="any day of the month")
    add(
        "report sign-off",
        "--facility",
        help="a site's id, or words that fit only one site",
    )
    add("report", "--period", help='such as "Q1 2025"; default: the last calendar year')
    add(
        "report",
        "--narrative",
        action="store_true",
        help="write prose instead of figures",
    )
    add("sign-off", "report", choices=reporting.DRAFT_TABLES)
    add(
        "sign-off",
        "--approver",
        required=True,
        help="who has read and approved the drafts",
    )
    add(
        "reconcile",
        "--strict",
        action="store_true",
        help="exit with 1 if a check fails",
    )
    add("stream", "name", choices=STREAMS, help="the table to keep current")
    add("stream", "--every", help='an interval such as "5 minutes"')


def _add_query_arguments(parser: argparse.ArgumentParser) -> None:
    queries = discover_queries()
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in queries.items()
    )
    parser.add_argument(
        "name", choices=queries, metavar="name", help="one of those listed below"
    )
    parser.add_argument("--source", required=True, help=_SOURCE_HELP)
    parser.add_argument("--as-of", type=_parse_datetime)
    parser.add_argument("--start", type=_parse_date)
    parser.add_argument("--end", type=_parse_date)
    parser.add_argument("--facility", help="a site's exact id")
