"""Clean order exports, keep a store of suppliers and orders, and flag the unusual ones."""

import argparse
import datetime as dt
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lanewatch.forest.fitting import DEFAULT_SETTINGS, ForestSettings
from lanewatch.functions.dates import EXPORT_TIME_FORMAT
from lanewatch.functions.risk import CONTAMINATION
from lanewatch.jobs import publish, upkeep
from lanewatch.jobs.detect import detect_in_database
from lanewatch.jobs.load import load_cleaned_files
from lanewatch.jobs.stages import STAGES, run_stages, get_store
from lanewatch.plans.catalog import QUERIES
from lanewatch.reports import anomalies, delivery
from lanewatch.schemas import MissingColumnsError
from lanewatch.session import build_session
from lanewatch.sources.cleaned import MalformedRecordError
from lanewatch.sources.database import Database, DatabaseUnavailableError
from lanewatch.sources.files import MissingInputError
from lanewatch.sources.store import Store
from lanewatch.sources.versioned import save_table
from lanewatch.streaming.merging import ORDER_BY_NAME, ORDER_BY_TIME, ExportMerger
from lanewatch.workspace import scratch_scope

log = logging.getLogger(__name__)

PASSWORD_ENV_VAR = "LANEWATCH_JDBC_PASSWORD"
MAX_DISPLAY_ROWS = 50

# These errors exit with a message instead of a stack trace.
_USER_ERRORS = (
    MissingInputError,
    MissingColumnsError,
    MalformedRecordError,
    FileExistsError,
    DatabaseUnavailableError,
)

_FOREST_DEFAULTS = {
    "contamination": CONTAMINATION,
    "trees": DEFAULT_SETTINGS.n_trees,
    "sample_size": DEFAULT_SETTINGS.sample_size,
    "seed": DEFAULT_SETTINGS.seed,
}

# Maps each report name to its function and its input tables in the store.
REPORTS: dict[str, tuple[Callable[..., DataFrame], Sequence[str]]] = {
    "anomalies": (anomalies.anomaly_detail, ("anomaly_results", "orders", "suppliers")),
    "supplier-risk": (
        anomalies.supplier_risk_summary,
        ("anomaly_results", "orders", "suppliers"),
    ),
    "worst-orders": (anomalies.worst_per_supplier, ("anomaly_results", "orders")),
    "product-lift": (anomalies.product_lift, ("anomaly_results", "orders")),
    "late-ranking": (delivery.supplier_late_ranking, ("suppliers", "orders")),
    "rollup": (delivery.rollup, ("orders", "anomaly_results")),
    "monthly-trend": (delivery.monthly_trend, ("orders",)),
    "disruptions": (delivery.disruptions, ("orders",)),
    "backlog": (delivery.overdue_backlog, ("orders",)),
}


def _forest_settings(args: argparse.Namespace) -> ForestSettings:
    return ForestSettings(args.trees, args.sample_size, args.seed)


def _run_stages(spark: SparkSession, args: argparse.Namespace) -> None:
    run_stages(
        spark,
        args.input_dir,
        args.work_dir,
        args.run_time,
        args.stages,
        _forest_settings(args),
        args.contamination,
        args.rewrite,
        args.date_layout,
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    store = get_store(spark, args.work_dir)
    upkeep.merge_files(
        store, args.input_dir, args.run_time, args.rewrite, args.date_layout
    )


def _load_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    store = get_store(spark, args.work_dir)
    load_cleaned_files(store, args.suppliers, args.orders, args.run_time, args.rewrite)


def _require_loaded_store(spark: SparkSession, args: argparse.Namespace) -> Store:
    store = get_store(spark, args.work_dir)
    store.require_orders()
    return store


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    upkeep.refresh_supplier_metrics(_require_loaded_store(spark, args))


def _create_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    properties = dict(args.property)
    if PASSWORD_ENV_VAR in os.environ:
        properties["password"] = os.environ[PASSWORD_ENV_VAR]
    return Database(spark, args.jdbc_url, properties, dict(args.column_type))


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    store = _require_loaded_store(spark, args)
    database = _create_database(spark, args)
    publish.publish_orders(store, database)
    publish.publish_results(store, database)


def _detect_in_database(spark: SparkSession, args: argparse.Namespace) -> None:
    database = _create_database(spark, args)
    detect_in_database(
        database, args.run_time, _forest_settings(args), args.contamination
    )


def _list_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    store = _require_loaded_store(spark, args)
    for table in [*store.tables.values(), store.rejected_orders, store.last_result_id]:
        for folder in table.superseded(args.keep):
            print(folder)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    merger = ExportMerger(
        get_store(spark, args.work_dir),
        f"{args.work_dir}/watched",
        args.date_layout,
        dt.datetime.now if args.every else lambda: args.run_time,
        ORDER_BY_NAME if args.by_name else ORDER_BY_TIME,
    )
    job = merger.watch(args.input_dir)
    if args.every:
        job.keep_running(args.every).awaitTermination()
    else:
        job.catch_up()


def _output_result(df: DataFrame, path: str | None) -> None:
    (save_table(df, path) if path else df).show(MAX_DISPLAY_ROWS, truncate=40)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    report, tables = REPORTS[args.name]
    store = _require_loaded_store(spark, args)
    _output_result(report(*(store.tables[table].read() for table in tables)), args.save)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = QUERIES[args.name]
    options = {"output_dir": args.output_dir, "run_time": args.run_time}
    supported = options.keys() & inspect.signature(query).parameters
    _output_result(
        query(spark, args.data_dir, **{name: options[name] for name in supported}),
        args.save,
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def _add_forest_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--contamination", type=float, help="share of orders to flag")
    for option in ("--trees", "--sample-size", "--seed"):
        parser.add_argument(option, type=int)


def _add_database_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "jdbc_url", help=f"the password is read from ${PASSWORD_ENV_VAR}"
    )
    _add_key_value_option(
        parser, "--property", "a JDBC connection property, such as user=etl"
    )
    _add_key_value_option(
        parser, "--column-type", "a type's spelling, such as bigint=NUMERIC(19)"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lanewatch", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    _add_key_value_option(parser, "--conf", "a Spark setting")
    parser.add_argument(
        "--run-time",
        type=dt.datetime.fromisoformat,
        default=dt.datetime.now().replace(microsecond=0),
        help="time stamp of new rows; by default now",
    )
    parser.add_argument(
        "--append",
        dest="rewrite",
        action="store_false",
        help="write only the loaded orders, and leave merging them to later reads",
    )
    parser.add_argument(
        "--date-layout",
        default=EXPORT_TIME_FORMAT,
        help="Spark datetime pattern of the dates in the exports; by default %(default)s",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, help_text: str, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=action)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    def add_stage_command(name: str, stages: Sequence[str], help_text: str) -> None:
        path_args = (
            ["input_dir", "work_dir"] if "preprocess" in stages else ["work_dir"]
        )
        subparser = add_command(name, _run_stages, help_text, *path_args)
        if "detect" in stages:
            _add_forest_options(subparser)
        subparser.set_defaults(stages=stages, input_dir=None, **_FOREST_DEFAULTS)

    add_stage_command("run", STAGES, "preprocess, load and detect")
    add_stage_command(
        "preprocess",
        ["preprocess"],
        "turn a folder of raw CSV exports into staged files",
    )
    add_stage_command("load", ["load"], "upsert the staged files into the store")
    add_stage_command(
        "detect", ["detect"], "fit a forest and replace the stored anomaly results"
    )
    add_command(
        "merge",
        _merge,
        "merge new exports into the store, keeping supplier ids",
        "input_dir",
        "work_dir",
    )
    add_command(
        "refresh",
        _refresh,
        "recompute supplier metrics from all stored orders",
        "work_dir",
    )

    add_command(
        "load-csv",
        _load_csv,
        "upsert cleaned CSV files of any writer into the store",
        "suppliers",
        "orders",
        "work_dir",
    )
    superseded_parser = add_command(
        "superseded",
        _list_superseded,
        "list the store's folders that may be deleted",
        "work_dir",
    )
    superseded_parser.add_argument(
        "--keep", type=int, default=1, help="versions that must stay readable"
    )

    _add_database_options(
        add_command(
            "publish", _publish, "copy the store into a SQL database", "work_dir"
        )
    )
    detect_sql_parser = add_command(
        "detect-sql", _detect_in_database, "detect on the orders of a SQL database"
    )
    _add_database_options(detect_sql_parser)
    _add_forest_options(detect_sql_parser)
    detect_sql_parser.set_defaults(**_FOREST_DEFAULTS)

    watch_parser = add_command(
        "watch",
        _watch,
        "merge each export that lands in a folder",
        "input_dir",
        "work_dir",
    )
    watch_parser.add_argument(
        "--by-name", action="store_true", help="order files by name, not time"
    )
    watch_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, as with '5 minutes'"
    )

    report_parser = add_command(
        "report", _report, "show a report on the store", "work_dir"
    )
    report_parser.add_argument("name", choices=REPORTS)
    query_parser = add_command(
        "query", _query, "run a named query on a folder of Parquet tables", "data_dir"
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    query_parser.add_argument(
        "--output-dir", help="where a query that writes keeps its tables"
    )
    for subparser in (report_parser, query_parser):
        subparser.add_argument(
            "--save", metavar="PATH", help="also write all rows as a table"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 1 for user errors such as missing input, else 0."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        with scratch_scope():
            args.action(spark or build_session(args.master, dict(args.conf)), args)
    except _USER_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0
