"""Load a container terminal's extracts, build its marts and report on them."""

from __future__ import annotations

import inspect
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from yardflow.catalog import QUERIES
from yardflow.functions.parsing import DATE_FORMATS
from yardflow.incremental.keyed import KEYS_PER_PARTITION
from yardflow.incremental.star import FactMerger
from yardflow.incremental.visits import upsert_visits
from yardflow.incremental.wide import (
    FACT_BY_MONTH_TABLE,
    refresh_wide_fact,
    store_wide_fact,
)
from yardflow.marts.star import Grain
from yardflow.operators.relational import create_literal_df
from yardflow.plans import declared_mart, star_mart, wide_mart
from yardflow.plans.catalog_mart import publish_star_mart
from yardflow.plans.export import export_tables
from yardflow.schemas import DEFAULT_CODES, STAGING_COLUMNS, BusinessCodes
from yardflow.session import create_session
from yardflow.sources.csv import NULL_VALUES
from yardflow.sources.database import Database
from yardflow.sources.extracts import (
    Extracts,
    read_extracts,
    read_table,
    read_staged_extracts,
)
from yardflow.sources.filesystem import Folder
from yardflow.sources.metastore import Namespace
from yardflow.sources.store import TableStore
from yardflow.sources.typed_csv import CellFormat
from yardflow.staging.cleaning import stage_extracts
from yardflow.staging.compaction import (
    ROWS_PER_LOAD,
    compact_loads,
    build_compaction_report,
)
from yardflow.staging.csv_load import LoadSettings, load_csv_folder, retry_refused_files
from yardflow.staging.database_load import database_extracts, stage_in_database
from yardflow.staging.dictionary import STAGING, WAREHOUSE, read_dictionary
from yardflow.staging.quarantine import data_schemas
from yardflow.staging.workbook_load import ingest_by_dictionary
from yardflow.streaming import loading, placements, tracking, workload
from yardflow.streaming.runner import StreamTarget, read_extract_stream

# The JDBC login comes from these environment variables, so that it shows in no process listing.
CREDENTIAL_ENV_VARS = {"user": "YARDFLOW_DB_USER", "password": "YARDFLOW_DB_PASSWORD"}

PATH_HELP = {
    "source": "folder of delivered files",
    "extracts": "folder with one <table>.parquet per extract, a staging store, or a JDBC URL",
    "url": "JDBC URL; the login is taken from "
    + " and ".join(CREDENTIAL_ENV_VARS.values()),
    "delivery": "folder with one <table>.parquet of new rows per delivered extract",
    "staging": "store for the staging tables",
    "warehouse": "store for the mart's tables",
    "store": "table store",
    "namespace": "database of the catalog",
    "staging_namespace": "database of the catalog for the staging tables",
    "warehouse_namespace": "database of the catalog for the mart's tables",
    "target": "folder for the staging and warehouse stores",
    "staging_dictionary": ".xlsx dictionary of the staging tables",
    "warehouse_dictionary": ".xlsx dictionary of the warehouse tables",
    "data_dir": "folder with one <table>.parquet per table",
}

STREAMS = (
    "csv-staging",
    "clean-history",
    "star-fact",
    "gate-throughput",
    "area-workload",
    "current-position",
    "handling-sessions",
    "order-placements",
)


def _get_business_codes(args: Namespace) -> BusinessCodes:
    return BusinessCodes(
        **{name: getattr(args, name) for name in asdict(DEFAULT_CODES)}
    )


def _get_load_settings(args: Namespace) -> LoadSettings:
    return LoadSettings(
        CellFormat(args.date_form or DATE_FORMATS, (*NULL_VALUES, *args.null_mark)),
        args.min_key,
    )


def _read_delivery(spark: SparkSession, args: Namespace) -> dict[str, DataFrame]:
    delivered = (
        table
        for table in STAGING_COLUMNS
        if Folder(spark, args.delivery).matching(f"{table}.parquet")
    )
    return {table: read_table(spark, args.delivery, table) for table in delivered}


def _read_extracts(spark: SparkSession, args: Namespace) -> Extracts:
    if args.extracts is None:
        raise SystemExit("this stream needs --extracts")
    if args.extracts.startswith("jdbc:"):
        return database_extracts(spark, _get_database(args.extracts))
    staged = TableStore(spark, args.extracts).snapshot()
    return (
        read_staged_extracts(staged)
        if staged.schemas()
        else read_extracts(spark, args.extracts)
    )


def _read_dictionary(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_dictionary(
        spark, {STAGING: args.staging_dictionary, WAREHOUSE: args.warehouse_dictionary}
    )


def _get_database(url: str) -> Database:
    return Database(
        url,
        {
            name: os.environ[key]
            for name, key in CREDENTIAL_ENV_VARS.items()
            if key in os.environ
        },
    )


def _stage(spark: SparkSession, args: Namespace) -> None:
    """Clean the seven typed extracts into staging tables."""
    stage_extracts(
        _read_extracts(spark, args), TableStore(spark, args.staging), args.min_key
    )


def _stage_database(spark: SparkSession, args: Namespace) -> None:
    """Clean the seven typed extracts into a database, keeping the refused rows in a store."""
    for table, rows in _read_extracts(spark, args).by_name().items():
        stage_in_database(
            rows, table, _get_database(args.url), TableStore(spark, args.store)
        )


def _export_database(spark: SparkSession, args: Namespace) -> None:
    """Replace a database's copies of all data tables of a store."""
    export_tables(TableStore(spark, args.store).snapshot(), _get_database(args.url))


def _load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load the new CSV extracts of a folder into staging, each exactly once."""
    print(
        f"{load_csv_folder(args.source, TableStore(spark, args.staging), _get_load_settings(args))} new files"
    )


def _retry_csv(spark: SparkSession, args: Namespace) -> None:
    """Read the refused CSV extracts again, corrected or under other settings."""
    print(
        f"{retry_refused_files(args.source, TableStore(spark, args.staging), _get_load_settings(args))} recovered files"
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small loads of the CSV staging tables into few large ones."""
    staging = TableStore(spark, args.staging)
    before = staging.snapshot()
    compact_loads(staging, args.rows_per_load)
    if args.verify:
        build_compaction_report(before, staging.snapshot()).show(truncate=False)


def _withdraw(spark: SparkSession, args: Namespace) -> None:
    """Take delivery folders back out of staging, restate the wide mart, and show what changes."""
    stores = TableStore(spark, args.staging), TableStore(spark, args.warehouse)
    folders = create_literal_df(spark, zip(args.folders), "folder string")
    _write_or_show(
        wide_mart.roll_back_deliveries(folders, *stores, _get_business_codes(args)),
        args,
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load the new folders of workbooks into the staging tables that a data dictionary describes."""
    ingest_by_dictionary(
        _read_dictionary(spark, args), args.source, args.target, args.keep_missing_dates
    )


def _wide_mart(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the wide mart from the extracts."""
    wide_mart.build_wide_mart(
        _read_extracts(spark, args),
        TableStore(spark, args.warehouse),
        _get_business_codes(args),
        args.strict,
    )


def _csv_to_wide_mart(spark: SparkSession, args: Namespace) -> None:
    """Load new CSV extracts and rebuild the wide mart."""
    stores = TableStore(spark, args.staging), TableStore(spark, args.warehouse)
    wide_mart.csv_to_wide_mart(
        args.source,
        *stores,
        _get_business_codes(args),
        args.strict,
        _get_load_settings(args),
    )


def _star_mart(spark: SparkSession, args: Namespace) -> None:
    """Rebuild and check the star mart from the extracts."""
    stores = TableStore(spark, args.staging), TableStore(spark, args.warehouse)
    options = Grain(args.grain), args.next_stack_only, args.holds
    star_mart.build_star_mart(
        _read_extracts(spark, args), *stores, _get_business_codes(args), *options
    )


def _declared_star_mart(spark: SparkSession, args: Namespace) -> None:
    """Load the star mart into the tables that the warehouse dictionary declares, quarantining what doesn't fit."""
    dictionary = read_dictionary(spark, {WAREHOUSE: args.warehouse_dictionary})
    declared_mart.load_declared_warehouse(
        dictionary, _read_extracts(spark, args), args.target, _get_business_codes(args)
    )


def _catalog_star_mart(spark: SparkSession, args: Namespace) -> None:
    """Append a delivery to staging tables in the catalog, and publish the rebuilt star mart there."""
    staging = Namespace(spark, args.staging_namespace, args.staging)
    warehouse = Namespace(spark, args.warehouse_namespace, args.warehouse)
    publish_star_mart(
        _read_delivery(spark, args),
        args.delivery_id,
        staging,
        warehouse,
        _get_business_codes(args),
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Make all data tables of a store readable by name in the catalog."""
    stored = TableStore(spark, args.store).snapshot()
    namespace = Namespace(spark, args.namespace, args.store)
    for table in data_schemas(stored):
        namespace.publish(stored, table)


def _workbooks_to_star_mart(spark: SparkSession, args: Namespace) -> None:
    """Ingest workbooks and rebuild the star mart."""
    declared_mart.workbooks_to_star_mart(
        _read_dictionary(spark, args),
        args.source,
        args.target,
        _get_business_codes(args),
    )


def _upsert_visits(spark: SparkSession, args: Namespace) -> None:
    """Merge a delivery of item rows into the table of current visits."""
    delivery = read_table(spark, args.delivery, "item")
    upsert_visits(
        delivery, args.delivery_id, TableStore(spark, args.store), args.keys_per_part
    )


def _merge_history(spark: SparkSession, args: Namespace) -> None:
    """Add a delivery of position history to the stored star fact, exactly once."""
    merger = FactMerger(
        _read_extracts(spark, args),
        TableStore(spark, args.warehouse),
        _get_business_codes(args),
    )
    merged = merger.merge(
        read_table(spark, args.delivery, "item_location"), args.delivery_id
    )
    print("merged" if merged else "already merged")


def _refresh_wide_fact(spark: SparkSession, args: Namespace) -> None:
    """Recompute the months of the stored wide fact that a delivery touches; the first run builds them all."""
    extracts = _read_extracts(spark, args)
    warehouse = TableStore(spark, args.warehouse)
    tables = _read_delivery(spark, args)
    if FACT_BY_MONTH_TABLE not in warehouse.snapshot() or "yard_area" in tables:
        store_wide_fact(extracts, warehouse, _get_business_codes(args))
    elif tables:
        print(
            "refreshed months:",
            *refresh_wide_fact(
                extracts, tables.values(), warehouse, _get_business_codes(args)
            ),
        )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a store current from a folder where CSV files, or Parquet files under <table>/, land."""
    target = StreamTarget(TableStore(spark, args.store), args.interval)

    def landing(table: str) -> DataFrame:
        return read_extract_stream(
            spark, f"{args.source}/{table}", table, args.files_per_batch
        )

    match args.name:
        case "csv-staging":
            settings = replace(
                _get_load_settings(args), files_per_commit=args.files_per_batch
            )
            query = loading.stream_csv_staging(args.source, target, settings)
        case "clean-history":
            query = loading.stream_clean_history(landing("item_location"), target)
        case "star-fact":
            extracts = _read_extracts(spark, args).replace(
                item_location=landing("item_location")
            )
            query = loading.stream_star_fact(
                extracts, target, _get_business_codes(args)
            )
        case "gate-throughput":
            query = workload.stream_gate_throughput(
                landing("pregate_transact"), target, _get_business_codes(args)
            )
        case "area-workload":
            query = workload.stream_area_workload(
                landing("item_location"), _read_extracts(spark, args).yard_area, target
            )
        case "current-position":
            query = tracking.stream_current_position(landing("item_location"), target)
        case "handling-sessions":
            query = tracking.stream_handling_sessions(landing("item_location"), target)
        case _:
            query = placements.stream_order_placements(
                landing("pregate_transact"), landing("item_location"), target
            )
    query.awaitTermination()


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.rows, truncate=False)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query, and show its first rows or write all of them as Parquet."""
    _write_or_show(QUERIES[args.name](spark, args.data_dir), args)


def _show(spark: SparkSession, args: Namespace) -> None:
    """Show or export a stored table, or list a store's tables."""
    snapshot = TableStore(spark, args.store).snapshot()
    if args.table:
        _write_or_show(snapshot.read(args.table), args)
    else:
        print(*snapshot.schemas(), sep="\n")


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query over the data tables of a store."""
    snapshot = TableStore(spark, args.store).snapshot()
    for name in filter(str.isidentifier, snapshot.schemas()):
        snapshot.read(name).createOrReplaceTempView(name)
    _write_or_show(spark.sql(args.statement), args)


def _add_csv_options(command: ArgumentParser) -> ArgumentParser:
    forms = " and ".join(DATE_FORMATS)
    command.add_argument(
        "--date-form",
        action="append",
        help=f"a form of dates to try, in order (default {forms})",
    )
    command.add_argument(
        "--null-mark",
        action="append",
        default=[],
        help="one more cell that stands for null",
    )
    command.add_argument(
        "--min-key", type=int, help="drop CSV rows with a lower item_key"
    )
    return command


def build_parser() -> ArgumentParser:
    """The parser of all commands. Each command's function is in the parsed arguments as `run`."""
    parser = ArgumentParser(prog="yardflow", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[SparkSession, Namespace], None], *paths: str, codes: bool = False
    ) -> ArgumentParser:
        summary = inspect.getdoc(run)
        sub = commands.add_parser(
            run.__name__.strip("_").replace("_", "-"), help=summary, description=summary
        )
        sub.set_defaults(run=run)
        for path in paths:
            sub.add_argument(path, help=PATH_HELP[path])
        for name, default in asdict(DEFAULT_CODES).items() if codes else ():
            sub.add_argument(
                f"--{name}",
                default=default,
                help=f"the {name} code to select (default {default})",
            )
        return sub

    dictionaries = ("staging_dictionary", "warehouse_dictionary")
    command(_stage, "extracts", "staging").add_argument(
        "--min-key", type=int, help="drop rows with a lower item_key"
    )
    command(_stage_database, "extracts", "store", "url")
    command(_export_database, "store", "url")
    command(_publish, "store", "namespace")
    _add_csv_options(command(_load_csv, "source", "staging"))
    _add_csv_options(command(_retry_csv, "source", "staging"))
    sub = command(_compact, "staging")
    sub.add_argument(
        "--rows-per-load",
        type=int,
        default=ROWS_PER_LOAD,
        help="the most rows of a merged load",
    )
    sub.add_argument(
        "--verify",
        action="store_true",
        help="read all rows before and after, and compare checksums",
    )
    withdraw = command(_withdraw, "staging", "warehouse", codes=True)
    withdraw.add_argument(
        "folders", nargs="+", help="the delivery folders, relative to the source"
    )
    command(_ingest, *dictionaries, "source", "target").add_argument(
        "--keep-missing-dates", action="store_true"
    )
    for sub in (
        command(_wide_mart, "extracts", "warehouse", codes=True),
        _add_csv_options(
            command(_csv_to_wide_mart, "source", "staging", "warehouse", codes=True)
        ),
    ):
        sub.add_argument(
            "--strict", action="store_true", help="fail if a visit has several moves"
        )
    sub = command(_star_mart, "extracts", "staging", "warehouse", codes=True)
    sub.add_argument(
        "--grain", choices=[grain.value for grain in Grain], default=Grain.MONTH.value
    )
    sub.add_argument(
        "--next-stack-only",
        action="store_true",
        help="count a move at its next stack only",
    )
    sub.add_argument(
        "--holds",
        action="append",
        default=[],
        help="a merged delivery that the extracts include",
    )
    command(
        _declared_star_mart, "warehouse_dictionary", "extracts", "target", codes=True
    )
    command(_workbooks_to_star_mart, *dictionaries, "source", "target", codes=True)
    upsert = command(_upsert_visits, "delivery", "store")
    upsert.add_argument(
        "--keys-per-part",
        type=int,
        default=KEYS_PER_PARTITION,
        help="the keys that are stored together",
    )
    namespaces = ("staging_namespace", "staging", "warehouse_namespace", "warehouse")
    for sub in (
        upsert,
        command(_catalog_star_mart, "delivery", *namespaces, codes=True),
        command(_merge_history, "extracts", "delivery", "warehouse", codes=True),
    ):
        sub.add_argument(
            "--delivery-id",
            required=True,
            help="the name by which a replay is recognised",
        )
    command(_refresh_wide_fact, "extracts", "delivery", "warehouse", codes=True)

    sub = _add_csv_options(command(_stream, "source", "store", codes=True))
    sub.add_argument("name", choices=STREAMS)
    sub.add_argument(
        "--extracts", help="the static tables, for star-fact and area-workload"
    )
    sub.add_argument(
        "--interval",
        help="keep running, with a batch every so often, such as '1 minute'",
    )
    sub.add_argument("--files-per-batch", type=int, default=10_000)

    query = command(_query, "data_dir")
    show = command(_show, "store")
    sql = command(_sql, "store")
    sql.add_argument("statement")
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    show.add_argument("table", nargs="?")
    for sub in (query, show, sql, withdraw):
        sub.add_argument("--output", help="a new folder to write Parquet to")
        sub.add_argument("--rows", type=int, default=20, help="how many rows to show")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, in the active Spark session if there is one."""
    args = build_parser().parse_args(argv)
    args.run(SparkSession.getActiveSession() or create_session(), args)
