"""Command-line interface: ``python -m loanloom <command>``. Settings such as master and memory come from Spark config."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.layers.silver import REPAIRED_RULES, STANDARD_RULES, CleaningRules
from loanloom.plans import publish
from loanloom.plans.audit import audit_store
from loanloom.plans.backfill import (
    rebuild_snapshots,
    row_counts,
    run_month,
    get_stored_rules,
)
from loanloom.plans.datamart import (
    DEFAULT_FOLDERS,
    import_datamart,
    get_default_folders,
)
from loanloom.plans.inspection import inspect_store
from loanloom.plans.line_accounts import line_counts
from loanloom.plans.loan_versions import LoanVersions
from loanloom.plans.recovery import abandon, slice_states
from loanloom.plans.refresh import refresh
from loanloom.plans.resends import rerun_late_snapshots
from loanloom.plans.retention import purge_expired
from loanloom.schemas import LOANS, PUBLISHED_FEATURES
from loanloom.snapshots import (
    DEFAULT_SNAPSHOTS,
    Snapshots,
    format_snapshots,
    month_starts,
    parse_day,
    parse_snapshot,
)
from loanloom.sources.feeds import Feeds
from loanloom.sources.store import Store, TableKey
from loanloom.workspace import temporary_checkpoints

_PACKAGES = (
    "layers",
    "plans",
    "quality",
    "portfolio",
    "features",
    "profiling",
    "models",
    "streaming",
)
# Large enough to show any per-table, per-month report in full.
_MAX_SHOW_ROWS = 100_000


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module. All take a SparkSession and a data directory."""
    modules = [
        importlib.import_module(f"loanloom.{package}.queries") for package in _PACKAGES
    ]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _source(text: str) -> tuple[str, str]:
    table, location = text.split("=", 1)
    return table, location


def _table_folder(text: str) -> tuple[TableKey, str]:
    table, location = _source(text)
    key = tuple(table.split("/"))
    if key not in DEFAULT_FOLDERS:
        raise argparse.ArgumentTypeError(
            f"the tables are {', '.join(map('/'.join, DEFAULT_FOLDERS))}"
        )
    return key, location


def _build_parser() -> argparse.ArgumentParser:
    store_parser = argparse.ArgumentParser(add_help=False)
    store_parser.add_argument("--store", required=True, help="root folder of the store")

    feeds_parser = argparse.ArgumentParser(add_help=False, parents=[store_parser])
    feeds_parser.add_argument(
        "--feeds", help="folder that holds the feeds under their delivered names"
    )
    feeds_parser.add_argument(
        "--source",
        type=_source,
        action="append",
        default=[],
        metavar="TABLE=PATH",
        help="where one feed lies",
    )
    feeds_parser.add_argument(
        "--line-by-line",
        action="store_true",
        help="for CSV of unknown quality: no line breaks in fields, no stray quotes, and a bad header rejects its file",
    )
    feeds_parser.add_argument(
        "--keep-origin",
        action="store_true",
        help="store the file and line of each CSV record with it",
    )

    rules_parser = argparse.ArgumentParser(add_help=False)
    rules_parser.add_argument(
        "--repair",
        action=argparse.BooleanOptionalAction,
        help="clean with all corrections on, or off; default: as the store was cleaned, and off for a new one",
    )

    date_range_parser = argparse.ArgumentParser(add_help=False)
    date_range_parser.add_argument(
        "--start",
        type=parse_day,
        help=f"default: a store's first month, else {DEFAULT_SNAPSHOTS[0]}",
    )
    date_range_parser.add_argument(
        "--end",
        type=parse_day,
        help=f"default: a store's last month, else {DEFAULT_SNAPSHOTS[-1]}",
    )

    parser = argparse.ArgumentParser(
        prog="loanloom", description="A monthly feature store for consumer lending."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    subparser = add_command(
        "backfill", _backfill, feeds_parser, date_range_parser, rules_parser
    )
    subparser.add_argument(
        "--resume", action="store_true", help="leave finished snapshots alone"
    )
    subparser.add_argument(
        "--months-per-write", type=int, help="limit the work that one failure can cost"
    )

    add_command("add-month", _add_month, feeds_parser, rules_parser).add_argument(
        "snapshot", type=parse_snapshot
    )
    add_command("refresh", _refresh, feeds_parser, date_range_parser, rules_parser)
    add_command("rerun-late", _rerun_late, feeds_parser, date_range_parser)

    subparser = add_command("import", _import, store_parser, rules_parser)
    subparser.add_argument(
        "--datamart", help="root of a datamart with the usual folder names"
    )
    subparser.add_argument(
        "--folder",
        type=_table_folder,
        action="append",
        default=[],
        metavar="LAYER/TABLE=PATH",
        help="a single table",
    )

    add_command("status", _status, store_parser)
    add_command("abandon", _abandon, store_parser).add_argument(
        "--run", type=int, help="default: every stopped run"
    )
    add_command("audit", _audit, store_parser)

    subparser = add_command("publish", _publish, store_parser)
    subparser.add_argument("--columns", nargs="+", default=PUBLISHED_FEATURES)
    subparser.add_argument("--name", default="final_features")

    subparser = add_command("prune", _prune, store_parser)
    subparser.add_argument(
        "--sparse-above",
        type=float,
        default=publish.MAX_NULL_RATIO,
        help="default: %(default)s",
    )
    subparser.add_argument("--name", default="dense_features")

    subparser = add_command("inspect", _inspect, store_parser)
    subparser.add_argument(
        "--sparse-above",
        type=float,
        default=publish.MAX_NULL_RATIO,
        help="default: %(default)s",
    )

    add_command("purge", _purge, store_parser).add_argument(
        "--cutoff", type=parse_day, required=True
    )

    subparser = add_command("as-known", _as_known)
    subparser.add_argument(
        "versions", help="the --output-dir of the job loan_book_as_known"
    )
    subparser.add_argument(
        "moment", type=datetime.fromisoformat, help="a day, or a time without zone"
    )
    subparser.add_argument(
        "--save",
        metavar="PATH",
        help="write the book as a new Parquet table instead of showing it",
    )

    subparser = add_command("run", _run, date_range_parser)
    subparser.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="job",
        help="one of those that `list` shows",
    )
    subparser.add_argument("data", help="a folder of feeds, or the root of a store")
    subparser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result as a new Parquet table instead of showing it",
    )
    subparser.add_argument(
        "--output-dir",
        help="where the job keeps its models, side tables or stream state",
    )

    add_command("list", _list)
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("loanloom").getOrCreate()


def _open_feeds_and_store(arguments: argparse.Namespace) -> tuple[Feeds, Store]:
    spark = _get_spark_session()
    feeds = Feeds(
        spark,
        arguments.feeds,
        dict(arguments.source),
        arguments.line_by_line,
        arguments.keep_origin,
    )
    return feeds, Store(spark, arguments.store)


def _rules(arguments: argparse.Namespace, store: Store) -> CleaningRules:
    if arguments.repair is None:
        return get_stored_rules(store)
    return REPAIRED_RULES if arguments.repair else STANDARD_RULES


def _resolve_snapshots(arguments: argparse.Namespace, store: Store) -> Snapshots:
    """Return the requested snapshot range, falling back to the store's snapshots and then to the defaults."""
    fallback_snapshots = store.snapshots() or DEFAULT_SNAPSHOTS
    if arguments.start or arguments.end:
        return month_starts(
            arguments.start or fallback_snapshots[0],
            arguments.end or fallback_snapshots[-1],
        )
    return fallback_snapshots


def _show_by_month(partitions_df: DataFrame, column: str) -> None:
    report_df = partitions_df.selectExpr(
        "snapshot_date", "concat(layer, ' ', table_name) AS stored", column
    )
    report_df.groupBy("snapshot_date").pivot("stored").agg(F.first(column)).orderBy(
        "snapshot_date"
    ).show(_MAX_SHOW_ROWS)


def _show_line_counts(store: Store) -> None:
    if store.folder.exists("quarantine"):
        line_counts(store).orderBy("table_name", "status").show(_MAX_SHOW_ROWS)


def _show_or_save(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.parquet(path)
    else:
        df.show()


def _backfill(arguments: argparse.Namespace) -> None:
    """Build bronze, silver and gold for a range of months."""
    feeds, store = _open_feeds_and_store(arguments)
    snapshots = _resolve_snapshots(arguments, store)
    options = {
        "resume": arguments.resume,
        "months_per_write": arguments.months_per_write,
    }
    rebuild_snapshots(
        store, feeds.deliveries(), snapshots, rules=_rules(arguments, store), **options
    )
    _show_by_month(row_counts(store, snapshots), "row_count")
    _show_line_counts(store)


def _add_month(arguments: argparse.Namespace) -> None:
    """Add or rebuild one snapshot without modifying the others."""
    feeds, store = _open_feeds_and_store(arguments)
    _show_by_month(
        run_month(feeds, store, arguments.snapshot, rules=_rules(arguments, store)),
        "row_count",
    )
    _show_line_counts(store)


def _refresh(arguments: argparse.Namespace) -> None:
    """Rebuild snapshots whose source data or cleaning rules have changed, then republish."""
    feeds, store = _open_feeds_and_store(arguments)
    refreshed_by_feed = refresh(
        store,
        feeds.deliveries(),
        _resolve_snapshots(arguments, store),
        _rules(arguments, store),
    )
    for feed, snapshots in refreshed_by_feed.items():
        print(f"{feed.name}: re-ran", format_snapshots(snapshots) or "nothing")
    if publish.FINAL_FEATURES not in publish.list_published_sets(store):
        publish.publish_features(store)
    _show_line_counts(store)


def _rerun_late(arguments: argparse.Namespace) -> None:
    """Rebuild snapshots that have late-arriving loan records."""
    feeds, store = _open_feeds_and_store(arguments)
    rebuilt_snapshots = rerun_late_snapshots(
        store,
        feeds.delivery(LOANS),
        feeds.resends(),
        _resolve_snapshots(arguments, store),
    )
    print("re-ran", format_snapshots(rebuilt_snapshots) or "nothing")


def _import(arguments: argparse.Namespace) -> None:
    """Import a datamart of monthly files named by date, and build any missing silver and gold snapshots."""
    store = Store(_get_spark_session(), arguments.store)
    folders = (
        get_default_folders(arguments.datamart) if arguments.datamart else {}
    ) | dict(arguments.folder)
    import_datamart(store, folders, _rules(arguments, store)).show(
        _MAX_SHOW_ROWS, truncate=False
    )


def _status(arguments: argparse.Namespace) -> None:
    """Show unfinished runs, the state of each partition, and CSV line counts by status."""
    store = Store(_get_spark_session(), arguments.store)
    for run in store.runs.open():
        print(
            f"run {run.number} ({run.kind}) has not ended: {format_snapshots(run.snapshots)}"
        )
    _show_by_month(slice_states(store), "state")
    _show_line_counts(store)


def _abandon(arguments: argparse.Namespace) -> None:
    """Abandon a stopped run, keeping its completed partitions and clearing partially written ones."""
    for (layer, name), snapshots in abandon(
        Store(_get_spark_session(), arguments.store), arguments.run
    ).items():
        print(f"{layer} {name}: emptied {format_snapshots(snapshots)}")
    _status(arguments)


def _audit(arguments: argparse.Namespace) -> None:
    """Check that each stored partition is consistent with its upstream layer. Exit with status 1 on failure."""
    audit = audit_store(Store(_get_spark_session(), arguments.store))
    if not audit.is_sound:
        audit.slices.filter("needs_rerun").show(_MAX_SHOW_ROWS)
        for (layer, name, snapshot), finding in sorted(audit.findings.items()):
            print(f"{layer} {name} {snapshot}: {finding}")
        raise SystemExit(1)
    print("the store is sound")


def _publish(arguments: argparse.Namespace) -> None:
    """Publish the selected columns from all gold snapshots."""
    publish.publish_features(
        Store(_get_spark_session(), arguments.store), arguments.columns, arguments.name
    ).show()


def _prune(arguments: argparse.Namespace) -> None:
    """Publish the gold table without its sparse (mostly null) columns."""
    store = Store(_get_spark_session(), arguments.store)
    pruned_df, retained_columns_df = publish.publish_dense_features(
        store, arguments.sparse_above, arguments.name
    )
    retained_columns_df.show(1000, truncate=False)
    pruned_df.show()


def _inspect(arguments: argparse.Namespace) -> None:
    """Count, profile and preview the full gold table, with and without its sparse columns."""
    inspection = inspect_store(
        Store(_get_spark_session(), arguments.store), arguments.sparse_above
    )
    print(f"{inspection.total_rows} rows in {inspection.total_snapshots} snapshots")
    if inspection.left_out:
        print("left out as unfinished:", format_snapshots(inspection.left_out))
    inspection.gold.show()
    inspection.profile().show(len(inspection.null_ratios), truncate=False)
    print(f"{len(inspection.pruned.columns)} columns remain")
    inspection.pruned.show()


def _purge(arguments: argparse.Namespace) -> None:
    """Delete customers not seen since the cutoff from every table in the store."""
    report_df = purge_expired(
        Store(_get_spark_session(), arguments.store), arguments.cutoff
    )
    report_df.groupBy("layer", "table_name").sum("rows_before", "rows_after").orderBy(
        "layer", "table_name"
    ).show()


def _as_known(arguments: argparse.Namespace) -> None:
    """Reconstruct the loan book as of a given time from its version history."""
    _show_or_save(
        LoanVersions(_get_spark_session(), arguments.versions).book_as_known(
            arguments.moment
        ),
        arguments.save,
    )


def _run(arguments: argparse.Namespace) -> None:
    """Run a report, feature table, model or stream by name."""
    job = discover_jobs()[arguments.job]
    options = {"output_dir": arguments.output_dir}
    if arguments.start or arguments.end:
        options["snapshots"] = _resolve_snapshots(
            arguments, Store(_get_spark_session(), arguments.data)
        )
        if not options["snapshots"]:
            raise SystemExit("loanloom: --start lies after --end")
    elif Store.lies_in(_get_spark_session(), arguments.data):
        options["snapshots"] = Store(_get_spark_session(), arguments.data).committed()
    job_kwargs = {
        name: value
        for name, value in options.items()
        if name in inspect.signature(job).parameters
    }
    _show_or_save(
        job(_get_spark_session(), arguments.data, **job_kwargs), arguments.save
    )


def _list(_arguments: argparse.Namespace) -> None:
    """List the jobs available to `run`."""
    for name, job in discover_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("loanloom").setLevel(logging.INFO)
    with temporary_checkpoints():
        arguments.action(arguments)
