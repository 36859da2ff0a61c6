"""Purge customers not seen since a cutoff date from every table in a store, without rereading the feeds.

Bronze is overwritten in place, so the retained rows are first staged inside the store and the plan is recorded in the
run log. The store rejects other work until that run ends, so an interrupted purge can always resume from staging.
Silver and gold, including imputed ages, are rebuilt from bronze.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from loanloom.operators.frames import (
    aggregate,
    create_empty_df,
    create_literal_df,
    union_all,
)
from loanloom.operators.joins import anti_join_keys
from loanloom.plans import publish
from loanloom.plans.backfill import (
    build_gold_snapshots,
    refine,
    row_counts,
    get_stored_rules,
)
from loanloom.schemas import ATTRIBUTES, CUSTOMER_MONTH_KEY, FEEDS, SLICE_SCHEMA, Feed
from loanloom.snapshots import date_literal, parse_day
from loanloom.sources.run_log import PURGE
from loanloom.sources.snapshot_table import SnapshotTable
from loanloom.sources.store import Store, TableKey
from loanloom.workspace import checkpoint, run_concurrently, releasing_checkpoints

_GOLD_KEY = ("gold", "feature_store")
# A purge plan has one row per table partition, with the snapshot date serialized as a string.
_PLAN_SCHEMA = {**SLICE_SCHEMA, "rows_before": "bigint", "erased_customers": "bigint"}


@releasing_checkpoints
def purge_expired(store: Store, cutoff: date | str) -> DataFrame:
    """Delete all rows for customers with no bronze record on or after ``cutoff``. Rows with a null id are retained.

    Returns row counts before and after, the number of purged customers, and the resulting mean age, per table and
    snapshot. Snapshots without expired customers are not rewritten. Published feature sets are refreshed and their
    previous editions truncated. The raw text of quarantined lines is erased.

    An interrupted purge is completed first, and the report covers both purges. Any other incomplete run must be
    resumed or abandoned beforehand.
    """
    cutoff = parse_day(cutoff)
    pending_purges = [run for run in store.runs.open() if run.kind == PURGE]
    if pending_purges:
        _apply_purge(store, pending_purges[-1].number, pending_purges[-1].plan)
    else:
        store.require_finished()

    plan = _stage_purge(store, cutoff)
    affected_snapshots = _get_affected_snapshots(
        plan, *store.tables(), *_get_source_tables(store)
    )
    if affected_snapshots:
        _apply_purge(
            store, store.runs.start(PURGE, affected_snapshots, plan=plan), plan
        )
    _erase_copies(store)
    for run in store.runs.open():
        if run.kind == PURGE:
            store.runs.end(run.number, "finished")
    return _build_purge_report(
        store, [row for run in pending_purges for row in run.plan] + plan
    )


def _build_purge_report(store: Store, plan_rows: list) -> DataFrame:
    purge_counts_df = aggregate(
        create_literal_df(
            store.spark,
            [
                (layer, name, parse_day(day), *rest)
                for layer, name, day, *rest in plan_rows
            ],
            _PLAN_SCHEMA,
        ),
        list(SLICE_SCHEMA),
        {
            "rows_before": "max(rows_before)",
            "erased_customers": "sum(erased_customers)",
        },
    )
    counts_after_df = row_counts(store).withColumnRenamed("row_count", "rows_after")
    tables_with_age = {
        ("silver", ATTRIBUTES.name): store.silver[ATTRIBUTES],
        _GOLD_KEY: store.gold,
    }
    mean_age_df = aggregate(
        _union_column(tables_with_age, "age"),
        list(SLICE_SCHEMA),
        {"mean_age": "avg(age)"},
    )
    report_df = counts_after_df.join(purge_counts_df, list(SLICE_SCHEMA)).join(
        mean_age_df, list(SLICE_SCHEMA), "left"
    )
    return report_df.select(
        *SLICE_SCHEMA, "rows_before", "rows_after", "erased_customers", "mean_age"
    )


def _union_column(tables: dict[TableKey, SnapshotTable], column: str) -> DataFrame:
    """Union one column across all snapshots of the tables, labeling each value with its layer, table and snapshot."""
    return union_all(
        table.read().selectExpr(
            f"'{layer}' AS layer", f"'{name}' AS table_name", "snapshot_date", column
        )
        for (layer, name), table in tables.items()
    )


def _get_source_tables(store: Store) -> dict[TableKey, SnapshotTable]:
    """Return the bronze and late-arrivals tables, which cannot be rebuilt from other tables in the store."""
    return {
        (layer, feed.name): table
        for layer, tables in (("bronze", store.bronze), ("late", store.late))
        for feed, table in tables.items()
    }


def _get_staging_table(store: Store, key: TableKey) -> SnapshotTable:
    return SnapshotTable(
        store.spark,
        store.folder / f"_purge_stage/{'/'.join(key)}",
        _get_source_tables(store)[key].schema,
    )


def _get_affected_snapshots(plan: list, *keys: TableKey) -> list[date]:
    """Return the snapshots in which any of the given tables has customers to purge."""
    return sorted(
        {
            parse_day(day)
            for *table_key, day, _, expired_count in plan
            if tuple(table_key) in keys and expired_count
        }
    )


def _find_expired_customers(
    store: Store, cutoff: date
) -> tuple[DataFrame, dict[tuple[str, str, date], int]]:
    """Return the expired customer ids and the number of expired customers in each table partition.

    Customer ids are shuffled once, along with their encoded partition ids. Only expired customers are checkpointed.
    """
    tables = store.tables() | _get_source_tables(store)
    source_tables = _get_source_tables(store)
    keys = list(tables)
    occurrences_df = union_all(
        tables[key]
        .read()
        .selectExpr(
            "customer_id",
            f"unix_date(snapshot_date) * {len(keys)} + {index} AS slice",
            f"{key in source_tables} AND snapshot_date >= {date_literal(cutoff)} AS is_current",
        )
        for index, key in enumerate(keys)
    )
    agg_exprs = {"slices": "collect_set(slice)", "is_current": "bool_or(is_current)"}
    customers_df = aggregate(
        occurrences_df.filter("customer_id IS NOT NULL"), ["customer_id"], agg_exprs
    )
    expired_df = checkpoint(customers_df.filter("NOT is_current"))
    counts_df = aggregate(
        expired_df.selectExpr("explode(slices) AS slice"),
        ["slice"],
        {"erased": "count(*)"},
    )
    date_expr = f"date_from_unix_date(int(floor(slice / {len(keys)})))"
    count_rows = counts_df.selectExpr(
        f"pmod(slice, {len(keys)})", date_expr, "erased"
    ).collect()
    return checkpoint(expired_df.select("customer_id")), {
        (*keys[index], day): count for index, day, count in count_rows
    }


def _stage_purge(store: Store, cutoff: date) -> list:
    """Stage the retained rows of each affected source partition and return the plan. Store tables are not modified."""
    tables = store.tables() | _get_source_tables(store)
    expired_df, expired_counts = _find_expired_customers(store, cutoff)
    plan = [
        [*key, day.isoformat(), metadata.rows, expired_counts.get((*key, day), 0)]
        for key, table in tables.items()
        for day, metadata in table.slices().items()
    ]

    def stage_retained_rows(key: TableKey) -> None:
        table = tables[key]
        months = _get_affected_snapshots(plan, key)
        salt_columns = [name for name in table.schema if name not in CUSTOMER_MONTH_KEY]
        _get_staging_table(store, key).replace(
            anti_join_keys(
                table.read(months), expired_df, ["customer_id"], salt_columns
            ),
            months,
        )

    run_concurrently(
        store.spark,
        stage_retained_rows,
        [
            key
            for key in _get_source_tables(store)
            if _get_affected_snapshots(plan, key)
        ],
    )
    return plan


def _apply_purge(store: Store, run: int, plan: list) -> None:
    """Overwrite the partitions affected by the plan, skipping those whose commit marker is already from this run."""
    rules = get_stored_rules(store)
    tables = store.tables() | _get_source_tables(store)

    def get_pending_snapshots(key: TableKey, *upstream_keys: TableKey) -> list[date]:
        completed = {
            day for day, metadata in tables[key].slices().items() if metadata.run == run
        }
        return sorted(
            set(_get_affected_snapshots(plan, key, *upstream_keys)).intersection(
                tables[key].committed()
            )
            - completed
        )

    def overwrite_from_staging(key: TableKey) -> None:
        months = get_pending_snapshots(key)
        if months:
            tables[key].replace(
                _get_staging_table(store, key).read(months), months, run
            )

    def rebuild_silver(feed: Feed) -> None:
        refine(
            store,
            feed,
            get_pending_snapshots(("silver", feed.name), ("bronze", feed.name)),
            rules,
            run,
        )

    run_concurrently(store.spark, overwrite_from_staging, _get_source_tables(store))
    run_concurrently(store.spark, rebuild_silver, FEEDS)
    build_gold_snapshots(store, get_pending_snapshots(_GOLD_KEY, *store.tables()), run)


def _erase_copies(store: Store) -> None:
    """Remove residual copies of rows from published feature sets, quarantine and purge staging."""
    publish.renew_outdated(store)
    for editions in publish.list_published_sets(store).values():
        editions.empty_previous()
    for quarantine in store.quarantine.values():
        quarantine.erase_text()
    for key in _get_source_tables(store):
        staging_table = _get_staging_table(store, key)
        partitions = staging_table.slices()
        snapshots_to_clear = [
            day
            for day in staging_table.snapshots()
            if day not in partitions or partitions[day].rows
        ]
        staging_table.replace(
            create_empty_df(store.spark, staging_table.schema), snapshots_to_clear
        )
