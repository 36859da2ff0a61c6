"""Detect snapshots whose feed has changed since ingestion, and reprocess only those."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from loanloom.layers.silver import STANDARD_RULES, CleaningRules
from loanloom.operators.frames import aggregate, fill_missing_snapshots, union_all
from loanloom.plans import publish
from loanloom.plans.backfill import (
    quarantine_and_count_lines,
    delivered_rows,
    rebuild_snapshots,
    require_same_rules,
)
from loanloom.schemas import Feed, quoted
from loanloom.snapshots import Snapshots, in_snapshots
from loanloom.sources.store import Store
from loanloom.workspace import run_concurrently


def compare_with_feed(
    store: Store, feed: Feed, raw_df: DataFrame, snapshots: Snapshots
) -> DataFrame:
    """Return row counts per snapshot for bronze and the current feed, and flag stale or incomplete bronze partitions.

    The feed side includes late-arriving rows already in the store. Rows are compared on all columns, declared or not,
    matched by name; a column missing from one side is treated as null. The checksum is a sum of 64-bit row hashes, so
    it is order-independent, accounts for duplicates and avoids shuffling rows.
    """
    table = store.bronze[feed]
    incomplete_snapshots = table.unsound(snapshots)
    sides = {
        1: table.read([day for day in snapshots if day not in incomplete_snapshots]),
        -1: delivered_rows(store, feed, raw_df, snapshots),
    }
    combined_df = union_all(
        df.selectExpr(f"{side} AS _side", "*") for side, df in sides.items()
    )
    # xxhash64 skips nulls, so replace them with the empty string, which never occurs in bronze.
    hash_inputs = ", ".join(
        f"coalesce({quoted(name)}, '')"
        for name in combined_df.columns[1:]
        if name != "snapshot_date"
    )
    agg_exprs = {
        "stored_rows": "count_if(_side = 1)",
        "delivered_rows": "count_if(_side = -1)",
        "differs": f"sum(_side * CAST(xxhash64({hash_inputs}) AS decimal(20, 0))) != 0",
    }
    monthly_df = fill_missing_snapshots(
        aggregate(combined_df, ["snapshot_date"], agg_exprs),
        snapshots,
        list(agg_exprs)[:2],
    )
    is_stale_expr = (
        f"differs IS TRUE OR {in_snapshots(incomplete_snapshots)} AS is_stale"
    )
    return monthly_df.selectExpr(
        "snapshot_date", "stored_rows", "delivered_rows", is_stale_expr
    )


def compare_with_feeds(
    store: Store, raw_feeds: Mapping[Feed, DataFrame], snapshots: Snapshots
) -> DataFrame:
    """Run ``compare_with_feed`` on each feed and union the results, labeled by ``table_name``."""
    return union_all(
        compare_with_feed(store, feed, raw_df, snapshots).selectExpr(
            f"'{feed.name}' AS table_name", "*"
        )
        for feed, raw_df in raw_feeds.items()
    )


def refresh(
    store: Store,
    raw_feeds: Mapping[Feed, DataFrame],
    snapshots: Snapshots,
    rules: CleaningRules = STANDARD_RULES,
) -> dict[Feed, list[date]]:
    """Reprocess each feed's stale snapshots, rebuild gold for them, and return the stale snapshots per feed.

    Silver partitions cleaned under different rules are also rebuilt from the existing bronze data. Outdated feature
    sets are then republished. If interrupted, run this again to complete the refresh.
    """
    store.require_no_purge()
    require_same_rules(store, raw_feeds, snapshots, rules)

    def find_stale_snapshots(feed: Feed) -> list[date]:
        comparison_df = compare_with_feed(store, feed, raw_feeds[feed], snapshots)
        stale_snapshots = sorted(
            row.snapshot_date for row in comparison_df.filter("is_stale").collect()
        )
        if not stale_snapshots:
            quarantine_and_count_lines(store, feed, raw_feeds[feed], snapshots)
        return stale_snapshots

    stale_by_feed = dict(
        zip(raw_feeds, run_concurrently(store.spark, find_stale_snapshots, raw_feeds))
    )
    for feed, months in stale_by_feed.items():
        store.bronze[feed].begin(months)
    rebuild_snapshots(store, raw_feeds, snapshots, rules=rules, resume=True)
    if publish.find_stale_sets(store):
        store.require_finished()
        publish.renew_outdated(store)
    return stale_by_feed
