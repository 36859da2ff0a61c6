"""Read-only reconciliation of silver against bronze and gold against silver, using only the stored rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from loanloom.layers.gold import build_feature_store_from_stored
from loanloom.layers.silver import CleaningRules, clean
from loanloom.operators.frames import aggregate, create_literal_df, union_all
from loanloom.plans.backfill import get_stored_rules
from loanloom.plans.recovery import known_snapshots
from loanloom.schemas import FEEDS, SLICE_SCHEMA, Feed
from loanloom.snapshots import Snapshots, in_snapshots
from loanloom.sources.store import Store, TableKey
from loanloom.workspace import run_concurrently

_GOLD_KEY = ("gold", "feature_store")


class SliceDiff(NamedTuple):
    """Row counts for a slice, including duplicates. Missing rows are expected but not stored; surplus, the reverse."""

    stored_rows: int = 0
    expected_rows: int = 0
    missing_rows: int = 0
    surplus_rows: int = 0


@dataclass(frozen=True)
class AuditResult:
    """The result of a store audit.

    ``slices`` holds the ``SliceDiff`` counts and a ``needs_rerun`` flag for each silver and gold slice. ``findings``
    maps each failing slice, including bronze, to the reason: a row mismatch in it or upstream, or a state other than
    finished.
    """

    slices: DataFrame
    findings: dict[tuple[str, str, date], str]

    @property
    def is_sound(self) -> bool:
        return not self.findings


def audit_store(store: Store) -> AuditResult:
    """Recompute every silver and gold slice from its stored upstream layer and compare it with the stored rows.

    The audit reads the data instead of trusting commit markers, so it detects missing, duplicated, modified and
    unreadable files. Each silver slice is checked using the cleaning rules it was written with. A gold slice also
    needs a re-run if any of its silver inputs does.
    """
    snapshots = known_snapshots(store)
    tables = store.tables()
    silver = {feed: store.silver[feed].read_as_found() for feed in FEEDS}
    table_pairs = {
        ("silver", feed.name): (silver[feed], _expected_silver(store, feed, snapshots))
        for feed in FEEDS
    }
    table_pairs[_GOLD_KEY] = (
        store.gold.read_as_found(),
        build_feature_store_from_stored(silver),
    )

    def diff_table(key: TableKey) -> dict[date, SliceDiff]:
        # Gold is small and expensive to recompute, so an initial checksum pass would cost more than it saves.
        return (match_rows if key == _GOLD_KEY else compare_rows)(
            *table_pairs[key], list(tables[key].schema)
        )

    diffs_by_table = dict(
        zip(table_pairs, run_concurrently(store.spark, diff_table, table_pairs))
    )
    mismatches = {
        key: {
            day for day, diff in diffs.items() if diff.missing_rows or diff.surplus_rows
        }
        for key, diffs in diffs_by_table.items()
    }
    findings = {
        (*_GOLD_KEY, day): "its silver differs"
        for days in mismatches.values()
        for day in days
    }
    findings |= {
        (*key, day): "rows differ" for key, days in mismatches.items() for day in days
    }
    rows = [
        (*key, day, *diffs.get(day, SliceDiff()), (*key, day) in findings)
        for key, diffs in diffs_by_table.items()
        for day in snapshots
    ]
    for key, table in tables.items():
        findings |= {
            (*key, day): state
            for day, state in table.states(snapshots).items()
            if state != "finished"
        }
    schema = {
        **SLICE_SCHEMA,
        **dict.fromkeys(SliceDiff._fields, "bigint"),
        "needs_rerun": "boolean",
    }
    return AuditResult(create_literal_df(store.spark, rows, schema), findings)


def compare_rows(
    stored: DataFrame, expected: DataFrame, columns: Sequence[str]
) -> dict[date, SliceDiff]:
    """Compute a null-safe diff of two tables on ``columns``, for each snapshot present in either.

    The first pass sums 64-bit row hashes into a checksum, which verifies matching months without shuffling their rows.
    Only months with a checksum mismatch are then compared row by row.
    """
    measures = {
        "stored": "count_if(_side = 1)",
        "expected": "count_if(_side = -1)",
        "differs": "sum(_side * CAST(_high AS decimal(20, 0))) != 0",
    }
    summaries = aggregate(
        _hash_rows_for_diff(stored, expected, columns), ["snapshot_date"], measures
    ).collect()
    diffs = {
        row.snapshot_date: SliceDiff(row.stored, row.expected) for row in summaries
    }
    mismatches = [row.snapshot_date for row in summaries if row.differs]
    if mismatches:
        diffs |= match_rows(
            stored.filter(in_snapshots(mismatches)),
            expected.filter(in_snapshots(mismatches)),
            columns,
        )
    return diffs


def match_rows(
    stored: DataFrame, expected: DataFrame, columns: Sequence[str]
) -> dict[date, SliceDiff]:
    """Compute the same diff as ``compare_rows`` in one pass, comparing each row's occurrence counts in every month.

    Rows are shuffled as 128-bit hashes, so neither shuffle size nor task memory grows with the width of the table.
    """
    count_exprs = {
        "_stored": "count_if(_side = 1)",
        "_expected": "count_if(_side = -1)",
    }
    per_hash = aggregate(
        _hash_rows_for_diff(stored, expected, columns),
        ["snapshot_date", "_high", "_low"],
        count_exprs,
    )
    measures = {
        "stored_rows": "sum(_stored)",
        "expected_rows": "sum(_expected)",
        "missing_rows": "sum(greatest(_expected - _stored, 0))",
        "surplus_rows": "sum(greatest(_stored - _expected, 0))",
    }
    return {
        day: SliceDiff(*counts)
        for day, *counts in aggregate(per_hash, ["snapshot_date"], measures).collect()
    }


def _hash_rows_for_diff(
    stored: DataFrame, expected: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each row's snapshot date, two differently seeded hashes and ``_side`` (1 for stored, -1 for expected)."""
    df = union_all(
        rows.selectExpr(*columns, f"{side} AS _side")
        for side, rows in ((1, stored), (-1, expected))
    )
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    inputs = ", ".join([*columns, *(f"isnull({name})" for name in columns)])
    return df.selectExpr(
        "snapshot_date",
        f"xxhash64({inputs}) AS _high",
        f"xxhash64(1, {inputs}) AS _low",
        "_side",
    )


def _expected_silver(store: Store, feed: Feed, snapshots: Snapshots) -> DataFrame:
    """Recompute silver from bronze using each slice's recorded rules, or the store's rules for missing slices."""
    default_rules = CleaningRules(**get_stored_rules(store).of(feed))
    slices = store.silver[feed].slices()
    days_by_rules: dict[CleaningRules, list[date]] = defaultdict(
        list, {default_rules: []}
    )
    for day in snapshots:
        days_by_rules[
            CleaningRules(**slices[day].rules) if day in slices else default_rules
        ].append(day)
    return union_all(
        clean(feed, store.bronze[feed].read_as_found(days), rules)
        for rules, days in days_by_rules.items()
    )
