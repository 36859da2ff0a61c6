"""Snapshot date utilities. A snapshot is the first day of a month, and tables are overwritten per snapshot."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from datetime import date

Snapshots = Sequence[date]


def parse_day(day: date | str) -> date:
    """Parse a date or a ``yyyy-MM-dd`` string, raising ``ValueError`` for anything else."""
    if isinstance(day, date):
        return date(day.year, day.month, day.day)
    if not isinstance(day, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day):
        raise ValueError(f"expected a date as yyyy-MM-dd, got {day!r}")
    return date.fromisoformat(day)


def parse_snapshot(day: date | str) -> date:
    """Parse a snapshot date, raising ``ValueError`` unless it is the first day of a month."""
    snapshot = parse_day(day)
    if snapshot.day != 1:
        raise ValueError(f"a snapshot is the first day of a month, got {snapshot}")
    return snapshot


def month_starts(start: date | str, end: date | str) -> tuple[date, ...]:
    """Return the snapshots from the month of ``start`` through the month of ``end``; empty if the months are reversed."""
    first_month, last_month = (
        day.year * 12 + day.month - 1 for day in map(parse_day, (start, end))
    )
    return tuple(
        date(month // 12, month % 12 + 1, 1)
        for month in range(first_month, last_month + 1)
    )


def month_after(snapshot: date) -> date:
    return date(snapshot.year + snapshot.month // 12, snapshot.month % 12 + 1, 1)


def format_snapshots(snapshots: Iterable[date]) -> str:
    return ", ".join(map(str, sorted(snapshots)))


def date_literal(day: date) -> str:
    return f"DATE '{day.isoformat()}'"


def in_snapshots(snapshots: Iterable[date], column: str = "snapshot_date") -> str:
    """Build a SQL predicate that matches rows in the given snapshots."""
    date_literals = ", ".join(map(date_literal, sorted(set(snapshots))))
    return f"{column} IN ({date_literals})" if date_literals else "false"


DEFAULT_SNAPSHOTS = month_starts("2023-01-01", "2024-12-01")
