"""Publish feature sets from the full gold table.

Each is a ``BlueGreenTable`` under ``published/<name>``, so the current version stays readable until the next commits.
"""

from __future__ import annotations

import hashlib
import logging
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from loanloom.operators.frames import aggregate, require_columns, create_literal_df
from loanloom.schemas import CUSTOMER_MONTH_KEY, PUBLISHED_FEATURES, quoted
from loanloom.sources.editions import BlueGreenTable
from loanloom.sources.store import Store

log = logging.getLogger(__name__)

FINAL_FEATURES = "final_features"
MAX_NULL_RATIO = 0.7

_DENSE_COLUMNS_SCHEMA = {
    "column_name": "string",
    "column_position": "int",
    "row_count": "bigint",
    "null_count": "bigint",
    "null_ratio": "double",
}


def _get_published_table(store: Store, name: str) -> BlueGreenTable:
    if not re.fullmatch(r"\w+", name):
        raise ValueError(
            f"a feature set is named with letters, digits and underscores, got {name!r}"
        )
    return BlueGreenTable(store.spark, store.folder / f"published/{name}")


def _gold_version(store: Store) -> str:
    return hashlib.sha256(
        repr(sorted(store.gold.slices().items())).encode()
    ).hexdigest()


def _publish_version(
    store: Store, table: BlueGreenTable, columns: Sequence[str]
) -> None:
    version = _gold_version(store)
    gold_df = store.gold.read()
    require_columns(gold_df, columns)
    table.write(gold_df.selectExpr(*map(quoted, columns)), gold_version=version)
    log.info("published %d columns to %s", len(columns), table.folder.path)


def publish_features(
    store: Store,
    columns: Sequence[str] = PUBLISHED_FEATURES,
    name: str = FINAL_FEATURES,
) -> DataFrame:
    """Publish ``columns`` of every gold row as the next version of ``name``, and read it back.

    Raises if any run has left a snapshot unfinished, because the published table would be incomplete or stale.
    """
    table = _get_published_table(store, name)
    store.require_finished()
    _publish_version(store, table, columns)
    return table.read()


def read_published(store: Store, name: str = FINAL_FEATURES) -> DataFrame:
    """Read the latest committed version of a feature set."""
    return _get_published_table(store, name).read()


def list_published_sets(store: Store) -> dict[str, BlueGreenTable]:
    """Return every feature set that has a folder, including those with no committed version."""
    return {
        path.split("/")[1]: BlueGreenTable(store.spark, store.folder / path)
        for path in store.folder.glob("published/*")
    }


def find_stale_sets(store: Store) -> list[BlueGreenTable]:
    """Return the feature sets whose latest version was not built from the current gold partitions."""
    version = _gold_version(store)
    committed_tables = filter(
        BlueGreenTable.latest, list_published_sets(store).values()
    )
    return [
        table
        for table in committed_tables
        if table.latest().get("gold_version") != version
    ]


def renew_outdated(store: Store) -> None:
    """Republish stale feature sets with the same columns. The caller must ensure that gold is up to date."""
    for table in find_stale_sets(store):
        _publish_version(store, table, list(table.latest()["columns"]))


class NullCounts(NamedTuple):
    rows: int
    nulls: dict[str, int]

    def ratio(self, name: str) -> float | None:
        return self.nulls[name] / self.rows if self.rows else None

    def dense(self, sparse_above: float) -> list[str]:
        """Return the columns with a null ratio of at most ``sparse_above``, or all columns for an empty table."""
        if not 0 <= sparse_above <= 1:
            raise ValueError(
                f"the threshold is a share from 0 to 1, got {sparse_above}"
            )
        return [name for name in self.nulls if (self.ratio(name) or 0) <= sparse_above]


def count_nulls(df: DataFrame) -> NullCounts:
    """Count the nulls in every column in a single pass."""
    count_exprs = {
        f"known_{position}": f"count({quoted(name)})"
        for position, name in enumerate(df.columns)
    }
    row_count, *non_null_counts = aggregate(
        df, [], {"row_count": "count(*)", **count_exprs}
    ).first()
    return NullCounts(
        row_count,
        {name: row_count - count for name, count in zip(df.columns, non_null_counts)},
    )


def dense_columns(df: DataFrame, sparse_above: float = MAX_NULL_RATIO) -> list[tuple]:
    """Return (name, new position, rows, nulls, null ratio) per column with a null ratio of at most ``sparse_above``."""
    counts = count_nulls(df)
    retained_columns = enumerate(counts.dense(sparse_above), start=1)
    return [
        (name, position, counts.rows, counts.nulls[name], counts.ratio(name))
        for position, name in retained_columns
    ]


def publish_dense_features(
    store: Store, sparse_above: float = MAX_NULL_RATIO, name: str = "dense_features"
) -> tuple[DataFrame, DataFrame]:
    """Publish gold without its sparse columns. Return the published table and its per-column null statistics."""
    store.require_finished()
    column_stats = dense_columns(store.gold.read(), sparse_above)
    log.info(
        "%d columns remain after dropping those that are over %.0f%% null",
        len(column_stats),
        100 * sparse_above,
    )
    pruned_df = publish_features(store, [stats[0] for stats in column_stats], name)
    return pruned_df, create_literal_df(
        store.spark, column_stats, _DENSE_COLUMNS_SCHEMA
    )


def first_rows(df: DataFrame, rows: int) -> DataFrame:
    """Return the first rows by customer and snapshot, each as a ``shown`` struct with a 1-based ``row_position``."""
    ordered_columns = [
        *CUSTOMER_MONTH_KEY,
        *(name for name in df.columns if name not in CUSTOMER_MONTH_KEY),
    ]
    head_df = (
        df.selectExpr(*map(quoted, ordered_columns))
        .orderBy(*CUSTOMER_MONTH_KEY)
        .limit(rows)
    )
    row_array_df = head_df.selectExpr("sort_array(collect_list(struct(*))) AS listed")
    return row_array_df.selectExpr("posexplode(listed) AS (place, shown)").selectExpr(
        "place + 1 AS row_position", "shown"
    )


def preview(stored: DataFrame, rows: int = 20) -> DataFrame:
    """Return the first rows of a stored table with row numbers and the total row count from the file footers."""
    preview_df = first_rows(stored, rows).withColumn(
        "total_rows", stored.selectExpr("count(*)").scalar()
    )
    return preview_df.selectExpr(
        "row_position",
        "total_rows",
        *(f"shown.{quoted(name)}" for name in stored.columns),
    )
