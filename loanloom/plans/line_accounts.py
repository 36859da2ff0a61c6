"""Line-level ingestion audit reports for CSV feeds, computed from the store alone."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanloom.operators.frames import aggregate, union_all
from loanloom.operators.joins import lookup_join
from loanloom.schemas import CUSTOMER_MONTH_KEY, Feed
from loanloom.sources.quarantine import LOADED
from loanloom.sources.store import Store


def line_counts(store: Store) -> DataFrame:
    """Count total, short and long lines per feed and ``status``. The result contains no personal data."""
    audit_df = union_all(
        quarantine.account().selectExpr(
            f"'{feed.name}' AS table_name", "status", "shape", "lines"
        )
        for feed, quarantine in store.quarantine.items()
    )
    ragged_count_exprs = {
        f"{shape}_lines": f"sum(IF(shape = '{shape}', lines, 0))"
        for shape in ("short", "long")
    }
    return aggregate(
        audit_df,
        ["table_name", "status"],
        {"lines": "sum(lines)", **ragged_count_exprs},
    )


def trace_lines(store: Store, feed: Feed) -> DataFrame:
    """Return the ``status``, silver values and ``in_gold`` flag for each line of a feed ingested with ``keep_origin``.

    ``in_gold`` is true if the line was loaded and its customer and snapshot exist in gold, even via another line.
    """
    silver_columns = [
        "snapshot_date",
        *(name for name in feed.silver if name != "snapshot_date"),
    ]
    loaded_df = (
        store.silver[feed]
        .read()
        .selectExpr(
            "source_file AS file_name",
            "bigint(source_line) AS line_no",
            f"'{LOADED}' AS status",
            *silver_columns,
        )
    )
    gold_keys_df = store.read_gold().selectExpr(*CUSTOMER_MONTH_KEY, "true AS in_gold")
    not_loaded_df = (
        store.quarantine[feed]
        .account()
        .filter("line_no IS NOT NULL")
        .select("file_name", "line_no", "status")
    )
    lineage_df = union_all(
        [
            lookup_join(
                loaded_df, gold_keys_df, CUSTOMER_MONTH_KEY, ["file_name", "line_no"]
            ),
            not_loaded_df,
        ]
    )
    return lineage_df.fillna(False, ["in_gold"])
