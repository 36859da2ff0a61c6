"""Read-only row counts, null profiling and sparse column pruning for a gold store, given only its location."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from loanloom.operators.frames import aggregate, create_literal_df, union_all
from loanloom.plans.publish import MAX_NULL_RATIO, first_rows, count_nulls
from loanloom.schemas import SLICE_SCHEMA, quoted
from loanloom.sources.store import Store

_PROFILE_SCHEMA = {
    "column_name": "string",
    "null_ratio": "double",
    "is_kept": "boolean",
}


@dataclass(frozen=True)
class InspectionResult:
    """Gold table profile. ``null_ratios`` covers every column, and ``pruned`` is ``gold`` without its sparse columns.

    ``left_out`` lists the snapshots that a run has started adding but not yet committed.
    """

    gold: DataFrame
    pruned: DataFrame
    total_rows: int
    total_snapshots: int
    null_ratios: dict[str, float | None]
    left_out: list[date]

    def profile(self) -> DataFrame:
        rows = [
            (name, ratio, name in self.pruned.columns)
            for name, ratio in self.null_ratios.items()
        ]
        return create_literal_df(self.gold.sparkSession, rows, _PROFILE_SCHEMA)

    def pruned_cells(self, num_rows: int = 20) -> DataFrame:
        """Unpivot the first rows of the pruned table to one row per cell, so the schema is independent of the data."""
        numeric_columns = {
            name
            for name, dtype in self.pruned.dtypes
            if dtype in ("int", "bigint", "float", "double")
        }
        cell_structs = ", ".join(
            f"named_struct('column_position', {position},"
            f" 'number_value', double({f'shown.{quoted(name)}' if name in numeric_columns else 'NULL'}),"
            f" 'text_value', string({'NULL' if name in numeric_columns else f'shown.{quoted(name)}'}))"
            for position, name in enumerate(self.pruned.columns, start=1)
        )
        column_stats_df = create_literal_df(
            self.gold.sparkSession,
            [
                (position, name, self.null_ratios[name])
                for position, name in enumerate(self.pruned.columns, start=1)
            ],
            {"column_position": "int", "column_name": "string", "null_ratio": "double"},
        )
        unpivoted_df = first_rows(self.pruned, num_rows).selectExpr(
            "row_position", f"inline(array({cell_structs}))"
        )
        return unpivoted_df.join(column_stats_df, "column_position").selectExpr(
            "row_position",
            "column_name",
            "column_position",
            "number_value",
            "text_value",
            "null_ratio",
            f"{self.total_rows}L AS total_rows",
            f"{self.total_snapshots} AS total_snapshots",
        )


def inspect_store(
    store: Store, sparse_above: float = MAX_NULL_RATIO
) -> InspectionResult:
    """Profile the committed gold snapshots in one pass, even if a run adding others is active or was interrupted.

    Raises if a previously committed snapshot can no longer be read in full.
    """
    snapshots = store.committed()
    gold_df = store.gold.read(snapshots)
    null_counts = count_nulls(gold_df)
    return InspectionResult(
        gold=gold_df,
        pruned=gold_df.selectExpr(*map(quoted, null_counts.dense(sparse_above))),
        total_rows=null_counts.rows,
        total_snapshots=sum(
            partition.rows > 0 for partition in store.gold.slices(snapshots).values()
        ),
        null_ratios={name: null_counts.ratio(name) for name in gold_df.columns},
        left_out=[
            snapshot for snapshot in store.snapshots() if snapshot not in snapshots
        ],
    )


def profile_slices(store: Store) -> DataFrame:
    """Scan all nine tables and return ``row_count`` and ``null_cells`` (declared columns) per non-empty partition."""
    row_nulls_df = union_all(
        table.read().selectExpr(
            f"'{layer}' AS layer",
            f"'{name}' AS table_name",
            "snapshot_date",
            f"{' + '.join(f'int(isnull({column}))' for column in table.schema)} AS null_cells",
        )
        for (layer, name), table in store.tables().items()
    )
    return aggregate(
        row_nulls_df,
        list(SLICE_SCHEMA),
        {"row_count": "count(*)", "null_cells": "sum(null_cells)"},
    )
