"""Measure the impact of the corrective cleaning options on gold before enabling them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from loanloom.layers.gold import customer_months
from loanloom.layers.silver import REPAIRED_RULES, STANDARD_RULES, CleaningRules, clean
from loanloom.operators.frames import aggregate
from loanloom.schemas import (
    ATTRIBUTES,
    CLICKSTREAM,
    CUSTOMER_MONTH_KEY,
    FINANCIALS,
    LOANS,
    Feed,
)

# Imputed ages are floating-point means, so their last digits depend on summation order.
_AGE_TOLERANCE = 1e-9


def _change_type_expr(column: str, before: str, after: str) -> str:
    equal_expr = (
        f"abs({before} - {after}) <= {_AGE_TOLERANCE}D"
        if column == "age"
        else f"{before} = {after}"
    )
    return f"""CASE WHEN {before} IS NULL AND {after} IS NULL OR {equal_expr} THEN 'unchanged'
        WHEN {before} IS NULL THEN 'recovered' WHEN {after} IS NULL THEN 'discarded' ELSE 'altered' END AS {column}"""


def repair_impact(
    bronze_tables: Mapping[Feed, DataFrame],
    before_rules: CleaningRules = STANDARD_RULES,
    after_rules: CleaningRules = REPAIRED_RULES,
) -> DataFrame:
    """Count the recovered, discarded and altered gold values per snapshot and attribute or financial column.

    Deduplication runs separately under each rule set and may select different rows, so columns that no rule affects
    can change too. No rule affects loans or clickstream, which only determine the keys in gold and are never parsed.
    """
    join_keys = list(CUSTOMER_MONTH_KEY)
    joined_df = (
        bronze_tables[LOANS]
        .select(*join_keys)
        .distinct()
        .join(bronze_tables[CLICKSTREAM].select(*join_keys).distinct(), join_keys)
    )
    change_exprs = []
    for feed in (ATTRIBUTES, FINANCIALS):
        for suffix, rules in (("before", before_rules), ("after", after_rules)):
            deduplicated_df = customer_months(clean(feed, bronze_tables[feed], rules))
            joined_df = joined_df.join(
                deduplicated_df.selectExpr(
                    *join_keys, f"struct(*) AS {feed.name}_{suffix}"
                ),
                join_keys,
            )
        value_columns = (name for name in feed.silver if name not in join_keys)
        change_exprs += (
            _change_type_expr(
                name, f"{feed.name}_before.{name}", f"{feed.name}_after.{name}"
            )
            for name in value_columns
        )

    changes_df = joined_df.selectExpr("snapshot_date", *change_exprs).unpivot(
        "snapshot_date", None, "column_name", "change"
    )
    count_exprs = {
        change_type: f"count_if(change = '{change_type}')"
        for change_type in ("recovered", "discarded", "altered", "unchanged")
    }
    return aggregate(
        changes_df,
        ["snapshot_date", "column_name"],
        {"row_count": "count(*)", **count_exprs},
    )
