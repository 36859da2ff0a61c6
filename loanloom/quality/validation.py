"""Row-level validation rules for the gold table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from loanloom.operators.frames import aggregate, create_literal_df
from loanloom.schemas import CUSTOMER_MONTH_KEY
from loanloom.snapshots import Snapshots
from loanloom.workspace import cached

# Maps each rule name to a SQL predicate that is true for rows that violate it.
GOLD_RULES = {
    "loan_id_missing": "loan_id IS NULL",
    "dpd_unknown": "dpd IS NULL",
    "age_range": "age IS NULL OR age < 0 OR age > 100",
    "ssn_length": r"ssn NOT RLIKE r'\A[0-9]{9}\z'",
    "starts_after_snapshot": "loan_start_date > snapshot_date",
    "clicks_incomplete": "total_clicks IS NULL",
}

_REPORT_SCHEMA = {
    "snapshot_date": "date",
    "rule_name": "string",
    "row_count": "bigint",
    "violations": "bigint",
    "passed": "boolean",
}


class PrimaryKeyError(ValueError):
    """Raised when gold has a duplicate or null ``(customer_id, snapshot_date)`` key."""


def validate_gold(
    gold_df: DataFrame,
    snapshots: Snapshots,
    output_dir: str,
    rules: Mapping[str, str] = GOLD_RULES,
) -> DataFrame:
    """Count violations per rule and snapshot, and write each violation's key and rule to ``<output_dir>/violations``.

    A duplicate or null key raises ``PrimaryKeyError`` instead, because every downstream consumer relies on the key.
    """
    flags_df = gold_df.selectExpr(
        *CUSTOMER_MONTH_KEY,
        *(f"({predicate}) IS TRUE AS {rule}" for rule, predicate in rules.items()),
    )
    count_exprs = {
        "row_count": "count(*)",
        "broken_keys": "count_if(copies > 1 OR customer_id IS NULL OR snapshot_date IS NULL)",
        **{rule: f"count_if({rule})" for rule in rules},
    }
    with cached(flags_df) as cached_flags_df:
        per_key_df = aggregate(
            cached_flags_df,
            CUSTOMER_MONTH_KEY,
            {"copies": "count(*)", **{rule: f"max({rule})" for rule in rules}},
        )
        counts_by_snapshot = {
            row.snapshot_date: row.asDict()
            for row in aggregate(per_key_df, ["snapshot_date"], count_exprs).collect()
        }
        invalid_key_counts = {
            str(snapshot): counts["broken_keys"]
            for snapshot, counts in counts_by_snapshot.items()
            if counts["broken_keys"]
        }
        if invalid_key_counts:
            raise PrimaryKeyError(
                f"repeated or null keys per snapshot: {invalid_key_counts}"
            )

        violations_df = cached_flags_df.unpivot(
            list(CUSTOMER_MONTH_KEY), None, "rule_name", "is_broken"
        ).filter("is_broken")
        violations_df.drop("is_broken").write.mode("overwrite").parquet(
            f"{output_dir}/violations"
        )

    report_rows = []
    for snapshot in snapshots:
        counts = counts_by_snapshot.get(snapshot, dict.fromkeys(count_exprs, 0))
        report_rows += [
            (snapshot, rule, counts["row_count"], counts[rule], counts[rule] == 0)
            for rule in rules
        ]
    return create_literal_df(gold_df.sparkSession, report_rows, _REPORT_SCHEMA)
