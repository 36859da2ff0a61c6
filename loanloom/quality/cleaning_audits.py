"""Monthly audits of how the cleaning rules affect the data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanloom.functions.parsing import parse_as_type
from loanloom.layers.silver import (
    STANDARD_RULES,
    CleaningRules,
    clean_attribute_rows,
    clean_financials,
)
from loanloom.operators.frames import (
    aggregate,
    fill_missing_snapshots,
    melt,
    with_columns,
)
from loanloom.schemas import FINANCIALS
from loanloom.snapshots import Snapshots

# Financial columns with cleaning rules beyond a type cast.
CLEANED_FINANCIALS = (
    "annual_income",
    "num_of_loan",
    "num_bank_accounts",
    "type_of_loan",
    "delay_from_due_date",
    "num_of_delayed_payment",
    "changed_credit_limit",
    "credit_mix",
    "outstanding_debt",
    "amount_invested_monthly",
    "payment_behaviour",
)

_EFFECTS = ("still_null", "recovered", "discarded", "altered", "unchanged")


def cleaning_impact(
    bronze_df: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Compare cleaned financials with their cast-only values and count each effect per snapshot and column.

    The cast-only values are carried through cleaning as extra columns, so no row key or join is needed.
    """
    cast_exprs = {
        f"plain_{name}": parse_as_type(name, FINANCIALS.types[name])
        for name in CLEANED_FINANCIALS
    }
    effect_exprs = {name: f"""
            CASE WHEN plain_{name} IS NULL THEN IF({name} IS NULL, 'still_null', 'recovered')
                 WHEN {name} IS NULL THEN 'discarded'
                 WHEN {name} != plain_{name} THEN 'altered'
                 ELSE 'unchanged' END""" for name in CLEANED_FINANCIALS}
    effects_df = with_columns(
        clean_financials(with_columns(bronze_df, cast_exprs), rules), effect_exprs
    )
    return aggregate(
        melt(effects_df, ["snapshot_date"], CLEANED_FINANCIALS, "string"),
        ["snapshot_date", "column_name"],
        {effect: f"count_if(value = '{effect}')" for effect in _EFFECTS},
    )


def age_imputation(bronze_df: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Report imputed age counts by reason, the imputation mean and the mean of valid ages per attributes snapshot.

    The imputation mean includes outliers, so it can fall outside the valid range and be flagged ``implausible``.
    """
    count_exprs = {
        "row_count": "count(*)",
        "unreadable_ages": "count_if(age_for_mean IS NULL)",
        "out_of_range_ages": "count_if(age_for_mean IS NOT NULL AND age IS NULL)",
        "imputed_rows": "count_if(age IS NULL)",
    }
    mean_exprs = {"raw_mean": "avg(age_for_mean)", "kept_mean": "avg(age)"}
    monthly_df = aggregate(
        clean_attribute_rows(bronze_df), ["snapshot_date"], count_exprs | mean_exprs
    )
    is_implausible = f"(raw_mean NOT BETWEEN 0 AND {STANDARD_RULES.max_age}) IS TRUE"
    return with_columns(
        fill_missing_snapshots(monthly_df, snapshots, list(count_exprs)),
        {"implausible": is_implausible},
    )
