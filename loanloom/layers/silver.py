"""Silver layer: typed, cleaned and enriched bronze data. No rows are dropped, and undeclared columns pass through."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.arithmetic import month_number, ratio
from loanloom.functions.cleaning import (
    floor_at_zero,
    keep_chars,
    null_if_matches,
    null_outside,
    remove,
)
from loanloom.functions.parsing import as_int, as_months, parse_as_type
from loanloom.operators.frames import (
    aggregate,
    conform_columns,
    with_columns,
    with_columns_wide,
)
from loanloom.schemas import (
    ATTRIBUTES,
    CLICKSTREAM,
    COUNTER_COLUMNS,
    FINANCIALS,
    LOANS,
    Feed,
)


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning thresholds and optional repairs. Repairs are disabled by default because they change published values.

    ``repair_ages`` recovers ages such as ``41_``, rejects negative ones instead of dropping their sign, and imputes
    with the mean of the valid ages instead of a mean that outliers skew far above 100. ``repair_ssns`` requires exactly
    nine digits. ``repair_numbers`` preserves signs and decimal points, whereas default stripping parses ``-3`` as 3 and
    ``2.0`` as 20. ``repair_credit_history`` parses ``9 years 4 months`` into months instead of null.
    """

    max_age: int = 100
    max_annual_income: int = 1_000_000
    max_loans: int = 20
    max_delayed_payments: int = 50
    max_behaviour_length: int = 30
    repair_ages: bool = False
    repair_ssns: bool = False
    repair_numbers: bool = False
    repair_credit_history: bool = False

    def of(self, feed: Feed) -> dict:
        """Return the options that affect a feed's silver output."""
        options = asdict(self)
        attribute_options = {
            name: options.pop(name)
            for name in ("max_age", "repair_ages", "repair_ssns")
        }
        return {ATTRIBUTES: attribute_options, FINANCIALS: options}.get(feed, {})


STANDARD_RULES = CleaningRules()
REPAIRED_RULES = CleaningRules(
    repair_ages=True, repair_ssns=True, repair_numbers=True, repair_credit_history=True
)


def clean(
    feed: Feed, bronze: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Apply the bronze-to-silver transformation for ``feed``."""
    if feed is LOANS:
        return clean_loans(bronze)
    if feed is CLICKSTREAM:
        return clean_clickstream(bronze)
    return {ATTRIBUTES: clean_attributes, FINANCIALS: clean_financials}[feed](
        bronze, rules
    )


def _column_parse_exprs(feed: Feed) -> dict[str, str]:
    """Build SQL expressions that parse a feed's numeric and date columns from strings."""
    return {name: parse_as_type(name, dtype) for name, dtype in feed.parsed.items()}


def clean_loans(bronze: DataFrame) -> DataFrame:
    """Cast the loan columns, fill numeric nulls with 0, and derive the delinquency columns."""
    typed_df = with_columns_wide(
        conform_columns(bronze, LOANS.bronze), _column_parse_exprs(LOANS)
    )
    numeric_columns = [
        name for name, dtype in LOANS.types.items() if dtype in ("int", "float")
    ]
    return add_delinquency(typed_df.fillna(0, numeric_columns))


def add_delinquency(loans_df: DataFrame) -> DataFrame:
    """Derive months on book, missed installments, the first missed payment date, and days past due.

    Missed installments are the overdue amount divided by this month's installment, rounded up. This is undefined when
    nothing is due, so a loan in arrears then has a null ``dpd``.
    """
    missed_expr = (
        f"coalesce(try_cast(ceil({ratio('overdue_amt', 'due_amt')}) AS int), 0)"
    )
    in_date_range = (
        f"installments_missed BETWEEN 1 AND {month_number('snapshot_date')} - 12"
    )
    installments_df = with_columns(
        loans_df, {"mob": "installment_num", "installments_missed": missed_expr}
    )
    first_missed_df = with_columns(
        installments_df,
        {
            "first_missed_date": f"IF({in_date_range}, add_months(snapshot_date, -installments_missed), NULL)"
        },
    )
    dpd_df = with_columns(
        first_missed_df,
        {"dpd": "IF(overdue_amt > 0, datediff(snapshot_date, first_missed_date), 0)"},
    )
    return conform_columns(dpd_df, LOANS.silver)


def clean_clickstream(bronze: DataFrame) -> DataFrame:
    """Cast the counters, clamp negatives to 0, and derive their total and an activity flag.

    The total is null if any counter is null or the sum overflows, in which case the row is marked inactive.
    """
    # This clamp preserves nulls. See ``with_columns_wide`` for why each parse expression is referenced twice.
    clamp_exprs = {
        name: f"greatest({expr}, 0 * {expr})"
        for name, expr in _column_parse_exprs(CLICKSTREAM).items()
    }
    clamped_df = with_columns(conform_columns(bronze, CLICKSTREAM.bronze), clamp_exprs)
    totals_df = with_columns(
        clamped_df,
        {"total_clicks": f"try_cast(0L + {' + '.join(COUNTER_COLUMNS)} AS int)"},
    )
    return conform_columns(
        with_columns(totals_df, {"is_active": "IF(total_clicks > 0, 1, 0)"}),
        CLICKSTREAM.silver,
    )


def clean_attribute_rows(
    bronze: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Apply the row-level attribute cleaning rules.

    ``age`` is null where it needs imputation, and ``age_for_mean`` is the row's contribution to the snapshot mean.
    """
    stripped_df = with_columns(
        conform_columns(bronze, ATTRIBUTES.bronze),
        {
            "age": f"double({as_int(remove('age', '_') if rules.repair_ages else 'age')})",
            "ssn": keep_chars("ssn", "0-9"),
            "occupation": "lower(trim(occupation))",
        },
    )
    valid_age = null_outside(
        "age" if rules.repair_ages else "abs(age)", 0, rules.max_age
    )
    return with_columns(
        stripped_df,
        {
            "age": valid_age,
            "ssn": f"IF(length(ssn) {'= 9' if rules.repair_ssns else '> 0'}, ssn, NULL)",
            "occupation": null_if_matches("occupation", "_+"),
            "age_for_mean": valid_age if rules.repair_ages else "age",
        },
    )


def clean_attributes(
    bronze: DataFrame, rules: CleaningRules = STANDARD_RULES, flag_imputed: bool = False
) -> DataFrame:
    """Clean age, SSN and occupation, and impute missing or invalid ages with the snapshot mean.

    ``flag_imputed`` adds ``age_imputed``. The means are one row per snapshot, so they are broadcast and the attribute
    rows are never shuffled.
    """
    cleaned_df = clean_attribute_rows(bronze, rules)
    mean_age_df = aggregate(
        cleaned_df, ["snapshot_date"], {"mean_age": "avg(age_for_mean)"}
    )
    imputed_df = with_columns(
        cleaned_df.join(F.broadcast(mean_age_df), "snapshot_date", "left"),
        {
            "age": "coalesce(age, mean_age)",
            **({"age_imputed": "age IS NULL"} if flag_imputed else {}),
        },
    )
    return conform_columns(
        imputed_df.drop("age_for_mean", "mean_age"), ATTRIBUTES.silver
    )


def clean_financials(
    bronze: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Strip invalid characters, cast numeric columns, apply range limits, and replace placeholder strings with null."""
    amount_columns = ("annual_income", "outstanding_debt", "amount_invested_monthly")
    if rules.repair_numbers:
        strip_exprs = {
            name: remove(name, "_,$")
            for name in (*amount_columns, "num_of_loan", "num_of_delayed_payment")
        }
    else:
        strip_exprs = {name: keep_chars(name, "0-9.") for name in amount_columns}
        strip_exprs["num_of_loan"] = keep_chars("num_of_loan", "0-9")
    strip_exprs["payment_behaviour"] = keep_chars("payment_behaviour", "A-Za-z0-9 ")

    parse_exprs = _column_parse_exprs(FINANCIALS)
    if rules.repair_credit_history:
        parse_exprs["credit_history_age"] = as_months("credit_history_age")

    validation_exprs = {
        "annual_income": null_outside("annual_income", 0, rules.max_annual_income),
        "outstanding_debt": null_outside("outstanding_debt", 0),
        "amount_invested_monthly": null_outside("amount_invested_monthly", 0),
        "num_of_loan": null_outside("num_of_loan", 0, rules.max_loans),
        "num_of_delayed_payment": null_outside(
            floor_at_zero("num_of_delayed_payment"), 0, rules.max_delayed_payments
        ),
        "num_bank_accounts": floor_at_zero("num_bank_accounts"),
        "delay_from_due_date": floor_at_zero("delay_from_due_date"),
        "changed_credit_limit": floor_at_zero("changed_credit_limit", "float"),
        "type_of_loan": null_if_matches("type_of_loan", " *|_+"),
        "credit_mix": null_if_matches("credit_mix", "_+"),
        "payment_behaviour": null_if_matches(
            "payment_behaviour", f" *|[0-9]+|.{{{rules.max_behaviour_length + 1},}}"
        ),
    }
    stripped_df = with_columns_wide(
        conform_columns(bronze, FINANCIALS.bronze), strip_exprs
    )
    return with_columns(with_columns_wide(stripped_df, parse_exprs), validation_exprs)
