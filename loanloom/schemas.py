"""Declared schemas for the feeds and all derived tables.

A schema is an ordered mapping from column name to Spark SQL type. Nothing is inferred from the data, so a column has
the same type in every month.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

Schema = Mapping[str, str]

CUSTOMER_MONTH_KEY = ("customer_id", "snapshot_date")
LOAN_MONTH_KEY = ("loan_id", "snapshot_date")
COUNTER_COLUMNS = tuple(f"fe_{i}" for i in range(1, 21))


@dataclass(frozen=True, eq=False)
class Feed:
    """A monthly extract from a source system. All its columns arrive as strings."""

    name: str
    delivered_as: str
    entity: str
    types: Schema
    cleaned: Schema

    @property
    def raw(self) -> Schema:
        return dict.fromkeys(self.types, "string")

    @property
    def bronze(self) -> Schema:
        return {**self.raw, "snapshot_date": "date"}

    @property
    def parsed(self) -> Schema:
        """The numeric and date columns that are still strings in bronze."""
        return {
            name: dtype
            for name, dtype in self.types.items()
            if dtype != self.bronze[name]
        }

    @property
    def silver(self) -> Schema:
        return {**self.types, **self.cleaned}


LOANS = Feed(
    name="loans",
    delivered_as="loan_daily",
    entity="loan_id",
    types={
        "loan_id": "string",
        "customer_id": "string",
        "loan_start_date": "date",
        "tenure": "int",
        "installment_num": "int",
        "loan_amt": "float",
        "due_amt": "float",
        "paid_amt": "float",
        "overdue_amt": "float",
        "balance": "float",
        "snapshot_date": "date",
    },
    cleaned={
        "mob": "int",
        "installments_missed": "int",
        "first_missed_date": "date",
        "dpd": "int",
    },
)

CLICKSTREAM = Feed(
    name="clickstream",
    delivered_as="clickstream",
    entity="customer_id",
    types={
        **dict.fromkeys(COUNTER_COLUMNS, "int"),
        "customer_id": "string",
        "snapshot_date": "date",
    },
    cleaned={"total_clicks": "int", "is_active": "int"},
)

ATTRIBUTES = Feed(
    name="attributes",
    delivered_as="customer_attributes",
    entity="customer_id",
    types={
        "customer_id": "string",
        "name": "string",
        "age": "int",
        "ssn": "string",
        "occupation": "string",
        "snapshot_date": "date",
    },
    cleaned={"age": "double"},
)

FINANCIALS = Feed(
    name="financials",
    delivered_as="customer_financials",
    entity="customer_id",
    types={
        "customer_id": "string",
        "annual_income": "float",
        "monthly_inhand_salary": "float",
        "num_bank_accounts": "int",
        "num_credit_card": "int",
        "interest_rate": "int",
        "num_of_loan": "int",
        "type_of_loan": "string",
        "delay_from_due_date": "int",
        "num_of_delayed_payment": "int",
        "changed_credit_limit": "float",
        "credit_mix": "string",
        "outstanding_debt": "float",
        "credit_utilization_ratio": "float",
        "credit_history_age": "int",
        "payment_of_min_amount": "string",
        "total_emi_per_month": "float",
        "amount_invested_monthly": "float",
        "payment_behaviour": "string",
        "monthly_balance": "float",
        "snapshot_date": "date",
    },
    cleaned={},
)

# Ordered to match the column order in gold.
FEEDS = (LOANS, ATTRIBUTES, CLICKSTREAM, FINANCIALS)

GOLD_SCHEMA: Schema = {
    "customer_id": "string",
    "snapshot_date": "date",
    **{name: dtype for feed in FEEDS for name, dtype in feed.silver.items()},
}

# The curated feature set published for modelling.
PUBLISHED_FEATURES = (
    "customer_id",
    "loan_amt",
    "annual_income",
    "credit_utilization_ratio",
    "payment_behaviour",
    "num_of_loan",
    "num_of_delayed_payment",
    "fe_3",
    "fe_7",
    "changed_credit_limit",
    "outstanding_debt",
    "monthly_balance",
)

# At least one column from each feed, to summarize a run's effect on gold.
GOLD_DIGEST_COLUMNS = (
    *CUSTOMER_MONTH_KEY,
    "loan_id",
    "balance",
    "dpd",
    "age",
    "occupation",
    "total_clicks",
    "annual_income",
)

NUMERIC_FEATURES = tuple(
    name for name, dtype in GOLD_SCHEMA.items() if dtype in ("int", "float", "double")
)
PUBLISHED_NUMERIC_FEATURES = tuple(
    name for name in PUBLISHED_FEATURES if name in NUMERIC_FEATURES
)
CATEGORICAL_FEATURES = (
    "occupation",
    "credit_mix",
    "payment_of_min_amount",
    "payment_behaviour",
)

LOAN_RESENDS_SCHEMA: Schema = {
    "resend_id": "bigint",
    "received_at": "timestamp_ntz",
    "withdrawn": "boolean",
    **LOANS.raw,
}
LOAN_OUTCOMES_SCHEMA: Schema = {"loan_id": "string", "defaulted": "boolean"}
LANDED_LINES_SCHEMA: Schema = {
    "file_name": "string",
    "line_no": "bigint",
    "line": "string",
}
SLICE_SCHEMA: Schema = {
    "layer": "string",
    "table_name": "string",
    "snapshot_date": "date",
}

# Lineage struct kept on CSV rows until ingestion: the ``LANDED_LINES_SCHEMA`` fields plus ``fault`` and ``shape``.
ORIGIN_COLUMN = "_origin"


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())
