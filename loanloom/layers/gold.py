"""Gold layer: the feature store (one wide row per customer and snapshot) and its per-loan equivalent, the loan book."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from loanloom.layers.silver import add_delinquency
from loanloom.operators.frames import conform_columns
from loanloom.operators.joins import bloom_semi_join
from loanloom.operators.top_rows import top_row_per_key
from loanloom.schemas import (
    ATTRIBUTES,
    CLICKSTREAM,
    CUSTOMER_MONTH_KEY,
    FEEDS,
    GOLD_SCHEMA,
    LOAN_MONTH_KEY,
    LOANS,
    Feed,
)


def customer_months(silver: DataFrame) -> DataFrame:
    """Deduplicate a silver table to one row per customer and snapshot, dropping rows with a null ``customer_id``.

    The greatest row is kept, compared column by column. For loans, that is the lexicographically greatest ``loan_id``.
    """
    return top_row_per_key(silver.filter("customer_id IS NOT NULL"), CUSTOMER_MONTH_KEY)


def feature_store(silver: Mapping[Feed, DataFrame]) -> DataFrame:
    """Inner-join the four silver tables into one row per customer and snapshot, with no forward fill between months.

    Each table is deduplicated before the join. Duplicate keys therefore cannot cause fan-out, a hot key such as a dealer
    with millions of loans is reduced to one row per task before the shuffle, and the joins reuse those four shuffles.
    Undeclared columns follow the declared ones, prefixed with their feed's name on a name collision.
    """
    name_counts = Counter(
        name.lower() for feed in FEEDS for name in silver[feed].columns
    )
    join_inputs = []
    for feed in FEEDS:
        collisions = [
            name
            for name in silver[feed].columns
            if name not in feed.silver and name_counts[name.lower()] > 1
        ]
        feed_df = conform_columns(silver[feed], feed.silver).withColumnsRenamed(
            {name: f"{feed.name}_{name}" for name in collisions}
        )
        join_inputs.append(customer_months(feed_df))
    return conform_columns(
        reduce(
            lambda left, right: left.join(right, list(CUSTOMER_MONTH_KEY)), join_inputs
        ),
        GOLD_SCHEMA,
    )


def build_feature_store_from_stored(silver: Mapping[Feed, DataFrame]) -> DataFrame:
    """Build the same result as ``feature_store``, optimized for silver tables whose keys are cheap to scan twice.

    Loans and clickstream have rows for every month, but only application months reach gold. A Bloom filter drops
    nearly all other rows before the sort and shuffle.
    """
    applications_df = silver[ATTRIBUTES]
    prefiltered = {
        feed: bloom_semi_join(silver[feed], applications_df, CUSTOMER_MONTH_KEY)
        for feed in (LOANS, CLICKSTREAM)
    }
    return feature_store({**silver, **prefiltered})


def loan_book(silver_loans: DataFrame) -> DataFrame:
    """Deduplicate silver loans to the greatest row per loan and snapshot, dropping rows with a null ``loan_id``.

    The delinquency columns are derived from the others, so they are recomputed afterwards to reduce shuffle size.
    """
    return add_delinquency(
        top_row_per_key(
            silver_loans.filter("loan_id IS NOT NULL").selectExpr(*LOANS.types),
            LOAN_MONTH_KEY,
        )
    )
