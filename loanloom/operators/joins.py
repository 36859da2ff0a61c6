"""Joins that handle skewed join keys."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.operators.frames import aggregate, with_columns, union_all
from loanloom.schemas import quoted

_BUCKETS_PER_PARTITION = 64
_SPLITS_PER_PARTITION = 8
_MIN_SPLIT_SIZE = 32
_FILTER_WORDS = 2**20


def _require_same_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    for key in keys:
        if (
            left.schema[key].dataType.simpleString()
            != right.schema[key].dataType.simpleString()
        ):
            raise TypeError(
                f"join key {key} needs the same type on both sides, or its hashes would differ"
            )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` with one row per key, salting skewed keys to distribute them across tasks.

    Facts are first counted per hash bucket of the join key, so they are read twice. Rows in a skewed bucket are salted
    by ``spread_by``, which should distinguish rows that share a key, and the bucket's lookup rows are replicated for
    each salt value. Other keys are not split. Null keys never match and are salted like any other key. ``how`` is
    ``left`` or ``inner``.
    """
    _require_same_types(facts, lookup, keys)
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_expr = (
        f"pmod(xxhash64({', '.join(keys)}), {num_partitions * _BUCKETS_PER_PARTITION})"
    )
    skewed_buckets = _find_skewed_buckets(
        facts.selectExpr(f"{bucket_expr} AS _slot"),
        num_partitions * _SPLITS_PER_PARTITION,
    )
    when_clauses = " ".join(
        f"WHEN {bucket_expr} IN ({', '.join(buckets)}) THEN {num_splits}"
        for num_splits, buckets in skewed_buckets.items()
    )
    num_splits_expr = f"CASE {when_clauses} ELSE 1 END" if skewed_buckets else "1"

    salted_facts = facts.selectExpr(
        "*", f"pmod(xxhash64({', '.join(spread_by)}), {num_splits_expr}) AS _salt"
    )
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0L, {num_splits_expr} - 1)) AS _salt"
    )
    value_columns = [name for name in lookup.columns if name not in keys]
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).selectExpr(
        *map(quoted, [*facts.columns, *value_columns])
    )


def _find_skewed_buckets(buckets: DataFrame, pieces: int) -> dict[int, list[str]]:
    """Return the buckets with more than ``1 / pieces`` of the rows, grouped by required split count (a power of two).

    The bucket count is bounded by the partition count times a constant, regardless of data size, so collecting is safe.
    """
    bucket_counts = aggregate(buckets, ["_slot"], {"_rows": "count(*)"}).collect()
    rows_per_split = max(
        sum(row_count for _, row_count in bucket_counts) / pieces, _MIN_SPLIT_SIZE
    )
    skewed_buckets = defaultdict(list)
    for bucket, row_count in sorted(bucket_counts):
        if row_count > rows_per_split:
            skewed_buckets[
                2 ** math.ceil(math.log2(row_count / rows_per_split))
            ].append(f"{bucket}L")
    return skewed_buckets


def bloom_semi_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose key may be in ``other``, as a cheap join prefilter that does not shuffle ``rows``.

    The keys of ``other`` are broadcast as a Bloom filter of bounded size. False positives become increasingly common
    beyond about ten million keys, but there are no false negatives.
    """
    return _bloom_filter_join(rows, other, keys, "left_semi")


def bloom_anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the exact complement of ``bloom_semi_join`` without shuffling ``rows``. No returned row matches ``other``."""
    return _bloom_filter_join(rows, other, keys, "left_anti")


def anti_join_keys(
    rows: DataFrame, unwanted: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose key is not in ``unwanted``, which must have distinct keys. Rows with a null key are kept.

    Only the candidates from ``bloom_semi_join`` are shuffled for an exact lookup. All other rows skip the shuffle.
    """
    flagged_keys = unwanted.selectExpr(*map(quoted, keys), "true AS _unwanted")
    candidates = lookup_join(
        bloom_semi_join(rows, unwanted, keys), flagged_keys, keys, spread_by
    )
    false_positives = candidates.filter("_unwanted IS NULL").drop("_unwanted")
    return bloom_anti_join(rows, unwanted, keys).unionByName(false_positives)


def _bloom_filter_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join ``rows`` to a Bloom filter built from the keys of ``other``."""
    _require_same_types(rows, other, keys)
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    word_index = f"pmod(shiftright({key_hash}, 18), {_FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    key_masks = other.selectExpr(f"{word_index} AS _word", f"{bitmask} AS _bits")
    bloom_filter = aggregate(key_masks, ["_word"], {"_bits": "bit_or(_bits)"})
    return rows.join(
        F.broadcast(bloom_filter),
        F.expr(f"_word = {word_index} AND (({bitmask}) & ~_bits) = 0"),
        how,
    )


def asof_join(
    facts: DataFrame,
    histories: Mapping[str, DataFrame],
    key: str,
    month: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join each fact to the latest row for its key, on or before its ``month``, in each history table.

    Each history must have at most one row per key and month. Its match is added as a struct column named after the
    history, or null if there is none. This monthly grain keeps a key's histories small enough to collect into one row,
    so the facts are joined only once regardless of the number of histories.
    """
    history_structs = []
    for name, history in histories.items():
        value_columns = [
            column for column in history.columns if column not in (key, month)
        ]
        history_structs.append(
            history.selectExpr(
                key, f"struct({', '.join([month, *value_columns])}) AS {name}"
            )
        )
    histories_by_key = aggregate(
        union_all(history_structs),
        [key],
        {name: f"collect_list({name})" for name in histories},
    )
    return with_columns(
        lookup_join(facts, histories_by_key, [key], spread_by),
        {
            name: f"array_max(filter({name}, entry -> entry.{month} <= {month}))"
            for name in histories
        },
    )
