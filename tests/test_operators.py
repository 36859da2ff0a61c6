"""Test the generic operators against brute-force results on data with skewed keys, nulls and duplicates."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from loanloom.operators.components import connected_components
from loanloom.operators.joins import asof_join, lookup_join
from loanloom.operators.moments import pairwise_moments
from loanloom.operators.order_statistics import (
    quantile_rank,
    values_at_ranks,
    with_cumulative_share,
)
from loanloom.operators.top_rows import top_row_per_key
from loanloom.sources.files import Folder
from loanloom.workspace import checkpoint
from tests.support import assert_same_rows, make_df, rows_of


def table(spark, rows, **schema):
    return make_df(spark, [dict(zip(schema, row)) for row in rows], schema).repartition(
        5
    )


def test_top_row_per_key_compares_by_code_point_with_nulls_lowest(spark):
    rows = [
        ("a", "￮", 9),
        ("a", "\U0001f600", 1),
        ("b", None, 9),
        ("b", "", None),
        (None, None, None),
    ]
    deduplicated_df = top_row_per_key(
        table(spark, rows * 2, key="string", text="string", number="int"), ["key"]
    )
    assert_same_rows(
        rows_of(deduplicated_df),
        [("a", "\U0001f600", 1), ("b", "", None), (None, None, None)],
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_regular_join(spark, how):
    rng = random.Random(1)
    facts = [
        (rng.choice(["hot", None, f"k{rng.randrange(60)}"]), i // 2) for i in range(900)
    ]
    values = {key: len(key) for key in ["hot", *(f"k{i}" for i in range(40))]}
    lookup_df = table(spark, [*values.items(), (None, 0)], key="string", value="int")
    joined_df = lookup_join(
        table(spark, facts, key="string", id="int"), lookup_df, ["key"], ["id"], how
    )
    expected = [
        (key, row_id, values.get(key))
        for key, row_id in facts
        if how == "left" or key in values
    ]
    assert_same_rows(rows_of(joined_df), expected)


def test_lookup_join_distributes_skewed_key_across_partitions(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    facts_df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    joined_df = lookup_join(
        facts_df,
        spark.range(30_000).selectExpr("id AS key", "1 AS value"),
        ["key"],
        ["id"],
    )
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in rows_of(
            joined_df.selectExpr("spark_partition_id()", "value")
        )
    )
    assert (
        partition_sizes.total() == 30_000 and max(partition_sizes.values()) < 30_000 / 4
    )


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        lookup_join(
            spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"], ["id"]
        )


def test_connected_components_cleans_up_intermediate_checkpoints(
    spark, monkeypatch, tmp_path
):
    # Use an isolated directory because other sessions may write to the configured one concurrently.
    monkeypatch.setattr("loanloom.workspace.shared_folder", lambda spark: str(tmp_path))
    edges_df = checkpoint(
        spark.range(50).selectExpr("id AS node", "id + 1 AS neighbour")
    )
    folder = Folder(spark, tmp_path)
    checkpoints_before = set(folder.glob("checkpoint-*"))
    components_df = connected_components(edges_df)
    assert len(set(folder.glob("checkpoint-*")) ^ checkpoints_before) == 1
    assert components_df.count() == 51 and edges_df.count() == 50


def test_asof_join_never_matches_future_rows(spark):
    facts_df = table(
        spark,
        [("a", 1), ("a", 2), ("a", 5), ("a", 9), ("b", 5), (None, 5)],
        key="string",
        month="int",
    )
    history_df = table(
        spark,
        [("a", 2, "x"), ("a", 6, None)],
        key="string",
        month="int",
        value="string",
    )
    joined_df = asof_join(
        facts_df, {"known": history_df}, "key", "month", spread_by=["month"]
    )
    assert_same_rows(
        rows_of(
            joined_df.selectExpr("key", "month", "known.month AS since", "known.value")
        ),
        [
            ("a", 1, None, None),
            ("a", 2, 2, "x"),
            ("a", 5, 2, "x"),
            ("a", 9, 6, None),
            ("b", 5, None, None),
        ]
        + [(None, 5, None, None)],
    )


def _generate_edge_case_values():
    rng = random.Random(2)
    return {
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(300)]
        + [0.0, 5e-324],
        "narrow": [1e6 + rng.random() / 1e3 for _ in range(301)],
        "repeated": [0.0] * 200 + [float(rng.randint(-3, 3)) for _ in range(100)],
        "single": [-7.0],
    }


def test_quantiles_are_exact(spark):
    groups = _generate_edge_case_values()
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    ranks = {f"q{decile}": quantile_rank(decile, 10) for decile in (1, 5, 9, 10)}
    quantiles_df = values_at_ranks(
        table(spark, rows, name="string", value="double"), ["name"], ranks
    )
    assert sorted(rows_of(quantiles_df)) == sorted(
        (
            name,
            *(
                sorted(values)[math.ceil(len(values) * decile / 10) - 1]
                for decile in (1, 5, 9, 10)
            ),
        )
        for name, values in groups.items()
    )


def test_cumulative_shares_are_exact(spark):
    groups = _generate_edge_case_values()
    counts = [
        (name, value, count)
        for name, values in groups.items()
        for value, count in Counter(values).items()
    ]
    counts_df = table(spark, counts, name="string", value="double", copies="bigint")
    assert sorted(
        rows_of(with_cumulative_share(counts_df, ["name"], "value", "copies", "share"))
    ) == sorted(
        (
            name,
            value,
            count,
            sum(other <= value for other in groups[name]) / len(groups[name]),
        )
        for name, value, count in counts
    )


def test_moments_use_pairwise_complete_rows(spark):
    rng = random.Random(3)
    rows = [
        (
            1e9 + rng.random(),
            rng.choice([None, rng.gauss(0, 5)]),
            0.1,
            rng.choice([None] * 50 + [2.0**31]),
        )
        for _ in range(400)
    ]
    values = np.array(rows, dtype=float)
    moments = pairwise_moments(
        table(spark, rows, **dict.fromkeys("wxyz", "double")), list("wxyz")
    ).collect()
    assert len(moments) == 10
    for pair in moments:
        complete_rows = values[:, [pair.a, pair.b]][
            ~np.isnan(values[:, [pair.a, pair.b]]).any(axis=1)
        ]
        a, b = (
            (complete_rows - complete_rows[0])
            - (complete_rows - complete_rows[0]).mean(axis=0)
        ).T
        assert pair.n == len(complete_rows)
        assert [pair.squares_a, pair.squares_b, pair.products] == pytest.approx(
            [a @ a, b @ b, a @ b], rel=1e-5, abs=0
        )


def test_connected_components_on_long_chain_star_and_pair(spark):
    chain = random.Random(4).sample(range(300), 300)
    expected_components = [set(chain), set(range(1000, 1200)), {5000, 5001}]
    edges = [*zip(chain, chain[1:]), *((1000, leaf) for leaf in expected_components[1])]
    edges += [(5000, 5001), (5001, 5000), (9, 9), (7777, 7777)]
    nodes_by_component = {}
    for node, component in rows_of(
        connected_components(table(spark, edges, node="int", neighbour="int"))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected_components)
    )
