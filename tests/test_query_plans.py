"""Tests for the query plan properties that performance at scale depends on."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from loanloom.layers.silver import clean
from loanloom.layers.views import FeedLayers, StoredLayers
from loanloom.models.queries import default_risk_model
from loanloom.plans.queries import store_preview
from loanloom.portfolio.delinquency import top_exposures
from loanloom.profiling.queries import feature_information_value
from loanloom.profiling.summaries import null_profile
from loanloom.schemas import ATTRIBUTES, CLICKSTREAM, FEEDS, FINANCIALS, LOANS
from loanloom.snapshots import DEFAULT_SNAPSHOTS
from loanloom.sources.feeds import Feeds
from loanloom.sources.snapshot_table import SnapshotTable
from loanloom.workspace import shared_folder
from tests.support import get_executed_plan

JUNE = date(2023, 6, 1)
# HotSpot does not JIT-compile methods whose bytecode exceeds this size; they run interpreted.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def layers(spark, setting, odd_dir):
    """Return feed layers with automatic broadcast joins disabled to simulate large tables."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.maxMetadataStringLength", "10000")
    return FeedLayers(Feeds(spark, odd_dir), DEFAULT_SNAPSHOTS)


def get_shuffle_keys(df):
    """Return the first key of each hash-partitioned shuffle in the executed plan."""
    return re.findall(r"Exchange hashpartitioning\((\w+)", get_executed_plan(df))


@pytest.mark.parametrize(
    "feed", [LOANS, CLICKSTREAM, FINANCIALS], ids=lambda feed: feed.name
)
def test_cleaning_uses_single_codegen_stage_within_jit_limit(
    spark, layers, odd_store, feed
):
    for silver_df in (layers.silver(feed), clean(feed, odd_store.bronze[feed].read())):
        assert "Exchange" not in get_executed_plan(
            silver_df
        ) and "Python" not in get_executed_plan(silver_df)
        debug = spark._jvm.org.apache.spark.sql.execution.debug.package
        stages = debug.codegenStringSeq(silver_df._jdf.queryExecution().executedPlan())
        assert (
            stages.size() == 1
            and stages.head()._3().maxMethodCodeSize() < JIT_METHOD_SIZE_LIMIT
        )


def test_only_monthly_means_are_shuffled_for_attributes(layers):
    assert get_shuffle_keys(layers.silver(ATTRIBUTES)) == ["snapshot_date"]


def test_gold_shuffles_each_feed_once_after_partial_aggregation(layers):
    plan = get_executed_plan(layers.gold())
    assert len(
        re.findall(r"Exchange hashpartitioning\(customer_id.*\n.*partial_max", plan)
    ) == len(FEEDS)
    # The only other shuffle computes the mean age per month.
    assert sorted(get_shuffle_keys(layers.gold())) == ["customer_id"] * len(FEEDS) + [
        "snapshot_date"
    ]


@pytest.mark.parametrize(
    "job",
    [store_preview, feature_information_value, default_risk_model],
    ids=lambda job: job.__name__,
)
def test_gold_is_joined_once_per_job(spark, odd_dir, layers, monkeypatch, job):
    """The clickstream feed is scanned exactly once across all DataFrames the job writes or returns."""
    plans = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: (
            plans.append(get_executed_plan(writer._df)),
            original_parquet(writer, path),
        ),
    )
    plans.append(get_executed_plan(job(spark, odd_dir)))
    assert "clickstream.parquet" not in plans[-1]
    assert (
        sum(len(re.findall(r"FileScan .*clickstream\.parquet", plan)) for plan in plans)
        == 1
    )


def test_table_write_does_not_reread_output(spark, layers, tmp_path, monkeypatch):
    monkeypatch.delattr(SnapshotTable, "_rows_of")
    bronze_df = layers.bronze(LOANS)
    assert (
        sum(
            SnapshotTable(spark, str(tmp_path), LOANS.bronze, "csv")
            .replace(bronze_df, DEFAULT_SNAPSHOTS)
            .values()
        )
        == bronze_df.count()
    )


def test_single_month_filter_is_pushed_down_to_feed_scan(spark, odd_dir, layers):
    plan = get_executed_plan(
        FeedLayers(Feeds(spark, odd_dir), [JUNE]).bronze(LOANS).select("balance")
    )
    assert "StringContains(snapshot_date,2023-06-01)" in plan
    assert "ReadSchema: struct<balance:string,snapshot_date:string>" in plan


def test_single_month_read_prunes_other_partitions(odd_store):
    files = StoredLayers(odd_store, [JUNE]).silver(LOANS).inputFiles()
    assert files and all(f"snapshot_date={JUNE}" in path for path in files)


def test_null_profile_scans_store_once(odd_store):
    assert get_executed_plan(null_profile(odd_store.gold.read())).count("FileScan") == 1


def test_top_exposures_are_limited_before_the_shuffle(layers):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_executed_plan(top_exposures(layers.loan_book())),
    )


def test_shared_folder_uses_configured_checkpoint_dir(spark):
    configured_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert shared_folder(spark) == (
        configured_dir or spark.sparkContext.getCheckpointDir()
    )
