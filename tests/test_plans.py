"""Tests for the distributed processing utilities and the physical plans built from them."""

import random
import re
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from siteledger import Level, SiteHistory, Tables
from siteledger.model import BIGINT, DATE, DOUBLE, STRING, schema
from siteledger.operators import pulls
from siteledger.operators.facts import union_views
from siteledger.operators.pivot import pivot_rows
from siteledger.plans.components import connected_components
from siteledger.plans.joins import (
    broadcast_if_small,
    interval_join,
    salted_join,
    splittable_join,
)
from siteledger.plans.quantiles import compute_exact_quantiles
from siteledger.plans.ranking import with_global_row_number
from siteledger.plans.scratch import (
    materialize,
    release,
    create_scratch_folder,
    scratch_scope,
)
from siteledger.queries.pulls import pull_schedules, pull_schedules_anchored
from siteledger.queries.schedules import (
    TYPICAL_WORKS,
    schedule_batches,
    schedules_by_names_any,
)
from siteledger.sources.files import exists, remove_temporary_folder
from siteledger.sources.tables import create_local_dataframe
from tests.builders import jan
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_skewed_join_is_split_between_aggregations_on_join_key(spark, settings):
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    df = spark.range(0, 60_000, numPartitions=8).select(skewed_key.alias("key"), "id")
    key_counts = df.groupBy("key").count()
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with settings(NO_BROADCAST | skew_conf):
        baseline_df = df.join(key_counts, "key").groupBy("key").sum("id", "count")
        split_df = (
            splittable_join(df, key_counts, "key").groupBy("key").sum("id", "count")
        )
        assert sorted(split_df.collect()) == sorted(baseline_df.collect())
    assert "skew=true" in get_physical_plan(split_df)
    assert "skew=true" not in get_physical_plan(baseline_df)


def test_splittable_join_accepts_mixed_int_and_bigint_keys(spark):
    int_df = spark.range(5).select(F.col("id").cast("int").alias("id"))
    assert splittable_join(spark.range(3, 9), int_df, "id").count() == 2
    assert splittable_join(int_df, spark.range(3, 2**40, 2**38), "id").count() == 1


def test_broadcasts_only_tables_under_size_limit(spark, settings):
    def get_join_plan(max_bytes):
        return get_physical_plan(
            spark.range(9).join(broadcast_if_small(spark.range(100), max_bytes), "id")
        )

    with settings(NO_BROADCAST):
        assert "BroadcastHashJoin" in get_join_plan(10_000)
        assert "SortMergeJoin" in get_join_plan(100)


def test_interval_join_matches_nested_loop_join(spark):
    rng = random.Random(0)

    def random_date():
        """Return a date near 1970-01-01, possibly offset by a whole number of block cycles."""
        return jan(rng.randrange(-19_800, -19_650) + 1024 * rng.choice([0, 0, 1, 19]))

    rows = [(rng.randrange(3), random_date()) for _ in range(200)] + [(0, None)]
    intervals = [(rng.randrange(4), i, random_date(), random_date()) for i in range(40)]
    joined = interval_join(
        create_local_dataframe(spark, rows, schema(key=BIGINT, date=DATE)),
        create_local_dataframe(
            spark, intervals, schema(key=BIGINT, n=BIGINT, from_date=DATE, to_date=DATE)
        ),
        "key",
    )
    expected = [
        (key, date, interval_id)
        for key, date in rows
        for interval_key, interval_id, from_date, to_date in intervals
        if key == interval_key and date and from_date <= date <= to_date
    ]
    assert_same_rows(collect_rows(joined), expected)


def test_global_row_numbers_are_consecutive_across_partitions(spark, settings):
    df = spark.range(5000).select(F.xxhash64("id").alias("value"))
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = with_global_row_number(df, "value", "number")
    assert len(result.inputFiles()) > 1
    assert [row_number for _, row_number in sorted(collect_rows(result))] == list(
        range(5000)
    )


def test_quantiles_match_numpy(spark):
    rng = random.Random(0)
    groups = {
        "single": [4.0],
        "pair": [-1.0, 3.0],
        "ties": [float(rng.randrange(-2, 3)) for _ in range(500)],
        "narrow": [1000 + rng.random() / 1e3 for _ in range(501)],
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-320, 300) for _ in range(300)
        ],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    quantiles = {"low": 0.0, "p10": 0.1, "p50": 0.5, "p77": 0.77, "high": 1.0}
    df = create_local_dataframe(spark, rows, schema(group=STRING, value=DOUBLE))
    expected = [
        (group, *np.quantile(values, list(quantiles.values())).tolist())
        for group, values in groups.items()
    ]
    assert_same_rows(
        collect_rows(compute_exact_quantiles(df, ["group"], "value", quantiles)),
        expected,
    )


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(250, leaf) for leaf in range(200, 240)],
        *[(300, 301), (301, 302), (302, 300), (302, 300), (400, 400), (401, None)],
    ]
    roots = connected_components(
        create_local_dataframe(spark, edges, schema(one=BIGINT, other=BIGINT))
    )
    nodes = [*range(1, 100), *range(201, 240), 250, 301, 302]
    assert sorted(collect_rows(roots)) == [(node, node // 100 * 100) for node in nodes]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_release_deletes_only_original_scratch_table(spark, tmp_path):
    materialized_df = materialize(spark.range(3))
    file = materialized_df.inputFiles()[0]
    release(spark.read.parquet(file))
    remove_temporary_folder(spark, str(tmp_path))
    assert exists(spark, file) and tmp_path.exists()
    release(materialized_df)
    assert not exists(spark, file)


def test_scratch_scope_releases_all_but_retained_result(spark):
    with scratch_scope():
        with scratch_scope() as retain:
            temp_df = materialize(spark.range(3))
            temp_file = temp_df.inputFiles()[0]
            retained_file = retain(temp_df).inputFiles()[0]
        assert exists(spark, retained_file) and not exists(spark, temp_file)
    assert not exists(spark, retained_file)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "stage")


def test_site_filter_is_pushed_down_to_every_scan(spark, sample_dir):
    cells = SiteHistory.from_parquet(spark, sample_dir).schedules_of([2, 4]).cells
    filters = [
        line
        for line in get_physical_plan(cells).splitlines()
        if line.startswith("PushedFilters")
    ]
    assert len(filters) == 3 and all("In(object_id, [2,4])" in line for line in filters)


@pytest.mark.usefixtures("pages_in_plan")
def test_search_with_few_matches_pushes_site_filter_to_source_view_scans(
    spark, sample_dir
):
    cells = (
        SiteHistory.from_parquet(spark, sample_dir).search_by_names(TYPICAL_WORKS).cells
    )
    filters = re.findall(
        r"Location:.*_names_mv.*\nPushedFilters: (.*)", get_physical_plan(cells)
    )
    assert len(filters) == 3 and all("In(object_id, [" in line for line in filters)


def test_many_pulls_use_one_column_pruned_scan_and_one_shuffle(spark, sample_dir):
    works = Tables.from_parquet(spark, sample_dir).works_names_mv
    pulls_df = pulls.create_pull_table(spark, [[f"work {i}"] for i in range(500)])
    plan = get_physical_plan(pulls.exact_days(works, pulls_df, [Level.GRANULARY]))
    assert [line for line in plan.splitlines() if line.startswith("ReadSchema")] == [
        "ReadSchema: struct<object_id:bigint,date:date,granulary_name:string>"
    ]
    assert plan.count("hashpartitioning") == 1


@pytest.mark.parametrize(
    ("query", "most"),
    [
        (schedule_batches, 2),
        (schedules_by_names_any, 2),
        (pull_schedules, 3),
        (pull_schedules_anchored, 4),
    ],
)
def test_full_row_shuffle_count_is_bounded(spark, sample_dir, settings, query, most):
    """The limits cover both views combined; the views share the final shuffle."""
    with settings(NO_BROADCAST):
        plan = get_physical_plan(query(spark, sample_dir))
    full_row_shuffles = re.findall(
        r"\) Exchange\nInput .*measurement_unit.*\nArguments: (.*)", plan
    )
    assert 0 < len(full_row_shuffles) <= most
    assert all(
        "object_id" in keys or "object_name" in keys for keys in full_row_shuffles
    )


def test_pivot_date_filter_is_pushed_down_to_scans(spark, sample_dir):
    df = union_views(*Tables.from_parquet(spark, sample_dir).fact_views())
    plan = get_physical_plan(pivot_rows(df, dates=[jan(2), jan(1)]))
    filters = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert len(filters) == 2 and all(
        "In(date, [2024-01-01,2024-01-02])" in f for f in filters
    )


def test_salted_join_distributes_hot_key_without_aqe(spark, settings):
    skewed_key = F.when(F.col("id") % 2 == 0, 0).when(
        F.col("id") > 9, F.col("id") % 100
    )
    df = spark.range(4000).withColumn("key", skewed_key)
    lookup = spark.range(50).selectExpr("id AS key", "-id AS value")
    with settings(NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}):
        joined = salted_join(df, lookup, "key", "id", "left")
        assert_same_rows(
            collect_rows(joined), collect_rows(df.join(lookup, "key", "left"))
        )
        assert (
            max(
                n
                for _, n in collect_rows(joined.groupBy(F.spark_partition_id()).count())
            )
            < 1000
        )
