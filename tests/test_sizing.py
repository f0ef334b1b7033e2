"""Tests that partition counts scale with table size for steps that hold a partition in memory."""

import pytest
from pyspark.sql import functions as F

from siteledger.models.name_classifier import get_labelled_works
from siteledger.plans import sizing
from tests.builders import make_tables
from tests.comparison import collect_rows


@pytest.fixture(autouse=True)
def small_partitions(monkeypatch):
    monkeypatch.setattr(sizing, "_WANTED_ROWS", 20)
    monkeypatch.setattr(sizing, "_MOST_ROWS", 100)


def max_partition_rows(df):
    return max(
        n for (n,) in collect_rows(df.groupBy(F.spark_partition_id()).count(), "count")
    )


def test_partition_count_is_not_capped(spark):
    df = sizing.repartition_by_row_count(spark.range(30_000), 30_000, "id")
    assert df.rdd.getNumPartitions() >= 300


@pytest.mark.parametrize("n_works", [200, 800])
def test_labelled_works_partition_size_stays_bounded(spark, n_works):
    tables = make_tables(
        spark,
        works=[(work_id, f"pile {work_id}") for work_id in range(n_works)],
        work_info=[(work_id, 1, 1, 1, 1.0, "m") for work_id in range(1, n_works)]
        + [(1, 2, 2, 2, 1.0, "m"), (2, 1, 1, 1, 1.0, "m")],
        work_levels=[(1, "granulary_name", "Pile"), (2, "granulary_name", "Slab")],
    )
    labelled_df = get_labelled_works(tables)
    assert max_partition_rows(labelled_df) < 50
    assert sorted(collect_rows(labelled_df, "work_id", "label")) == [
        (work_id, "Pile" if work_id > 1 else None) for work_id in range(n_works)
    ]
