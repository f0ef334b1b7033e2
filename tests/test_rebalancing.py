"""Tests that rebalancing stored views that outgrow their layout never drops or duplicates rows."""

import pytest
from pyspark.sql import functions as F

from siteledger import Warehouse, cli
from siteledger.operators.facts import union_views
from siteledger.sources import files
from siteledger.warehouse.layout import Layout
from siteledger.warehouse.partitions import FactPartitions
from tests.builders import fact, get_file_mtimes, view
from tests.comparison import assert_same_rows, collect_rows, collect_scan_metrics

LAYOUT = Layout(buckets=8, period="month", large_sites=(3,))

#: Site 1 shares its January and null-date partitions, but is the only site in its February one.
ORIGINAL = [fact(site, day, "drill") for site in range(1, 25) for day in (1, None)]
GROWTH_ROWS = [fact(1, 40, "weld", float(amount)) for amount in range(1100)]


def deliver(facts, rows, delivery_number):
    spark = facts.partitions.spark
    facts.deliver(union_views(view(spark, rows), view(spark, [])), delivery_number)


@pytest.fixture
def facts(spark, tmp_path):
    fact_store = Warehouse(spark, str(tmp_path)).facts
    fact_store.build(view(spark, ORIGINAL), view(spark, [fact(1, 1, "crane")]), LAYOUT)
    deliver(fact_store, GROWTH_ROWS, 1)
    return fact_store


def test_rebalance_isolates_large_site_without_rewriting_other_shards(
    spark, facts, tmp_path
):
    shards = dict(collect_rows(facts.partitions.tables()[0], "object_id", "shard"))
    colocated_site = next(
        site for site in shards if site != 1 and shards[site] == shards[1]
    )
    site_df = spark.range(colocated_site, colocated_site + 1).toDF("object_id")
    assert collect_scan_metrics(facts.views_around(site_df)[0]).rows > len(GROWTH_ROWS)
    mtimes_before = get_file_mtimes(tmp_path)

    assert facts.rebalance() == (1,)
    assert facts.partitions.layout().large_sites == (3, 1)
    assert collect_scan_metrics(facts.views_around(site_df)[0]).rows < len(ORIGINAL)
    assert_same_rows(collect_rows(facts.views()[0]), ORIGINAL + GROWTH_ROWS)
    assert [df.count() for df in facts.views_of([1])] == [len(GROWTH_ROWS) + 2, 1]
    mtimes_after = get_file_mtimes(tmp_path)
    replaced_shards = {
        path.parent.name for path, _ in mtimes_before.items() - mtimes_after.items()
    }
    assert replaced_shards == {f"shard={shards[1]}"}

    assert facts.rebalance() == ()
    deliver(facts, GROWTH_ROWS, 1)
    assert get_file_mtimes(tmp_path) == mtimes_after


def test_failed_rebalance_leaves_data_unchanged_and_retry_succeeds(
    spark, facts, monkeypatch
):
    original_write = FactPartitions.write

    def fail_in_one_task(self, df, *args, **kwargs):
        error_expr = F.when(
            F.col("fraction") == 7, F.raise_error(F.lit("executor lost"))
        )
        original_write(
            self,
            df.withColumn("name", error_expr.otherwise(F.col("name"))),
            *args,
            **kwargs,
        )

    with monkeypatch.context() as patched, pytest.raises(Exception, match="lost"):
        patched.setattr(FactPartitions, "write", fail_in_one_task)
        facts.rebalance()
    assert facts.partitions.layout() == LAYOUT
    assert_same_rows(collect_rows(facts.views()[0]), ORIGINAL + GROWTH_ROWS)

    # A later run deletes no files, so the site's superseded partitions must be excluded from reads.
    monkeypatch.setattr(files, "_made_in_this_run", set())
    assert facts.rebalance() == (1,)
    spark.sql(f"DROP TABLE {facts.partitions.bucketed_table}")
    assert_same_rows(collect_rows(facts.views()[0]), ORIGINAL + GROWTH_ROWS)
    assert len(facts.partitions.superseded()) == 4


def test_layout_rebuild_preserves_delivery_numbers(facts, tmp_path, capsys):
    cli.main(["rebalance", "--out", str(tmp_path), "--anew"])
    assert capsys.readouterr().out == "1\n"
    assert facts.partitions.layout() == Layout(128, "quarter", (1,))
    deliver(facts, [fact(1, 40, "pile")], 2)
    assert_same_rows(
        collect_rows(facts.views()[0]), [*ORIGINAL, *GROWTH_ROWS, fact(1, 40, "pile")]
    )
