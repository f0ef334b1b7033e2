"""Tests that reply files load into the store with no intermediate operator that could spill."""

import pyarrow.parquet as pq

from siteledger.sources.replies import ReplyStore
from tests.comparison import collect_rows


def get_last_plan(spark):
    """Return the physical plan of the latest SQL execution, including Spark's write operators."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    return executions.last().physicalPlanDescription()


def test_load_quarantines_malformed_lines_without_sorting(spark, tmp_path):
    # Synthetic data: every other reply is missing its closing brace.
    lines = [f'{{"object_id": {n}, "is_work": true' + "}" * (n % 2) for n in range(6)]
    (tmp_path / "inbox").write_text("\n".join(lines))
    store = ReplyStore(spark, str(tmp_path / "store"))
    original_conf = spark.conf.getAll
    store.load(str(tmp_path / "inbox"))
    plan = get_last_plan(spark)
    assert "WriteFiles" in plan and ") Sort" not in plan
    assert spark.conf.getAll == original_conf
    assert sorted(collect_rows(store.facts(), "object_id")) == [(1,), (3,), (5,)]
    assert sorted(collect_rows(store.quarantine())) == [(line,) for line in lines[::2]]
    footers = map(pq.read_metadata, tmp_path.glob("store/**/status=*/*.parquet"))
    assert [footer.row_group(0).column(0).compression for footer in footers] == [
        "ZSTD"
    ] * 2
