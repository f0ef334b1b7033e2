"""Tests that the number of cells per partition stays bounded as the input grows."""

import pytest
from pyspark.sql import functions as F

from siteledger.operators.facts import build_work_cells
from siteledger.plans import sizing
from tests.builders import fact, view
from tests.comparison import collect_rows


@pytest.mark.parametrize("n_sites", [100, 400])
def test_cell_partition_count_scales_with_row_count(spark, monkeypatch, n_sites):
    monkeypatch.setattr(sizing, "_WANTED_ROWS", 20)
    works = [
        fact(site, 1, "drill", amount)
        for site in range(n_sites)
        for amount in (1.0, 2.0)
    ]
    cells = build_work_cells(view(spark, works)).withColumn(
        "task", F.spark_partition_id()
    )
    assert max(collect_rows(cells.groupBy("task").count(), "count")) < (30,)
    assert collect_rows(cells, "fraction") == [(1.5,)] * n_sites
