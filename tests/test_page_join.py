"""Tests for the size limit on broadcasting the page lookup when joining it to view rows."""

import re
from siteledger.plans import joins
from tests.comparison import get_physical_plan


def test_table_over_limit_is_not_auto_broadcast(spark):
    lookup = joins.broadcast_if_small(spark.range(1000), max_bytes=100)
    joined = spark.range(0, 10**7, 500).join(lookup, "id")
    assert sorted(joined.collect()) == [(0,), (500,)]
    assert "Broadcast" not in get_physical_plan(joined)
