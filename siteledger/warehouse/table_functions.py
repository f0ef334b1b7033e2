"""Warehouse-backed SQL table functions that return the same results while scanning less data."""

import datetime

from pyspark.sql import DataFrame

from siteledger.model import FACT_VIEWS
from siteledger.operators.table_functions import (
    REQUESTED_WORKS_SQL,
    TABLE_FUNCTIONS,
    TableFunction,
)
from siteledger.sources.tables import Tables
from siteledger.warehouse.facts import SiteFacts
from siteledger.warehouse.pull_index import PullIndex, work_set_partition_filter
from siteledger.warehouse.site_index import SiteIndex


def build_table_functions(
    facts: SiteFacts | None, site_index: SiteIndex | None, pull_index: PullIndex | None
) -> dict[str, TableFunction]:
    """Return all table functions, each reading only the given facts or index where possible."""
    functions = dict(TABLE_FUNCTIONS)
    if facts:
        for name in ("schedule_cells", "work_cells"):
            functions[name] = _with_period_pruning(functions[name], facts)
    if site_index:
        functions["sites_reporting"] = functions["sites_reporting"]._replace(
            source=lambda tables, start: site_index.reported_names()
        )
    if pull_index:
        base_function = functions["exact_days"]
        functions["exact_days"] = base_function._replace(
            source=lambda tables, start: pull_index.day_sets(),
            condition=f"{base_function.condition} AND {work_set_partition_filter('level', REQUESTED_WORKS_SQL)}",
        )
    return functions


def _with_period_pruning(function: TableFunction, facts: SiteFacts) -> TableFunction:
    def read_pruned_source(tables: Tables, start: datetime.date) -> DataFrame:
        views = dict(zip(FACT_VIEWS, facts.views(start)))
        return function.source(tables.with_frames(**views), start)

    return function._replace(source=read_pruned_source)
