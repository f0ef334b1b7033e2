"""Expose the library's operators as SQL table functions.

Each function applies equality predicates on its arguments to an operator's output, so the logic
is defined only once. Constant arguments become filters. Correlated arguments, as in
``FROM pulls, LATERAL exact_days(works, name_level)``, become a single equi-join with the outer
table. No Python workers are used.
"""

import datetime
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.model import LEVEL_COLUMNS, PIVOT_KEYS, SITE_LINE_KEYS, Level
from siteledger.operators.catalogue import get_all_entries
from siteledger.operators.facts import day_sets, aggregate_mean_cells, since
from siteledger.operators.schedules import build_schedules
from siteledger.operators.selection import get_reported_entries
from siteledger.sources.tables import Tables

#: Normalizes the ``works`` argument to match a day's work set: sorted, distinct and non-null.
REQUESTED_WORKS_SQL = "sort_array(array_except(works, array(NULL)))"

_LEVEL_PARAM_DDL = f"STRING DEFAULT '{Level.GRANULARY.column}'"


class TableFunction(NamedTuple):
    """A SQL table function that selects ``columns`` from ``source``, filtered by ``condition``."""

    parameters: str
    source: Callable[[Tables, datetime.date], DataFrame]
    columns: tuple[str, ...]
    condition: str

    def definition(self, name: str, source: DataFrame, view_name: str) -> str:
        """Return the CREATE FUNCTION statement, given ``source`` registered as ``view_name``."""
        return_schema = ", ".join(map(" ".join, source.select(*self.columns).dtypes))
        return f"""
            CREATE OR REPLACE TEMPORARY FUNCTION {name}({self.parameters})
            RETURNS TABLE ({return_schema})
            RETURN SELECT {", ".join(self.columns)} FROM {view_name} WHERE {self.condition}"""


def _build_day_sets(tables: Tables, start: datetime.date) -> DataFrame:
    return day_sets(tables.works_names_mv)


def _build_schedule_cells(tables: Tables, start: datetime.date) -> DataFrame:
    return build_schedules(*tables.fact_views(), start=start).cells


def _build_named_work_cells(tables: Tables, start: datetime.date) -> DataFrame:
    names_by_level = F.create_map(
        *[to_column(level) for level in LEVEL_COLUMNS for to_column in (F.lit, F.col)]
    )
    cells = aggregate_mean_cells(since(tables.works_names_mv, start), SITE_LINE_KEYS)
    return cells.select("*", F.explode(names_by_level).alias("name_level", "work_name"))


def _get_reported_names(tables: Tables, start: datetime.date) -> DataFrame:
    entries = get_reported_entries(tables).join(
        get_all_entries(tables), ["catalogue", "id"]
    )
    return entries.select("object_id", "catalogue", "name").distinct()


TABLE_FUNCTIONS = {
    "exact_days": TableFunction(
        f"works ARRAY<STRING>, level {_LEVEL_PARAM_DDL}",
        _build_day_sets,
        ("object_id", "date", "n_rows"),
        f"name_level = level AND day_works = {REQUESTED_WORKS_SQL}",
    ),
    "schedule_cells": TableFunction(
        "site BIGINT",
        _build_schedule_cells,
        (*PIVOT_KEYS, "date", "fraction"),
        "object_id = site",
    ),
    "work_cells": TableFunction(
        f"level {_LEVEL_PARAM_DDL}",
        _build_named_work_cells,
        ("work_name", *SITE_LINE_KEYS, "date", "fraction"),
        "name_level = level",
    ),
    "sites_reporting": TableFunction(
        f"item STRING, level {_LEVEL_PARAM_DDL}",
        _get_reported_names,
        ("object_id",),
        "name = item AND catalogue = level",
    ),
}
