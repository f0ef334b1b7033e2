"""Run user-supplied SELECT statements against the input tables and library table functions."""

import datetime
import re
import threading
import uuid
from collections.abc import Iterable, Mapping, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.model import HISTORY_START, TABLE_SCHEMAS
from siteledger.operators.table_functions import TABLE_FUNCTIONS, TableFunction
from siteledger.sources.tables import Tables

#: Matches comments and semicolons; group 1 captures everything else, with quoted text as one token.
_SQL_TOKEN_PATTERN = re.compile(
    r"""--[^\r\n]*|/\*.*?\*/|;|(\b[rR]'[^']*'|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|\S)""",
    re.DOTALL,
)

#: Serializes query analysis, during which table functions are registered under shared names.
_analysis_lock = threading.Lock()


def register_views(tables: Tables, names: Iterable[str] = tuple(TABLE_SCHEMAS)) -> None:
    """Register tables as session-scoped temporary views with the same names."""
    for name in names:
        tables[name].createOrReplaceTempView(name)


def run_select(
    tables: Tables,
    statement: str,
    parameters: Mapping | Sequence | None = None,
    start_date: datetime.date = HISTORY_START,
    functions: Mapping[str, TableFunction] = TABLE_FUNCTIONS,
) -> DataFrame:
    """Run a parameterized query with ``:name`` or ``?`` markers.

    All source tables and ``functions`` are available by name for this call only. Functions already
    defined in the session take precedence. The session's views, functions and cached tables are
    left unchanged. Parameters are bound, never interpolated, so quotes or line breaks in them
    cannot inject SQL. Spark errors propagate unchanged.
    """
    spark = tables.spark
    if parameters is not None:
        parameters = (
            dict(parameters) if isinstance(parameters, Mapping) else list(parameters)
        )
    # Opening a table costs a request, so skip unmentioned ones unless IDENTIFIER could name them.
    tokens = set(re.findall(r"\w+", statement.lower()))
    referenced_tables = [
        name
        for name in TABLE_SCHEMAS
        if tokens & {name, "identifier"} and name in tables
    ]
    called_functions = functions.keys() & re.findall(r"(\w+)`?\s*\(", statement.lower())
    with _analysis_lock, ExitStack() as stack:
        ctes = [
            f"{name} AS (TABLE {_register_scoped_view(tables[name], stack)})"
            for name in referenced_tables
        ]
        for name in called_functions:
            if not spark.catalog.functionExists(name):
                function = functions[name]
                source_df = function.source(tables, start_date)
                spark.sql(
                    function.definition(
                        name, source_df, _register_scoped_view(source_df, stack)
                    )
                )
                stack.callback(spark.sql, f"DROP TEMPORARY FUNCTION {name}")
        # Only queries are valid inside parentheses, so DML and DDL statements fail to parse.
        query = f"({_strip_statement_terminator(statement)}\n)"
        return spark.sql(
            f"WITH {', '.join(ctes)} {query}" if ctes else query, parameters
        )


def _register_scoped_view(df: DataFrame, stack: ExitStack) -> str:
    """Register ``df`` as a temporary view until ``stack`` exits, and return the view name.

    Dropping a view also uncaches any equivalent plan. An always-true filter makes this plan
    unique while still letting it read from existing caches.
    """
    view_name = f"siteledger_{uuid.uuid4().hex}"
    df.where(F.lit(view_name).isNotNull()).createTempView(view_name)
    stack.callback(df.sparkSession.catalog.dropTempView, view_name)
    return view_name


def _strip_statement_terminator(statement: str) -> str:
    """Strip trailing semicolons and comments from the statement."""
    token_ends = [
        match.end() for match in _SQL_TOKEN_PATTERN.finditer(statement) if match[1]
    ]
    return statement[: max(token_ends, default=0)]
