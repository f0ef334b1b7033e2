"""Schedule queries in DuckDB SQL. A recursive CTE assigns dates to pages one day at a time."""

from siteledger.model import Level
from siteledger.queries import schedules as standard
from siteledger.queries.shared_sql import (
    FACT_VIEWS_UNION,
    NOT_NULL_FILTER,
    HISTORY_START_FILTER,
    FRESH_ROWS_CTE,
    JOURNAL_JOINS,
    LINE_COLUMNS_SQL,
    format_in_list,
    site_cells_sql,
)


def _sites_with_works_sql(level: Level, names: tuple[str, ...]) -> str:
    return f"""
    SELECT DISTINCT site.id AS object_id FROM work_completeness report {JOURNAL_JOINS}
    JOIN work_info ON work_info.id_work = report.id_work
    JOIN work_levels entry ON entry.id = {level.link} AND name_level = '{level.column}'
    WHERE entry.name IN {format_in_list(names)}"""


def _sites_with_resources_sql(names: tuple[str, ...]) -> str:
    return f"""
    SELECT DISTINCT site.id AS object_id FROM resource_usage report {JOURNAL_JOINS}
    JOIN basic_resources entry ON entry.id = id_resource WHERE entry.name IN {format_in_list(names)}"""


def site_batches_sql(sites_query: str, batch_size: int) -> str:
    """Build a query that assigns a ``batch_id`` to each ``object_id`` from ``sites_query``."""
    return f"""
    SELECT object_id, min(object_id) OVER (PARTITION BY place // {batch_size}) AS batch_id
    FROM (SELECT object_id, row_number() OVER (ORDER BY object_id) - 1 AS place FROM ({sites_query}))"""


def paged_rows_cte(sites_query: str, batch_size: int, page_size: int | None) -> str:
    """Build a WITH clause whose final CTE, ``paged``, adds batch and page to the schedule rows."""
    page_break_condition = (
        "false" if page_size is None else f"used + days.n >= {page_size}"
    )
    return f"""
    WITH RECURSIVE batched AS MATERIALIZED (
        SELECT * FROM {FACT_VIEWS_UNION} JOIN ({site_batches_sql(sites_query, batch_size)}) USING (object_id)
        WHERE {HISTORY_START_FILTER}
    ),
    days AS MATERIALIZED (
        SELECT batch_id, date, count(*) AS n,
            row_number() OVER (PARTITION BY batch_id ORDER BY date) AS step,
            max(date) OVER (PARTITION BY batch_id) AS last_date
        FROM batched WHERE is_work GROUP BY batch_id, date
    ),
    pages AS (
        SELECT batch_id, date, last_date, step, 0 AS page, n AS used FROM days WHERE step = 1
        UNION ALL
        SELECT days.batch_id, days.date, days.last_date, days.step,
            page + CASE WHEN {page_break_condition} THEN 1 ELSE 0 END,
            days.n + CASE WHEN {page_break_condition} THEN 0 ELSE used END
        FROM pages JOIN days ON days.batch_id = pages.batch_id AND days.step = pages.step + 1
    ),
    paged AS (
        SELECT batched.*, page FROM batched
        ASOF JOIN pages ON pages.batch_id = batched.batch_id AND batched.date >= pages.date
        WHERE batched.date <= last_date
    )"""


def _paged_cells_sql(
    key_columns: str, sites_query: str, batch_size: int, page_size: int | None
) -> str:
    return f"""{paged_rows_cte(sites_query, batch_size, page_size)}
    SELECT {key_columns}, is_work, {LINE_COLUMNS_SQL}, date, avg(fraction) AS fraction
    FROM paged WHERE {NOT_NULL_FILTER} GROUP BY ALL"""


REGISTERED_SITES = "SELECT id AS object_id FROM building_objects"
SITES_WITH_WORKS = "SELECT DISTINCT object_id FROM works_names_mv"
LISTED_SITES = (
    f"{SITES_WITH_WORKS} WHERE object_id IN {format_in_list(standard.LISTED_SITES)}"
)

SITES_BY_WORK_IDS = f"""
    SELECT DISTINCT site.id AS object_id FROM work_completeness report {JOURNAL_JOINS}
    JOIN work_info ON work_info.id_work = report.id_work
    WHERE id_granulary_work IN {format_in_list(standard.TYPICAL_WORK_IDS)}"""

SITES_BY_RESOURCE_IDS = f"""
    SELECT DISTINCT site.id AS object_id FROM resource_usage report {JOURNAL_JOINS}
    WHERE id_resource IN {format_in_list(standard.RESOURCE_IDS)}"""

SITES_BY_WORK_NAMES = _sites_with_works_sql(Level.GRANULARY, standard.TYPICAL_WORKS)

SITES_BY_EITHER_NAME = f"""
    {SITES_BY_WORK_NAMES} UNION {_sites_with_resources_sql(standard.WELDING_EQUIPMENT)}"""

SITES_BY_BOTH_NAMES = f"""
    {_sites_with_works_sql(Level.TYPED_LVL2, standard.TRADES)}
    INTERSECT {_sites_with_resources_sql(standard.HEAVY_EQUIPMENT)}"""

SCHEDULES_BY_IDS = _paged_cells_sql("object_id, page", LISTED_SITES, 1, 5000)

SCHEDULES_BY_WORK_OR_RESOURCE_IDS = _paged_cells_sql(
    "object_id, page", f"{SITES_BY_WORK_IDS} UNION {SITES_BY_RESOURCE_IDS}", 1, 5000
)

SCHEDULES_BY_NAMES_ANY = _paged_cells_sql(
    "object_id, page", SITES_BY_EITHER_NAME, 1, 1000
)

SCHEDULES_BY_NAMES_BOTH = _paged_cells_sql(
    "object_id, page", SITES_BY_BOTH_NAMES, 1, 1000
)

SCHEDULES_IN_OBJECT_BATCHES = _paged_cells_sql(
    "batch_id",
    _sites_with_works_sql(Level.PROCESSED, standard.TRENCH_AND_SLAB_WORKS),
    100,
    None,
)

SCHEDULE_BATCHES = _paged_cells_sql("batch_id, page", REGISTERED_SITES, 100, 1000)

_GRID = f"""
    WITH cells AS ({site_cells_sql()}),
    grid AS (
        SELECT * FROM (SELECT DISTINCT object_id, is_work, {LINE_COLUMNS_SQL} FROM cells)
        JOIN (SELECT DISTINCT object_id, date FROM cells) USING (object_id)
        LEFT JOIN cells USING (object_id, is_work, {LINE_COLUMNS_SQL}, date)
    )"""

RESOURCE_SHEETS_ZERO_FILLED = f"""{_GRID}
    SELECT object_id, {LINE_COLUMNS_SQL}, list(date ORDER BY date) AS dates,
        list(coalesce(fraction, 0) ORDER BY date) AS fractions
    FROM grid WHERE NOT is_work GROUP BY ALL"""

SCHEDULE_PREVIEWS = f"""{_GRID}
    SELECT object_id,
        row_number() OVER (PARTITION BY object_id ORDER BY is_work, {LINE_COLUMNS_SQL})::INT AS position,
        is_work, {LINE_COLUMNS_SQL}, list(fraction ORDER BY date) AS cells
    FROM grid GROUP BY object_id, is_work, {LINE_COLUMNS_SQL} QUALIFY position <= 5"""

EXPORT_MANIFEST = f"""
    SELECT object_id, count(DISTINCT (is_work, {LINE_COLUMNS_SQL})) AS n_lines,
        count(DISTINCT date) AS n_dates, count(*) AS n_cells,
        min(date) AS first_date, max(date) AS last_date,
        coalesce(sum(fraction) FILTER (is_work), 0) AS work_total,
        coalesce(sum(fraction) FILTER (NOT is_work), 0) AS resource_total
    FROM ({site_cells_sql()}) GROUP BY ALL"""

_DAY_OF_MONTH_COLUMNS = ", ".join(
    f"max(fraction) FILTER (day(date) = {day}) AS d{day:02}" for day in range(1, 32)
)

MONTH_SHEETS = f"""
    SELECT object_id, date_trunc('month', date)::DATE AS month, is_work, {LINE_COLUMNS_SQL}, {_DAY_OF_MONTH_COLUMNS}
    FROM ({site_cells_sql()}) GROUP BY ALL"""

EXPORTED_PAGES = f"""{paged_rows_cte(SITES_WITH_WORKS, 1, 1000)}
    SELECT object_id, page,
        min(date) FILTER (is_work) AS first_date, max(date) FILTER (is_work) AS last_date,
        count(*) FILTER (is_work) AS work_rows, count(*) FILTER (NOT is_work) AS resource_rows
    FROM paged GROUP BY ALL"""

_GROUNDWORK_SITES = _sites_with_works_sql(Level.TYPED_LVL2, standard.GROUND_TRADES)

SEARCH_SHEETS = f"""
    WITH cells AS ({_paged_cells_sql("object_id, page", _GROUNDWORK_SITES, 1, 1000)})
    SELECT object_id, page,
        row_number() OVER (PARTITION BY object_id, page ORDER BY is_work, {LINE_COLUMNS_SQL})::INT AS position,
        is_work, {LINE_COLUMNS_SQL}, list(date ORDER BY date) AS dates, list(fraction ORDER BY date) AS cells
    FROM (SELECT DISTINCT object_id, page, is_work, {LINE_COLUMNS_SQL} FROM cells)
    JOIN (SELECT DISTINCT object_id, page, date FROM cells) USING (object_id, page)
    LEFT JOIN cells USING (object_id, page, is_work, {LINE_COLUMNS_SQL}, date)
    GROUP BY object_id, page, is_work, {LINE_COLUMNS_SQL}"""

REFRESHED_SCHEDULES = f"""
    WITH {FRESH_ROWS_CTE},
    refreshed AS (
        FROM fresh UNION ALL FROM {FACT_VIEWS_UNION} ANTI JOIN fresh USING (is_work, object_id, date)
    ),
    ranges AS (
        SELECT object_id, min(date) AS first_date, max(date) AS last_date FROM refreshed
        JOIN ({_sites_with_works_sql(Level.GRANULARY, standard.POURING_AND_DIGGING)}) USING (object_id)
        WHERE is_work AND {HISTORY_START_FILTER} GROUP BY ALL
    )
    SELECT object_id, is_work, {LINE_COLUMNS_SQL}, date, avg(fraction) AS fraction
    FROM refreshed JOIN ranges USING (object_id)
    WHERE date BETWEEN first_date AND last_date AND {NOT_NULL_FILTER} GROUP BY ALL"""

CLOSEST_RESOURCES = f"""
    WITH cells AS MATERIALIZED ({_paged_cells_sql("object_id, page", SITES_WITH_WORKS, 1, 1000)}),
    lines AS MATERIALIZED (
        SELECT *, row_number() OVER () AS line
        FROM (SELECT DISTINCT object_id, page, is_work, {LINE_COLUMNS_SQL} FROM cells)
    ),
    dates AS (SELECT DISTINCT object_id, page, date FROM cells),
    varying AS (
        SELECT line, object_id, page, is_work, name, date, coalesce(fraction, 0) AS amount
        FROM lines JOIN dates USING (object_id, page)
        LEFT JOIN cells USING (object_id, page, is_work, {LINE_COLUMNS_SQL}, date)
        QUALIFY max(amount) OVER (PARTITION BY line) - min(amount) OVER (PARTITION BY line) > 1e-6
    ),
    pairs AS (
        SELECT work.line, machine.name, corr(work.amount, machine.amount) AS raw,
            CASE WHEN abs(raw) <= 1e-9 THEN 0 ELSE raw END AS correlation
        FROM varying work JOIN varying machine USING (object_id, page, date)
        WHERE work.is_work AND NOT machine.is_work GROUP BY work.line, machine.line, machine.name
    ),
    closest AS (
        SELECT line, min(name) AS resource_name, max(correlation) AS correlation
        FROM (FROM pairs QUALIFY correlation >= max(correlation) OVER (PARTITION BY line) - 1e-9)
        GROUP BY line
    )
    SELECT object_id, page, {LINE_COLUMNS_SQL}, n_dates, resource_name, correlation
    FROM lines LEFT JOIN closest USING (line)
    JOIN (SELECT object_id, page, count(*)::INT AS n_dates FROM dates GROUP BY ALL)
        USING (object_id, page)
    WHERE is_work"""
