"""Stored-history queries in DuckDB SQL, computed directly from the source tables."""

from siteledger.queries.lookups_sql import BULK_OBJECT_SEARCH
from siteledger.queries.pulls_sql import (
    DAYS_COVERING_PULL,
    EXACT_PULL_DAYS,
    PULL_SCHEDULES,
)
from siteledger.queries.shared_sql import (
    FACT_VIEWS_UNION,
    FACT_COLUMNS_SQL,
    FRESH_ROWS_CTE,
    JOURNAL_RESOURCES_CTE,
    JOURNAL_WORKS_CTE,
    LINE_COLUMNS_SQL,
    site_cells_sql,
)
from siteledger.queries.stored import DELIVERY_DAY, RECENT_START


def _with_refreshed_views(query: str) -> str:
    """Wrap ``query`` so it reads both fact views as if refreshed from the full journal."""
    return f"""
    WITH {FRESH_ROWS_CTE},
    refreshed AS MATERIALIZED (
        FROM fresh UNION ALL FROM {FACT_VIEWS_UNION} ANTI JOIN fresh USING (is_work, object_id, date)
    )
    FROM (
        WITH works_names_mv AS (SELECT {FACT_COLUMNS_SQL} FROM refreshed WHERE is_work),
        resource_names_mv AS (SELECT {FACT_COLUMNS_SQL} FROM refreshed WHERE NOT is_work)
        FROM ({query})
    )"""


FOUND_SCHEDULES = f"""
    SELECT object_id, is_work, {LINE_COLUMNS_SQL}, pull_ids,
        list(date ORDER BY date) AS dates, list(fraction ORDER BY date) AS cells
    FROM ({site_cells_sql()})
    JOIN (
        SELECT object_id, list(pull_id ORDER BY pull_id) AS pull_ids
        FROM ({BULK_OBJECT_SEARCH}) WHERE by_work AND by_resource GROUP BY ALL
    ) USING (object_id)
    GROUP BY ALL"""

DELIVERY_LOG = f"""
    WITH {JOURNAL_WORKS_CTE}, {JOURNAL_RESOURCES_CTE},
    delivered AS (
        SELECT 2 + coalesce(sign(reported_at::DATE - DATE '{DELIVERY_DAY}'), -1)::INT AS delivery,
            is_work, object_id, date, count(*) AS added_rows, sum(fraction) AS added
        FROM (
            SELECT true AS is_work, * FROM journal_works
            UNION ALL SELECT false, * FROM journal_resources
        ) WHERE date IS NOT NULL GROUP BY ALL
    ),
    original AS (SELECT is_work, object_id, date, count(*) AS n FROM {FACT_VIEWS_UNION} GROUP BY ALL)
    SELECT delivery, is_work, object_id, date,
        CASE WHEN row_number() OVER so_far = 1 THEN coalesce(n, 0) ELSE 0 END AS removed_rows,
        added_rows, (sum(added_rows) OVER so_far)::BIGINT AS n_rows, sum(added) OVER so_far AS total
    FROM delivered LEFT JOIN original USING (is_work, object_id, date)
    WINDOW so_far AS (PARTITION BY is_work, object_id, date ORDER BY delivery)"""

PULL_DAY_CHANGES = f"""
    SELECT pull_id, object_id, date,
        CASE WHEN earlier.n_rows IS NULL THEN 'gained' WHEN later.n_rows IS NULL THEN 'lost'
            ELSE 'kept' END AS change
    FROM ({EXACT_PULL_DAYS}) earlier
    FULL JOIN ({_with_refreshed_views(EXACT_PULL_DAYS)}) later USING (pull_id, object_id, date)"""

REFRESHED_PULL_SCHEDULES = _with_refreshed_views(PULL_SCHEDULES)

REFRESHED_COVERING_DAYS = _with_refreshed_views(DAYS_COVERING_PULL)

RECENT_SCHEDULES = _with_refreshed_views(f"""
    FROM ({site_cells_sql(f"date >= DATE '{RECENT_START}'")})
    SEMI JOIN building_objects ON id = object_id""")

SITE_PLACEMENTS = f"""
    WITH sizes AS (
        SELECT object_id, count(*) AS n, count(*) FILTER (is_work) AS work_rows,
            sum(count(*)) OVER ()::BIGINT AS n_all
        FROM {FACT_VIEWS_UNION} GROUP BY object_id
    ),
    fitted AS (
        SELECT *, least(greatest(2 ** ceil(log2(n_all // 20000000 + 1)), 128), 65536) AS buckets
        FROM sizes
    )
    SELECT object_id, n > greatest(4 * n_all / buckets, 1000) AS is_large, work_rows,
        n - work_rows AS resource_rows
    FROM fitted"""

PRECEDENT_SITES = f"""
    SELECT pull_id, object_id, count(*) AS n_days, min(date) AS first_date, max(date) AS last_date,
        coalesce(by_resource, false) AS had_resource
    FROM ({EXACT_PULL_DAYS}) LEFT JOIN ({BULK_OBJECT_SEARCH}) USING (pull_id, object_id)
    GROUP BY ALL"""
