"""Intermediate pipeline steps in DuckDB SQL. Site searches are defined in `schedules_sql`."""

from siteledger.queries.pulls_sql import PULL_ROWS, TOTALS_CTE
from siteledger.queries.schedules import TRENCH_AND_SLAB_WORKS
from siteledger.queries.schedules_sql import (
    REGISTERED_SITES,
    SITES_WITH_WORKS,
    site_batches_sql,
    paged_rows_cte,
)
from siteledger.queries.shared_sql import (
    HISTORY_START_FILTER,
    FACT_COLUMNS_SQL,
    format_in_list,
    site_cells_sql,
    site_rows_sql,
)

OBJECT_BATCHES = site_batches_sql(REGISTERED_SITES, 100)

DATED_WORK_ROWS = (
    f"SELECT *, true AS is_work FROM works_names_mv WHERE {HISTORY_START_FILTER}"
)

WORK_DATE_RANGE = f"""
    SELECT object_id, min(date) AS from_date, max(date) AS to_date
    FROM works_names_mv WHERE {HISTORY_START_FILTER} GROUP BY ALL"""

DATE_ALIGNED_PAGES = f"""{paged_rows_cte(SITES_WITH_WORKS, 1, 1000)}
    SELECT batch_id AS object_id, page, min(date) AS from_date,
        coalesce(lead(min(date)) OVER (PARTITION BY batch_id ORDER BY page) - 1, max(date))
            AS to_date
    FROM pages GROUP BY batch_id, page"""

FIRST_WORK_ROWS = f"""
    SELECT * FROM works_names_mv WHERE {HISTORY_START_FILTER}
    QUALIFY 1000 >= row_number() OVER (
        PARTITION BY object_id ORDER BY date, {FACT_COLUMNS_SQL.replace(",", " NULLS FIRST,")} NULLS FIRST
    )"""

ROWS_BEFORE_LAST_DATE = f"""
    SELECT * FROM works_names_mv WHERE {HISTORY_START_FILTER}
    QUALIFY date < max(date) OVER (PARTITION BY object_id)"""

SCHEDULE_ROWS = site_rows_sql()

RESOURCES_IN_WORK_RANGE = f"SELECT * FROM ({SCHEDULE_ROWS}) WHERE NOT is_work"

SCHEDULE_CELLS = site_cells_sql()

DAYS_WITH_OTHER_WORKS = f"""
    SELECT DISTINCT object_id, date FROM works_names_mv
    WHERE processed_name NOT IN {format_in_list(TRENCH_AND_SLAB_WORKS)} AND date IS NOT NULL"""

PULL_WORK_ROWS = f"SELECT pull_id, {FACT_COLUMNS_SQL} FROM ({PULL_ROWS}) WHERE is_work"

PULL_RESOURCE_ROWS = (
    f"SELECT pull_id, {FACT_COLUMNS_SQL} FROM ({PULL_ROWS}) WHERE NOT is_work"
)

PULL_WORK_TOTALS = f"WITH {TOTALS_CTE} SELECT * FROM totals"

ADVANCING_WORK_TOTALS = f"WITH {TOTALS_CTE} SELECT * FROM advancing"
