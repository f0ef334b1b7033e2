"""DuckDB SQL reference implementations of the lookup queries."""

from siteledger.queries.lookups import LOOKUP_WORKS
from siteledger.queries.shared_sql import (
    CLASSIFIED_WORKS_CTE,
    HISTORY_START_FILTER,
    EXACT_DAYS_CTE,
    JOURNAL_JOINS,
    WORK_CELLS_CTE,
    format_in_list,
)

WORK_NAME_MAPPING = f"""
    WITH {CLASSIFIED_WORKS_CTE}
    SELECT DISTINCT name AS work_name, granulary_name, typed_lvl2_name AS lvl2_name, processed_name
    FROM classified WHERE has_all_levels"""

CATALOGUE_NAMES = """
    SELECT name_level AS catalogue, name FROM work_levels
    UNION SELECT 'resource', name FROM basic_resources"""

IDS_BY_NAMES = """
    WITH found AS (
        SELECT pull_id, true AS is_work, name, id
        FROM (SELECT pull_id, name_level, unnest(works) AS name FROM pulls)
        LEFT JOIN work_levels USING (name_level, name)
        UNION
        SELECT pull_id, false, name, id
        FROM (SELECT pull_id, unnest(resources) AS name FROM pulls)
        LEFT JOIN basic_resources USING (name)
    )
    SELECT pull_id, is_work, name, coalesce(list(id ORDER BY id) FILTER (id IS NOT NULL), []) AS ids
    FROM found WHERE name IS NOT NULL GROUP BY ALL"""

BULK_OBJECT_SEARCH = f"""
    WITH hits AS (
        SELECT pull_id, site.id AS object_id, true AS is_work
        FROM work_completeness report {JOURNAL_JOINS}
        JOIN (
            SELECT id_work, 'processed_name' AS name_level, id_processed_work AS id FROM work_info
            UNION SELECT id_work, 'granulary_name', id_granulary_work FROM work_info
            UNION SELECT id_work, 'typed_lvl2_name', id_typed_lvl2_work FROM work_info
        ) link ON link.id_work = report.id_work
        JOIN work_levels entry ON entry.id = link.id AND entry.name_level = link.name_level
        JOIN pulls ON pulls.name_level = entry.name_level AND list_contains(pulls.works, entry.name)
        UNION
        SELECT pull_id, site.id, false
        FROM resource_usage report {JOURNAL_JOINS}
        JOIN basic_resources entry ON entry.id = id_resource
        JOIN pulls ON list_contains(resources, entry.name)
    )
    SELECT pull_id, object_id, bool_or(is_work) AS by_work, bool_or(NOT is_work) AS by_resource
    FROM hits GROUP BY ALL"""

SITE_LOOKUP = f"""
    SELECT object_id, site.name AS object_name, count(*) AS n_rows, count(DISTINCT date) AS n_days,
        min(date) AS first_date, max(date) AS last_date, sum(fraction) AS total
    FROM works_names_mv JOIN building_objects site ON site.id = object_id
    WHERE granulary_name IN {format_in_list(LOOKUP_WORKS)} AND {HISTORY_START_FILTER}
    GROUP BY object_id, site.name"""

PULL_PRODUCTIVITY = f"""
    WITH {EXACT_DAYS_CTE}, {WORK_CELLS_CTE},
    named AS (
        UNPIVOT cells ON processed_name, granulary_name, typed_lvl2_name
        INTO NAME name_level VALUE work
    ),
    compared AS (
        SELECT pull_id, work, measurement_unit, fraction, exact_days.date IS NOT NULL AS is_exact
        FROM pull_names JOIN named USING (name_level, work)
        LEFT JOIN exact_days USING (pull_id, object_id, date)
    )
    SELECT pull_id, work AS work_name, measurement_unit,
        count(*) FILTER (is_exact) AS n_cells, avg(fraction) FILTER (is_exact) AS mean_output,
        count(*) FILTER (NOT is_exact) AS n_other, avg(fraction) FILTER (NOT is_exact) AS mean_other
    FROM compared GROUP BY ALL HAVING n_cells > 0"""
