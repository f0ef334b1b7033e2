"""DuckDB SQL for the build, refresh and audit queries."""

from siteledger.queries.shared_sql import (
    FACT_VIEWS_UNION,
    CLASSIFIED_WORKS_CTE,
    NOT_NULL_FILTER,
    HISTORY_START_FILTER,
    FACT_COLUMNS_SQL,
    FRESH_ROWS_CTE,
    JOURNAL_RESOURCES_CTE,
    JOURNAL_WORKS_CTE,
    LINE_COLUMNS_SQL,
    site_cells_sql,
)
from siteledger.queries.upkeep import CACHE_CUTOFF_DATE

WORK_FACTS = f"WITH {JOURNAL_WORKS_CTE} SELECT {FACT_COLUMNS_SQL} FROM journal_works"

RESOURCE_FACTS = (
    f"WITH {JOURNAL_RESOURCES_CTE} SELECT {FACT_COLUMNS_SQL} FROM journal_resources"
)

VIEW_REFRESH = f"""
    WITH {FRESH_ROWS_CTE},
    fates AS (
        SELECT 'added' AS fate, * FROM fresh
        UNION ALL
        SELECT 'kept', * FROM {FACT_VIEWS_UNION} ANTI JOIN fresh USING (is_work, object_id, date)
        UNION ALL
        SELECT 'removed', * FROM {FACT_VIEWS_UNION} SEMI JOIN fresh USING (is_work, object_id, date)
    )
    SELECT is_work, object_id,
        count(*) FILTER (fate = 'kept') AS kept_rows,
        count(*) FILTER (fate = 'removed') AS removed_rows,
        count(*) FILTER (fate = 'added') AS added_rows,
        count(DISTINCT date) FILTER (fate <> 'removed') AS n_days,
        sum(fraction) FILTER (fate <> 'removed') AS total
    FROM fates GROUP BY ALL"""

_CACHE_CUTOFF_FILTER = f"date < DATE '{CACHE_CUTOFF_DATE}'"

NEW_CACHE_CELLS = f"""
    SELECT * FROM ({site_cells_sql()})
    ANTI JOIN ({site_cells_sql(_CACHE_CUTOFF_FILTER)}) USING (object_id, is_work, {LINE_COLUMNS_SQL}, date)"""

VIEW_DRIFT = f"""
    WITH {JOURNAL_WORKS_CTE},
    totals AS (
        SELECT object_id, date, name,
            sum(coalesce(fraction, 0)) FILTER (in_view) AS view_total,
            sum(coalesce(fraction, 0)) FILTER (NOT in_view) AS journal_total
        FROM (
            SELECT true AS in_view, {FACT_COLUMNS_SQL} FROM works_names_mv
            UNION ALL SELECT false, {FACT_COLUMNS_SQL} FROM journal_works
        ) WHERE date IS NOT NULL AND name IS NOT NULL GROUP BY ALL
    )
    SELECT object_id, date, name,
        CASE WHEN view_total IS NULL THEN 'added' WHEN journal_total IS NULL THEN 'removed'
            WHEN abs(view_total - journal_total) > 1e-6 THEN 'changed' END AS change,
        view_total, journal_total
    FROM totals WINDOW site_day AS (PARTITION BY object_id, date)
    QUALIFY count(view_total) OVER site_day > 0 AND count(journal_total) OVER site_day > 0
        AND change IS NOT NULL"""


def _foreign_key_check_sql(table: str, column: str, parent_table: str) -> str:
    return f"""
    SELECT '{table}.{column}' AS link, count(*) AS n_rows, count(*) - count({column}) AS n_null,
        count({column}) FILTER (target IS NULL) AS n_dangling,
        count(DISTINCT {column}) FILTER (target IS NULL) AS n_missing_ids
    FROM {table} LEFT JOIN (SELECT id AS target FROM {parent_table}) ON target = {column}"""


JOURNAL_INTEGRITY = " UNION ALL ".join(
    [
        _foreign_key_check_sql("work_completeness", "id_work", "works"),
        _foreign_key_check_sql("work_completeness", "id_object_day", "object_day"),
        _foreign_key_check_sql("resource_usage", "id_resource", "basic_resources"),
        _foreign_key_check_sql("resource_usage", "id_object_day", "object_day"),
        _foreign_key_check_sql("object_day", "id_object_schedules", "object_schedules"),
        _foreign_key_check_sql(
            "object_schedules", "id_building_object", "building_objects"
        ),
        _foreign_key_check_sql("work_info", "id_work", "works"),
        _foreign_key_check_sql(
            "work_info",
            "id_processed_work",
            "work_levels WHERE name_level = 'processed_name'",
        ),
        _foreign_key_check_sql(
            "work_info",
            "id_granulary_work",
            "work_levels WHERE name_level = 'granulary_name'",
        ),
        _foreign_key_check_sql(
            "work_info",
            "id_typed_lvl2_work",
            "work_levels WHERE name_level = 'typed_lvl2_name'",
        ),
    ]
)

PIVOT_LOSSES = f"""
    WITH ranges AS (
        SELECT object_id, min(date) AS first_date, max(date) AS last_date
        FROM works_names_mv WHERE {HISTORY_START_FILTER} GROUP BY ALL
    )
    SELECT object_id, is_work,
        CASE WHEN date IS NULL THEN 'null_date'
            WHEN NOT {HISTORY_START_FILTER} THEN 'before_start'
            WHEN NOT is_work AND first_date IS NULL THEN 'no_works'
            WHEN NOT is_work AND date NOT BETWEEN first_date AND last_date THEN 'outside_range'
            WHEN {LINE_COLUMNS_SQL.replace(",", " IS NULL OR")} IS NULL THEN 'null_key'
            WHEN fraction IS NULL THEN 'null_fraction'
            ELSE 'kept' END AS outcome,
        count(*) AS n_rows, sum(fraction) AS total
    FROM {FACT_VIEWS_UNION} LEFT JOIN ranges USING (object_id) GROUP BY ALL"""

CELL_COLLISIONS = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY is_work, {FACT_COLUMNS_SQL}) = 1 AS is_first
        FROM {FACT_VIEWS_UNION} WHERE {NOT_NULL_FILTER}
    )
    SELECT is_work, {LINE_COLUMNS_SQL}, date, count(*) AS n_rows, count(*) FILTER (is_first) AS n_distinct,
        count(DISTINCT object_id) AS n_objects, avg(fraction) AS mean_all,
        avg(fraction) FILTER (is_first) AS mean_distinct
    FROM numbered GROUP BY ALL HAVING count(*) > 1"""

LEVEL_CONFLICTS = f"""
    WITH {CLASSIFIED_WORKS_CTE},
    weights AS (
        SELECT from_level, from_name, target, count(DISTINCT id_work) AS weight
        FROM (
            SELECT id_work, 'name' AS from_level, name AS from_name, processed_name AS target
            FROM classified
            UNION SELECT id_work, 'processed_name', processed_name, granulary_name FROM classified
            UNION SELECT id_work, 'granulary_name', granulary_name, typed_lvl2_name FROM classified
        ) WHERE from_name IS NOT NULL AND target IS NOT NULL GROUP BY ALL
    )
    SELECT from_level, from_name, count(*) AS n_targets,
        first(target ORDER BY weight DESC, target) AS main_target,
        max(weight) AS main_works, max(weight) / sum(weight) AS main_share
    FROM weights GROUP BY ALL HAVING count(*) > 1"""

NAME_SPELLING_VARIANTS = r"""
    WITH spellings AS (
        SELECT name, count(*) AS n_works,
            trim(regexp_replace(lower(nfc_normalize(name)), '[\t-\r\x{85}\pZ]+', ' ', 'g'))
                AS folded
        FROM works GROUP BY name
    )
    SELECT name, folded, n_works,
        first(name) OVER (PARTITION BY folded ORDER BY n_works DESC, name) AS preferred
    FROM spellings WHERE folded <> '' QUALIFY count(*) OVER (PARTITION BY folded) > 1"""

MERGED_SITES = f"""
    WITH ids AS (
        SELECT id AS object_id,
            CASE WHEN name <> '' THEN min(id) OVER (PARTITION BY name) ELSE id END AS site
        FROM (SELECT id FROM building_objects UNION SELECT object_id FROM {FACT_VIEWS_UNION})
        LEFT JOIN building_objects USING (id)
    ),
    fates AS (
        SELECT site, is_work, fraction, date IS NULL
            OR object_id = min(object_id) OVER (PARTITION BY is_work, site, date, {LINE_COLUMNS_SQL}) AS kept
        FROM {FACT_VIEWS_UNION} JOIN ids USING (object_id)
    ),
    sites AS (
        SELECT site, list(object_id ORDER BY object_id)[2:] AS merged_ids FROM ids GROUP BY ALL
    )
    SELECT site AS object_id, merged_ids, count(*) FILTER (NOT kept) AS dropped_rows,
        count(*) FILTER (kept AND is_work) AS work_rows,
        count(*) FILTER (kept AND NOT is_work) AS resource_rows,
        coalesce(sum(fraction) FILTER (kept AND is_work), 0) AS work_total,
        coalesce(sum(fraction) FILTER (kept AND NOT is_work), 0) AS resource_total
    FROM sites LEFT JOIN fates USING (site) GROUP BY ALL"""
