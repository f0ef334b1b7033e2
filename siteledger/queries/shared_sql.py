"""DuckDB SQL fragments shared across queries."""

from collections.abc import Iterable

from siteledger import model

LINE_COLUMNS_SQL = ", ".join(model.LINE_KEYS)
FACT_COLUMNS_SQL = ", ".join(model.FACT_COLUMNS)
NOT_NULL_FILTER = " AND ".join(
    f"{column} IS NOT NULL" for column in (*model.LINE_KEYS, "date", "fraction")
)
HISTORY_START_FILTER = f"date >= DATE '{model.HISTORY_START}'"

FACT_VIEWS_UNION = """(
    SELECT true AS is_work, * FROM works_names_mv
    UNION ALL
    SELECT false AS is_work, * FROM resource_names_mv
)"""

#: Joins reports to their day, schedule and site. The preceding FROM clause must alias the
#: report table as ``report``.
JOURNAL_JOINS = """
    JOIN object_day filed ON filed.id = report.id_object_day
    JOIN object_schedules schedule ON schedule.id = filed.id_object_schedules
    JOIN building_objects site ON site.id = schedule.id_building_object"""

CLASSIFIED_WORKS_CTE = """classified AS (
    SELECT works.id AS id_work, works.name, p.name AS processed_name, g.name AS granulary_name,
        t.name AS typed_lvl2_name, physical_volume, measurement_unit,
        p.id IS NOT NULL AND g.id IS NOT NULL AND t.id IS NOT NULL AS has_all_levels
    FROM works
    JOIN work_info ON id_work = works.id
    LEFT JOIN work_levels p ON p.id = id_processed_work AND p.name_level = 'processed_name'
    LEFT JOIN work_levels g ON g.id = id_granulary_work AND g.name_level = 'granulary_name'
    LEFT JOIN work_levels t ON t.id = id_typed_lvl2_work AND t.name_level = 'typed_lvl2_name'
)"""

JOURNAL_WORKS_CTE = f"""{CLASSIFIED_WORKS_CTE},
journal_works AS (
    SELECT site.id AS object_id, site.name AS object_name, filed.date, classified.name,
        processed_name, granulary_name, typed_lvl2_name, physical_volume, measurement_unit,
        fraction, reported_at
    FROM work_completeness report {JOURNAL_JOINS}
    JOIN classified ON classified.id_work = report.id_work
)"""

JOURNAL_RESOURCES_CTE = f"""journal_resources AS (
    SELECT site.id AS object_id, site.name AS object_name, filed.date, r.name,
        coalesce(processed_name, r.name) AS processed_name,
        coalesce(granulary_name, r.name) AS granulary_name,
        coalesce(typed_lvl2_name, r.name) AS typed_lvl2_name,
        physical_volume, measurement_unit, fraction, reported_at
    FROM resource_usage report {JOURNAL_JOINS}
    JOIN basic_resources r ON r.id = report.id_resource
)"""

#: Work and resource journal reports with a non-null date, projected to the fact view schema.
FRESH_ROWS_CTE = f"""{JOURNAL_WORKS_CTE}, {JOURNAL_RESOURCES_CTE},
fresh AS (
    FROM (
        SELECT true AS is_work, {FACT_COLUMNS_SQL} FROM journal_works
        UNION ALL SELECT false, {FACT_COLUMNS_SQL} FROM journal_resources
    ) WHERE date IS NOT NULL
)"""

WORK_CELLS_CTE = f"""cells AS (
    SELECT object_id, {LINE_COLUMNS_SQL}, date, avg(fraction) AS fraction
    FROM works_names_mv WHERE {NOT_NULL_FILTER} AND {HISTORY_START_FILTER} GROUP BY ALL
)"""

#: Unpivots work rows to one row per name level and explodes pulls to one row per distinct work.
WORK_MENTIONS_CTE = """mentions AS (
    SELECT object_id, date, 'processed_name' AS name_level, processed_name AS work
    FROM works_names_mv
    UNION ALL SELECT object_id, date, 'granulary_name', granulary_name FROM works_names_mv
    UNION ALL SELECT object_id, date, 'typed_lvl2_name', typed_lvl2_name FROM works_names_mv
),
day_names AS (SELECT DISTINCT * FROM mentions WHERE date IS NOT NULL AND work IS NOT NULL),
pull_names AS (
    SELECT DISTINCT * FROM (SELECT pull_id, name_level, unnest(works) AS work FROM pulls)
    WHERE work IS NOT NULL
),
pull_sizes AS (SELECT pull_id, count(*) AS n_works FROM pull_names GROUP BY ALL)"""

#: Finds exact-match days by relational division: days with all of a pull's works and no others.
EXACT_DAYS_CTE = f"""{WORK_MENTIONS_CTE},
covering AS (
    SELECT pull_id, name_level, object_id, date
    FROM pull_names JOIN day_names USING (name_level, work) JOIN pull_sizes USING (pull_id)
    GROUP BY pull_id, name_level, object_id, date, n_works HAVING count(*) = n_works
),
others AS (
    SELECT * FROM covering JOIN day_names USING (name_level, object_id, date)
    ANTI JOIN pull_names USING (pull_id, work)
),
exact_days AS (
    SELECT pull_id, object_id, date FROM covering
    EXCEPT SELECT pull_id, object_id, date FROM others
)"""


def format_in_list(values: Iterable[str | int]) -> str:
    """Format values as a parenthesised list of SQL literals for an IN clause."""
    literals = (
        str(value) if isinstance(value, int) else "'" + value.replace("'", "''") + "'"
        for value in values
    )
    return f"({', '.join(literals)})"


def site_rows_sql(condition: str = "true") -> str:
    """Build a query for each site's unpaginated schedule rows, filtering the views by ``condition``."""
    return f"""
    SELECT v.* FROM {FACT_VIEWS_UNION} v
    JOIN (
        SELECT object_id, min(date) AS first_date, max(date) AS last_date
        FROM works_names_mv WHERE {HISTORY_START_FILTER} AND {condition} GROUP BY ALL
    ) USING (object_id)
    WHERE date BETWEEN first_date AND last_date AND {condition}"""


def site_cells_sql(condition: str = "true") -> str:
    """Build a query that aggregates the rows from `site_rows_sql` into pivot cells."""
    return f"""
    SELECT object_id, is_work, {LINE_COLUMNS_SQL}, date, avg(fraction) AS fraction
    FROM ({site_rows_sql(condition)}) WHERE {NOT_NULL_FILTER} GROUP BY ALL"""
