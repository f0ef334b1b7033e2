"""Pull queries in DuckDB SQL, using explicit range joins."""

from siteledger.queries.shared_sql import (
    NOT_NULL_FILTER,
    EXACT_DAYS_CTE,
    FACT_COLUMNS_SQL,
    JOURNAL_JOINS,
    LINE_COLUMNS_SQL,
    WORK_MENTIONS_CTE,
)

_REQUESTED_RESOURCE_FILTER = (
    "(coalesce(len(resources), 0) = 0 OR list_contains(resources, v.name))"
)

#: Joins each exact-match day (``anchor``) to its work rows and to the requested resource rows
#: dated on or after it.
PAIRS_CTE = f"""{EXACT_DAYS_CTE},
pairs AS (
    SELECT pull_id, true AS is_work, v.*, e.date AS anchor
    FROM exact_days e JOIN works_names_mv v ON v.object_id = e.object_id AND v.date = e.date
    UNION
    SELECT pull_id, false, v.*, e.date
    FROM exact_days e JOIN pulls USING (pull_id)
    JOIN resource_names_mv v ON v.object_id = e.object_id AND v.date >= e.date
    WHERE {_REQUESTED_RESOURCE_FILTER}
)"""

#: Work totals per pull and exact-match day (``totals``), and the subset of days on which every
#: requested work has a non-zero total (``advancing``).
TOTALS_CTE = f"""{PAIRS_CTE},
cells AS (
    SELECT pull_id, is_work, object_id, {LINE_COLUMNS_SQL}, date, avg(fraction) AS fraction
    FROM pairs WHERE date = anchor AND {NOT_NULL_FILTER} GROUP BY ALL
),
name_totals AS (
    SELECT pull_id, object_id, date,
        CASE name_level WHEN 'processed_name' THEN processed_name
            WHEN 'granulary_name' THEN granulary_name ELSE typed_lvl2_name END AS work_name,
        sum(fraction) AS total
    FROM cells JOIN pulls USING (pull_id) GROUP BY ALL
),
totals AS (
    SELECT t.* FROM name_totals t
    SEMI JOIN pull_names n ON n.pull_id = t.pull_id AND n.work = t.work_name
),
advancing AS (
    SELECT totals.* FROM totals JOIN pull_sizes USING (pull_id)
    QUALIFY n_works = count(*) FILTER (abs(total) > 1e-9)
        OVER (PARTITION BY pull_id, object_id, date)
)"""

_DAY_SET_COUNTS_CTE = """set_counts AS (
    SELECT name_level, day_works, count(*) AS n_days
    FROM (
        SELECT name_level, object_id, date, list(work ORDER BY work) AS day_works
        FROM day_names GROUP BY ALL
    ) GROUP BY ALL
)"""

EXACT_PULL_DAYS = f"""
    WITH {EXACT_DAYS_CTE}
    SELECT pull_id, object_id, date, count(*) AS n_rows
    FROM exact_days JOIN works_names_mv USING (object_id, date) GROUP BY ALL"""

PULL_ROWS = f"""
    WITH {PAIRS_CTE}
    SELECT DISTINCT pull_id, is_work, {FACT_COLUMNS_SQL}, physical_volume AS full_fraction FROM pairs"""

PULL_SCHEDULES = f"""
    SELECT pull_id, is_work, {LINE_COLUMNS_SQL}, date, avg(fraction) AS fraction
    FROM ({PULL_ROWS}) WHERE {NOT_NULL_FILTER} GROUP BY ALL"""

PULL_SCHEDULES_ANCHORED = f"""
    WITH {PAIRS_CTE}
    SELECT pull_id, is_work, {LINE_COLUMNS_SQL}, anchor AS date, avg(fraction) AS fraction
    FROM pairs WHERE {NOT_NULL_FILTER} GROUP BY ALL"""

UNMATCHED_PULLS = f"""
    WITH {EXACT_DAYS_CTE}
    SELECT pull_id, name_level, works, concat(
        'pull not found [', array_to_string([coalesce(w, 'null') FOR w IN works], '; '), ']'
    ) AS log_line
    FROM pulls ANTI JOIN exact_days USING (pull_id)"""

UNMATCHED_PULL_REASONS = f"""
    WITH {EXACT_DAYS_CTE},
    unseen AS (
        SELECT pull_id, list(work ORDER BY work) AS names
        FROM pull_names ANTI JOIN day_names USING (name_level, work) GROUP BY ALL
    ),
    covered AS (SELECT pull_id, count(*) AS n_days FROM covering GROUP BY ALL)
    SELECT pull_id,
        CASE WHEN n_works IS NULL THEN 'empty' WHEN names IS NOT NULL THEN 'unseen_name'
            WHEN n_days IS NULL THEN 'never_together' ELSE 'never_alone' END AS reason,
        coalesce(names, []) AS unseen_works, coalesce(n_days, 0) AS covering_days
    FROM pulls ANTI JOIN exact_days USING (pull_id)
    LEFT JOIN pull_sizes USING (pull_id)
    LEFT JOIN unseen USING (pull_id)
    LEFT JOIN covered USING (pull_id)"""

DAYS_COVERING_PULL = f"""
    WITH {EXACT_DAYS_CTE}
    SELECT pull_id, object_id, date,
        coalesce(list(work ORDER BY work) FILTER (work IS NOT NULL), []) AS other_works,
        count(work) = 0 AS is_exact
    FROM covering LEFT JOIN others USING (pull_id, object_id, date) GROUP BY ALL"""

OBJECTS_COVERING_PULL = f"""
    WITH {WORK_MENTIONS_CTE},
    hits AS (
        SELECT *, min(date) OVER (PARTITION BY pull_id, object_id, work) AS appeared
        FROM pull_names JOIN day_names USING (name_level, work) JOIN pull_sizes USING (pull_id)
    )
    SELECT pull_id, object_id, min(date) AS first_date, max(appeared) AS covered_on,
        max(date) AS last_date, count(DISTINCT date) AS n_days
    FROM hits GROUP BY pull_id, object_id, n_works HAVING count(DISTINCT work) = n_works"""

NEAREST_WORK_SETS = f"""
    WITH {WORK_MENTIONS_CTE}, {_DAY_SET_COUNTS_CTE},
    candidates AS (
        SELECT pull_id, day_works, n_days,
            count(*) / (n_works + len(day_works) - count(*)) AS similarity
        FROM (SELECT *, unnest(day_works) AS work FROM set_counts)
        JOIN pull_names USING (name_level, work) JOIN pull_sizes USING (pull_id)
        GROUP BY pull_id, day_works, n_days, n_works
    )
    SELECT pull_id,
        row_number() OVER (
            PARTITION BY pull_id ORDER BY similarity DESC, n_days DESC, day_works
        )::INT AS position,
        day_works, similarity, n_days
    FROM candidates QUALIFY position <= 3"""

PULL_LEVEL_FALLBACK = f"""
    WITH {EXACT_DAYS_CTE}, {_DAY_SET_COUNTS_CTE},
    dictionary AS (
        SELECT processed_name AS work, granulary_name AS target FROM works_names_mv
        WHERE granulary_name IS NOT NULL GROUP BY processed_name, granulary_name
        QUALIFY row_number() OVER (PARTITION BY work ORDER BY count(*) DESC, target) = 1
    ),
    translated AS (
        SELECT pull_id, list_sort(list(DISTINCT target)) AS day_works
        FROM pull_names LEFT JOIN dictionary USING (work)
        GROUP BY pull_id HAVING count(target) = count(*)
    )
    SELECT pull_id, coalesce(day_works, []) AS granulary_works,
        (SELECT count(*) FROM exact_days e WHERE e.pull_id = pulls.pull_id) AS exact_days,
        coalesce(n_days, 0) AS fallback_days
    FROM pulls LEFT JOIN translated USING (pull_id)
    LEFT JOIN (FROM set_counts WHERE name_level = 'granulary_name') USING (day_works)
    WHERE pulls.name_level = 'processed_name'"""

VALIDATED_PULL_DATASET = f"""
    WITH {TOTALS_CTE},
    rest AS (
        SELECT pull_id, object_id, date, sum(total) AS added
        FROM name_totals ANTI JOIN totals USING (pull_id, object_id, date, work_name) GROUP BY ALL
    )
    SELECT advancing.* FROM advancing LEFT JOIN rest USING (pull_id, object_id, date)
    WHERE abs(coalesce(added, 0)) <= 1e-9"""

PULL_RESOURCE_NORMS = f"""
    WITH {EXACT_DAYS_CTE},
    uses AS (
        SELECT pull_id, object_id, date, granulary_name AS resource_kind, sum(fraction) AS hours
        FROM exact_days JOIN (SELECT DISTINCT * FROM resource_names_mv) USING (object_id, date)
        WHERE granulary_name IS NOT NULL AND fraction IS NOT NULL GROUP BY ALL
    ),
    all_days AS (SELECT pull_id, count(*) AS n_all FROM exact_days GROUP BY ALL)
    SELECT pull_id, resource_kind, count(*) AS n_days, count(*) / max(n_all) AS day_share,
        avg(hours) AS mean_use, median(hours) AS median_use, max(hours) AS max_use
    FROM uses JOIN all_days USING (pull_id) GROUP BY ALL"""

RAW_NAME_SEARCH = f"""
    WITH found AS (
        SELECT DISTINCT pull_id, site.id AS object_id FROM work_completeness report {JOURNAL_JOINS}
        JOIN work_info ON work_info.id_work = report.id_work
        JOIN works raw ON raw.id = work_info.id_work
        JOIN pulls ON list_contains(pulls.works, raw.name)
    ),
    days AS (
        SELECT pull_id, object_id, count(*) AS n_days
        FROM (
            SELECT object_id, date, list_sort(list(DISTINCT name)) AS day_works FROM works_names_mv
            WHERE date IS NOT NULL AND name IS NOT NULL GROUP BY ALL
        ) JOIN pulls ON day_works = list_sort(list_distinct(works)) GROUP BY ALL
    )
    SELECT pull_id, object_id, found.pull_id IS NOT NULL AS found, coalesce(n_days, 0) AS exact_days
    FROM found FULL JOIN days USING (pull_id, object_id)"""

PULL_SHEETS = f"""
    WITH cells AS ({PULL_SCHEDULES}),
    widths AS (SELECT pull_id, count(DISTINCT date)::INT AS n_dates FROM cells GROUP BY ALL)
    SELECT pull_id,
        row_number() OVER (PARTITION BY pull_id ORDER BY is_work, {LINE_COLUMNS_SQL})::INT AS position,
        is_work, {LINE_COLUMNS_SQL}, list(date ORDER BY date) AS dates, list(fraction ORDER BY date) AS cells,
        n_dates
    FROM cells JOIN widths USING (pull_id) GROUP BY pull_id, is_work, {LINE_COLUMNS_SQL}, n_dates"""

VALIDATED_SHEETS = f"""
    WITH kept AS ({VALIDATED_PULL_DATASET}),
    widths AS (SELECT pull_id, count(DISTINCT date)::INT AS n_dates FROM kept GROUP BY ALL)
    SELECT pull_id,
        row_number() OVER (PARTITION BY pull_id ORDER BY object_id, work_name)::INT AS position,
        object_id, work_name, list(date ORDER BY date) AS dates,
        list(total ORDER BY date) AS totals, n_dates
    FROM kept JOIN widths USING (pull_id) GROUP BY pull_id, object_id, work_name, n_dates"""
