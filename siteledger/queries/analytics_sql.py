"""DuckDB SQL reference implementations of the analytics queries that have exact results."""

from siteledger.queries.shared_sql import (
    NOT_NULL_FILTER,
    HISTORY_START_FILTER,
    LINE_COLUMNS_SQL,
    WORK_CELLS_CTE,
)

_TYPICAL_WORK_FILTER = f"{HISTORY_START_FILTER} AND granulary_name IS NOT NULL"

_SPANS_CTE = f"""spans AS (
    SELECT object_id, granulary_name AS work, min(date) AS first_date, max(date) AS last_date
    FROM works_names_mv WHERE {_TYPICAL_WORK_FILTER} GROUP BY ALL
)"""

WORK_SPANS = f"""
    WITH {WORK_CELLS_CTE},
    active AS (
        SELECT *, date - lag(date) OVER (PARTITION BY object_id, {LINE_COLUMNS_SQL} ORDER BY date) - 1 AS pause
        FROM cells WHERE fraction > 1e-9
    )
    SELECT *, CASE WHEN physical_volume > 0 THEN done / physical_volume END AS done_share
    FROM (
        SELECT object_id, {LINE_COLUMNS_SQL}, min(date) AS start_date, max(date) AS finish_date,
            count(*) AS active_days, coalesce(max(pause), 0)::INT AS longest_pause
        FROM active GROUP BY ALL
    )
    JOIN (SELECT object_id, {LINE_COLUMNS_SQL}, sum(fraction) AS done FROM cells GROUP BY ALL)
    USING (object_id, {LINE_COLUMNS_SQL})"""

WORK_PROGRESS_CURVES = f"""
    WITH {WORK_CELLS_CTE}
    SELECT object_id, {LINE_COLUMNS_SQL}, date,
        sum(fraction) OVER (PARTITION BY object_id, {LINE_COLUMNS_SQL} ORDER BY date) AS done_to_date,
        sum(fraction) OVER (
            PARTITION BY object_id, {LINE_COLUMNS_SQL} ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING
        ) / 7 AS pace,
        CASE WHEN physical_volume - done_to_date <= 1e-6 THEN 0
            WHEN pace > 1e-9 THEN (physical_volume - done_to_date) / pace END AS days_left
    FROM cells"""

WORK_PHASES = f"""
    WITH days AS (
        SELECT object_id, date, list_sort(list(DISTINCT processed_name)) AS works
        FROM works_names_mv WHERE {HISTORY_START_FILTER} AND processed_name IS NOT NULL GROUP BY ALL
    ),
    islands AS (
        SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY date)
            - row_number() OVER (PARTITION BY object_id, works ORDER BY date) AS island
        FROM days
    )
    SELECT object_id, row_number() OVER (PARTITION BY object_id ORDER BY min(date))::INT AS phase,
        works, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days
    FROM islands GROUP BY object_id, works, island"""

WORK_OUTPUT_NORMS = f"""
    WITH {WORK_CELLS_CTE}
    SELECT granulary_name, measurement_unit, count(*) AS n_cells,
        count(DISTINCT object_id) AS n_objects, avg(fraction) AS mean_output,
        quantile_cont(fraction, 0.1) AS p10, quantile_cont(fraction, 0.5) AS p50,
        quantile_cont(fraction, 0.9) AS p90
    FROM cells WHERE fraction > 1e-9 GROUP BY ALL"""

OUTPUT_OUTLIERS = f"""
    WITH {WORK_CELLS_CTE},
    centred AS (
        SELECT *, median(fraction) OVER typical AS usual
        FROM cells WINDOW typical AS (PARTITION BY granulary_name, measurement_unit)
        QUALIFY count(*) OVER typical >= 20
    )
    SELECT *,
        median(abs(fraction - usual)) OVER (PARTITION BY granulary_name, measurement_unit) AS spread
    FROM centred QUALIFY spread > 1e-9 AND abs(fraction - usual) - 10 * spread > 1e-6"""

MONTHLY_VOLUME_ROLLUP = f"""
    WITH {WORK_CELLS_CTE}
    SELECT (3 - bit_count(grouping(typed_lvl2_name, granulary_name, month)))::INT AS depth,
        measurement_unit, typed_lvl2_name, granulary_name, month,
        sum(fraction) AS volume, count(*) AS n_cells, count(DISTINCT object_id) AS n_objects
    FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM cells)
    GROUP BY measurement_unit, ROLLUP (typed_lvl2_name, granulary_name, month)"""

FLEET_PEAK_DEMAND = f"""
    WITH running AS (
        SELECT DISTINCT granulary_name AS resource_kind, date_trunc('month', date)::DATE AS month,
            date, object_id
        FROM resource_names_mv WHERE {_TYPICAL_WORK_FILTER} AND fraction > 0
    )
    SELECT resource_kind, month, max(demand) AS peak_demand,
        first(date ORDER BY demand DESC, date) AS peak_date,
        count(*) / day(last_day(month)) AS mean_demand, count(DISTINCT object_id) AS n_objects
    FROM (SELECT *, count(*) OVER (PARTITION BY resource_kind, date) AS demand FROM running)
    GROUP BY resource_kind, month"""

IDLE_RESOURCE_DAYS = f"""
    WITH work_days AS (SELECT DISTINCT object_id, date FROM works_names_mv WHERE {HISTORY_START_FILTER}),
    idle AS (
        SELECT object_id, date, count(DISTINCT name) AS n_resources, sum(fraction) AS total
        FROM resource_names_mv ANTI JOIN work_days USING (object_id, date)
        WHERE {HISTORY_START_FILTER} GROUP BY ALL
    )
    SELECT idle.*, max(w.date) FILTER (w.date < idle.date) AS previous_work_date,
        min(w.date) FILTER (w.date > idle.date) AS next_work_date
    FROM idle LEFT JOIN work_days w ON w.object_id = idle.object_id GROUP BY ALL"""

WORK_RESOURCE_AFFINITY = f"""
    WITH pairs AS (
        SELECT * FROM (
            SELECT DISTINCT object_id, date, granulary_name AS work_name
            FROM works_names_mv WHERE {_TYPICAL_WORK_FILTER}
        ) JOIN (
            SELECT DISTINCT object_id, date, granulary_name AS resource_kind
            FROM resource_names_mv WHERE {_TYPICAL_WORK_FILTER}
        ) USING (object_id, date)
    ),
    by_work AS (
        SELECT work_name, count(DISTINCT (object_id, date)) AS work_days FROM pairs GROUP BY ALL
    ),
    by_kind AS (
        SELECT resource_kind, count(DISTINCT (object_id, date))
            / (SELECT count(DISTINCT (object_id, date)) FROM pairs) AS kind_share
        FROM pairs GROUP BY resource_kind
    )
    SELECT work_name, resource_kind, count(*) AS n_days, count(DISTINCT object_id) AS n_objects,
        count(*) / work_days AS confidence, count(*) / work_days / kind_share AS lift
    FROM pairs JOIN by_work USING (work_name) JOIN by_kind USING (resource_kind)
    GROUP BY work_name, resource_kind, work_days, kind_share"""

_MEASURED_WORK_FILTER = (
    f"{_TYPICAL_WORK_FILTER} AND measurement_unit IS NOT NULL AND fraction IS NOT NULL"
)

RESOURCE_RATES = f"""
    WITH alone AS (
        SELECT object_id, date, min(granulary_name) AS work_name, min(measurement_unit) AS unit,
            sum(fraction) AS x
        FROM (SELECT DISTINCT * FROM works_names_mv WHERE {_MEASURED_WORK_FILTER})
        GROUP BY ALL HAVING count(DISTINCT (granulary_name, measurement_unit)) = 1
    ),
    hours AS (
        SELECT object_id, date, granulary_name AS resource_kind, sum(fraction) AS y
        FROM (SELECT DISTINCT * FROM resource_names_mv WHERE {_MEASURED_WORK_FILTER}) GROUP BY ALL
    )
    SELECT work_name, unit AS measurement_unit, resource_kind, count(*) AS n_days,
        if(abs(regr_slope(y, x)) <= 1e-9, 0, regr_slope(y, x)) AS slope,
        if(abs(regr_intercept(y, x)) <= 1e-9, 0, regr_intercept(y, x)) AS intercept
    FROM alone JOIN hours USING (object_id, date)
    GROUP BY ALL HAVING count(*) >= 10 AND max(x) - min(x) > 1e-6"""

WORK_PRECEDENCE = f"""
    WITH {_SPANS_CTE}
    SELECT a.work AS work_a, b.work AS work_b, count(*) AS n_objects,
        count(*) FILTER (a.first_date < b.first_date) AS a_first,
        count(*) FILTER (b.first_date < a.first_date) AS b_first,
        count(*) FILTER (a.first_date <= b.last_date AND b.first_date <= a.last_date)
            AS n_overlapping,
        median(b.first_date - a.first_date) AS median_lag
    FROM spans a JOIN spans b ON a.object_id = b.object_id AND a.work < b.work
    GROUP BY ALL HAVING count(*) >= 3"""

FREQUENT_WORK_SETS = f"""
    WITH RECURSIVE items AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY object_id, date) AS day_size,
            count(DISTINCT (object_id, date)) OVER () AS all_days
        FROM (
            SELECT DISTINCT object_id, date, granulary_name AS work
            FROM works_names_mv WHERE {_TYPICAL_WORK_FILTER}
        )
    ),
    grown AS (
        SELECT object_id, date, day_size, all_days, [work] AS works FROM items
        UNION ALL
        SELECT object_id, date, i.day_size, i.all_days, list_append(g.works, work)
        FROM grown g JOIN items i USING (object_id, date) WHERE work > g.works[-1]
        QUALIFY 200 * count(*) OVER (PARTITION BY g.works, work) >= greatest(2000, i.all_days)
    )
    SELECT works, count(*) AS n_days, count(*) / max(all_days) AS support,
        count(*) FILTER (day_size = len(works)) AS exact_days
    FROM grown WHERE len(works) > 1 GROUP BY ALL"""

FREQUENT_WORK_SEQUENCES = f"""
    WITH RECURSIVE {_SPANS_CTE},
    grown AS (
        SELECT object_id, first_date, count(DISTINCT object_id) OVER () AS n_sites, [work] AS works
        FROM spans
        UNION ALL
        SELECT object_id, s.first_date, n_sites, list_append(g.works, work)
        FROM grown g JOIN spans s USING (object_id) WHERE s.first_date > g.first_date
        QUALIFY 50 * count(*) OVER (PARTITION BY g.works, work) >= greatest(200, n_sites)
    )
    SELECT works, count(*) AS n_objects, count(*) / max(n_sites) AS support
    FROM grown WHERE len(works) > 1 GROUP BY ALL"""

SCHEDULE_VALIDATION = f"""
    WITH cells AS (
        SELECT object_id, {LINE_COLUMNS_SQL}, date, avg(fraction) AS fraction
        FROM (SELECT DISTINCT * FROM works_names_mv) WHERE {NOT_NULL_FILTER} GROUP BY ALL
    ),
    sets AS (
        SELECT object_id, date, list_sort(list(DISTINCT processed_name)) AS day_works
        FROM works_names_mv WHERE processed_name IS NOT NULL GROUP BY ALL
    ),
    totals AS (
        SELECT object_id, date, processed_name AS work_name, day_works, sum(fraction) AS total
        FROM cells JOIN sets USING (object_id, date) GROUP BY ALL
    )
    SELECT own.object_id, own.date, own.work_name, own.total, count(other.total) AS n_precedents,
        count(*) FILTER (other.total < own.total - 1e-6) AS n_lower,
        count(*) FILTER (other.total > own.total + 1e-6) AS n_higher,
        CASE n_precedents WHEN 0 THEN 'unseen' WHEN n_lower THEN 'above' WHEN n_higher THEN 'below'
            ELSE 'within' END AS verdict
    FROM totals own LEFT JOIN totals other ON other.work_name = own.work_name
        AND other.day_works = own.day_works AND other.object_id <> own.object_id
    GROUP BY own.object_id, own.date, own.work_name, own.total"""

WORK_SET_PRECEDENTS = f"""
    WITH names AS (
        SELECT DISTINCT object_id, date, processed_name AS work FROM works_names_mv
        WHERE {HISTORY_START_FILTER} AND work IS NOT NULL
    ),
    phases AS MATERIALIZED (
        SELECT object_id, min(date) AS first_date, works, count(*) AS own_days, len(works) AS size
        FROM (SELECT object_id, date, list(work ORDER BY work) AS works FROM names GROUP BY ALL)
        GROUP BY object_id, works
    ),
    members AS (SELECT * EXCLUDE (works), unnest(works) AS work FROM phases),
    covering AS (
        SELECT asked.object_id, asked.first_date, known.object_id AS site,
            known.own_days AS n_days, known.size = asked.size AS is_exact
        FROM members asked
        JOIN members known ON known.work = asked.work AND known.object_id <> asked.object_id
        GROUP BY asked.object_id, asked.first_date, asked.size, site, known.first_date,
            known.size, n_days
        HAVING count(*) = asked.size
    )
    SELECT object_id, first_date, works, own_days,
        coalesce(sum(n_days), 0)::BIGINT AS covering_days,
        count(DISTINCT site) AS covering_objects,
        coalesce(sum(n_days) FILTER (is_exact), 0)::BIGINT AS exact_days
    FROM phases LEFT JOIN covering USING (object_id, first_date) GROUP BY ALL"""
