"""DuckDB reference SQL for the warehouse queries."""

from wattledger.queries.indicators_sql import KPI_BY_CATEGORY, KPI_SUMMARY
from wattledger.queries.quality_sql import QUALITY_GATE

# Cast each metric to its column type. Casting via VARCHAR rounds from the shortest decimal representation.
_COLUMN_CASTS = {
    "nb_declarations": "try_cast(trunc(nb_declarations) AS INT)",
    "total_surface_m2": "try_cast(total_surface_m2::VARCHAR AS DECIMAL(15, 2))",
    "total_consumption": "try_cast(total_consumption::VARCHAR AS DECIMAL(15, 2))",
    "avg_consumption": "try_cast(avg_consumption::VARCHAR AS DECIMAL(15, 2))",
    "avg_consumption_m2": "try_cast(avg_consumption_m2::VARCHAR AS DECIMAL(15, 4))",
}
_OUT_OF_RANGE = {
    name: f"({name} IS NOT NULL AND {cast_expr} IS NULL)"
    for name, cast_expr in _COLUMN_CASTS.items()
}
_KEY_IS_VALID = (
    "coalesce(date_execution IS NOT NULL AND length(activity_category) <= 255, false)"
)

CAST_COLUMNS = "date_execution, activity_category, " + ", ".join(
    f"{sql} AS {n}" for n, sql in _COLUMN_CASTS.items()
)
ROW_SATISFIES_CONSTRAINTS = (
    f"({_KEY_IS_VALID} AND NOT ({' OR '.join(_OUT_OF_RANGE.values())}))"
)
IS_LATEST_UPDATE = """row_number() OVER (
    PARTITION BY date_execution, activity_category ORDER BY sent_at DESC, update_id DESC) = 1"""

NEW_CATEGORY_ROWS = f"""(
    SELECT {CAST_COLUMNS} FROM (SELECT *, categorie_activite AS activity_category FROM ({KPI_BY_CATEGORY}))
    QUALIFY bool_and({ROW_SATISFIES_CONSTRAINTS}) OVER (PARTITION BY date_execution))"""

NEW_SUMMARY_ROWS = f"""(
    SELECT * FROM (
        SELECT date_execution, try_cast(total_declarations AS INT) AS total_declarations,
            try_cast(total_consumption_kwh::VARCHAR AS DECIMAL(15, 2)) AS total_consumption_kwh,
            try_cast(avg_consumption_kwh::VARCHAR AS DECIMAL(15, 2)) AS avg_consumption_kwh,
            top_energy_category AS top_category, try_cast(rows_processed AS INT) AS rows_processed
        FROM ({KPI_SUMMARY}))
    WHERE COLUMNS(*) IS NOT NULL AND length(top_category) <= 255)"""

CATEGORIES_AFTER_UPSERT = """
WITH sent AS MATERIALIZED ({rows})
SELECT * FROM sent
UNION ALL BY NAME SELECT * FROM category_history ANTI JOIN sent USING (date_execution, activity_category)"""

SUMMARIES_AFTER_UPSERT = """
WITH sent AS MATERIALIZED ({rows})
SELECT sent.*, quality_ratio, run_duration_s FROM sent LEFT JOIN summary_history USING (date_execution)
UNION ALL SELECT * FROM summary_history ANTI JOIN sent USING (date_execution)"""

LOAD_CATEGORY_TABLE = CATEGORIES_AFTER_UPSERT.format(rows=NEW_CATEGORY_ROWS)

LOAD_SUMMARY_TABLE = SUMMARIES_AFTER_UPSERT.format(rows=NEW_SUMMARY_ROWS)

SUMMARY_WITH_QUALITY = f"""
SELECT s.* REPLACE (
    coalesce(((20000 * valid_rows + total_rows) // (2 * total_rows) * 0.0001)::DECIMAL(5, 4), quality_ratio)
        AS quality_ratio,
    coalesce(if(micros >= 0, try_cast(micros // 1000000 AS INT), NULL), run_duration_s) AS run_duration_s)
FROM summary_history s
LEFT JOIN ({QUALITY_GATE}) USING (date_execution)
LEFT JOIN (
    SELECT date_execution, epoch_us(max(ended_at)) - epoch_us(min(started_at)) AS micros FROM stage_log GROUP BY 1)
USING (date_execution)"""

_IS_DUPLICATE_KEY = """date_execution IS NOT NULL AND activity_category IS NOT NULL
    AND count(*) OVER (PARTITION BY batch_id, date_execution, activity_category) > 1"""

WAREHOUSE_CONSTRAINT_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT update_id, '{violation}' AS violation, '{name}' AS column_name, batch_id
    FROM (SELECT *, {condition} AS broken FROM (SELECT DISTINCT * FROM category_updates)) WHERE broken"""
    for violation, name, condition in (
        ("null_key", "date_execution", "date_execution IS NULL"),
        ("null_key", "activity_category", "activity_category IS NULL"),
        ("too_long", "activity_category", "length(activity_category) > 255"),
        *(
            ("out_of_range", name, condition)
            for name, condition in _OUT_OF_RANGE.items()
        ),
        ("repeated_key", "activity_category", _IS_DUPLICATE_KEY),
    )
)

REJECTED_UPDATE_BATCHES = f"""
SELECT batch_id, count(DISTINCT key) AS n_keys, count(DISTINCT key) FILTER (violation <> 'repeated_key') AS unfit_keys,
    count(DISTINCT key) FILTER (violation = 'repeated_key') AS repeated_keys
FROM (SELECT *, [date_execution::VARCHAR, activity_category] AS key FROM category_updates)
LEFT JOIN ({WAREHOUSE_CONSTRAINT_VIOLATIONS}) USING (update_id, batch_id)
GROUP BY batch_id HAVING count(violation) > 0"""

UPSERT_CATEGORY_BATCHES = CATEGORIES_AFTER_UPSERT.format(rows=f"""
    SELECT {CAST_COLUMNS} FROM category_updates ANTI JOIN ({WAREHOUSE_CONSTRAINT_VIOLATIONS}) USING (batch_id)
    QUALIFY {IS_LATEST_UPDATE}""")

DATABASE_UPSERT = UPSERT_CATEGORY_BATCHES

UPSERT_LISTED_COLUMNS = CATEGORIES_AFTER_UPSERT.format(rows=f"""
    SELECT date_execution, activity_category, u.nb_declarations, h.total_surface_m2, u.total_consumption,
        h.avg_consumption, h.avg_consumption_m2
    FROM (
        SELECT {CAST_COLUMNS} FROM category_updates
        WHERE {_KEY_IS_VALID} AND NOT {_OUT_OF_RANGE["nb_declarations"]} AND NOT {_OUT_OF_RANGE["total_consumption"]}
        QUALIFY {IS_LATEST_UPDATE}) u
    LEFT JOIN category_history h USING (date_execution, activity_category)""")

LATEST_SNAPSHOT = "SELECT * FROM category_history QUALIFY date_execution = max(date_execution) OVER ()"

LATEST_TOP_CONSUMERS = f"""
SELECT (row_number() OVER (ORDER BY avg_consumption_m2 DESC NULLS FIRST, activity_category))::INT AS rank,
    activity_category, avg_consumption_m2, nb_declarations, total_consumption
FROM ({LATEST_SNAPSHOT}) QUALIFY rank <= 5"""

WAREHOUSE_INIT = " UNION ALL ".join(
    f"""
    SELECT '{kind}' AS object_kind, column_name,
        replace(replace(lower(column_type), 'varchar', 'string'), 'integer', 'int') AS data_type,
        (SELECT count(*) FROM {relation}) AS n_rows
    FROM (DESCRIBE SELECT * FROM {relation})"""
    for kind, relation in (
        ("category", "category_history"),
        ("summary", "summary_history"),
        ("view", f"(SELECT * EXCLUDE (rank) FROM ({LATEST_TOP_CONSUMERS}))"),
    )
)

CATEGORY_RANK_CHANGES = """
WITH ranked AS (
    SELECT date_execution, activity_category, dense_rank() OVER (ORDER BY date_execution) AS position,
        (row_number() OVER (
            PARTITION BY date_execution ORDER BY avg_consumption_m2 DESC, activity_category))::INT AS rank
    FROM category_history WHERE avg_consumption_m2 IS NOT NULL),
islands AS (
    SELECT *, position - row_number() OVER (PARTITION BY activity_category, rank <= 5 ORDER BY position) AS island
    FROM ranked)
SELECT r.date_execution, r.activity_category, r.rank, p.rank AS previous_rank, p.rank - r.rank AS places_gained,
    if(r.rank <= 5, row_number() OVER (
        PARTITION BY r.activity_category, r.rank <= 5, r.island ORDER BY r.position), 0)::INT AS top_five_streak
FROM islands r LEFT JOIN ranked p ON p.activity_category = r.activity_category AND p.position = r.position - 1"""

INTENSITY_JUMP_ALERTS = """
SELECT h.date_execution, h.activity_category, h.avg_consumption_m2, count(b.avg_consumption_m2)::INT AS n_baseline,
    sum(b.avg_consumption_m2)::DOUBLE / n_baseline AS baseline_intensity,
    h.avg_consumption_m2::DOUBLE / baseline_intensity AS jump_ratio
FROM category_history h JOIN category_history b ON b.activity_category = h.activity_category
    AND b.date_execution BETWEEN h.date_execution - 7 AND h.date_execution - 1
GROUP BY 1, 2, 3
HAVING n_baseline >= 3 AND baseline_intensity > 0
    AND 4 * abs(h.avg_consumption_m2::DECIMAL(30, 4) * n_baseline - sum(b.avg_consumption_m2))
        > sum(b.avg_consumption_m2)"""

WAREHOUSE_RECONCILE = f"""
SELECT date_execution, activity_category,
    CASE WHEN s.date_execution IS NULL THEN 'missing' WHEN f.date_execution IS NULL THEN 'leftover'
        WHEN s.nb_declarations = trunc(f.nb_declarations) AND abs(s.total_surface_m2 - f.total_surface_m2) <= 0.015
            AND abs(s.total_consumption - f.total_consumption) <= 0.015
            AND abs(s.avg_consumption - f.avg_consumption) <= 0.015
            AND abs(s.avg_consumption_m2 - f.avg_consumption_m2) <= 0.015 THEN 'equal'
        ELSE 'differs' END AS status,
    s.total_consumption AS stored_consumption, f.total_consumption AS fresh_consumption,
    s.avg_consumption_m2 AS stored_intensity, f.avg_consumption_m2 AS fresh_intensity
FROM (SELECT * FROM category_history SEMI JOIN declarations USING (date_execution)) s
FULL JOIN (SELECT *, categorie_activite AS activity_category FROM ({KPI_BY_CATEGORY})) f
USING (date_execution, activity_category)"""

WAREHOUSE_PARTIAL_LOADS = """
SELECT date_execution,
    CASE WHEN s.date_execution IS NULL THEN 'no_summary' WHEN c.date_execution IS NULL THEN 'no_categories'
        WHEN category_kwh = total_consumption_kwh AND category_top = top_category THEN 'consistent'
        ELSE 'mismatch' END AS status,
    coalesce(n, 0) AS n_categories, category_kwh, total_consumption_kwh AS summary_kwh, category_top,
    top_category AS summary_top
FROM (
    SELECT date_execution, count(*) AS n, sum(total_consumption)::DECIMAL(25, 2) AS category_kwh,
        first(activity_category ORDER BY avg_consumption_m2 DESC, activity_category)
            FILTER (avg_consumption_m2 IS NOT NULL) AS category_top
    FROM category_history GROUP BY 1) c
FULL JOIN summary_history s USING (date_execution)"""
