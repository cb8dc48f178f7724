"""DuckDB reference SQL for the pipeline run queries."""

from wattledger.queries.indicators_sql import KPI_SUMMARY
from wattledger.queries.quality_sql import QUALITY_GATE
from wattledger.queries.warehouse_sql import (
    CATEGORIES_AFTER_UPSERT,
    NEW_CATEGORY_ROWS,
    NEW_SUMMARY_ROWS,
    SUMMARIES_AFTER_UPSERT,
)

BACKFILL_OUTCOMES = f"""
SELECT date_execution,
    CASE WHEN NOT passed THEN 'gate_failed'
        WHEN date_execution NOT IN (SELECT date_execution FROM ({KPI_SUMMARY})) THEN 'no_categories'
        WHEN date_execution IN (SELECT date_execution FROM {NEW_CATEGORY_ROWS})
            AND date_execution IN (SELECT date_execution FROM {NEW_SUMMARY_ROWS}) THEN 'loaded'
        ELSE 'refused' END AS outcome,
    total_rows, valid_rows
FROM ({QUALITY_GATE})"""

_ON_LOADED_DATES = f"SEMI JOIN (SELECT * FROM ({BACKFILL_OUTCOMES}) WHERE outcome = 'loaded') USING (date_execution)"

BACKFILL = CATEGORIES_AFTER_UPSERT.format(
    rows=f"SELECT * FROM {NEW_CATEGORY_ROWS} {_ON_LOADED_DATES}"
)

BACKFILLED_SUMMARIES = SUMMARIES_AFTER_UPSERT.format(
    rows=f"SELECT * FROM {NEW_SUMMARY_ROWS} {_ON_LOADED_DATES}"
)

RESUME_UNFINISHED_RUNS = f"""
WITH finished AS (
    SELECT date_execution, list(stage) AS stages
    FROM (
        SELECT date_execution, stage FROM stage_log GROUP BY ALL
        HAVING count(DISTINCT task_id) = count(DISTINCT task_id) FILTER (try_state = 'success'))
    GROUP BY 1),
runs AS (
    SELECT date_execution, list_filter(
        ['extract', 'validate', 'kpi', 'load', 'report'], lambda s: NOT list_contains(coalesce(stages, []), s))[1]
        AS resume_stage
    FROM (SELECT date_execution FROM stage_log UNION SELECT date_execution FROM declarations)
    LEFT JOIN finished USING (date_execution))
SELECT date_execution, resume_stage, coalesce(outcome, 'no_snapshot') AS outcome, coalesce(n, 0) AS category_rows,
    rows_processed
FROM runs
LEFT JOIN ({BACKFILL_OUTCOMES}) USING (date_execution)
LEFT JOIN (SELECT date_execution, count(*) AS n FROM ({BACKFILL}) GROUP BY 1) USING (date_execution)
LEFT JOIN ({BACKFILLED_SUMMARIES}) USING (date_execution)
WHERE resume_stage IS NOT NULL"""

# The nine report fields. The JSON string column is omitted because its number formatting is unspecified.
DAILY_REPORT_FIELDS = f"""
SELECT 'daily_kpi' AS job, date_execution::VARCHAR AS execution_date, 'SUCCESS' AS status,
    coalesce(n, 0) AS rows_extracted, coalesce(rows_processed, 0) AS rows_processed,
    coalesce(nb_categories, 0) AS nb_categories, coalesce(total_consumption_kwh, 0) AS total_consumption_kwh,
    coalesce(avg_consumption_kwh, 0) AS avg_consumption_kwh, coalesce(top_energy_category, 'N/A') AS top_energy_category
FROM (
    SELECT unnest(generate_series(min(date_execution), max(date_execution), INTERVAL 1 DAY))::DATE AS date_execution
    FROM declarations)
LEFT JOIN (SELECT date_execution, count(*) AS n FROM declarations GROUP BY 1) USING (date_execution)
LEFT JOIN ({KPI_SUMMARY}) USING (date_execution)"""

RUN_METRICS = f"""
SELECT date_execution, stage, n_tasks, n_tries, if(micros >= 0, micros / 1e6, NULL) AS duration_s, n_rows,
    concat_ws(',', if(n_finished < n_tasks, 'unfinished', NULL),
        if(stage = 'validate' AND valid_ratio < 0.97::DOUBLE, 'low_quality', NULL), if(n_rows = 0, 'no_rows', NULL))
        AS alerts
FROM (
    SELECT date_execution, stage, count(DISTINCT task_id) AS n_tasks, count(*) AS n_tries,
        count(*) FILTER (is_last_success) AS n_finished, epoch_us(max(ended_at)) - epoch_us(min(started_at)) AS micros,
        coalesce(sum(n_rows) FILTER (is_last_success), 0)::BIGINT AS n_rows
    FROM (
        SELECT *, try_number = max(try_number) FILTER (try_state = 'success') OVER (
            PARTITION BY date_execution, stage, task_id) AS is_last_success
        FROM (SELECT DISTINCT * FROM stage_log))
    GROUP BY 1, 2)
LEFT JOIN ({QUALITY_GATE}) USING (date_execution)"""

STAGE_RETRY_STATS = """
WITH tries AS (
    SELECT DISTINCT *, date_trunc('week', date_execution)::DATE AS week_start, try_state = 'failed' AS failed
    FROM stage_log),
tasks AS (
    SELECT week_start, stage, task_id, bool_or(try_number > 1) AS retried, bool_or(try_state = 'success') AS done,
        bool_or(failed) AS has_failed, bool_or(failed AND try_number >= 4) AS failed_last,
        sum(epoch_us(ended_at) - epoch_us(started_at)) FILTER (failed AND ended_at >= started_at) AS micros
    FROM tries GROUP BY ALL),
errors AS (
    SELECT week_start, stage, first(error_text ORDER BY n DESC, error_text) AS top_error
    FROM (
        SELECT week_start, stage, error_text, count(*) AS n FROM tries
        WHERE failed AND error_text IS NOT NULL GROUP BY ALL)
    GROUP BY ALL)
SELECT week_start, stage, count(*) AS n_tasks, count(*) FILTER (retried) AS retried_tasks,
    count(*) FILTER (done AND has_failed) AS recovered_tasks,
    count(*) FILTER (failed_last AND NOT done) AS exhausted_tasks, coalesce(sum(micros), 0) / 1e6 AS lost_seconds,
    top_error
FROM tasks LEFT JOIN errors USING (week_start, stage) GROUP BY ALL"""
