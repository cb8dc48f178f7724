"""DuckDB reference SQL for the final state of each streaming job, which matches the batch result."""

from wattledger.queries.indicators_sql import KPI_BY_CATEGORY
from wattledger.queries.quality_sql import QUALITY_GATE
from wattledger.queries.runs_sql import BACKFILLED_SUMMARIES
from wattledger.queries.warehouse_sql import (
    CATEGORIES_AFTER_UPSERT,
    CAST_COLUMNS,
    IS_LATEST_UPDATE,
    ROW_SATISFIES_CONSTRAINTS,
)

INCREMENTAL_RUN = BACKFILLED_SUMMARIES

STREAM_QUALITY_GATE = QUALITY_GATE

STREAM_CATEGORY_KPI = KPI_BY_CATEGORY

STREAM_CATEGORY_UPSERT = CATEGORIES_AFTER_UPSERT.format(
    rows=f"""
    SELECT {CAST_COLUMNS}, update_id AS last_update_id
    FROM category_updates WHERE {ROW_SATISFIES_CONSTRAINTS} QUALIFY {IS_LATEST_UPDATE}"""
)

STREAM_STAGE_FAILURES = """
SELECT time_bucket(INTERVAL 5 MINUTE, started_at) AS window_start, stage, count(*) AS n_tries,
    count(*) FILTER (try_state = 'failed') AS n_failed,
    coalesce(sum(n_rows) FILTER (try_state = 'success'), 0)::BIGINT AS n_rows, 5 * n_failed > n_tries AS alert
FROM (SELECT DISTINCT * FROM stage_log) GROUP BY 1, 2"""
