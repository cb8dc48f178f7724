"""DuckDB reference SQL for the data quality queries."""

from wattledger import schema
from wattledger.queries.shared_sql import (
    CRITICAL,
    FLAGGED,
    MATCHES_DATE_PATTERN,
    IS_VALID_DATE,
    USABLE,
    WITHOUT_NAN,
)

_VERDICT = """count(*) AS total_rows, count(*) FILTER (passes_gate) AS valid_rows,
    valid_rows / nullif(total_rows, 0) AS valid_ratio, coalesce(valid_ratio >= 0.95::DOUBLE, false) AS passed"""

QUALITY_GATE = (
    f"SELECT date_execution, {_VERDICT} FROM {FLAGGED} GROUP BY date_execution"
)

_TABLE_VERDICT = f"""
SELECT '{{table}}' AS table_name, total_rows, null_rows, sign_rows, date_rows, duplicate_rows,
    valid_rows, valid_ratio, passed
FROM (
    SELECT {_VERDICT}, count(*) FILTER (has_null) AS null_rows, count(*) FILTER (bad_sign) AS sign_rows,
        count(*) FILTER (no_date) AS date_rows, count(*) FILTER (repeated) AS duplicate_rows
    FROM (
        SELECT list_count([{{critical}}]) < len([{{critical}}]) AS has_null,
            len(list_filter([{{numeric}}], lambda x: x IS NULL OR isnan(x) OR x < 0)) > 0 AS bad_sign,
            {{date}} IS NULL AS no_date,
            count(*) OVER (PARTITION BY {{critical}}) > 1 AS repeated,
            NOT (has_null OR bad_sign OR no_date OR repeated) AS passes_gate
        FROM {{table}}))"""

QUALITY_GATE_ANY_TABLE = " UNION ALL ".join(
    _TABLE_VERDICT.format(
        table=table, critical=critical_cols, numeric=numeric_cols, date=date_col
    )
    for table, critical_cols, numeric_cols, date_col in (
        ("events", "user_id::VARCHAR, ts::VARCHAR, event_type", "value", "ts"),
        (
            "orders",
            "o_custkey::VARCHAR, o_orderdate::VARCHAR",
            "o_totalprice",
            "o_orderdate",
        ),
        (
            "lineitem",
            "l_orderkey, l_linenumber",
            "l_quantity, l_extendedprice",
            "l_shipdate",
        ),
    )
)

ROW_VALIDITY = f"SELECT * EXCLUDE (passes_gate), passes_gate AND date_ok AS is_valid FROM {FLAGGED}"

QUALITY_RULE_FAILURES = f"WITH flagged AS MATERIALIZED {FLAGGED}" + " UNION ALL ".join(
    f"""
    SELECT date_execution, '{rule}' AS rule_name, '{name}' AS column_name,
        count(*) FILTER ({failure_condition}) AS failing_rows, failing_rows / count(*) AS failing_share
    FROM flagged GROUP BY date_execution"""
    for rule, name, failure_condition in (
        *(
            ("not_null", name, f"{name} IS NULL")
            for name in (schema.YEAR, *schema.ACTIVITY_COLUMNS)
        ),
        *(
            ("not_null", name, f"{name} IS NULL OR isnan({name})")
            for name in schema.MEASURE_COLUMNS
        ),
        *(
            ("non_negative", name, f"{name} IS NULL OR isnan({name}) OR {name} < 0")
            for name in schema.MEASURE_COLUMNS
        ),
        ("unique", "*", "NOT unique_ok"),
    )
)

DUPLICATE_GROUPS = f"""
SELECT date_execution, {CRITICAL}, count(*) AS n_rows, count(DISTINCT site_id) AS n_sites
FROM {WITHOUT_NAN} GROUP BY ALL HAVING n_rows > 1"""

CONFLICTING_SITE_YEARS = f"""
SELECT date_execution, site_id, annee_consommation, count(*) AS n_rows, min(consommation_declaree) AS lowest_kwh,
    max(consommation_declaree) AS highest_kwh, sum(consommation_declaree) - highest_kwh AS excess_kwh
FROM {USABLE} WHERE site_id IS NOT NULL AND annee_consommation IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT (nombre_declaration, surface_declaree, consommation_declaree)) > 1"""

RESOLVE_SITE_YEARS = f"""
WITH seen AS (
    SELECT *, min(date_execution) OVER (PARTITION BY site_id, {CRITICAL}) AS first_seen
    FROM {USABLE} WHERE site_id IS NOT NULL AND annee_consommation IS NOT NULL
), placed AS (
    SELECT *, row_number() OVER by_precedence AS place, dense_rank() OVER by_precedence AS version
    FROM seen
    WINDOW by_precedence AS (
        PARTITION BY date_execution, site_id, annee_consommation
        ORDER BY first_seen DESC, consommation_declaree DESC, surface_declaree DESC, nombre_declaration DESC NULLS LAST,
            meta_categorie_activite DESC NULLS LAST, categorie_activite DESC NULLS LAST,
            sous_categorie_activite DESC NULLS LAST)
)
SELECT date_execution, site_id, {CRITICAL}, first_seen, count(*) OVER site_year AS n_rows,
    max(version) OVER site_year AS n_versions,
    sum(if(place > 1, consommation_declaree, 0)) OVER site_year AS surplus_kwh
FROM placed
WINDOW site_year AS (PARTITION BY date_execution, site_id, annee_consommation)
QUALIFY place = 1"""

QUALITY_BY_CATEGORY = f"""
SELECT *, (total_rows - valid_rows) / nullif(sum(total_rows - valid_rows) OVER (PARTITION BY date_execution), 0)
    AS share_of_invalid
FROM (SELECT date_execution, categorie_activite, annee_consommation, {_VERDICT} FROM {FLAGGED} GROUP BY 1, 2, 3)"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT date_execution, '{name}' AS column_name, count(*) - count({name}) AS n_null,
        count(DISTINCT {name}) AS n_distinct, count(*) FILTER ({expr} < 0) AS n_negative,
        min({expr})::DOUBLE AS min_value, max({expr})::DOUBLE AS max_value, avg({expr})::DOUBLE AS mean_value
    FROM {WITHOUT_NAN} GROUP BY date_execution"""
    for name, expr in (
        *((name, name) for name in (schema.YEAR, schema.SITE, *schema.MEASURE_COLUMNS)),
        *(
            (name, f"length({name})")
            for name in (*schema.ACTIVITY_COLUMNS, schema.READING_DATE, schema.COMMENT)
        ),
    )
)

INVALID_READING_DATES = f"""
SELECT date_execution, date_releve,
    CASE WHEN date_releve IS NULL THEN 'missing' WHEN {MATCHES_DATE_PATTERN} THEN 'impossible' ELSE 'malformed' END AS reason,
    count(*) AS n_rows
FROM declarations WHERE NOT {IS_VALID_DATE} GROUP BY ALL"""

ACTIVITY_HIERARCHY_CONFLICTS = """
SELECT date_execution, categorie_activite, meta_categorie_activite,
    first_value(meta_categorie_activite) OVER (w ORDER BY count(*) DESC, meta_categorie_activite) AS usual_group,
    count(*) AS n_rows, count(*) / sum(count(*)) OVER w AS row_share
FROM declarations WHERE categorie_activite IS NOT NULL AND meta_categorie_activite IS NOT NULL
GROUP BY 1, 2, 3
WINDOW w AS (PARTITION BY date_execution, categorie_activite)
QUALIFY meta_categorie_activite <> usual_group"""

QUARANTINE_INVALID_ROWS = f"""
SELECT date_execution, if(passes_gate, 'clean', 'quarantine') AS destination,
    concat_ws(',', if(not_null_ok, NULL, 'not_null'), if(non_negative_ok, NULL, 'non_negative'),
        if(unique_ok, NULL, 'unique')) AS reasons,
    count(*) AS n_rows
FROM {FLAGGED} GROUP BY ALL"""
