"""DuckDB SQL equivalents of the KPI queries."""

from wattledger.queries.shared_sql import (
    CATEGORISED,
    FLAGGED,
    IS_VALID_DATE,
    USABLE,
    WITHOUT_NAN,
)

ROWS_EXTRACTED = (
    "SELECT date_execution, count(*) AS rows_extracted FROM declarations GROUP BY 1"
)

FILTER_USABLE = """
SELECT * FROM declarations WHERE surface_declaree > 0 AND consommation_declaree >= 0
    AND NOT isnan(surface_declaree) AND NOT isnan(consommation_declaree)"""

KPI_BY_CATEGORY = f"""
SELECT date_execution, categorie_activite,
    round_even(coalesce(sum(nombre_declaration), 0) * 100, 0) / 100 AS nb_declarations,
    round_even(sum(surface_declaree) * 100, 0) / 100 AS total_surface_m2,
    round_even(sum(consommation_declaree) * 100, 0) / 100 AS total_consumption,
    round_even(sum(consommation_declaree) / count(*) * 100, 0) / 100 AS avg_consumption,
    round_even(round_even(sum(consommation_declaree) / sum(surface_declaree) * 10000, 0) / 10000 * 100, 0) / 100
        AS avg_consumption_m2
FROM {CATEGORISED} GROUP BY 1, 2"""

TOP_BY_INTENSITY = f"""
SELECT date_execution,
    (row_number() OVER (PARTITION BY date_execution ORDER BY avg_consumption_m2 DESC, categorie_activite))::INT AS rank,
    categorie_activite, avg_consumption_m2, nb_declarations
FROM ({KPI_BY_CATEGORY}) QUALIFY rank <= 5"""

KPI_SUMMARY = f"""
SELECT date_execution, total_declarations, total_consumption_kwh, avg_consumption_kwh, top_energy_category,
    nb_categories, rows_processed
FROM (
    SELECT date_execution, try_cast(trunc(round(sum(nb_declarations), 2)) AS BIGINT) AS total_declarations,
        round(sum(total_consumption), 2) AS total_consumption_kwh, count(*) AS nb_categories,
        first(categorie_activite ORDER BY avg_consumption_m2 DESC, categorie_activite) AS top_energy_category
    FROM ({KPI_BY_CATEGORY}) GROUP BY 1)
JOIN (
    SELECT date_execution, count(*) AS rows_processed,
        printf('%.2f', sum(consommation_declaree) / count(*))::DOUBLE AS avg_consumption_kwh
    FROM {USABLE} GROUP BY 1)
USING (date_execution)"""

KPI_HIERARCHY_ROLLUP = f"""
SELECT date_execution,
    (3 - bit_count(grouping(meta_categorie_activite, categorie_activite, sous_categorie_activite)))::INT AS depth,
    meta_categorie_activite, categorie_activite, sous_categorie_activite, count(*) AS n_rows,
    coalesce(sum(nombre_declaration), 0) AS nb_declarations, sum(surface_declaree) AS total_surface_m2,
    sum(consommation_declaree) AS total_consumption, total_consumption / total_surface_m2 AS intensity
FROM {USABLE}
GROUP BY date_execution, ROLLUP (meta_categorie_activite, categorie_activite, sous_categorie_activite)"""

KPI_VALID_VS_RAW = f"""
SELECT date_execution, categorie_activite, count(*) AS raw_rows, count(*) FILTER (passes_gate) AS valid_rows,
    sum(consommation_declaree) AS raw_consumption,
    coalesce(sum(consommation_declaree) FILTER (passes_gate), 0) AS valid_consumption,
    raw_consumption / sum(surface_declaree) AS raw_intensity,
    valid_consumption / sum(surface_declaree) FILTER (passes_gate) AS valid_intensity
FROM {FLAGGED}
WHERE surface_declaree > 0 AND consommation_declaree >= 0 AND categorie_activite IS NOT NULL
    AND NOT isnan(surface_declaree) AND NOT isnan(consommation_declaree)
GROUP BY 1, 2"""

USABLE_ROW_FUNNEL = f"""
SELECT date_execution, count(*) AS rows_extracted, count(*) FILTER (step = 1) AS missing_measure,
    count(*) FILTER (step = 2) AS no_surface, count(*) FILTER (step = 3) AS negative_consumption,
    count(*) FILTER (step = 4) AS no_category, count(*) FILTER (step = 5) AS categorised,
    count(*) FILTER (step >= 4) AS rows_processed,
    coalesce(sum(consommation_declaree) FILTER (step = 4), 0) AS uncategorised_kwh
FROM (
    SELECT *, CASE WHEN surface_declaree IS NULL OR consommation_declaree IS NULL THEN 1
        WHEN surface_declaree <= 0 THEN 2 WHEN consommation_declaree < 0 THEN 3
        WHEN categorie_activite IS NULL THEN 4 ELSE 5 END AS step
    FROM {WITHOUT_NAN})
GROUP BY 1"""

MONTHLY_EVOLUTION = f"""
WITH months AS (
    SELECT date_execution, categorie_activite, try_cast(date_releve[1:7] || '-01' AS DATE) AS month_start,
        count(*) AS n_rows, sum(consommation_declaree) AS total_consumption,
        avg(consommation_declaree) AS avg_consumption
    FROM {CATEGORISED} WHERE {IS_VALID_DATE} GROUP BY ALL)
SELECT m.*, m.total_consumption - p.total_consumption AS change_kwh,
    change_kwh / nullif(p.total_consumption, 0) AS change_ratio
FROM months m LEFT JOIN months p ON p.date_execution = m.date_execution
    AND p.categorie_activite = m.categorie_activite AND p.month_start + INTERVAL 1 MONTH = m.month_start"""

YEARLY_EVOLUTION = f"""
WITH years AS (
    SELECT date_execution, categorie_activite, annee_consommation, sum(surface_declaree) AS total_surface_m2,
        sum(consommation_declaree) AS total_consumption, total_consumption / total_surface_m2 AS intensity
    FROM {CATEGORISED} WHERE annee_consommation IS NOT NULL GROUP BY 1, 2, 3)
SELECT y.*, y.intensity / nullif(p.intensity, 0) - 1 AS change_ratio,
    100 * y.intensity / nullif(first_value(y.intensity) OVER (
        PARTITION BY y.date_execution, y.categorie_activite ORDER BY y.annee_consommation), 0) AS intensity_index
FROM years y LEFT JOIN years p ON p.date_execution = y.date_execution AND p.categorie_activite = y.categorie_activite
    AND p.annee_consommation::HUGEINT + 1 = y.annee_consommation"""

LIKE_FOR_LIKE_CHANGE = f"""
WITH sites AS (
    SELECT date_execution, categorie_activite, site_id, annee_consommation,
        sum(surface_declaree) AS m2, sum(consommation_declaree) AS kwh
    FROM {CATEGORISED} GROUP BY ALL)
SELECT y.date_execution, y.categorie_activite, y.annee_consommation, count(*) AS n_sites,
    sum(y.kwh) / sum(y.m2) AS intensity, sum(p.kwh) / sum(p.m2) AS previous_intensity,
    intensity / nullif(previous_intensity, 0) AS intensity_ratio, count(*) FILTER (y.kwh < p.kwh) AS sites_reducing
FROM sites y JOIN sites p ON p.date_execution = y.date_execution AND p.categorie_activite = y.categorie_activite
    AND p.site_id = y.site_id AND p.annee_consommation::HUGEINT + 1 = y.annee_consommation
GROUP BY 1, 2, 3"""
