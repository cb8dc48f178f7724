"""DuckDB SQL equivalents of the snapshot change queries."""

from wattledger.queries.shared_sql import (
    CATEGORISED,
    CRITICAL,
    DATE_SEQUENCE,
    WITHOUT_NAN,
)

_SNAPSHOT_PAIRS = f"""(
    SELECT s.date_execution, s.previous_date, r.date_execution = s.date_execution AS is_new,
        r.* EXCLUDE (date_execution)
    FROM {DATE_SEQUENCE} s JOIN {{rows}} r ON r.date_execution IN (s.date_execution, s.previous_date)
    WHERE s.previous_date IS NOT NULL)"""

SNAPSHOT_DIFF = f"""
SELECT * EXCLUDE (is_new), sum(if(is_new, 1, -1))::BIGINT AS row_delta
FROM {_SNAPSHOT_PAIRS.format(rows=WITHOUT_NAN)} GROUP BY ALL HAVING row_delta <> 0"""

DECLARATION_VERSIONS = f"""
SELECT site_id, {CRITICAL}, min(date_execution) AS valid_from, last(next_date ORDER BY position) AS valid_to,
    count(*)::INT AS n_snapshots
FROM (
    SELECT *, position - row_number() OVER (PARTITION BY site_id, {CRITICAL} ORDER BY position) AS island
    FROM (SELECT DISTINCT date_execution, site_id, {CRITICAL} FROM {WITHOUT_NAN})
    JOIN {DATE_SEQUENCE} USING (date_execution))
GROUP BY site_id, {CRITICAL}, island"""

KPI_CHANGE_BRIDGE = f"""
SELECT date_execution, categorie_activite, coalesce(sum(was), 0) AS previous_kwh,
    coalesce(sum(now) FILTER (was IS NULL), 0) AS added_kwh, coalesce(sum(was) FILTER (now IS NULL), 0) AS removed_kwh,
    coalesce(sum(now - was) FILTER (now > was), 0) AS raised_kwh,
    coalesce(sum(was - now) FILTER (now < was), 0) AS lowered_kwh, coalesce(sum(now), 0) AS current_kwh
FROM (
    SELECT date_execution, categorie_activite, site_id, annee_consommation,
        sum(consommation_declaree) FILTER (NOT is_new) AS was, sum(consommation_declaree) FILTER (is_new) AS now
    FROM {_SNAPSHOT_PAIRS.format(rows=CATEGORISED)} GROUP BY ALL)
GROUP BY 1, 2"""

LATE_DECLARATIONS = """
WITH site_years AS (
    SELECT site_id, annee_consommation, min(date_execution) AS first_seen
    FROM declarations WHERE site_id IS NOT NULL AND annee_consommation IS NOT NULL GROUP BY ALL),
sites AS (SELECT site_id, min(date_execution) AS site_first_seen FROM declarations GROUP BY ALL),
late AS (
    SELECT first_seen, annee_consommation, count(*) AS n_late,
        count(*) FILTER (first_seen = site_first_seen) AS from_new_sites
    FROM site_years JOIN sites USING (site_id)
    WHERE first_seen > (SELECT min(date_execution) FROM declarations) GROUP BY ALL)
SELECT *, (
    SELECT count(*) FROM site_years s
    WHERE s.annee_consommation = late.annee_consommation AND s.first_seen < late.first_seen) AS known_before
FROM late"""

_MEASURE_VALUES = f"""(
    SELECT date_execution,
        unnest(['nombre_declaration', 'surface_declaree', 'consommation_declaree']) AS column_name,
        unnest([nombre_declaration, surface_declaree, consommation_declaree]) AS x
    FROM {WITHOUT_NAN})"""

SNAPSHOT_DISTRIBUTION_DRIFT = f"""
SELECT date_execution, column_name, previous_date,
    count(*) FILTER (is_new AND x IS NULL) / count(*) FILTER (is_new) AS null_share,
    count(*) FILTER (NOT is_new AND x IS NULL) / count(*) FILTER (NOT is_new) AS previous_null_share,
    max(abs(new_share - old_share)) AS max_gap,
    max_gap IS NULL OR max_gap > 0.05::DOUBLE OR abs(null_share - previous_null_share) > 0.05::DOUBLE AS drifted
FROM (
    SELECT *, count(x) FILTER (is_new) OVER up_to / nullif(count(x) FILTER (is_new) OVER pair, 0) AS new_share,
        count(x) FILTER (NOT is_new) OVER up_to / nullif(count(x) FILTER (NOT is_new) OVER pair, 0) AS old_share
    FROM {_SNAPSHOT_PAIRS.format(rows=_MEASURE_VALUES)}
    WINDOW pair AS (PARTITION BY date_execution, column_name), up_to AS (pair ORDER BY x))
GROUP BY 1, 2, 3"""
