"""DuckDB SQL equivalents of the peer comparison queries."""

from wattledger.queries.shared_sql import CATEGORISED, USABLE

INTENSITY_PERCENTILES = f"""
SELECT date_execution, categorie_activite, count(*) AS n_rows,
    quantile_cont(row_intensity, 0.1) AS p10, quantile_cont(row_intensity, 0.25) AS p25,
    quantile_cont(row_intensity, 0.5) AS p50, quantile_cont(row_intensity, 0.75) AS p75,
    quantile_cont(row_intensity, 0.9) AS p90
FROM {CATEGORISED} GROUP BY 1, 2"""

INTENSITY_BANDS = f"""
SELECT *, total_surface_m2
    / sum(total_surface_m2) OVER (PARTITION BY date_execution, categorie_activite, annee_consommation) AS surface_share
FROM (
    SELECT date_execution, categorie_activite, annee_consommation,
        if(row_intensity <= 50, 'efficient', if(row_intensity >= 200, 'poor', 'ordinary')) AS band,
        count(*) AS n_rows, sum(surface_declaree) AS total_surface_m2, sum(consommation_declaree) AS total_consumption
    FROM {CATEGORISED} GROUP BY ALL)"""

INTENSITY_OUTLIERS = f"""
SELECT date_execution, categorie_activite, site_id, annee_consommation, surface_declaree, consommation_declaree,
    row_intensity AS intensity, p25, p75, if(row_intensity > p75, 'high', 'low') AS side
FROM {CATEGORISED} JOIN ({INTENSITY_PERCENTILES}) USING (date_execution, categorie_activite)
WHERE n_rows >= 10 AND (row_intensity > p75 + 3 * (p75 - p25) OR row_intensity < p25 - 3 * (p75 - p25))"""

_CLIPPING_PASSES = "".join(
    f""",
    kept_{n + 1} AS MATERIALIZED (
        SELECT * FROM kept_{n} WINDOW w AS (PARTITION BY date_execution, categorie_activite)
        QUALIFY abs(x - avg(x) OVER w) <= 3 * coalesce(stddev_samp(x) OVER w, 0) + 0.000001)"""
    for n in range(10)
)

_CLIPPING_STATES = " UNION ALL ".join(
    f"SELECT date_execution, categorie_activite, {n} AS pass, count(*) AS n, avg(x) AS mean FROM kept_{n} GROUP BY ALL"
    for n in range(11)
)

CLIPPED_MEAN_INTENSITY = f"""
WITH kept_0 AS MATERIALIZED (SELECT date_execution, categorie_activite, row_intensity AS x FROM {CATEGORISED})
{_CLIPPING_PASSES}
SELECT date_execution, categorie_activite, max(n) AS n_rows, min(n) AS n_kept, (count(DISTINCT n) - 1)::INT AS n_rounds,
    arg_min(mean, pass) AS raw_mean, arg_max(mean, pass) AS clipped_mean
FROM ({_CLIPPING_STATES}) GROUP BY 1, 2"""

SITE_PEER_RANKING = f"""
SELECT date_execution, categorie_activite, annee_consommation, site_id, kwh / m2 AS intensity,
    sum(kwh) OVER peers / sum(m2) OVER peers AS peer_intensity, count(*) OVER peers AS n_peers,
    rank() OVER (peers ORDER BY kwh / m2 DESC) AS peer_rank
FROM (
    SELECT date_execution, categorie_activite, annee_consommation, site_id,
        sum(consommation_declaree) AS kwh, sum(surface_declaree) AS m2
    FROM {CATEGORISED} WHERE annee_consommation IS NOT NULL AND site_id IS NOT NULL GROUP BY ALL)
WINDOW peers AS (PARTITION BY date_execution, categorie_activite, annee_consommation)"""

CONSUMPTION_CONCENTRATION = f"""
SELECT * FROM (
    SELECT date_execution, site_id, row_number() OVER largest AS site_rank, total_consumption,
        sum(total_consumption) OVER largest / nullif(sum(total_consumption) OVER (PARTITION BY date_execution), 0)
            AS cumulative_share
    FROM (
        SELECT date_execution, site_id, sum(consommation_declaree) AS total_consumption
        FROM {USABLE} WHERE site_id IS NOT NULL GROUP BY ALL)
    WINDOW largest AS (PARTITION BY date_execution ORDER BY total_consumption DESC, site_id))
QUALIFY site_rank <= min(site_rank) FILTER (cumulative_share >= 0.8::DOUBLE) OVER (PARTITION BY date_execution)"""
