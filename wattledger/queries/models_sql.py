"""DuckDB SQL equivalents of the two model fits that can be reproduced exactly."""

from wattledger.queries.shared_sql import CATEGORISED

_IPF_STEPS = "".join(
    f""",
    step_{n + 1} AS (
        SELECT * REPLACE (expected_consumption * sum(total_consumption) OVER w / sum(expected_consumption) OVER w
            AS expected_consumption)
        FROM step_{n} WINDOW w AS (PARTITION BY date_execution, {margin}))"""
    for n, margin in enumerate(["categorie_activite", "annee_consommation"] * 10)
)

CATEGORY_YEAR_FIT = f"""
WITH step_0 AS (
    SELECT date_execution, categorie_activite, annee_consommation, sum(surface_declaree) AS total_surface_m2,
        sum(consommation_declaree) AS total_consumption, sum(surface_declaree) AS expected_consumption
    FROM {CATEGORISED} WHERE consommation_declaree > 0 AND annee_consommation IS NOT NULL GROUP BY ALL)
{_IPF_STEPS}
SELECT *, total_consumption / expected_consumption AS performance_ratio FROM step_20"""

SURFACE_ELASTICITY = f"""
SELECT date_execution, categorie_activite, count(*) AS n_rows, regr_slope(y, x) AS elasticity,
    regr_intercept(y, x) AS intercept, if(count(DISTINCT consommation_declaree) > 1, regr_r2(y, x), NULL) AS r_squared
FROM (
    SELECT *, ln(surface_declaree) AS x, ln(consommation_declaree) AS y
    FROM {CATEGORISED} WHERE consommation_declaree > 0)
GROUP BY 1, 2 HAVING n_rows >= 10 AND count(DISTINCT surface_declaree) >= 3"""
