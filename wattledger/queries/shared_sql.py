"""Shared DuckDB SQL fragments. Each input table is expected to be registered as a view of the same name."""

CRITICAL = """annee_consommation, meta_categorie_activite, categorie_activite, sous_categorie_activite,
    nombre_declaration, surface_declaree, consommation_declaree"""

WITHOUT_NAN = """(
    SELECT * REPLACE (
        if(isnan(nombre_declaration), NULL, nombre_declaration) AS nombre_declaration,
        if(isnan(surface_declaree), NULL, surface_declaree) AS surface_declaree,
        if(isnan(consommation_declaree), NULL, consommation_declaree) AS consommation_declaree)
    FROM declarations)"""

USABLE = f"""(
    SELECT *, consommation_declaree / surface_declaree AS row_intensity
    FROM {WITHOUT_NAN} WHERE surface_declaree > 0 AND consommation_declaree >= 0)"""

CATEGORISED = f"(SELECT * FROM {USABLE} WHERE categorie_activite IS NOT NULL)"

MATCHES_DATE_PATTERN = (
    r"regexp_full_match(date_releve, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?')"
)

IS_VALID_DATE = f"""coalesce({MATCHES_DATE_PATTERN} AND date_releve[1:4] <> '0000'
    AND try_strptime(date_releve[1:10], '%Y-%m-%d') IS NOT NULL
    AND date_releve[12:13] < '24' AND date_releve[15:16] < '60' AND date_releve[18:19] < '60', false)"""

FLAGGED = f"""(
    SELECT * EXCLUDE (measures), not_null_ok AND non_negative_ok AND unique_ok AS passes_gate
    FROM (
        SELECT *,
            annee_consommation IS NOT NULL AND meta_categorie_activite IS NOT NULL AND categorie_activite IS NOT NULL
                AND sous_categorie_activite IS NOT NULL AND list_count(measures) = 3 AS not_null_ok,
            list_count(measures) = 3 AND list_min(measures) >= 0 AS non_negative_ok,
            {IS_VALID_DATE} AS date_ok,
            count(*) OVER (PARTITION BY date_execution, annee_consommation, meta_categorie_activite,
                categorie_activite, sous_categorie_activite, measures) = 1 AS unique_ok
        FROM (
            SELECT *, [if(isnan(x), NULL, x) FOR x IN [nombre_declaration, surface_declaree, consommation_declaree]]
                AS measures
            FROM declarations)))"""

DATE_SEQUENCE = """(
    SELECT date_execution, row_number() OVER w AS position,
        lag(date_execution) OVER w AS previous_date, lead(date_execution) OVER w AS next_date
    FROM (SELECT DISTINCT date_execution FROM declarations) WINDOW w AS (ORDER BY date_execution))"""
