"""DuckDB reference queries that define the expected contents of the CSV exports in tests."""

from tallyboard.functions.sql import nan_as_null, union_all
from tallyboard.plans.sql import QUALITY_EVALUATIONS

EXPORTED_CUSTOMER_SURVEYS = f"""
SELECT nullif(src_file, '') AS src_file, src_row, date_enquete, nullif(owner_lastname, '') AS owner_lastname,
    nullif(origin, '') AS origin, {nan_as_null("q3a_amabilite")} AS q3a_amabilite,
        {nan_as_null("q1_resolution")} AS q1_resolution,
    nullif(numero_requete, '') AS numero_requete, nullif(commentaire, '') AS commentaire
FROM csat_surveys
"""

_EVALUATION_COLUMN_TYPES = {
    "login": "text",
    "work_date": "date",
    "retour_mail": "integer",
    "eval_mail": "number",
    "retour_call": "integer",
    "eval_call": "number",
}

EVALUATION_EXPORT_COLUMNS = f"WITH fact AS ({QUALITY_EVALUATIONS})" + union_all(
    f"""SELECT '{name}' AS column_name, {position} AS column_position,
        CASE WHEN count(field) = 0 THEN 'empty' ELSE '{kind}' END AS inferred_kind,
        count(*) AS row_count, count(field) AS non_null
    FROM (SELECT nullif({name}::VARCHAR, '') AS field FROM fact)"""
    for position, (name, kind) in enumerate(_EVALUATION_COLUMN_TYPES.items(), start=1)
)
