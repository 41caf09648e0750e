"""DuckDB SQL for the six admission analyses."""

from wardlens.plans.shared_sql import DATED_ADMISSIONS, LINE_RECORDS, finite_or_null_sql


def analysis_results_sql(admissions_sql: str) -> str:
    """Build SQL to union all analyses per ``upload_id``; the input needs calendar columns."""
    return f"""
        WITH stays AS MATERIALIZED ({admissions_sql})
        SELECT upload_id, 'regional_distribution' AS analysis, region AS key_1, area_type AS key_2,
               count(*) AS patients, NULL::DOUBLE AS avg_billing
        FROM stays GROUP BY ALL
        UNION ALL
        SELECT upload_id, 'condition_intensity', region, medical_condition, count(*), NULL
        FROM stays GROUP BY ALL
        UNION ALL
        SELECT upload_id, 'temporal_analysis', admission_year::VARCHAR, admission_month::VARCHAR,
               count(*), NULL
        FROM stays GROUP BY ALL
        UNION ALL
        SELECT upload_id, 'emergency_risk', region, emergency_risk, count(*), NULL
        FROM stays GROUP BY ALL
        UNION ALL
        SELECT upload_id, 'hospital_volume', hospital, NULL, count(*), NULL
        FROM stays GROUP BY upload_id, hospital
        QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY count(*) DESC, hospital) <= 15
        UNION ALL
        SELECT upload_id, 'avg_billing_by_insurance', insurance_provider, NULL, count(*),
               avg({finite_or_null_sql("billing_amount")})
        FROM stays GROUP BY ALL"""


ANALYSIS_RESULTS = f"""
SELECT * EXCLUDE (upload_id) FROM ({analysis_results_sql(f"SELECT 0 AS upload_id, * FROM {LINE_RECORDS}")})
"""

ANALYSIS_COUNT_SUITE = f"""
WITH stays AS {DATED_ADMISSIONS}
SELECT analysis, region, area_type, medical_condition, emergency_risk, admission_year,
       admission_month, patients
FROM (
    SELECT 'regional_distribution' AS analysis, region, area_type, count(*) AS patients
    FROM stays GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'condition_intensity' AS analysis, region, medical_condition, count(*) AS patients
    FROM stays GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'temporal_analysis' AS analysis, admission_year, admission_month, count(*) AS patients
    FROM stays GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'emergency_risk' AS analysis, region, emergency_risk, count(*) AS patients
    FROM stays GROUP BY ALL)
"""


def preview_sql(admissions_sql: str) -> str:
    """Build SQL to preview each analysis per ``upload_id``; the input needs calendar columns."""
    return f"""
        WITH titles(analysis, title) AS (VALUES
            ('regional_distribution', 'Regional Distribution'),
            ('condition_intensity', 'Condition Intensity'),
            ('temporal_analysis', 'Temporal Analysis'),
            ('emergency_risk', 'Emergency Risk'),
            ('hospital_volume', 'Hospital Volume'),
            ('avg_billing_by_insurance', 'Avg Billing By Insurance')
        ), results AS (
            SELECT upload_id, title, key_1, key_2,
                   if(title = 'Avg Billing By Insurance', avg_billing, patients) AS figure
            FROM ({analysis_results_sql(admissions_sql)}) JOIN titles USING (analysis))
        SELECT upload_id, title,
               row_number() OVER (PARTITION BY upload_id, title ORDER BY
                   if(title IN ('Hospital Volume', 'Avg Billing By Insurance'), figure, 0) DESC,
                   if(title = 'Temporal Analysis', try_cast(key_1 AS INT), 0),
                   if(title = 'Temporal Analysis', try_cast(key_2 AS INT), 0),
                   key_1, key_2)::INT AS row_no,
               key_1, key_2, figure
        FROM results QUALIFY row_no <= 15"""


RESULT_PREVIEW = f"""
SELECT * EXCLUDE (upload_id) FROM ({preview_sql(f"SELECT 0 AS upload_id, * FROM {DATED_ADMISSIONS}")})
"""
