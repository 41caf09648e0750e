"""DuckDB reference queries that fully recompute the incrementally maintained tables."""

from wardlens.plans.shared_sql import (
    MERGEABLE_KEY_COUNTS,
    DATED_ADMISSIONS,
    SPLIT_UPLOADS,
    finite_or_null_sql,
)

KEY_TOTALS = f"""
SELECT composite_key, sum(patients)::BIGINT AS total_patients, count(DISTINCT count_run_id) AS runs
FROM {MERGEABLE_KEY_COUNTS} GROUP BY ALL
"""

MONTHLY_SUMMARY = f"""
SELECT admission_year, admission_month, region, insurance_provider, count(*) AS patients,
       count({finite_or_null_sql("billing_amount")}) AS billed_patients,
       avg({finite_or_null_sql("billing_amount")}) AS avg_billing
FROM {DATED_ADMISSIONS} GROUP BY ALL
"""

CURRENT_FILES = f"""
SELECT file_name, upload_id, count(*) OVER (PARTITION BY file_name) AS versions,
       len(texts[2:]) AS records
FROM {SPLIT_UPLOADS} WHERE readable
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at DESC, upload_id DESC) = 1
"""
