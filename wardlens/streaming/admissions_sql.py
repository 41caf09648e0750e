"""DuckDB batch queries that compute the expected final state of the streaming admission tables."""

from wardlens.plans.shared_sql import (
    DATED_ADMISSIONS,
    DATED_UPLOAD_RECORDS,
    finite_or_null_sql,
)

MONTHLY_ADMISSIONS = f"""
SELECT admission_year, admission_month, count(*) AS patients FROM {DATED_ADMISSIONS} GROUP BY ALL
"""

INSURER_BILLING = f"""
SELECT insurance_provider, count(*) AS patients,
       count({finite_or_null_sql("billing_amount")}) AS billed_patients,
       avg({finite_or_null_sql("billing_amount")}) AS avg_billing
FROM admissions GROUP BY ALL
"""

INGESTED_UPLOADS = f"""
SELECT upload_id, count(*) AS records, count(admission_date) AS dated_records,
       min(admission_date) AS first_admission, max(admission_date) AS last_admission,
       avg(billing_amount) AS avg_billing
FROM {DATED_UPLOAD_RECORDS} GROUP BY ALL
"""
