"""DuckDB SQL for the prepared admission tables."""

from wardlens.plans.billing_sql import DOLLAR_LABEL
from wardlens.plans.shared_sql import DATED_ADMISSIONS, LINE_RECORDS

LOADED_ADMISSIONS = f"SELECT * FROM {LINE_RECORDS}"

CHARTS_OF_LOADED_ADMISSIONS = f"""
WITH stays AS MATERIALIZED {LINE_RECORDS}, bars AS (
    SELECT 'hospital_volume' AS chart, hospital AS bar_name, count(*)::DOUBLE AS figure,
           count(*)::VARCHAR AS bar_label
    FROM stays GROUP BY hospital
    UNION ALL
    SELECT 'avg_billing_by_insurance', insurance_provider, avg_billing, {DOLLAR_LABEL}
    FROM (SELECT insurance_provider, avg(billing_amount) AS avg_billing FROM stays GROUP BY ALL))
SELECT chart,
       row_number() OVER (PARTITION BY chart ORDER BY figure DESC, bar_name)::INT AS bar_rank,
       bar_name, figure, bar_label, (SELECT count(*) FROM stays) AS loaded_records
FROM bars QUALIFY chart != 'hospital_volume' OR bar_rank <= 15
"""

ADMISSION_CALENDAR_TABLE = f"""
SELECT admission_id, date_of_admission, admission_date, admission_year, admission_month
FROM {DATED_ADMISSIONS}
"""
