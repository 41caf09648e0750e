"""DuckDB SQL for the hospital rankings."""

from wardlens.plans.shared_sql import finite_or_null_sql

HOSPITAL_VOLUME = """
SELECT row_number() OVER (ORDER BY count(*) DESC, hospital)::INT AS volume_rank, hospital,
       count(*) AS patients
FROM admissions GROUP BY hospital QUALIFY volume_rank <= 15
"""

TOP_HOSPITALS_PER_REGION = f"""
WITH top AS (
    SELECT region,
           row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, hospital)::INT
               AS volume_rank,
           hospital, count(*) AS patients, avg({finite_or_null_sql("billing_amount")}) AS avg_billing
    FROM admissions GROUP BY region, hospital QUALIFY volume_rank <= 15)
SELECT *, sum(patients) OVER (PARTITION BY region ORDER BY volume_rank)
              / sum(patients) OVER (PARTITION BY region) * 100 AS cumulative_pct
FROM top
"""

HOSPITAL_CUMULATIVE_SHARE = """
SELECT hospital, patients, row_number() OVER by_volume AS volume_rank,
       (sum(patients) OVER by_volume)::BIGINT AS cumulative_patients,
       cumulative_patients / sum(patients) OVER () * 100 AS cumulative_pct
FROM (SELECT hospital, count(*) AS patients FROM admissions GROUP BY ALL)
WINDOW by_volume AS (ORDER BY patients DESC, hospital)
"""
