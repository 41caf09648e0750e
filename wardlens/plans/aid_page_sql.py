"""DuckDB reference queries for the parts of the aid page that involve no randomness."""

from wardlens.plans.counting_sql import PATIENTS_PER_KEY
from wardlens.plans.shared_sql import VALID_KEY_COUNTS

LARGEST_LINES_PER_RUN = f"""
WITH top AS (
    SELECT count_run_id,
           row_number() OVER (PARTITION BY count_run_id
                              ORDER BY total_patients DESC, composite_key, line_id)::INT
               AS key_rank,
           line_id, region, area_type, emergency_risk, aid_eligible, total_patients
    FROM {VALID_KEY_COUNTS} QUALIFY key_rank <= 10)
SELECT *, sum(total_patients) OVER (PARTITION BY count_run_id ORDER BY key_rank)
              / nullif(sum(total_patients) OVER (PARTITION BY count_run_id), 0) * 100
              AS cumulative_pct
FROM top
"""

TOP_KEYS_REGION_TOTALS = f"""
SELECT count_run_id, region, count(*) AS top_keys, sum(total_patients) AS total_patients
FROM ({LARGEST_LINES_PER_RUN}) GROUP BY ALL
"""

LARGEST_COUNTED_GROUPS = rf"""
WITH top AS (
    SELECT row_number() OVER (ORDER BY total_patients DESC, composite_key)::INT AS key_rank,
           pieces[1] AS region, pieces[2] AS area_type, pieces[3] AS emergency_risk,
           pieces[4] AS aid_eligible, total_patients
    FROM (SELECT *, string_split(composite_key, '_') AS pieces FROM ({PATIENTS_PER_KEY}))
    WHERE pieces[4] IN ('Yes', 'No') AND NOT regexp_matches(composite_key, '[\t\r\n]')
    QUALIFY key_rank <= 10)
SELECT *, sum(total_patients) OVER (ORDER BY key_rank) / sum(total_patients) OVER () * 100
              AS cumulative_pct
FROM top
"""

AID_RATE_BY_SEGMENT = """
SELECT region, area_type, emergency_risk,
       count(*) FILTER (aid = 'Yes') AS yes_patients,
       count(*) FILTER (aid = 'No') AS no_patients,
       count(*) FILTER (aid = 'Pending') AS pending_patients,
       count(*) FILTER (aid IS NULL OR aid NOT IN ('Yes', 'No', 'Pending')) AS other_patients,
       yes_patients / nullif(yes_patients + no_patients, 0) AS yes_rate
FROM (SELECT *, eligible_for_financial_aid AS aid FROM admissions)
GROUP BY region, area_type, emergency_risk
"""
