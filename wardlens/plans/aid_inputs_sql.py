"""DuckDB reference queries for the category indexes and feature vectors."""

from wardlens.plans.shared_sql import VALID_KEY_COUNTS

CATEGORY_INDEX = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, {column} AS category, count(*) AS occurrences,
           row_number() OVER (ORDER BY count(*) DESC, {column}) - 1 AS category_index
    FROM admissions WHERE {column} IS NOT NULL GROUP BY {column}"""
    for column in ("region", "area_type", "hospital")
)

AID_FEATURES = f"""
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY region) AS region_lines,
           count(*) OVER (PARTITION BY area_type) AS area_lines
    FROM {VALID_KEY_COUNTS})
SELECT line_id, (aid_eligible = 'Yes')::INT AS label,
       (dense_rank() OVER (ORDER BY region_lines DESC, region) - 1)::INT AS region_index,
       (dense_rank() OVER (ORDER BY area_lines DESC, area_type) - 1)::INT AS area_index,
       CASE emergency_risk WHEN 'Low' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'High' THEN 3 ELSE 4 END
           AS risk_score,
       total_patients, [region_index, area_index, risk_score, total_patients] AS features
FROM counted
"""
