"""DuckDB SQL for the data quality audits."""

from wardlens.fields import ADMISSION_FIELDS
from wardlens.plans.shared_sql import (
    DATA_LINES,
    VALID_LINES,
    decimal_number,
    parse_date_sql,
    whole_number,
)

CSV_FILE_AUDIT = f"""
WITH shaped AS (
    SELECT file_id, fields,
           CASE WHEN blank THEN 'blank' WHEN NOT valid THEN 'invalid'
                WHEN len(fields) <= 5 THEN 'narrow' WHEN len(fields) <= 20 THEN 'short'
                WHEN len(fields) = 21 THEN 'full' ELSE 'wide' END AS shape
    FROM {DATA_LINES})
SELECT file_id, count(shape) AS data_lines,
       count(*) FILTER (shape = 'blank') AS blank_lines,
       count(*) FILTER (shape = 'invalid') AS invalid_lines,
       count(*) FILTER (shape = 'narrow') AS narrow_lines,
       count(*) FILTER (shape = 'short') AS short_lines,
       count(*) FILTER (shape = 'full') AS full_lines,
       count(*) FILTER (shape = 'wide') AS wide_lines,
       count(*) FILTER (shape = 'full' AND fields[2] != ''
                        AND {whole_number("fields[2]")} IS NULL) AS bad_ages,
       count(*) FILTER (shape = 'full' AND fields[6] != ''
                        AND {parse_date_sql("fields[6]")} IS NULL) AS bad_dates,
       count(*) FILTER (shape = 'full' AND fields[10] != ''
                        AND {decimal_number("fields[10]")} IS NULL) AS bad_bills
FROM (SELECT DISTINCT file_id FROM admission_lines) LEFT JOIN shaped USING (file_id)
GROUP BY file_id
"""

READER_RECONCILIATION = f"""
WITH records AS {VALID_LINES}, readings AS (
    SELECT nullif(fields[16], '') AS region, nullif(fields[18], '') AS emergency_risk,
           'start' AS side
    FROM records
    UNION ALL
    SELECT nullif(fields[-6], ''), nullif(fields[-4], ''), 'end'
    FROM records WHERE len(fields) >= 6)
SELECT region, emergency_risk, count(*) FILTER (side = 'start') AS by_position,
       count(*) FILTER (side = 'end') AS from_end, from_end - by_position AS difference
FROM readings GROUP BY region, emergency_risk HAVING difference != 0
"""

AMBIGUOUS_KEY_AUDIT = """
WITH counted AS (
    SELECT coalesce(region, '') AS region, coalesce(area_type, '') AS area_type,
           coalesce(emergency_risk, '') AS emergency_risk,
           coalesce(eligible_for_financial_aid, '') AS eligible_for_financial_aid,
           count(*) AS patients
    FROM admissions GROUP BY ALL)
SELECT *,
       concat_ws('_', region, area_type, emergency_risk, eligible_for_financial_aid)
           AS composite_key,
       split_part(composite_key, '_', 4) AS aid_as_read,
       eligible_for_financial_aid IN ('Yes', 'No') AND aid_as_read NOT IN ('Yes', 'No') AS lost,
       count(*) OVER (PARTITION BY composite_key) AS groups_sharing_key
FROM counted
QUALIFY contains(region || area_type || emergency_risk || eligible_for_financial_aid, '_')
"""

_IS_BAD = {
    "date_of_admission": f"date_of_admission != '' AND {parse_date_sql('date_of_admission')} IS NULL",
    "billing_amount": "NOT isfinite(billing_amount)",
}
ADMISSION_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {position} AS field_no, count(*) AS records,
           count(*) FILTER ({name} IS NULL) AS null_values,
           count(*) FILTER ({name}::VARCHAR = '') AS empty_values,
           count(*) FILTER ({_IS_BAD.get(name, "false")}) AS bad_values
    FROM admissions""" for position, name in enumerate(ADMISSION_FIELDS, 1))
