"""DuckDB SQL for the patient counts."""

from wardlens.plans.shared_sql import (
    MERGEABLE_KEY_COUNTS,
    PARSED_KEY_COUNTS,
    VALID_LINES,
)

RAGGED_KEY_FIELDS = f"""
SELECT file_id, line_no, len(fields)::INT AS field_count, fields[-6] AS region,
       fields[-5] AS area_type, fields[-4] AS emergency_risk, fields[-2] AS aid_eligible
FROM {VALID_LINES} WHERE len(fields) >= 6
"""

PATIENTS_PER_KEY = f"""
SELECT concat_ws('_', region, area_type, emergency_risk, aid_eligible) AS composite_key,
       count(*) AS total_patients
FROM ({RAGGED_KEY_FIELDS}) GROUP BY ALL
"""

MERGED_KEY_COUNTS = f"""
SELECT composite_key, sum(patients)::BIGINT AS total_patients FROM {MERGEABLE_KEY_COUNTS} GROUP BY ALL
"""

EXPORTED_KEY_COUNTS = r"""
SELECT concat(region, '_', area_type, '_', emergency_risk, '_', eligible_for_financial_aid)
           AS composite_key,
       count(*) AS total_patients
FROM admissions WHERE NOT regexp_matches(composite_key, '[\t\r\n]') GROUP BY ALL
"""

PATIENT_GROUP_COUNTS = """
SELECT region, area_type, emergency_risk, eligible_for_financial_aid, count(*) AS total_patients
FROM admissions GROUP BY ALL
"""

KEY_COUNTS_WITH_STATUS = f"""
SELECT *, CASE WHEN aid_eligible IS NULL THEN 'short_key'
               WHEN aid_eligible NOT IN ('Yes', 'No') THEN 'other_aid'
               WHEN total_patients IS NULL THEN 'bad_count'
               ELSE 'usable' END AS status
FROM {PARSED_KEY_COUNTS}
"""
