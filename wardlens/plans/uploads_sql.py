"""DuckDB SQL for upload validation and analysis."""

from wardlens.fields import ADMISSION_HEADER
from wardlens.plans.analysis_sql import preview_sql, analysis_results_sql
from wardlens.plans.shared_sql import DATED_UPLOAD_RECORDS, SPLIT_UPLOADS

UPLOAD_RECORDS = f"""
SELECT * EXCLUDE (admission_date, admission_year, admission_month) FROM {DATED_UPLOAD_RECORDS}
"""

UPLOAD_VALIDATION = f"""
SELECT upload_id,
       CASE WHEN NOT readable THEN 'unreadable' WHEN len(texts) = 0 THEN 'empty'
            WHEN len(texts) = 1 THEN 'header_only' ELSE 'ok' END AS status,
       if(readable, coalesce(u.records[1] = {list(ADMISSION_HEADER.values())}, false), NULL)
           AS header_ok,
       if(readable, len(texts[2:]), NULL) AS records,
       if(readable, len([r FOR r IN u.records[2:] IF len(r) != 21]), NULL) AS ragged_records
FROM {SPLIT_UPLOADS} AS u
"""

RESULTS_PER_UPLOAD = analysis_results_sql(f"FROM {DATED_UPLOAD_RECORDS}")

PREVIEW_PER_UPLOAD = f"""
SELECT upload_id, status, title, row_no, key_1, key_2, figure
FROM ({UPLOAD_VALIDATION}) LEFT JOIN ({preview_sql(f"FROM {DATED_UPLOAD_RECORDS}")}) USING (upload_id)
"""


def _heat_map_cells_sql(
    analysis: str, row_key: str, column_key: str, keeps_unknown: bool
) -> str:
    return f"""
        SELECT upload_id, '{analysis}' AS analysis, r.label::VARCHAR AS row_label,
               c.label::VARCHAR AS column_label,
               dense_rank() OVER (PARTITION BY upload_id ORDER BY r.label NULLS FIRST)::INT
                   AS row_no,
               dense_rank() OVER (PARTITION BY upload_id ORDER BY c.label NULLS FIRST)::INT
                   AS col_no,
               len([f FOR f IN found IF f IS NOT DISTINCT FROM c.label]) AS patients
        FROM (SELECT upload_id, {row_key} AS label, list({column_key}) AS found FROM stays
              WHERE {keeps_unknown} OR ({row_key} IS NOT NULL AND {column_key} IS NOT NULL) GROUP BY ALL) r
        JOIN (SELECT DISTINCT upload_id, {column_key} AS label FROM stays
              WHERE {keeps_unknown} OR ({row_key} IS NOT NULL AND {column_key} IS NOT NULL)) c
        USING (upload_id)"""


UPLOAD_HEATMAP_CELLS = f"""
WITH stays AS MATERIALIZED {DATED_UPLOAD_RECORDS}
{_heat_map_cells_sql("regional_distribution", "region", "area_type", keeps_unknown=True)}
UNION ALL {_heat_map_cells_sql("condition_intensity", "medical_condition", "region", keeps_unknown=False)}
UNION ALL {_heat_map_cells_sql("temporal_analysis", "admission_month", "admission_year", keeps_unknown=True)}
UNION ALL {_heat_map_cells_sql("emergency_risk", "emergency_risk", "region", keeps_unknown=False)}
"""
