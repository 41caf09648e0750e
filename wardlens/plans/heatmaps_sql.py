"""DuckDB SQL for the heat maps."""

from wardlens.plans.shared_sql import DATED_ADMISSIONS


def _matrix_sql(source: str, row: str, column: str) -> str:
    return f"""
        WITH stays AS (FROM {source}), per_row AS (
            SELECT {row}, list({column}) AS found,
                   (SELECT list(DISTINCT {column} ORDER BY {column} NULLS FIRST) FROM stays)
                       AS labels
            FROM stays GROUP BY {row})
        SELECT {row}, row_number() OVER (ORDER BY {row} NULLS FIRST)::INT AS row_no, labels,
               [len([f FOR f IN found IF f IS NOT DISTINCT FROM l]) FOR l IN labels] AS patients
        FROM per_row"""


def _non_null_cells_sql(row: str) -> str:
    non_null_rows = f"(FROM admissions WHERE {row} IS NOT NULL AND region IS NOT NULL)"
    return f"""
        SELECT {row}, unnest(labels) AS region, row_no,
               generate_subscripts(labels, 1)::INT AS col_no, unnest(patients) AS cases
        FROM ({_matrix_sql(non_null_rows, row, "region")})"""


REGION_AREA_MATRIX = f"""
SELECT region, row_no, labels AS area_types, patients
FROM ({_matrix_sql("admissions", "region", "area_type")})
"""

MONTH_YEAR_MATRIX = f"""
SELECT admission_month, labels AS years, patients
FROM ({_matrix_sql(DATED_ADMISSIONS, "admission_month", "admission_year")})
"""

CONDITION_REGION_HEATMAP = _non_null_cells_sql("medical_condition")

RISK_REGION_HEATMAP = _non_null_cells_sql("emergency_risk")

HOSPITAL_MONTH_INTENSITY = f"""
SELECT *, (patients - min(patients) OVER h) / (max(patients) OVER h - min(patients) OVER h + 1e-9)
              AS intensity
FROM (SELECT hospital, admission_year, admission_month, count(*) AS patients
      FROM {DATED_ADMISSIONS} WHERE hospital IS NOT NULL AND admission_date IS NOT NULL
      GROUP BY ALL)
WINDOW h AS (PARTITION BY hospital)
"""
