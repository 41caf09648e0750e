"""DuckDB SQL for the billing reports."""

from wardlens.plans.shared_sql import box_stats_sql, finite_or_null_sql, histogram_sql

_BILLS = "SELECT *, billing_amount AS v FROM admissions WHERE isfinite(billing_amount)"

DOLLAR_LABEL = """
if(avg_billing < 0, '$-', '$') || format('{:,}', printf('%.0f', abs(avg_billing))::HUGEINT)"""

AVG_BILLING_BY_INSURANCE = f"""
SELECT *, row_number() OVER (ORDER BY avg_billing DESC, insurance_provider)::INT AS billing_rank,
       {DOLLAR_LABEL} AS billing_label
FROM (SELECT insurance_provider, avg({finite_or_null_sql("billing_amount")}) AS avg_billing
      FROM admissions GROUP BY ALL)
"""

BILLING_HISTOGRAM = histogram_sql(_BILLS, "insurance_provider", "patients")

BILLING_BOX_STATS = box_stats_sql(_BILLS, "hospital", "billed_patients")
