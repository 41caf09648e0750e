"""DuckDB batch queries that compute the expected final state of the streaming resource reports."""

from wardlens.plans.monitoring_sql import PERFORMANCE_REPORT
from wardlens.plans.shared_sql import READINGS

LIVE_PERFORMANCE = f"""
SELECT run_id, duration_seconds, max_cpu_percent, avg_cpu_percent, peak_process_memory_mb
FROM ({PERFORMANCE_REPORT})
"""

HOURLY_RESOURCES = f"""
SELECT series, sampled_at::DATE AS sample_date, hour(sampled_at)::INT AS sample_hour,
       count(*) AS samples, max(metric_value) AS max_value, avg(metric_value) AS avg_value
FROM {READINGS}
WHERE series IN ('cpu_percent', 'system_memory_percent', 'process_memory_bytes') GROUP BY ALL
"""
