"""DuckDB SQL for the resource usage reports."""

from wardlens.plans.shared_sql import (
    READINGS,
    box_stats_sql,
    finite_or_null_sql,
    histogram_sql,
)

LATEST_SAMPLES = f"""
SELECT run_id, series, elapsed_ms, metric_value,
       row_number() OVER (PARTITION BY run_id, series ORDER BY elapsed_ms DESC)::INT AS recency
FROM {READINGS} QUALIFY recency <= 1000
"""

PERFORMANCE_REPORT = f"""
WITH retained AS (
    SELECT run_id, series, max(metric_value) AS peak, avg(metric_value) AS mean,
           (arg_min(metric_value, recency) - arg_max(metric_value, recency)) / 1048576 AS growth
    FROM ({LATEST_SAMPLES}) GROUP BY ALL
), runs AS (
    SELECT run_id, max(elapsed_ms) / 1000 AS duration_seconds FROM metric_samples GROUP BY ALL)
SELECT run_id, duration_seconds,
       coalesce(max(peak) FILTER (series = 'cpu_percent'), 0) AS max_cpu_percent,
       coalesce(max(mean) FILTER (series = 'cpu_percent'), 0) AS avg_cpu_percent,
       coalesce(max(peak) FILTER (series = 'process_memory_bytes'), 0) / 1048576
           AS peak_process_memory_mb,
       coalesce(max(growth) FILTER (series = 'disk_read_bytes'), 0) AS total_read_mb,
       coalesce(max(growth) FILTER (series = 'disk_write_bytes'), 0) AS total_write_mb,
       coalesce(max(growth) FILTER (series = 'network_sent_bytes'), 0) AS total_sent_mb,
       coalesce(max(growth) FILTER (series = 'network_recv_bytes'), 0) AS total_recv_mb
FROM runs LEFT JOIN retained USING (run_id) GROUP BY run_id, duration_seconds
"""

METRIC_SERIES_REPORT = f"""
SELECT run_id, series, count(*) AS samples, max(metric_value) AS max_value,
       avg(metric_value) AS avg_value, first(metric_value ORDER BY elapsed_ms) AS first_value,
       last(metric_value ORDER BY elapsed_ms) AS last_value, last_value - first_value AS delta,
       max(elapsed_ms) AS last_elapsed_ms
FROM {READINGS} GROUP BY run_id, series
"""

METRIC_SERIES_WIDE = f"""
SELECT run_id, elapsed_ms,
       min(v) FILTER (series = 'cpu_percent') AS cpu_percent,
       min(v) FILTER (series = 'system_memory_percent') AS system_memory_percent,
       min(v) FILTER (series = 'process_memory_bytes') / 1048576 AS process_memory_mb,
       min(v) FILTER (series = 'disk_read_bytes') / 1048576 AS disk_read_mb,
       min(v) FILTER (series = 'disk_write_bytes') / 1048576 AS disk_write_mb,
       min(v) FILTER (series = 'network_sent_bytes') / 1048576 AS network_sent_mb,
       min(v) FILTER (series = 'network_recv_bytes') / 1048576 AS network_recv_mb
FROM (SELECT *, {finite_or_null_sql("metric_value")} AS v FROM metric_samples) GROUP BY run_id, elapsed_ms
"""

CPU_HISTOGRAM = histogram_sql(
    f"SELECT run_id, metric_value AS v FROM {READINGS} WHERE series = 'cpu_percent'",
    "run_id",
    "samples",
)

RESOURCE_BOX_STATS = box_stats_sql(
    f"""SELECT run_id, series, metric_value AS v FROM {READINGS}
        WHERE series IN ('cpu_percent', 'system_memory_percent')""",
    "run_id, series",
    "samples",
)

RESOURCE_INTENSITY = f"""
WITH resources AS (
    SELECT run_id, series, elapsed_ms, metric_value AS v
    FROM {READINGS} WHERE series IN ('cpu_percent', 'system_memory_percent')
    UNION ALL
    SELECT run_id, 'process_memory_mb', elapsed_ms, metric_value / 1048576
    FROM {READINGS} WHERE series = 'process_memory_bytes')
SELECT run_id, series, elapsed_ms,
       (v - min(v) OVER s) / (max(v) OVER s - min(v) OVER s + 1e-9) AS intensity
FROM resources WINDOW s AS (PARTITION BY run_id, series)
"""
