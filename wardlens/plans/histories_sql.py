"""DuckDB SQL for the monitor snapshot reports."""

from wardlens.plans.shared_sql import box_stats_sql

SNAPSHOT_REPORT = """
WITH lists AS (
    SELECT snapshot_id, series, [v FOR v IN readings IF isfinite(v)] AS vs FROM metric_histories)
SELECT snapshot_id, max(vs[-1]) FILTER (series = 'timestamp') AS duration,
       coalesce(max(list_max(vs)) FILTER (series = 'cpu_percent'), 0) AS max_cpu,
       coalesce(max(list_avg(vs)) FILTER (series = 'cpu_percent'), 0) AS avg_cpu,
       coalesce(max(list_max(vs)) FILTER (series = 'process_memory_mb'), 0) AS peak_memory,
       coalesce(max(vs[-1] - vs[1]) FILTER (series = 'disk_read_mb'), 0) AS disk_read,
       coalesce(max(vs[-1] - vs[1]) FILTER (series = 'disk_write_mb'), 0) AS disk_write
FROM lists GROUP BY snapshot_id HAVING duration IS NOT NULL
"""

PERFORMANCE_KPI_TABLE = f"""
SELECT *, printf(if(kpi_no >= 5, '%.2f', '%.1f'), kpi_value) AS kpi_text
FROM (
    SELECT snapshot_id, unnest([1, 2, 3, 4, 5, 6]) AS kpi_no,
           unnest(['Duration (s)', 'Max CPU %', 'Avg CPU %', 'Peak Proc Mem (MB)',
                   'Total Disk Read (MB)', 'Total Disk Write (MB)']) AS kpi,
           unnest([duration, max_cpu, avg_cpu, peak_memory, disk_read, disk_write]) AS kpi_value
    FROM ({SNAPSHOT_REPORT}))
"""

PERFORMANCE_SUMMARY_CARDS = f"""
SELECT * EXCLUDE (unit), printf('%.1f', kpi_value) || unit AS kpi_text
FROM (
    SELECT snapshot_id, unnest([1, 2, 3, 4]) AS kpi_no,
           unnest(['Duration', 'Max CPU', 'Avg CPU', 'Peak Memory']) AS kpi,
           unnest([duration, max_cpu, avg_cpu, peak_memory]) AS kpi_value,
           unnest(['s', '%', '%', ' MB']) AS unit
    FROM ({SNAPSHOT_REPORT}))
"""

ALIGNED_HISTORIES = """
WITH elements AS (
    SELECT snapshot_id, series, generate_subscripts(readings, 1)::INT AS sample_no,
           unnest(readings) AS v
    FROM metric_histories)
SELECT snapshot_id, sample_no,
       min(v) FILTER (series = 'timestamp') AS elapsed_seconds,
       min(v) FILTER (series = 'cpu_percent') AS cpu_percent,
       min(v) FILTER (series = 'system_memory_percent') AS system_memory_percent,
       min(v) FILTER (series = 'process_memory_mb') AS process_memory_mb,
       min(v) FILTER (series = 'disk_read_mb') AS disk_read_mb,
       min(v) FILTER (series = 'disk_write_mb') AS disk_write_mb,
       min(v) FILTER (series = 'network_sent_mb') AS network_sent_mb,
       min(v) FILTER (series = 'network_recv_mb') AS network_recv_mb
FROM elements WHERE isfinite(v) GROUP BY snapshot_id, sample_no HAVING elapsed_seconds IS NOT NULL
"""

HISTORY_BOX_STATS = box_stats_sql(
    f"""FROM ({ALIGNED_HISTORIES})
        UNPIVOT (v FOR series IN (cpu_percent, system_memory_percent))""",
    "snapshot_id, series",
    "samples",
)
