"""Reports on metric history snapshots, which store each series as an array of readings."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.fields import CHART_SERIES, LOAD_SERIES
from wardlens.functions.formatting import format_fixed_point
from wardlens.functions.values import finite_or_null, finite_elements, is_finite
from wardlens.operators.box_plots import box_stats
from wardlens.operators.series import filter_series
from wardlens.sources.tables import METRIC_HISTORIES

# Series containing the elapsed seconds since the monitor started.
TIME_SERIES = "timestamp"


class Kpi(NamedTuple):
    """Display format for a performance report column."""

    title: str
    column: str
    decimals: int
    unit: str = ""


# KPIs shown in the performance table.
KPIS = (
    Kpi("Duration (s)", "duration_seconds", 1),
    Kpi("Max CPU %", "max_cpu_percent", 1),
    Kpi("Avg CPU %", "avg_cpu_percent", 1),
    Kpi("Peak Proc Mem (MB)", "peak_process_memory_mb", 1),
    Kpi("Total Disk Read (MB)", "total_read_mb", 2),
    Kpi("Total Disk Write (MB)", "total_write_mb", 2),
)
# KPIs shown on the live summary cards.
SUMMARY_CARDS = (
    Kpi("Duration", "duration_seconds", 1, "s"),
    Kpi("Max CPU", "max_cpu_percent", 1, "%"),
    Kpi("Avg CPU", "avg_cpu_percent", 1, "%"),
    Kpi("Peak Memory", "peak_process_memory_mb", 1, " MB"),
)

_LAST_READING = "try_element_at(readings, -1)"
_READING_DELTA = f"{_LAST_READING} - get(readings, 0)"
_MEAN_READING = "try_divide(aggregate(readings, 0D, (total, value) -> total + value), size(readings))"
# Maps each report column to its source series and the SQL that aggregates its readings.
_SNAPSHOT_METRICS = {
    "duration_seconds": (TIME_SERIES, _LAST_READING),
    "max_cpu_percent": ("cpu_percent", "array_max(readings)"),
    "avg_cpu_percent": ("cpu_percent", _MEAN_READING),
    "peak_process_memory_mb": ("process_memory_mb", "array_max(readings)"),
    "total_read_mb": ("disk_read_mb", _READING_DELTA),
    "total_write_mb": ("disk_write_mb", _READING_DELTA),
}


def build_kpi_table(
    report: DataFrame, by: Sequence[str], kpis: Sequence[Kpi] = KPIS
) -> DataFrame:
    """Unpivot a report into rows of ``kpi_no``, ``kpi``, ``kpi_value`` and ``kpi_text``."""
    kpi_structs = [
        F.struct(
            F.lit(kpi_no).alias("kpi_no"),
            F.lit(kpi.title).alias("kpi"),
            F.col(kpi.column).alias("kpi_value"),
            format_fixed_point(kpi.column, kpi.decimals, kpi.unit).alias("kpi_text"),
        )
        for kpi_no, kpi in enumerate(kpis, 1)
    ]
    return report.select(*by, F.inline(F.array(kpi_structs)))


def build_snapshot_report(histories: DataFrame) -> DataFrame:
    """Compute performance metrics per snapshot with a valid timestamp; missing series yield 0."""
    metric_aggs = [
        F.expr(f"max(if(series = '{series}', {metric_sql}, NULL)) AS {column}")
        for column, (series, metric_sql) in _SNAPSHOT_METRICS.items()
    ]
    return (
        filter_series(
            histories, sorted({series for series, _ in _SNAPSHOT_METRICS.values()})
        )
        .withColumn("readings", finite_elements("readings"))
        .groupBy("snapshot_id")
        .agg(*metric_aggs)
        .filter("duration_seconds IS NOT NULL")
        .fillna(0.0, list(_SNAPSHOT_METRICS))
    )


def align_histories(
    histories: DataFrame, metrics: Collection[str] = CHART_SERIES.values()
) -> DataFrame:
    """Align each snapshot's series by array index, returning one row per valid timestamp.

    The arrays (eight per snapshot) are grouped whole, and only then zipped and exploded into rows.
    """
    columns = {"elapsed_seconds": TIME_SERIES} | {name: name for name in metrics}
    series_arrays = [
        F.expr(
            f"coalesce(first(readings) FILTER (WHERE series = '{series}'), array()) AS {column}"
        )
        for column, series in columns.items()
    ]
    return (
        filter_series(histories, columns.values())
        .groupBy("snapshot_id")
        .agg(*series_arrays)
        .select(
            "snapshot_id",
            F.posexplode(F.arrays_zip(*columns)).alias("position", "sample"),
        )
        .selectExpr("snapshot_id", "position + 1 AS sample_no", "sample.*")
        .filter(is_finite("elapsed_seconds"))
        .withColumns({name: finite_or_null(name) for name in metrics})
    )


def performance_kpi_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the six KPIs for each snapshot as numeric values and formatted strings."""
    return build_kpi_table(
        build_snapshot_report(METRIC_HISTORIES.read(spark, sf_dir)), ["snapshot_id"]
    )


def performance_summary_cards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the four live summary KPIs for each snapshot, formatted with units."""
    report = build_snapshot_report(METRIC_HISTORIES.read(spark, sf_dir))
    return build_kpi_table(report, ["snapshot_id"], SUMMARY_CARDS)


def align_metric_histories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each snapshot to time series rows, padding shorter arrays with nulls."""
    return align_histories(METRIC_HISTORIES.read(spark, sf_dir))


def history_box_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute CPU and system memory box plot statistics per snapshot from timestamped readings."""
    aligned = align_histories(METRIC_HISTORIES.read(spark, sf_dir), LOAD_SERIES)
    readings = aligned.unpivot("snapshot_id", list(LOAD_SERIES), "series", "reading")
    return box_stats(readings, "reading", ["snapshot_id", "series"], "samples")
