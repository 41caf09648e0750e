"""CPU, memory, disk and network usage reports for monitored analysis runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.concurrency import run_concurrently
from wardlens.fields import CHART_SERIES, LOAD_SERIES, RESOURCE_SERIES
from wardlens.operators.box_plots import approx_box_stats, box_stats
from wardlens.operators.distributions import histogram, with_intensity
from wardlens.operators.series import (
    RETAINED_SAMPLES,
    SAMPLE_KEY,
    SERIES_KEY,
    deduplicate_readings,
    convert_to_chart_units,
    filter_series,
    retain_latest,
    summarize_series,
    pivot_series,
)
from wardlens.plans.histories import build_kpi_table
from wardlens.sources.scratch import checkpoint_rows, new_scratch_path
from wardlens.sources.tables import METRIC_SAMPLES
from wardlens.sources.versions import Version, VersionedFolder

RETAINED = "retained_samples"
REPORT = "report"

# Maps each report column to its source series and the summary statistic to use.
_RUN_METRICS = {
    "max_cpu_percent": ("cpu_percent", "max_value"),
    "avg_cpu_percent": ("cpu_percent", "avg_value"),
    "peak_process_memory_mb": ("process_memory_mb", "max_value"),
    "total_read_mb": ("disk_read_mb", "delta"),
    "total_write_mb": ("disk_write_mb", "delta"),
    "total_sent_mb": ("network_sent_mb", "delta"),
    "total_recv_mb": ("network_recv_mb", "delta"),
}


def build_performance_report(samples: DataFrame, summaries: DataFrame) -> DataFrame:
    """Compute each run's duration from all its samples and its other metrics from ``summaries``."""
    metric_exprs = [
        F.expr(
            f"coalesce(max({statistic}) FILTER (WHERE series = '{series}'), 0) AS {column}"
        )
        for column, (series, statistic) in _RUN_METRICS.items()
    ]
    durations = samples.groupBy("run_id").agg(
        F.expr("max(elapsed_ms) AS last_elapsed_ms")
    )
    return (
        summaries.unionByName(durations, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(F.expr("max(last_elapsed_ms) / 1000 AS duration_seconds"), *metric_exprs)
    )


def build_cpu_histogram(
    samples: DataFrame, ranges: DataFrame | None = None
) -> DataFrame:
    """Build a histogram of each run's CPU readings with 20 equal-width bins.

    If per-series ``ranges`` are provided, the samples are assumed to be deduplicated.
    """
    cpu_samples = filter_series(samples, ["cpu_percent"])
    if ranges is None:
        histogram_kwargs = {"identity": ("run_id", "elapsed_ms")}
    else:
        histogram_kwargs = {"ranges": filter_series(ranges, ["cpu_percent"])}
    return histogram(
        cpu_samples, "metric_value", ["run_id"], "samples", **histogram_kwargs
    )


def build_intensity_map(
    samples: DataFrame, ranges: DataFrame | None = None
) -> DataFrame:
    """Min-max scale CPU and memory readings to [0, 1] within each run and series.

    If per-series ``ranges`` are provided, the samples are assumed to be deduplicated.
    """
    resource_samples = convert_to_chart_units(filter_series(samples, RESOURCE_SERIES))
    dedup_key = SAMPLE_KEY if ranges is None else ()
    scaled = with_intensity(
        resource_samples, "metric_value", SERIES_KEY, dedup_key, ranges
    )
    return scaled.select(*SAMPLE_KEY, "intensity")


def run_retention(
    spark: SparkSession,
    samples_path: str,
    output_folder: str,
    keep: int = RETAINED_SAMPLES,
) -> Version:
    """Publish the latest samples of each run and series as ``retained_samples``."""
    retained = retain_latest(METRIC_SAMPLES.read_path(spark, samples_path), keep)
    with VersionedFolder(spark, output_folder).publish() as output:
        output.write(RETAINED, retained)
    return output


def run_performance_report(
    spark: SparkSession, samples_path: str, output_folder: str
) -> Version:
    """Publish each run's performance report, built from its ``retained_samples``.

    The tables are ``report``, ``key_figures``, ``series``, ``cpu_histogram`` and ``intensity``.
    """
    samples = METRIC_SAMPLES.read_path(spark, samples_path)
    with VersionedFolder(spark, output_folder).publish() as output:
        output.write(RETAINED, retain_latest(filter_series(samples, CHART_SERIES)))
        retained = output.read(RETAINED)
        min_value = F.min("metric_value").alias("low")
        summaries = checkpoint_rows(
            summarize_series(convert_to_chart_units(retained), min_value)
        )
        ranges = summaries.selectExpr(
            *SERIES_KEY, "low", "max_value AS high", "samples AS size"
        )

        def write_report() -> None:
            output.write(REPORT, build_performance_report(samples, summaries))
            output.write(
                "key_figures", build_kpi_table(output.read(REPORT), ["run_id"])
            )

        run_concurrently(
            spark,
            [
                write_report,
                lambda: output.write("series", pivot_series(retained)),
                lambda: output.write(
                    "cpu_histogram", build_cpu_histogram(retained, ranges)
                ),
                lambda: output.write(
                    "intensity", build_intensity_map(retained, ranges)
                ),
            ],
        )
    return output


def performance_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return the report of each run's duration, CPU usage, peak memory and I/O."""
    folder = new_scratch_path(spark, "performance")
    return run_performance_report(spark, METRIC_SAMPLES.path(sf_dir), folder).read(
        REPORT
    )


def latest_samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return the latest 1,000 samples for each run and series."""
    folder = new_scratch_path(spark, "retention")
    return run_retention(spark, METRIC_SAMPLES.path(sf_dir), folder).read(RETAINED)


def metric_series_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the full history of each run and series."""
    return summarize_series(deduplicate_readings(METRIC_SAMPLES.read(spark, sf_dir)))


def metric_series_wide(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot all samples for line charts: one row per run and sample time, one column per metric."""
    return pivot_series(METRIC_SAMPLES.read(spark, sf_dir))


def cpu_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the CPU usage histogram for each run."""
    return build_cpu_histogram(METRIC_SAMPLES.read(spark, sf_dir))


def resource_intensity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the resource usage heat map for each run."""
    return build_intensity_map(METRIC_SAMPLES.read(spark, sf_dir))


def resource_box_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact box plot statistics for CPU and system memory usage per run."""
    load_samples = filter_series(METRIC_SAMPLES.read(spark, sf_dir), LOAD_SERIES)
    return box_stats(
        load_samples, "metric_value", SERIES_KEY, "samples", identity=SAMPLE_KEY
    )


def resource_box_stats_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate box plot statistics for CPU and system memory usage across all runs."""
    load_samples = filter_series(METRIC_SAMPLES.read(spark, sf_dir), LOAD_SERIES)
    return approx_box_stats(
        load_samples, "metric_value", ["series"], "samples", identity=SAMPLE_KEY
    )
