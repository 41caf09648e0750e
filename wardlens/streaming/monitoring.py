"""Streaming resource usage reports that can be queried while monitoring is running.

Samples may be redelivered at any time, and late data is never dropped. Full-history reports
therefore keep every sample's deduplication key in disk-backed state, partitioned by that key.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.fields import BYTES_PER_MB, RESOURCE_SERIES
from wardlens.operators.series import (
    SERIES_KEY,
    deduplicate_readings,
    filter_series,
    retain_latest,
    summarize_series,
)
from wardlens.sources.tables import METRIC_SAMPLES
from wardlens.sources.versions import Version
from wardlens.streaming.live import ReplacedTable, UpdatedTable
from wardlens.streaming.state import StateSize

_CPU = "cpu_percent"
_MEMORY = "process_memory_bytes"


class SeriesReports(UpdatedTable):
    """Summary statistics per run and series over the full history."""

    source = METRIC_SAMPLES
    schema = (
        "run_id bigint, series string, samples bigint, max_value double, avg_value double, "
        "first_value double, last_value double, delta double, last_elapsed_ms bigint"
    )
    key = SERIES_KEY

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return summarize_series(deduplicate_readings(stream_df.drop("sampled_at")))


class LivePerformance(UpdatedTable):
    """Duration of each run, with CPU usage and peak memory over its latest 1,000 samples.

    The query itself is stateless. Each run's output row stores its samples in ``retained``, a
    column hidden from readers. Each micro-batch merges its samples into those of the affected runs.
    """

    source = METRIC_SAMPLES
    schema = (
        "run_id bigint, duration_seconds double, max_cpu_percent double, avg_cpu_percent double, "
        "peak_process_memory_mb double, "
        "retained array<struct<series: string, elapsed_ms: bigint, metric_value: double>>"
    )
    key = ("run_id",)
    output_mode = "append"
    state = StateSize.NONE

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.drop("sampled_at")

    def read(self) -> DataFrame:
        return super().read().drop("retained")

    def write(self, version: Version, batch_df: DataFrame) -> None:
        batch_runs_df = batch_df.groupBy("run_id").agg(
            F.expr("max(elapsed_ms) / 1000 AS duration_seconds")
        )
        existing_df = self.read_keys(batch_runs_df)
        incoming_df = filter_series(batch_df, [_CPU, _MEMORY])
        retained_df = retain_latest(
            incoming_df.unionByName(existing_df.select("run_id", F.inline("retained")))
        )
        durations_df = batch_runs_df.unionByName(
            existing_df.select(*batch_runs_df.columns)
        )

        def aggregate_series(series: str, agg_func: str) -> Column:
            return F.expr(
                f"coalesce({agg_func}(if(series = '{series}', metric_value, NULL)), 0)"
            )

        sample = F.when(
            F.isnotnull("series"), F.struct("series", "elapsed_ms", "metric_value")
        )
        grouped_by_run = retained_df.unionByName(
            durations_df, allowMissingColumns=True
        ).groupBy("run_id")
        summaries_df = grouped_by_run.agg(
            F.max("duration_seconds").alias("duration_seconds"),
            aggregate_series(_CPU, "max").alias("max_cpu_percent"),
            aggregate_series(_CPU, "avg").alias("avg_cpu_percent"),
            (aggregate_series(_MEMORY, "max") / BYTES_PER_MB).alias(
                "peak_process_memory_mb"
            ),
            F.collect_list(sample).alias("retained"),
        )
        super().write(version, summaries_df)


class HourlyResources(ReplacedTable):
    """CPU and memory usage per UTC hour, across all runs."""

    source = METRIC_SAMPLES
    schema = (
        "series string, sample_date date, sample_hour int, samples bigint, max_value double, "
        "avg_value double"
    )
    state = StateSize.LARGE

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            deduplicate_readings(filter_series(stream_df, RESOURCE_SERIES))
            .groupBy(
                "series",
                F.to_date("sampled_at").alias("sample_date"),
                F.hour("sampled_at").alias("sample_hour"),
            )
            .agg(
                F.count("*").alias("samples"),
                F.max("metric_value").alias("max_value"),
                F.avg("metric_value").alias("avg_value"),
            )
        )


def metric_report_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all samples and return the final series summaries."""
    return SeriesReports.over(spark, sf_dir)


def live_performance_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all samples and return the final performance summaries."""
    return LivePerformance.over(spark, sf_dir)


def resource_hourly_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all samples and return the final hourly resource usage."""
    return HourlyResources.over(spark, sf_dir)
