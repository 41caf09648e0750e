"""Operators on monitoring samples: a ``metric_value`` per run, series and elapsed time.

Samples may be delivered more than once. They are deduplicated on all three key columns, which
distributes even an unbounded run across the whole cluster.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.fields import BYTES_PER_MB, CHART_SERIES
from wardlens.functions.values import finite_or_null, is_finite
from wardlens.operators.ranking import top_k

SERIES_KEY = ("run_id", "series")
SAMPLE_KEY = (*SERIES_KEY, "elapsed_ms")
# Number of samples a monitor retains per series.
RETAINED_SAMPLES = 1000


def filter_series(samples: DataFrame, series_names: Iterable[str]) -> DataFrame:
    """Keep only the samples of the given series."""
    return samples.filter(F.col("series").isin(*series_names))


def deduplicate_readings(samples: DataFrame) -> DataFrame:
    """Keep samples with finite values and deduplicate them. Supports streaming."""
    return samples.filter(is_finite("metric_value")).dropDuplicates(list(SAMPLE_KEY))


def convert_to_chart_units(samples: DataFrame) -> DataFrame:
    """Convert byte-valued series to megabytes and rename them to their chart names."""
    byte_series = {
        name: chart_name
        for name, chart_name in CHART_SERIES.items()
        if name != chart_name
    }
    when_clauses = " ".join(
        f"WHEN '{name}' THEN '{chart_name}'" for name, chart_name in byte_series.items()
    )
    divisor = F.when(F.col("series").isin(*byte_series), BYTES_PER_MB).otherwise(1)
    return samples.withColumns(
        {
            "series": F.expr(f"CASE series {when_clauses} ELSE series END"),
            "metric_value": F.col("metric_value") / divisor,
        }
    )


def retain_latest(samples: DataFrame, max_samples: int = RETAINED_SAMPLES) -> DataFrame:
    """Return the latest readings per run and series, ranked by ``recency`` (1 is the newest)."""
    readings = deduplicate_readings(samples.select(*SAMPLE_KEY, "metric_value"))
    return top_k(
        readings, [F.desc("elapsed_ms")], max_samples, "recency", by=SERIES_KEY
    )


def summarize_series(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute count, max, mean, first and last value per run and series.

    Expects deduplicated readings. Supports streaming.
    """
    return (
        readings.groupBy(*SERIES_KEY)
        .agg(
            F.expr("count(*) AS samples"),
            F.expr("max(metric_value) AS max_value"),
            F.expr("avg(metric_value) AS avg_value"),
            F.expr("min_by(metric_value, elapsed_ms) AS first_value"),
            F.expr("max_by(metric_value, elapsed_ms) AS last_value"),
            F.expr("max(elapsed_ms) AS last_elapsed_ms"),
            *extra_aggs,
        )
        .selectExpr(
            "* EXCEPT (last_elapsed_ms)",
            "last_value - first_value AS delta",
            "last_elapsed_ms",
        )
    )


def pivot_series(samples: DataFrame) -> DataFrame:
    """Pivot to one row per run and elapsed time, with one column per series in chart units."""
    agg_exprs = []
    for name, chart_name in CHART_SERIES.items():
        divisor = 1 if name == chart_name else BYTES_PER_MB
        agg_exprs.append(
            f"max(reading) FILTER (WHERE series = '{name}') / {divisor} AS {chart_name}"
        )
    readings = samples.withColumn("reading", finite_or_null("metric_value"))
    return readings.groupBy("run_id", "elapsed_ms").agg(*map(F.expr, agg_exprs))
