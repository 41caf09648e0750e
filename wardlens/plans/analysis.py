"""The six admission dashboard analyses, computed in a single scan."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.concurrency import run_concurrently
from wardlens.functions.formatting import display_name
from wardlens.functions.values import finite_or_null
from wardlens.operators.columns import with_calendar_columns
from wardlens.operators.ranking import top_k
from wardlens.plans.billing import rank_insurers
from wardlens.plans.heatmaps import heat_map_cells
from wardlens.plans.hospitals import get_top_hospitals
from wardlens.sources.admission_files import (
    parse_admission_records,
    read_admission_lines,
)
from wardlens.sources.scratch import checkpoint_with_metrics, new_scratch_path
from wardlens.sources.tables import ADMISSION_LINES, ADMISSIONS
from wardlens.sources.versions import Version, VersionedFolder

HOSPITAL_VOLUME = "hospital_volume"
AVG_BILLING = "avg_billing_by_insurance"
# Maps each analysis name to its grouping columns.
COUNT_ANALYSES = {
    "regional_distribution": ("region", "area_type"),
    "condition_intensity": ("region", "medical_condition"),
    "temporal_analysis": ("admission_year", "admission_month"),
    "emergency_risk": ("region", "emergency_risk"),
}
ANALYSES = COUNT_ANALYSES | {
    HOSPITAL_VOLUME: ("hospital",),
    AVG_BILLING: ("insurance_provider",),
}
HEAT_MAP_CELLS = "heat_map_cells"
PREVIEW_ROWS = 15

_log = logging.getLogger(__name__)


def aggregate_analyses(admissions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the aggregates of all six analyses for each ``by`` group.

    Each row has ``analysis``, all key columns (null if unused by that analysis), ``patients``
    and ``avg_billing`` (set for insurer rows only).
    """
    avg_billing = F.avg(finite_or_null("billing_amount")).alias("avg_billing")
    aggregates = _aggregate_grouping_sets(admissions, ANALYSES, by, avg_billing)
    return aggregates.withColumn(
        "avg_billing", F.when(_is_analysis(AVG_BILLING), F.col("avg_billing"))
    )


def aggregate_count_analyses(
    admissions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate as in ``aggregate_analyses``, but only for ``COUNT_ANALYSES``."""
    return _aggregate_grouping_sets(admissions, COUNT_ANALYSES, by)


def select_analysis(aggregates: DataFrame, name: str) -> DataFrame:
    """Select the result rows and columns of one analysis from the combined aggregates."""
    result = aggregates.filter(_is_analysis(name)).selectExpr(
        *ANALYSES[name], "patients", "avg_billing"
    )
    if name == AVG_BILLING:
        return rank_insurers(result)
    result = result.drop("avg_billing")
    return get_top_hospitals(result) if name == HOSPITAL_VOLUME else result


def string_key_exprs() -> list[str]:
    """Return SQL that casts any analysis's grouping keys to strings ``key_1`` and ``key_2``."""
    exprs = []
    for index in range(2):
        names = dict.fromkeys(
            keys[index] for keys in ANALYSES.values() if index < len(keys)
        )
        exprs.append(
            f"coalesce({', '.join(f'string({n})' for n in names)}) AS key_{index + 1}"
        )
    return exprs


def build_preview(aggregates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``PREVIEW_ROWS`` rows of each analysis, with a display ``title``.

    Hospitals and insurers are sorted by ``figure`` descending; count analyses are sorted by key.
    """
    metric = F.when(_is_analysis(AVG_BILLING), F.col("avg_billing")).otherwise(
        F.col("patients")
    )
    sort_metric = F.when(
        _is_analysis(HOSPITAL_VOLUME) | _is_analysis(AVG_BILLING), F.col("figure")
    )
    order = [
        sort_metric.desc_nulls_last(),
        *map(F.asc_nulls_last, _key_columns(ANALYSES)),
    ]
    metrics = aggregates.withColumn("figure", metric)
    top_rows = top_k(metrics, order, PREVIEW_ROWS, "row_no", by=[*by, "analysis"])
    preview = top_rows.selectExpr(
        *by, "analysis AS title", "row_no", *string_key_exprs(), "figure"
    )
    return preview.replace(
        {name: display_name(name) for name in ANALYSES}, subset=["title"]
    )


def run_admission_analysis(
    spark: SparkSession, input_path: str, output_folder: str
) -> Version:
    """Analyse raw admission files and publish the dashboard tables.

    Writes one table per entry in ``ANALYSES`` (with ranks for hospitals and insurers), plus
    ``heat_map_cells`` for the four count analyses. The summary holds the ``records`` count.
    """
    admissions = parse_admission_records(read_admission_lines(spark, input_path))
    return _publish_analysis(admissions, output_folder)


def run_table_analysis(
    spark: SparkSession, admissions_path: str, output_folder: str
) -> Version:
    """Analyse a landed or loaded admissions table and publish the dashboard tables."""
    return _publish_analysis(
        ADMISSIONS.read_path(spark, admissions_path), output_folder
    )


def admission_analysis_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Analyse the raw admission lines and return the union of the six published results."""
    folder = new_scratch_path(spark, "analysis")
    output = run_admission_analysis(spark, ADMISSION_LINES.path(sf_dir), folder)
    results = [
        output.read(name).withColumn("analysis", F.lit(name)) for name in ANALYSES
    ]
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), results)
    return combined.selectExpr(
        "analysis", *string_key_exprs(), "patients", "avg_billing"
    )


def analysis_count_suite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the four two-key patient counts over the landed admissions in a single scan."""
    return aggregate_count_analyses(ADMISSIONS.read(spark, sf_dir))


def result_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first rows of each of the six analyses of the landed admissions."""
    return build_preview(aggregate_analyses(ADMISSIONS.read(spark, sf_dir)))


def _publish_analysis(admissions: DataFrame, output_folder: str) -> Version:
    spark = admissions.sparkSession
    with VersionedFolder(spark, output_folder).publish() as output:
        record_count_sql = (
            f"coalesce(sum(if(analysis = '{AVG_BILLING}', patients, 0)), 0)"
        )
        aggregates, summary = checkpoint_with_metrics(
            aggregate_analyses(admissions), records=record_count_sql
        )

        def write_table(name: str) -> None:
            is_analysis = name in ANALYSES
            output.write(
                name,
                (
                    select_analysis(aggregates, name)
                    if is_analysis
                    else heat_map_cells(aggregates)
                ),
            )

        run_concurrently(
            spark, [partial(write_table, name) for name in (HEAT_MAP_CELLS, *ANALYSES)]
        )
        output.write_summary(**summary)
    _log.info("Analysed %d records into %s", summary["records"], output.folder)
    return output


def _aggregate_grouping_sets(
    admissions: DataFrame,
    analyses: Mapping[str, Sequence[str]],
    by: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    columns = _key_columns(analyses)
    cases = " ".join(
        f"WHEN grouping({keys[-1]}) = 0 THEN '{name}'"
        for name, keys in analyses.items()
    )
    return (
        with_calendar_columns(admissions)
        .groupingSets([[*by, *keys] for keys in analyses.values()], *by, *columns)
        .agg(
            F.expr(f"CASE {cases} END AS analysis"),
            F.expr("count(*) AS patients"),
            *extra_aggs,
        )
        .selectExpr("analysis", "* EXCEPT (analysis)")
    )


def _key_columns(analyses: Mapping[str, Sequence[str]]) -> list[str]:
    """Return the distinct grouping columns, with string columns before calendar columns."""
    columns = dict.fromkeys(column for keys in analyses.values() for column in keys)
    return sorted(columns, key=lambda column: column in ANALYSES["temporal_analysis"])


def _is_analysis(analysis: str) -> Column:
    return F.expr(f"analysis = '{analysis}'")
