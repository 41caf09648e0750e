"""The financial-aid page: the largest patient groups, with simulated predictions and their scores.

The page's predictions are the true labels with added noise, which exercises the reports without
a model. Every table based on them is marked as simulated in its ``prediction_source`` column.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.fields import KEY_PARTS, NO, PENDING, YES
from wardlens.functions.labels import is_yes_or_no, noisy_label
from wardlens.operators.columns import with_key_parts
from wardlens.operators.evaluation import (
    SCORES,
    classification_report,
    confusion_counts,
    confusion_matrix,
    with_scores,
)
from wardlens.operators.ranking import desc_with_tiebreakers, top_k, with_cumulative_pct
from wardlens.plans.counting import count_lines
from wardlens.sources.admission_files import read_admission_lines
from wardlens.sources.key_count_files import (
    read_key_count_lines,
    read_key_counts,
    get_valid_key_counts,
    write_key_counts,
)
from wardlens.sources.scratch import checkpoint_rows, new_scratch_path
from wardlens.sources.tables import ADMISSION_LINES, ADMISSIONS, KEY_COUNT_LINES
from wardlens.sources.text_files import listing_fingerprint
from wardlens.sources.versions import Version, VersionedFolder

TOP_ENTRIES = 10
TOP_GROUPS = "top_groups"
REGION_TOTALS = "region_totals"
SIMULATED = "simulated: the true label with 10% noise, not a model"

_RUN_KEY = ("count_run_id",)


def get_top_groups(
    counts: DataFrame, entries: int, by: Sequence[str] = (), ties: Sequence[str] = ()
) -> DataFrame:
    """Return the keys with the most patients, with their ``key_rank`` and ``cumulative_pct``."""
    order_by = desc_with_tiebreakers("total_patients", "composite_key", *ties)
    top_groups = top_k(counts, order_by, entries, "key_rank", by)
    return with_cumulative_pct(top_groups, "total_patients", "key_rank", by)


def get_top_lines(lines: DataFrame, entries: int = TOP_ENTRIES) -> DataFrame:
    """Return the valid key-count lines with the most patients in each counting run."""
    top_lines = get_top_groups(
        get_valid_key_counts(lines), entries, by=_RUN_KEY, ties=["line_id"]
    )
    return top_lines.selectExpr(
        *_RUN_KEY, "key_rank", "line_id", *KEY_PARTS, "total_patients", "cumulative_pct"
    )


def region_totals(top_lines: DataFrame) -> DataFrame:
    """Count the top lines and sum their patients per run and region, for the stacked bar chart."""
    return top_lines.groupBy(*_RUN_KEY, "region").agg(
        F.expr("count(*) AS top_keys"), F.expr("sum(total_patients) AS total_patients")
    )


def with_simulated_prediction(lines: DataFrame) -> DataFrame:
    """Add a simulated ``predicted_aid``, deterministic per line across reports and reruns."""
    return lines.withColumn("predicted_aid", noisy_label("aid_eligible", "line_id"))


def run_aid_dashboard(
    spark: SparkSession,
    key_counts_path: str,
    output_folder: str,
    entries: int = TOP_ENTRIES,
) -> Version:
    """Publish each counting run's ``top_groups`` and their ``region_totals``."""
    top_lines = get_top_lines(read_key_count_lines(spark, key_counts_path), entries)
    with VersionedFolder(spark, output_folder).publish() as output:
        output.write(
            TOP_GROUPS, _with_prediction_source(with_simulated_prediction(top_lines))
        )
        output.write(REGION_TOTALS, region_totals(output.read(TOP_GROUPS)))
    return output


def run_noisy_evaluation(
    spark: SparkSession, key_counts_path: str, output_folder: str
) -> Version:
    """Publish each run's ``scores``, ``confusion_matrix`` and ``classification_report``."""
    lines = get_valid_key_counts(read_key_count_lines(spark, key_counts_path))
    counts = checkpoint_rows(
        confusion_counts(with_simulated_prediction(lines), _RUN_KEY)
    )
    scores = with_scores(counts).selectExpr(
        *_RUN_KEY,
        "tp + fn AS actual_yes",
        "fp + tn AS actual_no",
        "tp",
        "fn",
        "fp",
        "tn",
        *SCORES,
    )
    tables = {
        "scores": scores,
        "confusion_matrix": confusion_matrix(counts, _RUN_KEY),
        "classification_report": classification_report(counts, _RUN_KEY),
    }
    with VersionedFolder(spark, output_folder).publish() as output:
        output.write_all(
            {name: _with_prediction_source(df) for name, df in tables.items()}
        )
    return output


def run_count_to_dashboard(
    spark: SparkSession, input_path: str, output_folder: str, entries: int = TOP_ENTRIES
) -> Version:
    """Aggregate raw admission files into ``key_counts``, then publish top groups to ``dashboard``.

    Reuses the latest published counts if the input files' fingerprint is unchanged.
    """
    counts_folder = VersionedFolder(spark, f"{output_folder}/key_counts")
    fingerprint = listing_fingerprint(spark, input_path)
    counts_version = counts_folder.latest()
    if (
        counts_version is None
        or counts_version.read_summary().get("input") != fingerprint
    ):
        with counts_folder.publish() as counts_version:
            write_key_counts(
                counts_version, count_lines(read_admission_lines(spark, input_path))
            )
            counts_version.write_summary(input=fingerprint)

    labelled_counts = with_key_parts(read_key_counts(counts_version)).filter(
        is_yes_or_no("aid_eligible")
    )
    top_groups = get_top_groups(labelled_counts, entries)
    with VersionedFolder(spark, f"{output_folder}/dashboard").publish() as output:
        output.write(
            TOP_GROUPS,
            top_groups.selectExpr(
                "key_rank", *KEY_PARTS, "total_patients", "cumulative_pct"
            ),
        )
    return output


def aid_dashboard_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the aid dashboard job and return the top groups for each counting run."""
    folder = new_scratch_path(spark, "aid-dashboard")
    output = run_aid_dashboard(spark, KEY_COUNT_LINES.path(sf_dir), folder)
    return output.read(TOP_GROUPS).drop("prediction_source")


def noisy_evaluation_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the simulated predictions and return the scores for each counting run."""
    folder = new_scratch_path(spark, "noisy-evaluation")
    output = run_noisy_evaluation(spark, KEY_COUNT_LINES.path(sf_dir), folder)
    return output.read("scores").drop("prediction_source")


def count_to_dashboard_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the ten largest groups end to end, from raw admission lines via key-count files."""
    folder = new_scratch_path(spark, "count-to-dashboard")
    return run_count_to_dashboard(spark, ADMISSION_LINES.path(sf_dir), folder).read(
        TOP_GROUPS
    )


def top_keys_region_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum patients per region within each counting run's ten largest groups."""
    return region_totals(get_top_lines(KEY_COUNT_LINES.read(spark, sf_dir)))


def noisy_aid_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the true label and simulated prediction for every valid key-count line."""
    lines = with_simulated_prediction(
        get_valid_key_counts(KEY_COUNT_LINES.read(spark, sf_dir))
    )
    return lines.select("line_id", "aid_eligible", "predicted_aid")


def aid_rate_by_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count stays by aid status per region, area type and risk, with the rate Yes / (Yes + No)."""
    status_col = "eligible_for_financial_aid"
    statuses = (YES, NO, PENDING)
    status_counts = [
        F.expr(f"count_if({status_col} = '{status}') AS {status.lower()}_patients")
        for status in statuses
    ]
    return (
        ADMISSIONS.read(spark, sf_dir)
        .groupBy("region", "area_type", "emergency_risk")
        .agg(*status_counts, F.expr("count(*) AS patients"))
        .selectExpr(
            "* EXCEPT (patients)",
            "patients - yes_patients - no_patients - pending_patients AS other_patients",
            "try_divide(yes_patients, yes_patients + no_patients) AS yes_rate",
        )
    )


def _with_prediction_source(df: DataFrame) -> DataFrame:
    return df.withColumn("prediction_source", F.lit(SIMULATED))
