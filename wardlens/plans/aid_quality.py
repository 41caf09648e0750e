"""Evaluation metrics for external aid eligibility models, computed from logged label pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.values import safe_divide
from wardlens.operators.evaluation import (
    SCORES,
    classification_report,
    confusion_counts,
    confusion_matrix,
    filter_valid_pairs,
    with_scores,
)
from wardlens.sources.tables import LABEL_PAIRS

_BATCH_KEY = ("batch_id",)


def aid_confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the confusion matrix for each batch, including batches with no valid label pairs."""
    return confusion_matrix(
        confusion_counts(LABEL_PAIRS.read(spark, sf_dir), _BATCH_KEY), _BATCH_KEY
    )


def aid_binary_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, F1 and the ignored row count for each batch."""
    logged_count = F.expr("count(*) AS logged")
    counts = confusion_counts(LABEL_PAIRS.read(spark, sf_dir), _BATCH_KEY, logged_count)
    metrics = with_scores(counts).withColumn("pairs", F.expr("tp + fp + fn + tn"))
    return metrics.selectExpr(
        *_BATCH_KEY, "pairs", "logged - pairs AS ignored_rows", *SCORES
    )


def aid_classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-class metrics and their averages for each batch with a valid label pair."""
    return classification_report(
        confusion_counts(LABEL_PAIRS.read(spark, sf_dir), _BATCH_KEY), _BATCH_KEY
    )


def aid_metrics_by_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute classification metrics and patient-weighted accuracy per region and area type."""
    segment_keys = ("region", "area_type")
    weight = "greatest(total_patients, 0)"
    counts = confusion_counts(
        filter_valid_pairs(LABEL_PAIRS.read(spark, sf_dir)),
        segment_keys,
        F.expr("count(*) AS pairs"),
        F.expr(f"sum({weight}) AS patients"),
        F.expr(f"sum(if(aid_eligible = predicted_aid, {weight}, 0)) AS right_patients"),
    )
    metrics = with_scores(counts).withColumn(
        "patient_accuracy", safe_divide("right_patients", "patients")
    )
    return metrics.selectExpr(
        *segment_keys, "pairs", *SCORES, "patients", "patient_accuracy"
    )
