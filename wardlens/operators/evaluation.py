"""Binary classification metrics for Yes/No predictions, with Yes as the positive class.

One aggregation reduces the label/prediction pairs to four confusion counts per group, and every
report is derived from those. A zero denominator always gives 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.fields import NO, YES
from wardlens.functions.labels import is_yes_or_no
from wardlens.functions.values import safe_divide

# Maps each outcome to its (actual, predicted) labels.
OUTCOMES = {"tp": (YES, YES), "fp": (NO, YES), "fn": (YES, NO), "tn": (NO, NO)}
SCORES = ("accuracy", "yes_precision", "yes_recall", "f1")


def filter_valid_pairs(predictions: DataFrame) -> DataFrame:
    """Keep rows where ``aid_eligible`` and ``predicted_aid`` are both exactly Yes or No."""
    return predictions.filter(
        is_yes_or_no("aid_eligible") & is_yes_or_no("predicted_aid")
    )


def confusion_counts(
    predictions: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn``, ``tn`` and extra aggregates per group. Supports streaming."""
    outcome_aggs = [
        F.expr(
            f"count_if(aid_eligible = '{actual}' AND predicted_aid = '{predicted}') AS {name}"
        )
        for name, (actual, predicted) in OUTCOMES.items()
    ]
    return predictions.groupBy(*by).agg(*outcome_aggs, *extra_aggs)


def with_scores(counts: DataFrame) -> DataFrame:
    """Add the ``SCORES`` columns to confusion counts."""
    return counts.withColumns(
        {
            "accuracy": safe_divide("tp + tn", "tp + fp + fn + tn"),
            "yes_precision": safe_divide("tp", "tp + fp"),
            "yes_recall": safe_divide("tp", "tp + fn"),
            "f1": safe_divide("2 * tp", "2 * tp + fp + fn"),
        }
    )


def confusion_matrix(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Reshape confusion counts into two rows per group, one for each ``true_label``."""
    columns = "true_label, predicted_no, predicted_yes"
    return counts.selectExpr(
        *by, f"stack(2, '{NO}', tn, fp, '{YES}', fn, tp) AS ({columns})"
    )


def classification_report(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return five rows per group: one per class, accuracy, macro average and weighted average."""
    scores = with_scores(counts).withColumns(
        {
            "no_precision": safe_divide("tn", "tn + fn"),
            "no_recall": safe_divide("tn", "tn + fp"),
            "no_f1": safe_divide("2 * tn", "2 * tn + fp + fn"),
            "pairs": F.expr("tp + fp + fn + tn"),
        }
    )
    negative_cols = ("no_precision", "no_recall", "no_f1")
    positive_cols = ("yes_precision", "yes_recall", "f1")
    metric_pairs = list(zip(negative_cols, positive_cols))
    weighted_avgs = [
        f"({neg} * (tn + fp) + {pos} * (tp + fn)) / pairs" for neg, pos in metric_pairs
    ]
    report = {
        NO: [*negative_cols, "tn + fp"],
        YES: [*positive_cols, "tp + fn"],
        "accuracy": ["NULL", "NULL", "accuracy", "pairs"],
        "macro avg": [*(f"({neg} + {pos}) / 2" for neg, pos in metric_pairs), "pairs"],
        "weighted avg": [*weighted_avgs, "pairs"],
    }
    stack_args = ", ".join(
        f"'{name}', {', '.join(exprs)}" for name, exprs in report.items()
    )
    columns = "report_row, precision_score, recall_score, f1_score, support"
    return scores.filter("pairs > 0").selectExpr(
        *by, f"stack(5, {stack_args}) AS ({columns})"
    )
