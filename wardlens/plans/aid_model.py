"""Training, inference and evaluation for the financial-aid classifier."""

from collections.abc import Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.concurrency import run_concurrently
from wardlens.fields import NO, PENDING, YES
from wardlens.functions.labels import fold_number, is_held_out, label_text
from wardlens.functions.values import safe_divide
from wardlens.models.features import (
    LINE_FEATURES,
    STAY_FEATURES,
    labelled_lines,
    labelled_stays,
    with_risk_score,
)
from wardlens.models.forest import (
    MAX_TRAINING_ROWS,
    TREES,
    TrainingSet,
    load_model,
    save_model,
    train_forest,
    with_predictions,
    with_shared_predictions,
)
from wardlens.models.rules import extract_forest_rules
from wardlens.operators.evaluation import (
    OUTCOMES,
    SCORES,
    classification_report,
    confusion_counts,
    confusion_matrix,
    with_scores,
)
from wardlens.operators.ranking import desc_with_tiebreakers, top_k
from wardlens.plans.aid_page import TOP_ENTRIES, TOP_GROUPS, get_top_lines
from wardlens.sources.key_count_files import read_key_count_lines
from wardlens.sources.scratch import (
    checkpoint_rows,
    new_scratch_path,
    materialize_to_parquet,
)
from wardlens.sources.tables import ADMISSIONS, KEY_COUNT_LINES
from wardlens.sources.versions import Version, VersionedFolder

FOLDS = 3
DEPTHS = (4, 8, 12)
PREDICTIONS = "predictions"
EVALUATION = "evaluation"
RULES = "rules"


def build_labelled_examples(lines: DataFrame) -> DataFrame:
    """Label key-count lines, add ``is_test``, and materialize them to avoid reparsing."""
    examples = labelled_lines(lines).withColumn("is_test", is_held_out("line_id"))
    return materialize_to_parquet(
        examples.select("line_id", "label", "is_test", *LINE_FEATURES.names), "examples"
    )


def train_group_classifier(
    examples: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> PipelineModel:
    """Train the patient group classifier on the training split of ``build_labelled_examples``."""
    return train_forest(
        examples.filter("NOT is_test"), LINE_FEATURES, TREES, max_training_rows
    )


def predict_top_groups(
    model: PipelineModel, lines: DataFrame, entries: int = TOP_ENTRIES
) -> DataFrame:
    """Return each run's top lines with the model's ``yes_probability`` and ``predicted_aid``."""
    top_lines = get_top_lines(lines, entries)
    predictions = with_predictions(model, with_risk_score(top_lines))
    predicted_aid = label_text("prediction").alias("predicted_aid")
    return predictions.select(*top_lines.columns, "yes_probability", predicted_aid)


def cross_validate(
    lines: DataFrame,
    depths: Sequence[int] = DEPTHS,
    num_folds: int = FOLDS,
    trees: int = TREES,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Compute k-fold cross-validation accuracy for each tree depth and flag the best depth."""
    examples = build_labelled_examples(lines).withColumn(
        "fold", fold_number("line_id", num_folds)
    )

    def evaluate_depth(training_set: TrainingSet, fold: int, depth: int) -> DataFrame:
        model = training_set.grow_forest(depth, trees)
        result = with_predictions(model, examples.filter(f"fold = {fold}")).selectExpr(
            f"{depth} AS max_depth",
            "count(*) AS scored",
            "count_if(prediction = label) AS correct",
        )
        return checkpoint_rows(result)

    def evaluate_fold(fold: int) -> DataFrame:
        training_set = TrainingSet(
            examples.filter(f"fold != {fold}"), LINE_FEATURES, max_training_rows
        )
        trials = [
            partial(evaluate_depth, training_set, fold, depth) for depth in depths
        ]
        return reduce(
            DataFrame.unionByName, run_concurrently(lines.sparkSession, trials)
        )

    fold_results = run_concurrently(
        lines.sparkSession, [partial(evaluate_fold, fold) for fold in range(num_folds)]
    )
    accuracy_by_depth = (
        reduce(DataFrame.unionByName, fold_results)
        .groupBy("max_depth")
        .agg(
            F.sum("scored").alias("scored_lines"),
            F.sum("correct").alias("correct_lines"),
        )
        .withColumn("accuracy", safe_divide("correct_lines", "scored_lines"))
    )
    ranked = top_k(
        accuracy_by_depth,
        desc_with_tiebreakers("accuracy", "max_depth"),
        len(depths),
        "rank",
    )
    return ranked.selectExpr("* EXCEPT (rank)", "rank = 1 AS is_best")


def run_aid_forest(
    spark: SparkSession,
    key_counts_path: str,
    model_folder: str,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> Version:
    """Train on 80% of the lines, and publish the ``model`` with ``predictions`` for all of them.

    Predictions use the reloaded model, so a model that cannot be loaded is never published.
    """
    examples = build_labelled_examples(read_key_count_lines(spark, key_counts_path))
    with VersionedFolder(spark, model_folder).publish() as output:
        save_model(output, train_group_classifier(examples, max_training_rows))
        predictions = with_predictions(load_model(output), examples)
        output.write(PREDICTIONS, predictions.drop(*LINE_FEATURES.names))
    return output


def run_model_dashboard(
    spark: SparkSession,
    key_counts_path: str,
    model_folder: str,
    output_folder: str,
    entries: int = TOP_ENTRIES,
) -> Version:
    """Publish each counting run's ``top_groups`` with predictions from a saved model."""
    model = load_model(VersionedFolder(spark, model_folder).current())
    top_groups = predict_top_groups(
        model, read_key_count_lines(spark, key_counts_path), entries
    )
    with VersionedFolder(spark, output_folder).publish() as output:
        output.write(TOP_GROUPS, top_groups)
    return output


def run_forest_evaluation(
    spark: SparkSession,
    key_counts_path: str,
    output_folder: str,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> Version:
    """Publish the test set ``evaluation`` of the forest and a majority-class baseline.

    Also publishes the forest's ``confusion_matrix`` and ``classification_report``.
    """
    examples = build_labelled_examples(read_key_count_lines(spark, key_counts_path))
    model = train_group_classifier(examples, max_training_rows)
    predictions = with_predictions(model, examples.filter("is_test")).withColumns(
        {"aid_eligible": label_text("label"), "predicted_aid": label_text("prediction")}
    )
    forest_counts = checkpoint_rows(confusion_counts(predictions, ()))
    with VersionedFolder(spark, output_folder).publish() as output:
        output.write_all(
            {
                EVALUATION: _compare_with_majority_baseline(forest_counts, examples),
                "confusion_matrix": confusion_matrix(forest_counts, ()),
                "classification_report": classification_report(forest_counts, ()),
            }
        )
    return output


def run_forest_rules(
    spark: SparkSession,
    key_counts_path: str,
    model_folder: str,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> Version:
    """Train on 80% of the lines, and publish the ``model`` with its ``rules``."""
    examples = build_labelled_examples(read_key_count_lines(spark, key_counts_path))
    model = train_group_classifier(examples, max_training_rows)
    with VersionedFolder(spark, model_folder).publish() as output:
        save_model(output, model)
        output.write(RULES, extract_forest_rules(output, model, LINE_FEATURES))
    return output


def run_stay_forest(
    spark: SparkSession,
    admissions_path: str,
    model_folder: str,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> Version:
    """Train on 80% of the labelled stays, and publish the ``model`` with its ``predictions``.

    Predictions are partitioned by ``subset``: ``train``, ``test`` and ``pending``.
    """
    admissions = ADMISSIONS.read_path(spark, admissions_path)
    valid_admissions = admissions.filter(
        F.col("eligible_for_financial_aid").isin(YES, NO, PENDING)
    )
    subset = (
        F.when(F.isnull("label"), "pending")
        .when(is_held_out("admission_id"), "test")
        .otherwise("train")
    )
    stays = labelled_stays(valid_admissions).withColumn("subset", subset)
    stays = stays.select("admission_id", "label", "subset", *STAY_FEATURES.names)
    model = train_forest(
        stays.filter("subset = 'train'"), STAY_FEATURES, TREES, max_training_rows
    )

    with VersionedFolder(spark, model_folder).publish() as output:

        def write_predictions() -> None:
            predictions = with_shared_predictions(model, stays, STAY_FEATURES).drop(
                *STAY_FEATURES.names
            )
            output.write(PREDICTIONS, predictions, partition_by=["subset"])

        run_concurrently(spark, [partial(save_model, output, model), write_predictions])
    return output


def aid_forest_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save the classifier, and return its prediction for every valid key-count line."""
    folder = new_scratch_path(spark, "aid-forest")
    return run_aid_forest(spark, KEY_COUNT_LINES.path(sf_dir), folder).read(PREDICTIONS)


def aid_forest_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return test set metrics for the classifier and a majority-class baseline."""
    folder = new_scratch_path(spark, "forest-evaluation")
    return run_forest_evaluation(spark, KEY_COUNT_LINES.path(sf_dir), folder).read(
        EVALUATION
    )


def aid_forest_tuning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-validate the classifier's tree depth against a smaller and a larger one."""
    return cross_validate(KEY_COUNT_LINES.read(spark, sf_dir))


def aid_feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the trained classifier's features by impurity-based importance."""
    forest = train_group_classifier(
        build_labelled_examples(KEY_COUNT_LINES.read(spark, sf_dir))
    ).stages[-1]
    importances = {
        "feature": LINE_FEATURES.names,
        "importance": forest.featureImportances.toArray(),
    }
    importance_df = spark.createDataFrame(pa.table(importances))
    order_by = desc_with_tiebreakers("importance", "feature")
    return top_k(importance_df, order_by, len(LINE_FEATURES.names), "importance_rank")


def aid_forest_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the classifier's decision rules, which explain why a group is predicted eligible."""
    folder = new_scratch_path(spark, "forest-rules")
    return run_forest_rules(spark, KEY_COUNT_LINES.path(sf_dir), folder).read(RULES)


def aid_model_top_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the aid page's top groups per counting run, with the classifier's predictions."""
    lines = KEY_COUNT_LINES.read(spark, sf_dir)
    return predict_top_groups(
        train_group_classifier(build_labelled_examples(lines)), lines
    )


def admission_aid_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a stay-level classifier and return predictions for all labelled and pending stays."""
    folder = new_scratch_path(spark, "stay-forest")
    return run_stay_forest(spark, ADMISSIONS.path(sf_dir), folder).read(PREDICTIONS)


def _compare_with_majority_baseline(
    forest_counts: DataFrame, examples: DataFrame
) -> DataFrame:
    """Return confusion counts and scores for the forest and majority baseline on the same lines."""
    is_majority_yes = F.expr("sum(if(label = 1, 1, -1)) > 0")
    always_yes = F.expr("struct(tp + fn AS tp, fp + tn AS fp, 0L AS fn, 0L AS tn)")
    always_no = F.expr("struct(0L AS tp, 0L AS fp, tp + fn AS fn, fp + tn AS tn)")
    baseline_expr = F.when(
        examples.filter("NOT is_test").agg(is_majority_yes).scalar(), always_yes
    )
    baseline_counts = forest_counts.select(
        baseline_expr.otherwise(always_no).alias("counts")
    )
    counts_by_model = forest_counts.selectExpr("'forest' AS model", "*").unionByName(
        baseline_counts.selectExpr("'majority' AS model", "counts.*")
    )
    example_count = examples.agg(F.count("*")).scalar().alias("usable_lines")
    return with_scores(counts_by_model).select(
        "model", example_count, *OUTCOMES, *SCORES
    )
