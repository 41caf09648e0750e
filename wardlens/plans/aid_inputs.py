"""Inputs for aid eligibility models: category indexes, feature vectors and the train/test split."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.labels import is_held_out
from wardlens.models.features import LINE_FEATURES, labelled_lines
from wardlens.operators.joins import GroupStats
from wardlens.operators.ranking import index_categories_by_frequency
from wardlens.sources.key_count_files import get_valid_key_counts
from wardlens.sources.tables import ADMISSIONS, KEY_COUNT_LINES


def category_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build lookup tables that index all regions, area types and hospitals by frequency."""
    return index_categories_by_frequency(
        ADMISSIONS.read(spark, sf_dir), ["region", "area_type", "hospital"]
    )


def aid_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a label and four features per valid key-count line; index categories by frequency."""
    lines = labelled_lines(KEY_COUNT_LINES.read(spark, sf_dir))
    category_indexes = index_categories_by_frequency(lines, LINE_FEATURES.categories)
    for column, index_col in {
        "region": "region_index",
        "area_type": "area_index",
    }.items():
        lookup = category_indexes.filter(f"column_name = '{column}'").selectExpr(
            f"category AS {column}",
            f"int(category_index) AS {index_col}",
            "occurrences",
        )
        lines = (
            GroupStats(lookup, [column], "occurrences")
            .attach_to(lines)
            .drop("occurrences")
        )
    feature_cols = ("region_index", "area_index", "risk_score", "total_patients")
    return lines.select(
        "line_id", "label", *feature_cols, F.array(*feature_cols).alias("features")
    )


def aid_train_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each valid key-count line to the train or test set, based only on its ID."""
    subset = F.when(is_held_out("line_id"), "test").otherwise("train")
    lines = get_valid_key_counts(KEY_COUNT_LINES.read(spark, sf_dir))
    return lines.select("line_id", "aid_eligible", subset.alias("subset"))
