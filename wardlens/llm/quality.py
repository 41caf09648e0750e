"""Semi-supervised document quality classifier using co-training (Blum and Mitchell, 1998).

One classifier uses content features and the other metadata features (see ``quality_views``). In
each round both score the whole unlabelled corpus, and each one's high-confidence predictions become
pseudo-labels for the other. The two are then calibrated and blended on held-out labels.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.frames import seeded_random_key, sample_per_group, with_struct_fields
from wardlens.llm.logistic import fit_calibration, fit_logistic, logits, sigmoid
from wardlens.llm.quality_views import (
    TAG_BUCKETS,
    extract_content_features,
    extract_metadata_features,
    unpack_features,
)
from wardlens.llm.tables import DOCUMENTS, LABELS
from wardlens.llm.workers import make_arrow_udf, utf8
from wardlens.sources.scratch import materialize_to_parquet, stored_meanwhile

VIEWS = ("content", "metadata")
THRESHOLD = 0.5

_SCORE_COLUMNS = ("quality_score", "content_score", "metadata_score")
_L2_PENALTY_BY_VIEW = {"content": 0.1, "metadata": 1.0}
# The views are highly correlated, so with weak regularisation a few examples could give them
# opposing weights.
_BLEND_PENALTY = 5.0
_CALIBRATION_SPLIT_DIVISOR = 4
# If a class has fewer examples than this, skip the holdout and calibrate on the training set.
_MIN_EXAMPLES_TO_HOLD_OUT = 2 * _CALIBRATION_SPLIT_DIVISOR


@dataclass(frozen=True)
class CoTrainingConfig:
    """Training settings for the quality classifier.

    ``max_labelled_rows`` caps the labelled sample, with half of the limit for each class.
    ``exchanges`` is the number of co-training rounds. Each round gives a view up to
    ``pseudo_labels`` new examples per class, sampled from all documents that the other view assigns
    to that class with a probability of at least ``confidence``.
    """

    metadata_columns: Sequence[str] = ("source", "lang")
    max_labelled_rows: int = 20_000
    exchanges: int = 3
    pseudo_labels: int = 500
    confidence: float = 0.95
    seed: int = 42


@dataclass(frozen=True)
class QualityModel:
    """Calibrated ``weights`` per view and the ``blend`` coefficients combining their log-odds."""

    metadata_columns: Sequence[str]
    weights: dict[str, np.ndarray]
    blend: np.ndarray
    pseudo_labelled: dict[str, int]

    def scores(self, views: Column | None = None) -> Column:
        """Return a struct of blended and per-view probabilities that a document is high quality.

        If ``views`` is omitted, features are extracted from the row's text and metadata.
        """
        weights, blend = self.weights, self.blend

        def score(views: pa.Array) -> pa.Array:
            log_odds = [
                _predict_log_odds(views.field(view), weights[view]) for view in VIEWS
            ]
            blended = logits(np.column_stack(log_odds), blend)
            return pa.StructArray.from_arrays(
                list(map(sigmoid, [blended, *log_odds])), _SCORE_COLUMNS
            )

        score_udf = F.arrow_udf(
            score, ", ".join(f"{name} double" for name in _SCORE_COLUMNS)
        )
        return score_udf(
            _feature_views_column(self.metadata_columns) if views is None else views
        )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the labels table and return each document's quality scores and ``keep`` flag."""
    return train_and_score(DOCUMENTS.read(spark, sf_dir), LABELS.read(spark, sf_dir))


def train_and_score(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Train a model on the documents and return ``doc_id``, ``keep`` and scores for each row.

    Equivalent to ``train_quality_model`` followed by ``score_quality``, but reads the text only
    once: the features materialised for training are reused for scoring.
    """
    views = materialize_to_parquet(_featurise_documents(documents, config), "views")
    model = _co_train(views.filter("has_text"), labels, config)
    keep = F.col("has_text") & (F.col("quality_score") >= threshold)
    scored = with_struct_fields(views, model.scores(F.struct(*VIEWS)), _SCORE_COLUMNS)
    return scored.select("doc_id", keep.alias("keep"), *_SCORE_COLUMNS)


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``quality_score``, ``content_score``, ``metadata_score`` and ``keep`` to every row.

    Existing columns with these names are overwritten. ``keep`` is true if the quality score meets
    the threshold and the text is not null or blank. Null metadata is treated as a regular value.
    """
    scored = with_struct_fields(documents, model.scores(), _SCORE_COLUMNS)
    return scored.withColumn(
        "keep", _has_text() & (F.col("quality_score") >= threshold)
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to the rows that ``score_quality`` flags as ``keep``, preserving all columns."""
    return documents.filter(
        _has_text() & (model.scores()["quality_score"] >= threshold)
    )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Train a model on ``text`` and metadata, with ``quality`` labels joined on ``doc_id``.

    A document counts as labelled only if its labels agree on 0 or on 1. Null and blank texts are
    excluded, and duplicate rows count once. If either class has no examples, the model scores
    every document 0.5.
    """
    with stored_meanwhile(_featurise_documents(documents, config), "views") as views:
        return _co_train(views.filter("has_text"), labels, config)


def _co_train(
    views: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> QualityModel:
    with stored_meanwhile(_join_labels(views, labels), "labelled") as joined_labels:
        labelled = joined_labels.filter("label IS NOT NULL")
        sample = _collect_examples(
            views, sample_per_group(labelled, ["label"], config.max_labelled_rows // 2)
        )
        training, held_out = _split_train_calibration(sample)
        if not training:
            zero_weights = [
                np.zeros(len(view) + 1) for view in _extract_features(b"", [])
            ]
            weights, blend = dict(zip(VIEWS, zero_weights)), np.zeros(len(VIEWS) + 1)
            return QualityModel(
                config.metadata_columns, weights, blend, dict.fromkeys(VIEWS, 0)
            )

        positive_rate = labelled.selectExpr("avg(int(label))").first()[0]
        pseudo_labelled = {view: [] for view in VIEWS}
        weights = {view: _fit_view(view, training) for view in VIEWS}
        for _ in range(config.exchanges):
            if not (
                new_examples := _exchange_pseudo_labels(
                    views, labelled, weights, pseudo_labelled, config
                )
            ):
                break
            for example in new_examples:
                pseudo_labelled[example["pupil"]].append(example)
            weights = {
                view: _fit_view(view, training + pseudo_labelled[view])
                for view in VIEWS
            }

    weights, blend = _calibrate(weights, held_out, positive_rate)
    counts = {view: len(examples) for view, examples in pseudo_labelled.items()}
    return QualityModel(config.metadata_columns, weights, blend, counts)


def _has_text() -> Column:
    return F.coalesce(F.col("text").cast("string").rlike(r"\S"), F.lit(False))


def _hash_metadata_tags(columns: Sequence[str]) -> Column:
    hashes = (F.xxhash64(F.lit(name), F.col(name).cast("string")) for name in columns)
    return F.array(*(F.pmod(value, F.lit(TAG_BUCKETS)) for value in hashes)).cast(
        "array<int>"
    )


def _extract_features(text: bytes, tags: Sequence[int]) -> tuple[bytes, bytes]:
    return extract_content_features(text), extract_metadata_features(text, tags)


def _feature_views_column(metadata_columns: Sequence[str]) -> Column:
    features_udf = make_arrow_udf(
        _extract_features, ", ".join(f"{view} binary" for view in VIEWS)
    )
    return features_udf(utf8("text"), _hash_metadata_tags(metadata_columns))


def _featurise_documents(documents: DataFrame, config: CoTrainingConfig) -> DataFrame:
    return documents.select(
        "doc_id",
        seeded_random_key(config.seed, "doc_id", "text").alias("draw"),
        _has_text().alias("has_text"),
        _feature_views_column(config.metadata_columns).alias("views"),
    ).select("doc_id", "draw", "has_text", "views.*")


def _join_labels(views: DataFrame, labels: DataFrame) -> DataFrame:
    consensus_labels = (
        labels.select("doc_id", F.col("quality").cast("double"))
        .filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("if(min(quality) = max(quality), min(quality) = 1, NULL) AS label"))
    )
    return (
        views.select("doc_id", "draw")
        .join(consensus_labels, "doc_id")
        .select("draw", "label")
    )


def _collect_examples(views: DataFrame, sample: DataFrame) -> list[dict]:
    """Collect the features of a bounded sample to the driver in a deterministic order."""
    matched = views.join(F.broadcast(sample), "draw")
    deduplicated = matched.groupBy(*sample.columns).agg(
        *(F.min(view).alias(view) for view in VIEWS)
    )
    return (
        deduplicated.toArrow()
        .sort_by([(name, "ascending") for name in sample.columns])
        .to_pylist()
    )


def _split_train_calibration(sample: list[dict]) -> tuple[list[dict], list[dict]]:
    """Return stratified training and calibration sets, both empty if a class is missing."""
    by_class = [
        [row for row in sample if row["label"] == label] for label in (False, True)
    ]
    if (minority_count := min(map(len, by_class))) < _MIN_EXAMPLES_TO_HOLD_OUT:
        return (sample, sample) if minority_count else ([], [])
    indexed = [pair for examples in by_class for pair in enumerate(examples)]
    return (
        [row for index, row in indexed if index % _CALIBRATION_SPLIT_DIVISOR],
        [row for index, row in indexed if not index % _CALIBRATION_SPLIT_DIVISOR],
    )


def _exchange_pseudo_labels(
    views: DataFrame,
    labelled: DataFrame,
    weights: dict[str, np.ndarray],
    pseudo_labelled: dict[str, list[dict]],
    config: CoTrainingConfig,
) -> list[dict]:
    """Sample new examples for each view (``pupil``) from the other's confident predictions."""
    predictions = [
        F.struct(
            F.lit(student).alias("pupil"),
            _predict_probability(teacher, weights[teacher]).alias("chance"),
        )
        for teacher, student in zip(VIEWS, reversed(VIEWS))
    ]
    used_keys = pa.table(
        {
            "pupil": pa.array(
                [view for view in VIEWS for _ in pseudo_labelled[view]], pa.string()
            ),
            "draw": pa.array(
                [row["draw"] for view in VIEWS for row in pseudo_labelled[view]],
                pa.int64(),
            ),
        }
    )
    confident = (
        views.select("draw", F.inline(F.array(*predictions)))
        .filter(F.greatest("chance", 1 - F.col("chance")) >= config.confidence)
        .selectExpr("pupil", "chance > 0.5 AS label", "draw")
        .join(
            F.broadcast(views.sparkSession.createDataFrame(used_keys)),
            ["pupil", "draw"],
            "left_anti",
        )
        .join(labelled.select("draw"), "draw", "left_anti")
    )
    with stored_meanwhile(confident, "pseudo-labels") as candidates:
        return _collect_examples(
            views,
            sample_per_group(candidates, ["pupil", "label"], config.pseudo_labels),
        )


def _predict_log_odds(packed_features: pa.Array, weights: np.ndarray) -> np.ndarray:
    return logits(
        unpack_features(packed_features.to_pylist()), weights.astype(np.float64)
    )


def _predict_probability(view: str, weights: np.ndarray) -> Column:
    def predict(packed_features: pa.Array) -> pa.Array:
        return pa.array(sigmoid(_predict_log_odds(packed_features, weights)))

    return F.arrow_udf(predict, "double")(view)


def _extract_labels(examples: list[dict]) -> np.ndarray:
    return np.array([row["label"] for row in examples])


def _fit_view(view: str, examples: list[dict]) -> np.ndarray:
    features = unpack_features([row[view] for row in examples])
    return fit_logistic(features, _extract_labels(examples), _L2_PENALTY_BY_VIEW[view])


def _calibrate(
    weights: dict[str, np.ndarray], held_out: list[dict], positive_rate: float
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Rescale each view's weights to give calibrated log-odds, and fit the blend of the two.

    Applies a prior correction because the bounded sample over-represents the minority class.
    """
    labels = _extract_labels(held_out)
    calibrated = {}
    log_odds = []
    prior_offset = math.log(
        positive_rate / (1 - positive_rate) * (1 - labels.mean()) / labels.mean()
    )
    for view in VIEWS:
        raw_log_odds = logits(
            unpack_features([row[view] for row in held_out]), weights[view]
        )
        slope, intercept = fit_calibration(raw_log_odds[:, None], labels)
        log_odds.append(slope * raw_log_odds + intercept)
        calibrated[view] = slope * weights[view]
        calibrated[view][-1] += intercept + prior_offset
    blend = fit_calibration(np.column_stack(log_odds), labels, _BLEND_PENALTY)
    blend[-1] += prior_offset * (1 - blend[:-1].sum())
    return calibrated, blend
