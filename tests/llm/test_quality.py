"""Test the quality classifier: held-out accuracy, calibration and two-view co-training."""

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from wardlens.llm.logistic import fit_logistic, sigmoid
from wardlens.llm.quality import (
    CoTrainingConfig,
    drop_low_quality,
    score_quality,
    train_and_score,
    train_quality_model,
)
from wardlens.llm.tables import DOCUMENTS, LABELS


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int").coalesce(1)


@pytest.fixture(scope="module")
def model(spark, landed):
    train_labels_df = LABELS.read(spark, landed).filter("doc_id % 2 = 0")
    return train_quality_model(DOCUMENTS.read(spark, landed), train_labels_df)


def test_held_out_predictions_are_accurate_and_calibrated(spark, landed, model):
    test_labels_df = LABELS.read(spark, landed).filter("doc_id % 2 = 1")
    scored_df = score_quality(DOCUMENTS.read(spark, landed), model).join(
        test_labels_df, "doc_id"
    )
    recall, false_positive_rate, brier_score = scored_df.selectExpr(
        "avg(int(keep)) FILTER (WHERE quality = 1)",
        "avg(int(keep)) FILTER (WHERE quality = 0)",
        "avg(pow(quality_score - quality, 2))",
    ).first()
    assert recall >= 0.98 and false_positive_rate <= 0.1 and brier_score < 0.02
    assert min(model.pseudo_labelled.values()) > 100


def test_train_and_score_scans_documents_once(spark, landed, plans_run_by):
    edge_case_df = create_documents_df(
        spark, [(-1 - i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    )
    docs_df = DOCUMENTS.read(spark, landed).union(edge_case_df)
    labels_df = LABELS.read(spark, landed)
    config = CoTrainingConfig(exchanges=1)
    single_pass_rows = []
    plans = plans_run_by(
        lambda: single_pass_rows.extend(
            train_and_score(docs_df, labels_df, config).collect()
        )
    )
    assert sum("documents.parquet" in plan for plan in plans) == 1

    two_pass_df = score_quality(
        docs_df, train_quality_model(docs_df, labels_df, config)
    )
    assert_same_rows(
        two_pass_df.select(*single_pass_rows[0].asDict()), single_pass_rows
    )


def test_content_view_learns_from_metadata_pseudo_labels(spark):
    """Unlabelled spam in an unseen alphabet comes from the same source as the labelled spam."""
    clean_rows = [(n, generate_text(n, 60, "abcdef"), "en", "press") for n in range(60)]
    labelled_spam = [
        (n, generate_text(n, 60, "#$%&*+"), "en", "farm") for n in range(100, 160)
    ]
    unlabelled_spam = [
        (n, generate_text(n, 60, "ABCDEF"), "en", "farm") for n in range(200, 260)
    ]
    docs_df = create_documents_df(spark, clean_rows + labelled_spam + unlabelled_spam)
    labels_df = labels(
        spark, [(row[0], int(row[0] < 100)) for row in clean_rows + labelled_spam]
    )
    unseen_source_df = create_documents_df(
        spark, [(999, generate_text(999, 60, "ABCDEF"), "en", "blog")]
    )

    def get_content_score(exchanges):
        trained_model = train_quality_model(
            docs_df, labels_df, CoTrainingConfig(exchanges=exchanges, confidence=0.9)
        )
        return score_quality(unseen_source_df, trained_model).first()["content_score"]

    assert get_content_score(1) < 0.1 < 0.25 < get_content_score(0)


def test_sample_is_bounded_and_model_ignores_partitioning_and_duplicates(
    spark, landed, as_if_huge
):
    docs_df = DOCUMENTS.read(spark, landed)
    labels_df = LABELS.read(spark, landed)
    config = CoTrainingConfig(
        max_labelled_rows=40, exchanges=1, pseudo_labels=5, confidence=0.6
    )
    baseline = train_quality_model(docs_df, labels_df, config)
    shuffled_df = with_conflicting_columns(docs_df.union(docs_df).repartition(5))
    retrained = train_quality_model(shuffled_df, labels_df.union(labels_df), config)
    assert baseline.pseudo_labelled == {"content": 10, "metadata": 10}
    assert all(
        np.array_equal(baseline.weights[view], retrained.weights[view])
        for view in baseline.weights
    )


def test_balanced_sampling_preserves_class_priors(spark):
    docs_df = create_documents_df(
        spark, [(n, "Always the same words.") for n in range(400)]
    )
    labels_df = labels(spark, [(n, int(n >= 40)) for n in range(400)])
    trained_model = train_quality_model(
        docs_df, labels_df, CoTrainingConfig(max_labelled_rows=80)
    )
    assert score_quality(docs_df, trained_model).first()[
        "quality_score"
    ] == pytest.approx(0.9, abs=0.01)


def test_scores_edge_cases_and_rejects_blank_texts(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "spam " * 500_000]),
        (None, "Twice."),
        (None, "Twice."),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    scored = score_quality(
        with_conflicting_columns(create_documents_df(spark, rows), "keep"), model
    ).collect()
    assert len(scored) == len(rows) and all(
        0 <= row["quality_score"] <= 1 for row in scored
    )
    assert not any(
        row["keep"]
        for row in scored
        if row["doc_id"] in (0, 1, 2, 3, len(EDGE_CASE_TEXTS))
    )
    expected = [row[: len(docs_df.columns)] for row in scored if row["keep"]]
    assert_same_rows(drop_low_quality(docs_df, model), expected)


@pytest.mark.parametrize(
    "known", [[], [(1, 1), (2, 0), (2, 1), (3, None), (None, 0), (99, 0)]]
)
def test_keeps_all_texts_when_a_class_is_missing(spark, known):
    docs_df = create_documents_df(
        spark, [(1, "one"), (2, "two"), (3, "three"), (None, "four")]
    )
    scored_df = score_quality(
        docs_df, train_quality_model(docs_df, labels(spark, known))
    )
    assert scored_df.select("quality_score", "keep").collect() == [(0.5, True)] * 4


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 2))
    targets = rng.random(len(features)) < sigmoid(features @ [2, -1] + 0.5)
    assert fit_logistic(features, targets, 0.01) == pytest.approx(
        [2, -1, 0.5], abs=0.08
    )
