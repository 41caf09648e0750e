"""Test that label noise and train/test splits have the expected rates and depend only on line ID."""

from collections import Counter
from math import sqrt

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.tables import make_key_count_lines, write_table
from wardlens.plans import aid_page
from wardlens.plans.aid_inputs import aid_train_test_split
from wardlens.plans.aid_page_sql import LARGEST_LINES_PER_RUN
from wardlens.plans.shared_sql import VALID_KEY_COUNTS
from wardlens.sources.tables import KEY_COUNT_LINES


@pytest.fixture(params=["odd", "landed"])
def folder(request):
    return request.getfixturevalue(request.param)


def fetch_usable_lines(folder: str, columns: str) -> list[tuple]:
    return fetch_sql_rows(f"SELECT line_id, {columns} FROM {VALID_KEY_COUNTS}", folder)


def assert_rate(rows, predicate, rate: float) -> None:
    """Assert the match rate is within five standard deviations of `rate`, overall and per label."""
    for labels in ({"Yes"}, {"No"}, {"Yes", "No"}):
        outcomes = [predicate(row) for row in rows if row.aid_eligible in labels]
        stddev = sqrt(len(outcomes) * rate * (1 - rate))
        assert abs(sum(outcomes) - rate * len(outcomes)) <= 5 * stddev + 1


def test_noise_flips_ten_percent_of_labels(spark, folder):
    rows = aid_page.noisy_aid_labels(spark, folder).collect()
    assert_same_rows(
        [row[:2] for row in rows], fetch_usable_lines(folder, "aid_eligible")
    )
    assert {row.predicted_aid for row in rows} == {"Yes", "No"}
    assert_rate(rows, lambda row: row.predicted_aid != row.aid_eligible, 0.1)


def test_split_holds_out_twenty_percent_of_lines(spark, folder):
    rows = aid_train_test_split(spark, folder).collect()
    assert_same_rows(
        [row[:2] for row in rows], fetch_usable_lines(folder, "aid_eligible")
    )
    assert {row.subset for row in rows} == {"train", "test"}
    assert_rate(rows, lambda row: row.subset == "test", 0.2)


def test_noise_is_independent_of_the_split(spark, landed):
    test_set = aid_train_test_split(spark, landed).filter("subset = 'test'")
    test_rows = (
        aid_page.noisy_aid_labels(spark, landed)
        .join(test_set, "line_id", "semi")
        .collect()
    )
    assert_rate(test_rows, lambda row: row.predicted_aid != row.aid_eligible, 0.1)


@pytest.mark.parametrize("query", [aid_page.noisy_aid_labels, aid_train_test_split])
def test_sampling_is_stable_when_lines_are_reordered_or_added(spark, tmp_path, query):
    lines = make_key_count_lines({1: ["North_Urban_Low_Yes\t5"] * 300})
    write_table(tmp_path / "before", KEY_COUNT_LINES, lines[:200])
    for part in range(3):
        write_table(tmp_path / "after", KEY_COUNT_LINES, lines[::-1][part::3])
    before = set(query(spark, str(tmp_path / "before")).collect())
    assert len({row[2] for row in before}) == 2
    assert before < set(query(spark, str(tmp_path / "after")).collect())


def test_dashboard_ranks_lines_and_includes_noisy_labels(spark, folder):
    dashboard = aid_page.aid_dashboard_job(spark, folder)
    assert_matches_sql(dashboard.drop("predicted_aid"), LARGEST_LINES_PER_RUN, folder)
    noisy_labels = aid_page.noisy_aid_labels(spark, folder)
    assert set(dashboard.select(noisy_labels.columns).collect()) <= set(
        noisy_labels.collect()
    )


def test_evaluation_metrics_match_noisy_labels(spark, folder):
    def safe_divide(numerator: int, denominator: int) -> float:
        return numerator / denominator if denominator else 0.0

    run_by_line = dict(fetch_usable_lines(folder, "count_run_id"))
    noisy_labels = aid_page.noisy_aid_labels(spark, folder).collect()
    confusion_counts = Counter(
        (run_by_line[line_id], label, pred) for line_id, label, pred in noisy_labels
    )
    expected = []
    for run in set(run_by_line.values()):
        tp, fn, fp, tn = (
            confusion_counts[run, a, b] for a in ("Yes", "No") for b in ("Yes", "No")
        )
        scores = (
            safe_divide(tp + tn, tp + fn + fp + tn),
            safe_divide(tp, tp + fp),
            safe_divide(tp, tp + fn),
        )
        f1 = safe_divide(2 * tp, 2 * tp + fp + fn)
        expected.append((run, tp + fn, fp + tn, tp, fn, fp, tn, *scores, f1))
    assert_same_rows(aid_page.noisy_evaluation_job(spark, folder), expected)
