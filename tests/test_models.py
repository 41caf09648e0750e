"""Tests for the aid classifier: test-set accuracy, reproducibility and data leakage."""

import json
import re
from collections import Counter
from statistics import mean

import pytest

from tests.comparing import assert_same_rows, fetch_sql_rows
from tests.odd_tables import EDGE_CASE_ROWS
from tests.tables import make_key_count_lines, write_table
from wardlens.plans import aid_model
from wardlens.plans.aid_inputs import aid_train_test_split
from wardlens.sources.tables import ADMISSIONS, KEY_COUNT_LINES

NUM_TEST_TREES = 5
_CONDITION = re.compile(r'(\w+) (in|not in|>=|<) (\[(?:"(?:[^"\\]|\\.)*",? ?)*\]|\S+)')


def matches_rule(rule: str, row) -> bool:
    operators = {
        "in": lambda value, operand: value in operand,
        "not in": lambda value, operand: value not in operand,
        ">=": lambda value, operand: value >= operand,
        "<": lambda value, operand: value < operand,
    }
    conditions = _CONDITION.findall(rule)
    return all(
        operators[op](row[name], json.loads(operand))
        for name, op, operand in conditions
    )


@pytest.mark.slow
def test_forest_job_scores_every_line_and_generalises(spark, landed):
    rows = aid_model.aid_forest_job(spark, landed).collect()
    split = aid_train_test_split(spark, landed)
    expected = split.selectExpr(
        "line_id", "int(aid_eligible = 'Yes')", "subset = 'test'"
    )
    assert_same_rows(expected, [row[:3] for row in rows])
    assert all(0 <= row.yes_probability <= 1 for row in rows)
    assert all(row.prediction == (row.yes_probability > 0.5) for row in rows)
    assert mean(row.prediction == row.label for row in rows if row.is_test) >= 0.85


@pytest.mark.slow
def test_held_out_lines_do_not_leak_into_rules(spark, odd, tmp_path):
    test_set = aid_train_test_split(spark, odd).filter("subset = 'test'")
    test_ids = {row.line_id for row in test_set.collect()}
    modified_rows = [
        (
            line_id,
            run,
            file,
            "Other_Other_High_Yes\t77" if line_id in test_ids else line,
        )
        for line_id, run, file, line in EDGE_CASE_ROWS[KEY_COUNT_LINES]
    ]
    write_table(tmp_path, KEY_COUNT_LINES, modified_rows)
    assert test_ids
    rules = aid_model.aid_forest_rules(spark, odd).collect()
    assert_same_rows(aid_model.aid_forest_rules(spark, str(tmp_path)), rules)


@pytest.mark.slow
def test_forest_beats_majority_baseline_on_test_set(spark, landed):
    forest, baseline = (
        aid_model.aid_forest_evaluation(spark, landed).orderBy("model").collect()
    )
    counts = Counter(row[1:] for row in aid_train_test_split(spark, landed).collect())
    yes = counts["Yes", "test"]
    no = counts["No", "test"]
    predicts_yes = counts["Yes", "train"] > counts["No", "train"]
    assert baseline[1:6] == (
        counts.total(),
        *((yes, no, 0, 0) if predicts_yes else (0, 0, yes, no)),
    )
    assert (forest.tp + forest.fn, forest.fp + forest.tn) == (yes, no)
    assert (
        forest.accuracy
        == (forest.tp + forest.tn) / (yes + no)
        >= 0.85
        > baseline.accuracy
    )


def test_cross_validation_does_not_leak_validation_fold(spark):
    # Each line has a unique region, so it predicts the label only if the line was trained on.
    lines = make_key_count_lines(
        {1: [f"R{n}_U_Low_{('Yes', 'No')[n % 2]}\t1" for n in range(120)]}
    )
    df = spark.createDataFrame(lines, KEY_COUNT_LINES.schema)
    assert (
        aid_model.cross_validate(df, depths=[8], trees=NUM_TEST_TREES).first().accuracy
        < 0.6
    )


@pytest.mark.slow
def test_admission_forest_beats_majority_baseline_and_scores_pending_rows(
    spark, landed
):
    rows = aid_model.admission_aid_forest(spark, landed).collect()
    sql = """SELECT admission_id, CASE aid WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END, aid = 'Pending'
        FROM (SELECT *, eligible_for_financial_aid AS aid FROM admissions)
        WHERE aid IN ('Yes', 'No', 'Pending')"""
    assert_same_rows(
        [(*row[:2], row.subset == "pending") for row in rows],
        fetch_sql_rows(sql, landed),
    )
    test_rows = [row for row in rows if row.subset == "test"]
    yes_rate = mean(row.label for row in test_rows)
    assert (
        mean(row.prediction == row.label for row in test_rows)
        > max(yes_rate, 1 - yes_rate) + 0.1
    )
