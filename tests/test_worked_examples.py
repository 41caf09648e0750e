"""Tests on small synthetic tables with hand-computed expected results."""

import pytest

from tests.comparing import assert_same_rows
from tests.tables import (
    HEADER,
    START,
    make_ingested_stays,
    make_csv_record,
    make_stay,
    write_table,
)
from wardlens.plans import aid_quality, analysis, audits, heatmaps
from wardlens.sources.tables import ADMISSION_LINES, ADMISSIONS, LABEL_PAIRS


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("worked")
    # (actual, predicted): 3 true positives, 1 false positive, 2 false negatives, 2 true negatives.
    pairs = [("Yes", "Yes")] * 3 + [("No", "Yes")] + [("Yes", "No"), ("No", "No")] * 2
    pairs += [("yes", "Yes"), ("Pending", "No")]
    write_table(
        folder, LABEL_PAIRS, [(1, "N", "U", "Low", *pair, 9, START) for pair in pairs]
    )

    stays = [
        make_stay(billing_amount=100.0),
        make_stay(billing_amount=201.0, date_of_admission="2023-10-01"),
        make_stay(
            region="A_B", area_type="C", hospital="Annex", insurance_provider=None
        ),
        make_stay(
            region="A",
            area_type="B_C",
            hospital="Annex",
            date_of_admission="2023-02-29",
        ),
    ]
    stays[3] |= {"billing_amount": None, "eligible_for_financial_aid": "Pending"}
    write_table(folder, ADMISSIONS, make_ingested_stays(stays))

    lines = [HEADER, make_csv_record(), "stray," + make_csv_record(), "a,b"]
    write_table(folder, ADMISSION_LINES, [(1, *entry) for entry in enumerate(lines, 1)])
    return str(folder)


def test_confusion_matrix_and_binary_metrics(spark, folder):
    expected_matrix = [(1, "No", 2, 1), (1, "Yes", 2, 3)]
    assert_same_rows(aid_quality.aid_confusion_matrix(spark, folder), expected_matrix)
    expected_metrics = [(1, 8, 2, 5 / 8, 3 / 4, 3 / 5, 2 / 3)]
    assert_same_rows(aid_quality.aid_binary_metrics(spark, folder), expected_metrics)


def test_classification_report(spark, folder):
    assert_same_rows(
        aid_quality.aid_classification_report(spark, folder),
        [
            (1, "No", 1 / 2, 2 / 3, 4 / 7, 3),
            (1, "Yes", 3 / 4, 3 / 5, 2 / 3, 5),
            (1, "accuracy", None, None, 5 / 8, 8),
            (1, "macro avg", 5 / 8, 19 / 30, 13 / 21, 8),
            (1, "weighted avg", 21 / 32, 5 / 8, 53 / 84, 8),
        ],
    )


def test_heatmap_matrices(spark, folder):
    areas = ["B_C", "C", "Urban"]
    years = [None, 2023, 2024]
    assert_same_rows(
        heatmaps.region_area_matrix(spark, folder),
        [
            ("A", 1, areas, [1, 0, 0]),
            ("A_B", 2, areas, [0, 1, 0]),
            ("North", 3, areas, [0, 0, 2]),
        ],
    )
    assert_same_rows(
        heatmaps.month_year_matrix(spark, folder),
        [(None, years, [1, 0, 0]), (2, years, [0, 0, 2]), (10, years, [0, 1, 0])],
    )


def test_result_preview(spark, folder):
    title_filter = (
        "title IN ('Temporal Analysis', 'Hospital Volume', 'Avg Billing By Insurance')"
    )
    assert_same_rows(
        analysis.result_preview(spark, folder).filter(title_filter),
        [
            ("Temporal Analysis", 1, "2023", "10", 1.0),
            ("Temporal Analysis", 2, "2024", "2", 2.0),
            ("Temporal Analysis", 3, None, None, 1.0),
            ("Hospital Volume", 1, "Annex", None, 2.0),
            ("Hospital Volume", 2, "General", None, 2.0),
            ("Avg Billing By Insurance", 1, "Acme Cover", None, 150.5),
            ("Avg Billing By Insurance", 2, None, None, 100.0),
        ],
    )


def test_reader_reconciliation_reports_extra_and_missing_fields(spark, folder):
    assert_same_rows(
        audits.reader_reconciliation(spark, folder),
        [
            ("North", "Low", 1, 2, 1),
            ("Normal", "Urban", 1, 0, -1),
            (None, None, 1, 0, -1),
        ],
    )


def test_ambiguous_key_audit_flags_only_decided_groups_as_dropped(spark, folder):
    assert_same_rows(
        audits.ambiguous_key_audit(spark, folder),
        [
            ("A_B", "C", "Low", "Yes", 1, "A_B_C_Low_Yes", "Low", True, 1),
            ("A", "B_C", "Low", "Pending", 1, "A_B_C_Low_Pending", "Low", False, 1),
        ],
    )
