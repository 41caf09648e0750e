"""Test that sketch-based estimates stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.comparing import fetch_sql_rows
from wardlens.plans.billing import billing_quartiles_approx
from wardlens.plans.hospitals import distinct_patients_approx, hospital_heavy_hitters
from wardlens.plans.monitoring import resource_box_stats_approx
from wardlens.plans.shared_sql import DATED_ADMISSIONS, READINGS


@pytest.fixture(params=["odd", "landed", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_quartiles_near(row, sorted_values: list[float]) -> None:
    size = len(sorted_values)
    assert sorted_values[0] <= row.q1 <= row.q2 <= row.q3 <= sorted_values[-1]
    for estimate, quantile in ((row.q1, 0.25), (row.q2, 0.5), (row.q3, 0.75)):
        assert bisect_left(sorted_values, estimate) <= (quantile + 0.005) * size + 1
        assert bisect_right(sorted_values, estimate) >= (quantile - 0.005) * size - 1


def test_billing_quartiles(spark, folder):
    sql = """SELECT (insurance_provider, region), list(billing_amount ORDER BY billing_amount)
        FROM admissions WHERE isfinite(billing_amount) GROUP BY ALL"""
    amounts_by_group = dict(fetch_sql_rows(sql, folder))
    for row in billing_quartiles_approx(spark, folder).collect():
        sorted_amounts = amounts_by_group.pop((row.insurance_provider, row.region))
        assert row[2:5] == (len(sorted_amounts), sorted_amounts[0], sorted_amounts[-1])
        assert_quartiles_near(row, sorted_amounts)
    assert not amounts_by_group


def test_resource_box_plots(spark, folder):
    sql = f"""SELECT series, list(metric_value ORDER BY metric_value) FROM {READINGS}
        WHERE series IN ('cpu_percent', 'system_memory_percent') GROUP BY ALL"""
    values_by_series = dict(fetch_sql_rows(sql, folder))
    for row in resource_box_stats_approx(spark, folder).collect():
        sorted_values = values_by_series.pop(row.series)
        assert_quartiles_near(row, sorted_values)
        iqr_margin = 1.5 * (row.q3 - row.q1) + 1e-6
        inliers = [
            value
            for value in sorted_values
            if row.q1 - iqr_margin <= value <= row.q3 + iqr_margin
        ]
        assert (row.whisker_low, row.whisker_high) == (inliers[0], inliers[-1])
        assert (row.samples, row.outliers) == (
            len(sorted_values),
            len(sorted_values) - len(inliers),
        )
    assert not values_by_series


def test_hospital_heavy_hitters(spark, folder):
    sql = "SELECT hospital, count(*) FROM admissions WHERE hospital IS NOT NULL GROUP BY ALL"
    stay_counts = dict(fetch_sql_rows(sql, folder))
    total = sum(stay_counts.values())
    rows = hospital_heavy_hitters(spark, folder).collect()
    heavy_hitters = {row.hospital for row in rows}
    assert len(heavy_hitters) == len(rows)
    assert heavy_hitters >= {
        hospital for hospital, count in stay_counts.items() if count >= 0.005 * total
    }
    for row in rows:
        assert stay_counts[row.hospital] >= 0.004 * total
        assert abs(row.estimated_patients - stay_counts[row.hospital]) <= 0.001 * total
        assert row.total_patients == total


def test_distinct_names_and_hospitals(spark, folder):
    sql = f"""SELECT (region, admission_year),
        (count(*), count(DISTINCT patient_name), count(DISTINCT hospital))
        FROM {DATED_ADMISSIONS} GROUP BY region, admission_year"""
    exact_counts = dict(fetch_sql_rows(sql, folder))
    for row in distinct_patients_approx(spark, folder).collect():
        stay_count, *distinct_counts = exact_counts.pop(
            (row.region, row.admission_year)
        )
        assert row.stays == stay_count
        for estimate, count in zip(
            (row.distinct_names, row.distinct_hospitals), distinct_counts
        ):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0)
    assert not exact_counts
