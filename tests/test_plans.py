"""Check physical plans for the properties needed to scale to large tables."""

import re

import pytest

from wardlens.operators.columns import with_calendar_columns
from wardlens.operators.series import retain_latest
from wardlens.plans import (
    aid_model,
    aid_page,
    analysis,
    billing,
    counting,
    hospitals,
    monitoring,
    uploads,
    upserts,
)
from wardlens.sources.admission_files import parse_admission_records
from wardlens.sources.tables import ADMISSION_LINES, METRIC_SAMPLES, UPLOADS
from wardlens.sources.uploads import split_uploads, parse_upload_records
from wardlens.streaming.admissions import IngestedUploads

# The JVM does not JIT-compile larger methods, and interpreting them is many times slower.
MAX_COMPILED_METHOD_BYTES = 8000


def count_column_scans(plans: list[str], column: str) -> int:
    """Count Parquet scans of a column in the final plans, which precede AQE's initial plans."""
    scan_pattern = (
        rf"\((\d+)\) Scan parquet ?\n(?:.+\n)*?ReadSchema: struct<.*\b{column}:"
    )
    return sum(
        f"Scan parquet  ({node_id})" in plan.partition("== Initial Plan ==")[0]
        for plan in plans
        for node_id in re.findall(scan_pattern, plan)
    )


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_ranking_prunes_columns_and_avoids_global_sort(spark, landed, plan_of):
    plan = plan_of(hospitals.hospital_volume(spark, landed))
    assert "ReadSchema: struct<hospital:string>" in plan
    assert "partial_count" in plan and "TakeOrderedAndProject" in plan
    assert plan.count("Exchange") == 1


def test_count_suite_uses_one_scan_and_one_shuffle(spark, landed, plan_of):
    plan = plan_of(analysis.analysis_count_suite(spark, landed))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_series_filter_is_pushed_down(spark, landed, plan_of):
    assert "EqualTo(series,cpu_percent)" in plan_of(
        monitoring.cpu_histogram(spark, landed)
    )


def test_top_k_applies_group_limit_before_shuffle(spark, landed, plan_of):
    retained = retain_latest(METRIC_SAMPLES.read(spark, landed))
    for df in (retained, aid_page.top_keys_region_totals(spark, landed)):
        assert re.search(r"WindowGroupLimit .* Partial", plan_of(df))


def test_histogram_shuffles_only_partial_counts(spark, landed, plan_of):
    plan = plan_of(billing.billing_histogram(spark, landed))
    assert plan.count("Exchange hashpartitioning") == 1
    assert re.search(r"Exchange hashpartitioning.*\n.*partial_count", plan)


def test_large_running_total_is_partitioned_by_slice(spark, odd, as_if_huge, plan_of):
    plan = plan_of(hospitals.hospital_cumulative_share(spark, odd))
    assert "Exchange hashpartitioning(_slice" in plan and "Coalesce" not in plan


def test_counting_splits_each_line_once_without_python_udfs(spark, landed, plan_of):
    plan = plan_of(counting.count_lines(ADMISSION_LINES.read(spark, landed)))
    assert plan.count("split(") == 1 and "Python" not in plan


def test_parsing_codegen_stays_below_jit_limit(spark, landed, plan_of, configure):
    configure("spark.sql.adaptive.enabled", "false")
    admissions = with_calendar_columns(
        parse_admission_records(ADMISSION_LINES.read(spark, landed))
    )
    for records in (
        admissions,
        parse_upload_records(split_uploads(UPLOADS.read(spark, landed))),
    ):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", plan_of(records, "codegen")
        )
        assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def ingest(spark, path: str, folder: str) -> None:
    IngestedUploads(spark, folder).catch_up(path)


@pytest.mark.parametrize(
    "job",
    [
        uploads.run_upload_load,
        uploads.run_upload_analysis,
        uploads.run_upload_dashboard,
        upserts.run_upload_batch,
        ingest,
    ],
)
def test_upload_text_is_read_once_and_never_shuffled(
    spark, odd, tmp_path, configure, plans_run_by, job
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plans = plans_run_by(lambda: job(spark, UPLOADS.path(odd), str(tmp_path)))
    assert len(re.findall(r"Location: .*uploads\.parquet", "\n".join(plans))) == 1
    assert not any("hashpartitioning" in plan for plan in plans if "csv_text" in plan)


def test_upload_hospital_ranking_applies_group_limit_before_shuffle(
    spark, odd, plans_run_by
):
    plans = plans_run_by(lambda: uploads.upload_analysis_job(spark, odd))
    assert any(re.search(r"row_number\(\), 15, Partial", plan) for plan in plans)


@pytest.mark.slow
def test_forest_job_scans_raw_lines_once(spark, odd, plans_run_by):
    assert (
        count_column_scans(
            plans_run_by(lambda: aid_model.aid_forest_job(spark, odd)), "raw_line"
        )
        == 1
    )


def test_large_box_plots_materialise_values_once(spark, odd, as_if_huge, plans_run_by):
    plans = plans_run_by(lambda: billing.billing_box_stats(spark, odd).collect())
    assert count_column_scans(plans, "billing_amount") == 3
