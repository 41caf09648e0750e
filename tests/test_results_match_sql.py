"""Compare each deterministic query with its DuckDB reference SQL on the same input tables."""

from operator import attrgetter
from pathlib import Path

import pytest

from tests.comparing import assert_matches_sql
from wardlens.plans import (
    aid_inputs,
    aid_inputs_sql,
    aid_page,
    aid_page_sql,
    aid_quality,
    aid_quality_sql,
    analysis,
    analysis_sql,
    audits,
    audits_sql,
    billing,
    billing_sql,
    counting,
    counting_sql,
    heatmaps,
    heatmaps_sql,
    histories,
    histories_sql,
    hospitals,
    hospitals_sql,
    loading,
    loading_sql,
    monitoring,
    monitoring_sql,
    uploads,
    uploads_sql,
    upserts,
    upserts_sql,
)
from wardlens.streaming import admissions as live_admissions
from wardlens.streaming import admissions_sql as live_admissions_sql
from wardlens.streaming import monitoring as live_monitoring
from wardlens.streaming import monitoring_sql as live_monitoring_sql

SQL = {
    counting.patient_count_job: counting_sql.PATIENTS_PER_KEY,
    counting.key_count_merge_job: counting_sql.MERGED_KEY_COUNTS,
    counting.key_count_export: counting_sql.EXPORTED_KEY_COUNTS,
    counting.patient_group_counts: counting_sql.PATIENT_GROUP_COUNTS,
    counting.ragged_key_fields: counting_sql.RAGGED_KEY_FIELDS,
    counting.key_count_read: counting_sql.KEY_COUNTS_WITH_STATUS,
    loading.admission_load_job: loading_sql.LOADED_ADMISSIONS,
    loading.load_to_report_job: loading_sql.CHARTS_OF_LOADED_ADMISSIONS,
    loading.admission_calendar_table: loading_sql.ADMISSION_CALENDAR_TABLE,
    audits.csv_file_audit: audits_sql.CSV_FILE_AUDIT,
    audits.reader_reconciliation: audits_sql.READER_RECONCILIATION,
    audits.ambiguous_key_audit: audits_sql.AMBIGUOUS_KEY_AUDIT,
    audits.admission_profile: audits_sql.ADMISSION_PROFILE,
    analysis.admission_analysis_job: analysis_sql.ANALYSIS_RESULTS,
    analysis.analysis_count_suite: analysis_sql.ANALYSIS_COUNT_SUITE,
    analysis.result_preview: analysis_sql.RESULT_PREVIEW,
    heatmaps.region_area_matrix: heatmaps_sql.REGION_AREA_MATRIX,
    heatmaps.month_year_matrix: heatmaps_sql.MONTH_YEAR_MATRIX,
    heatmaps.condition_region_heatmap: heatmaps_sql.CONDITION_REGION_HEATMAP,
    heatmaps.risk_region_heatmap: heatmaps_sql.RISK_REGION_HEATMAP,
    heatmaps.hospital_month_intensity: heatmaps_sql.HOSPITAL_MONTH_INTENSITY,
    hospitals.hospital_volume: hospitals_sql.HOSPITAL_VOLUME,
    hospitals.top_hospitals_per_region: hospitals_sql.TOP_HOSPITALS_PER_REGION,
    hospitals.hospital_cumulative_share: hospitals_sql.HOSPITAL_CUMULATIVE_SHARE,
    billing.avg_billing_by_insurance: billing_sql.AVG_BILLING_BY_INSURANCE,
    billing.billing_histogram: billing_sql.BILLING_HISTOGRAM,
    billing.billing_box_stats: billing_sql.BILLING_BOX_STATS,
    uploads.upload_records: uploads_sql.UPLOAD_RECORDS,
    uploads.upload_validation: uploads_sql.UPLOAD_VALIDATION,
    uploads.upload_analysis_job: uploads_sql.RESULTS_PER_UPLOAD,
    uploads.upload_dashboard_job: uploads_sql.PREVIEW_PER_UPLOAD,
    uploads.upload_heatmap_cells: uploads_sql.UPLOAD_HEATMAP_CELLS,
    upserts.key_count_upsert: upserts_sql.KEY_TOTALS,
    upserts.monthly_summary_refresh: upserts_sql.MONTHLY_SUMMARY,
    upserts.upload_replace_upsert: upserts_sql.CURRENT_FILES,
    aid_page.count_to_dashboard_job: aid_page_sql.LARGEST_COUNTED_GROUPS,
    aid_page.top_keys_region_totals: aid_page_sql.TOP_KEYS_REGION_TOTALS,
    aid_page.aid_rate_by_segment: aid_page_sql.AID_RATE_BY_SEGMENT,
    aid_inputs.category_index: aid_inputs_sql.CATEGORY_INDEX,
    aid_inputs.aid_features: aid_inputs_sql.AID_FEATURES,
    aid_quality.aid_confusion_matrix: aid_quality_sql.AID_CONFUSION_MATRIX,
    aid_quality.aid_binary_metrics: aid_quality_sql.AID_BINARY_METRICS,
    aid_quality.aid_classification_report: aid_quality_sql.AID_CLASSIFICATION_REPORT,
    aid_quality.aid_metrics_by_segment: aid_quality_sql.AID_METRICS_BY_SEGMENT,
    monitoring.performance_report_job: monitoring_sql.PERFORMANCE_REPORT,
    monitoring.latest_samples: monitoring_sql.LATEST_SAMPLES,
    monitoring.metric_series_report: monitoring_sql.METRIC_SERIES_REPORT,
    monitoring.metric_series_wide: monitoring_sql.METRIC_SERIES_WIDE,
    monitoring.cpu_histogram: monitoring_sql.CPU_HISTOGRAM,
    monitoring.resource_intensity: monitoring_sql.RESOURCE_INTENSITY,
    monitoring.resource_box_stats: monitoring_sql.RESOURCE_BOX_STATS,
    histories.performance_kpi_table: histories_sql.PERFORMANCE_KPI_TABLE,
    histories.performance_summary_cards: histories_sql.PERFORMANCE_SUMMARY_CARDS,
    histories.align_metric_histories: histories_sql.ALIGNED_HISTORIES,
    histories.history_box_stats: histories_sql.HISTORY_BOX_STATS,
    live_admissions.patient_count_stream: counting_sql.PATIENTS_PER_KEY,
    live_admissions.monthly_admissions_stream: live_admissions_sql.MONTHLY_ADMISSIONS,
    live_admissions.avg_billing_stream: live_admissions_sql.INSURER_BILLING,
    live_admissions.hospital_volume_stream: hospitals_sql.HOSPITAL_VOLUME,
    live_admissions.upload_ingest_stream: live_admissions_sql.INGESTED_UPLOADS,
    live_monitoring.metric_report_stream: monitoring_sql.METRIC_SERIES_REPORT,
    live_monitoring.live_performance_stream: live_monitoring_sql.LIVE_PERFORMANCE,
    live_monitoring.resource_hourly_stream: live_monitoring_sql.HOURLY_RESOURCES,
}

# Queries whose execution strategy depends on input size.
SIZE_DEPENDENT = [
    heatmaps.region_area_matrix,
    heatmaps.month_year_matrix,
    heatmaps.condition_region_heatmap,
    hospitals.top_hospitals_per_region,
    hospitals.hospital_cumulative_share,
    billing.avg_billing_by_insurance,
    billing.billing_histogram,
    billing.billing_box_stats,
    loading.load_to_report_job,
    uploads.upload_heatmap_cells,
    upserts.upload_replace_upsert,
    aid_inputs.category_index,
    aid_inputs.aid_features,
    monitoring.latest_samples,
    monitoring.resource_intensity,
    monitoring.resource_box_stats,
]
# Queries that materialise, measure or branch on intermediate results, so may fail on empty input.
STEPWISE = [
    counting.patient_count_job,
    loading.admission_calendar_table,
    audits.admission_profile,
    analysis.admission_analysis_job,
    heatmaps.region_area_matrix,
    hospitals.hospital_cumulative_share,
    billing.billing_box_stats,
    loading.load_to_report_job,
    uploads.upload_analysis_job,
    uploads.upload_dashboard_job,
    upserts.key_count_upsert,
    upserts.monthly_summary_refresh,
    upserts.upload_replace_upsert,
    aid_page.count_to_dashboard_job,
    monitoring.performance_report_job,
    live_monitoring.live_performance_stream,
]

by_name = attrgetter("__name__")


@pytest.mark.parametrize("folder", ["odd", "landed"])
@pytest.mark.parametrize("query", SQL, ids=by_name)
def test_result_matches_sql(spark, request, query, folder):
    folder = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, folder), SQL[query], folder)


@pytest.mark.parametrize("query", SIZE_DEPENDENT, ids=by_name)
def test_result_matches_sql_with_large_input_strategy(spark, odd, as_if_huge, query):
    assert_matches_sql(query(spark, odd), SQL[query], odd)


@pytest.mark.parametrize(
    "query", [audits.csv_file_audit, uploads.upload_validation], ids=by_name
)
def test_result_matches_sql_when_text_is_repartitioned(spark, landed, query):
    larger_dataset = str(Path(landed).with_name("sf0.1"))
    assert_matches_sql(query(spark, larger_dataset), SQL[query], larger_dataset)


@pytest.mark.parametrize("query", STEPWISE, ids=by_name)
def test_result_matches_sql_on_empty_tables(spark, empty, query):
    assert_matches_sql(query(spark, empty), SQL[query], empty)
