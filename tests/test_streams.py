"""Streaming tables match the batch result regardless of arrival order or restarts."""

import os
import random
import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.odd_tables import EDGE_CASE_ROWS
from tests.tables import (
    HEADER,
    make_ingested_stays,
    make_csv_record,
    sample,
    make_stay,
    make_upload,
    write_files,
    write_table,
)
from wardlens.plans import counting_sql, hospitals_sql, monitoring_sql
from wardlens.plans.shared_sql import DATED_UPLOAD_RECORDS
from wardlens.sources.tables import ADMISSIONS, METRIC_SAMPLES, UPLOADS
from wardlens.streaming import admissions, admissions_sql, monitoring
from wardlens.streaming.monitoring_sql import HOURLY_RESOURCES, LIVE_PERFORMANCE
from wardlens.streaming.state import ROCKSDB_STATE_STORE_CONFIG, SMALL_STATE_PARTITIONS

SQL = {
    admissions.PatientCounts: counting_sql.PATIENTS_PER_KEY,
    admissions.MonthlyAdmissions: admissions_sql.MONTHLY_ADMISSIONS,
    admissions.InsurerBilling: admissions_sql.INSURER_BILLING,
    admissions.BusiestHospitals: hospitals_sql.HOSPITAL_VOLUME,
    admissions.IngestedUploads: f"FROM {DATED_UPLOAD_RECORDS}",
    monitoring.SeriesReports: monitoring_sql.METRIC_SERIES_REPORT,
    monitoring.LivePerformance: LIVE_PERFORMANCE,
    monitoring.HourlyResources: HOURLY_RESOURCES,
}


def inject_failure_after_publish(table, failing_batch_id: int):
    """Make a table's stream fail after the given batch is published but before it is committed."""
    original_publish = table.publish

    def publish_then_fail(batch_df, batch_id):
        original_publish(batch_df, batch_id)
        if batch_id == failing_batch_id:
            raise InterruptedError

    table.publish = publish_then_fail
    return table


@pytest.mark.parametrize("kind", SQL, ids=lambda kind: kind.__name__)
def test_stream_resumes_without_losing_or_duplicating_rows(spark, tmp_path, kind):
    rows = list(EDGE_CASE_ROWS[kind.source])
    random.Random(1).shuffle(rows)
    folder = str(tmp_path / "live")
    write_table(tmp_path, kind.source, rows[0::3])
    path = write_table(tmp_path, kind.source, rows[1::3])

    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        inject_failure_after_publish(kind(spark, folder), 1).catch_up(
            path, files_per_batch=1
        )
    assert_matches_sql(kind(spark, folder).read(), SQL[kind], tmp_path)

    write_table(tmp_path, kind.source, rows[2::3])
    assert_matches_sql(kind(spark, folder).catch_up(path), SQL[kind], tmp_path)


def test_report_is_readable_while_streaming_and_prunes_old_versions(spark, tmp_path):
    report = monitoring.SeriesReports(spark, str(tmp_path / "live"))
    report.full_every = report.grace_batches = 2
    assert report.read().isEmpty()
    query = report.start(
        write_table(tmp_path, METRIC_SAMPLES, [sample(9, "cpu_percent", 0, 1.0)])
    )
    try:
        for tick in range(4):
            query.processAllAvailable()
            write_table(
                tmp_path, METRIC_SAMPLES, [sample(tick % 3, "cpu_percent", tick, 2.0)]
            )
            query.processAllAvailable()
            assert_matches_sql(
                report.read(), monitoring_sql.METRIC_SERIES_REPORT, tmp_path
            )
    finally:
        query.stop()
    assert [version.number for version in report.versions.versions()] == [2, 3, 4]
    assert all(
        spark.conf.get(name, None) is None for name in ROCKSDB_STATE_STORE_CONFIG
    )
    assert list(tmp_path.glob("live/_checkpoint/state/*/*/*.changelog"))


def test_new_sample_rewrites_only_its_run_without_python_udfs(
    spark, tmp_path, plans_run_by
):
    table = monitoring.LivePerformance(spark, str(tmp_path / "live"))
    run_samples = [
        sample(1, "cpu_percent", tick, 1.0 if tick else 99.0) for tick in range(1000)
    ]
    other_run_samples = [
        sample(run_id, "cpu_percent", 0, 5.0) for run_id in range(2, 9)
    ]
    table.catch_up(
        write_table(tmp_path, METRIC_SAMPLES, run_samples + other_run_samples)
    )

    path = write_table(tmp_path, METRIC_SAMPLES, [sample(1, "cpu_percent", 1000, 1.0)])
    plans = "".join(plans_run_by(lambda: table.catch_up(path)))
    assert "WindowGroupLimit" in plans and not re.search("Python|Pandas|Arrow", plans)
    (row,) = table.versions.current().read("rows").collect()
    assert (row.run_id, row.max_cpu_percent, len(row.retained)) == (1, 1.0, 1000)
    assert_matches_sql(table.read(), LIVE_PERFORMANCE, tmp_path)


def test_append_table_compacts_versions_and_cleans_up_scratch_files(spark, tmp_path):
    def make_table():
        table = admissions.IngestedUploads(spark, str(tmp_path / "live"))
        table.merge_every, table.grace_batches = 3, 1
        return table

    for upload_id in range(14):
        text = '"never closed' if upload_id == 1 else make_csv_record()
        path = write_table(
            tmp_path, UPLOADS, [make_upload(upload_id, "a.csv", 0, text)]
        )
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(scratch_dir.glob("*/*"))
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        inject_failure_after_publish(make_table(), 2).catch_up(path, files_per_batch=1)
    stays_df = make_table().catch_up(path, files_per_batch=1)

    assert sorted(row.upload_id for row in stays_df.collect()) == [0, *range(2, 14)]
    assert [row.upload_id for row in make_table().failed_uploads().collect()] == [1]
    assert [version.number for version in make_table().current_versions()] == [
        13,
        12,
        11,
        8,
    ]
    # A stream only deletes versions it wrote, so those from before the restart remain.
    remaining_versions = [
        version.number for version in make_table().versions.versions()
    ]
    assert remaining_versions == [0, 1, 2, 8, 11, 12, 13]
    assert set(scratch_dir.glob("*/*")) == paths_before


def test_small_state_ignores_session_shuffle_partitions(
    spark, odd, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", 5000)
    admissions.InsurerBilling(spark, str(tmp_path)).catch_up(ADMISSIONS.path(odd))
    assert (
        len(list(tmp_path.glob("_checkpoint/state/0/[0-9]*"))) == SMALL_STATE_PARTITIONS
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"


def test_newly_ranked_hospital_count_includes_earlier_batches(spark, tmp_path):
    table = admissions.BusiestHospitals(spark, str(tmp_path / "live"))
    ranked = [make_stay(hospital=f"Listed {n:02d}") for n in range(15)] * 3
    unranked = [make_stay(hospital="Outsider")] * 2
    df = table.catch_up(
        write_table(tmp_path, ADMISSIONS, make_ingested_stays(ranked + unranked))
    )
    assert "Outsider" not in {row.hospital for row in df.collect()}
    df = table.catch_up(
        write_table(tmp_path, ADMISSIONS, make_ingested_stays(unranked))
    )
    assert_same_rows(
        df, [(1, "Outsider", 4), *((n + 2, f"Listed {n:02d}", 3) for n in range(14))]
    )


def test_malformed_uploads_are_quarantined(spark, odd, tmp_path):
    table = admissions.IngestedUploads(spark, str(tmp_path))
    table.catch_up(UPLOADS.path(odd))
    assert sorted(row.upload_id for row in table.failed_uploads().collect()) == [
        10,
        11,
        12,
        13,
        23,
    ]


def test_ingests_file_with_old_modification_time(spark, tmp_path):
    table = admissions.MonthlyAdmissions(spark, str(tmp_path / "live"))
    table.catch_up(
        write_table(tmp_path, ADMISSIONS, make_ingested_stays([make_stay()]))
    )
    path = write_table(tmp_path, ADMISSIONS, make_ingested_stays([make_stay()]))
    os.utime(f"{path}/part-001.parquet", (0, 1))
    assert_same_rows(table.catch_up(path), [(2024, 2, 2)])


def test_ingests_csv_uploads_incrementally_from_folder(spark, tmp_path):
    table = admissions.IngestedUploads(spark, str(tmp_path / "live"))
    for hospital in ("First", "Second\nWing"):
        text = f"{HEADER}\n{make_csv_record(hospital=hospital)}\n"
        stays_df = table.catch_up(
            write_files(tmp_path / "in", {f"{len(hospital)}/a.csv": text})
        )
    assert_same_rows(stays_df.select("hospital"), [("First",), ("Second\nWing",)])
