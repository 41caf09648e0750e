"""Integration tests for batch jobs on real files, covering secondary outputs and reruns."""

import os
import re
from pathlib import Path

import pytest

from tests.comparing import assert_same_rows, fetch_sql_rows
from tests.tables import HEADER, make_csv_record, write_files
from wardlens.cli import JOBS, main
from wardlens.plans import (
    aid_page,
    analysis,
    audits,
    billing,
    counting,
    hospitals,
    loading,
    monitoring,
    uploads,
    upserts,
)
from wardlens.plans.uploads_sql import RESULTS_PER_UPLOAD
from wardlens.sources.tables import ADMISSIONS, METRIC_SAMPLES, UPLOADS
from wardlens.sources.versions import Version, VersionedFolder


@pytest.fixture
def csv_files(tmp_path) -> str:
    """Write two synthetic admission CSVs; the second has malformed, shifted and invalid rows."""
    south = make_csv_record(
        region="South", area_type="Rural", eligible_for_financial_aid="No", age="x"
    )
    dirty_lines = [HEADER, south, '"broken', "stray," + make_csv_record(), "", "a,b"]
    contents = {
        "a.csv": "\r\n".join([HEADER, make_csv_record(), make_csv_record(), ""]),
        "b.csv": "\n".join(dirty_lines),
    }
    return write_files(tmp_path / "csv", contents)


@pytest.fixture
def count_files(tmp_path) -> str:
    """Write synthetic output for two count runs, one of them split across two part files."""
    contents = {
        "run-1/part-00000": "N_U_Low_Yes\t5\nN_U_Low_No\t3\nN_U_Low_Pending\t9\n",
        "run-1/part-00001": "S_U_Low_Yes\t2\nS_U_Low_No\tx\n",
        "run-2/part-00000": "N_U_Low_Yes\t999999999999\n",
    }
    return write_files(tmp_path / "runs", contents)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


def read_published_lines(version: Version) -> list[str]:
    files = Path(version.path("counts")).glob("part-*")
    return sorted(line for file in files for line in file.read_text().splitlines())


def test_patient_count_is_idempotent(spark, csv_files, out):
    counting.run_patient_count(spark, csv_files, out)
    counting.run_patient_count(spark, csv_files, out)
    current = VersionedFolder(spark, out).current()
    assert read_published_lines(current) == [
        "North_Urban_Low_Yes\t3",
        "South_Rural_Low_No\t1",
    ]


def test_merge_can_read_its_own_output(spark, count_files, out):
    runs = [f"{count_files}/run-1", f"{count_files}/run-2"]
    merged = counting.run_key_count_merge(spark, runs, out)
    assert read_published_lines(merged) == [
        "N_U_Low_No\t3",
        "N_U_Low_Pending\t9",
        "N_U_Low_Yes\t5",
        "N_U_Low_Yes\t999999999999",
        "S_U_Low_Yes\t2",
    ]
    assert_same_rows(
        merged.read("unusable_lines").select("raw_line"), [("S_U_Low_No\tx",)]
    )
    remerged = counting.run_key_count_merge(spark, [merged.folder], out)
    assert read_published_lines(remerged) == read_published_lines(merged)
    assert remerged.read("unusable_lines").isEmpty()


def test_parent_folder_merge_reads_only_current_version_per_site(
    spark, csv_files, tmp_path, out
):
    sites = tmp_path / "sites"
    files_with_tab = write_files(
        tmp_path / "tabbed",
        {"a.csv": "\n".join([HEADER, make_csv_record(region="\t")])},
    )
    for site, files in (
        ("a", csv_files),
        ("a", csv_files),
        ("b/c", csv_files),
        ("d", csv_files),
    ):
        counting.run_patient_count(spark, files, str(sites / site))
    counting.run_patient_count(spark, files_with_tab, str(sites / "d"))
    write_files(sites, {"by hand/part-0": "North_Urban_Low_Yes\t100\n"})
    merged = counting.run_key_count_merge(spark, [str(sites)], out)
    assert read_published_lines(merged) == [
        "North_Urban_Low_Yes\t106",
        "South_Rural_Low_No\t2",
    ]
    assert merged.read("unusable_lines").isEmpty()


def test_export_overwrite_requires_replace_flag(spark, odd, out):
    first = counting.run_key_count_export(spark, ADMISSIONS.path(odd), out)
    with pytest.raises(FileExistsError):
        counting.run_key_count_export(spark, ADMISSIONS.path(odd), out)
    second = counting.run_key_count_export(
        spark, ADMISSIONS.path(odd), out, replace=True
    )
    assert read_published_lines(second) == read_published_lines(first)
    written = sum(
        int(line.rpartition("\t")[2]) for line in read_published_lines(second)
    )
    quarantined = sum(
        row.total_patients for row in second.read("unwritable_keys").collect()
    )
    assert (quarantined, written + quarantined) == (
        3,
        ADMISSIONS.read(spark, odd).count(),
    )


def test_load_reports_record_count_and_quarantines_invalid_lines(spark, csv_files, out):
    output = loading.run_admission_load(spark, csv_files, out)
    assert output.read_summary() == {"records": 5}
    assert_same_rows(
        output.read("invalid_lines"), [(f"file:{csv_files}/b.csv", 3, '"broken')]
    )


def test_reports_and_refreshes_run_on_loaded_table(spark, csv_files, out):
    os.utime(f"{csv_files}/a.csv", (86_400, 86_400))
    first, second = (
        loading.run_admission_load(spark, csv_files, out) for _ in range(2)
    )
    assert_same_rows(first.read("admissions"), second.read("admissions").collect())
    ids = [row.admission_id for row in ADMISSIONS.read(spark, out).collect()]
    assert len(set(ids)) == len(ids) == 5 and None not in ids

    top_hospitals = [(1, "General", 3), (2, "Kim Sample", 1), (3, None, 1)]
    assert_same_rows(hospitals.hospital_volume(spark, out), top_hospitals)
    assert_same_rows(
        billing.billing_box_stats(spark, out), [("General", 3, *[100.0] * 5, 0)]
    )
    for cutoff, patients in (
        ("1970-01-01T23:59:59", None),
        ("1970-01-02", 2),
        ("9999-01-01", 5),
    ):
        summary = upserts.run_summary_refresh(
            spark, out, f"{out}/summary", cutoff
        ).read("summary")
        assert summary.groupBy().sum("patients").first()[0] == patients


@pytest.mark.parametrize("command", ["analyse-table", "train-stays", "refresh-summary"])
def test_missing_column_fails_before_writing_output(
    spark, odd, tmp_path, out, capsys, command
):
    table_path = str(tmp_path / "admissions.parquet")
    ADMISSIONS.read(spark, odd).drop("admission_id", "received_at").write.parquet(
        table_path
    )
    with pytest.raises(SystemExit, match="1"):
        main(
            [command, table_path, out, *["2030-01-01"] * (command == "refresh-summary")]
        )
    assert (
        "lacks the admissions columns admission_id, received_at"
        in capsys.readouterr().err
    )
    assert not Path(out).exists()


def test_read_month_prunes_partitions(spark, odd, out):
    output = loading.run_calendar_table(spark, ADMISSIONS.path(odd), out)
    # Corrupt another month's files so the read fails unless that partition is pruned.
    for file in Path(output.path("admissions")).glob("*=2024/*=2/*.parquet"):
        file.write_text("no longer Parquet")
    november = loading.read_month(spark, out, 2024, 11)
    assert set(november.columns) > set(ADMISSIONS.read(spark, odd).columns)
    assert [row.date_of_admission for row in november.collect()] == ["2024-11-30"]
    assert loading.read_month(spark, out, None, None).count() == 10


def test_audit_reports_each_faulty_line(spark, csv_files, out):
    faulty_lines = audits.run_file_audit(spark, csv_files, out).read("faulty_lines")
    assert_same_rows(
        faulty_lines.select("line_no", "reasons"),
        [
            (2, ["bad_age"]),
            (3, ["invalid"]),
            (4, ["wide"]),
            (5, ["blank"]),
            (6, ["narrow"]),
        ],
    )


def test_analysis_publishes_results_and_heat_maps(spark, csv_files, out):
    output = analysis.run_admission_analysis(spark, csv_files, out)
    assert re.fullmatch(r"\d{8}T\d{6}Z", output.label)
    assert output.read_summary() == {"records": 5}
    tables = {path.name for path in Path(output.folder).iterdir() if path.is_dir()}
    assert tables == {*analysis.ANALYSES, "heat_map_cells"}
    assert_same_rows(
        output.read("avg_billing_by_insurance").drop("patients", "avg_billing"),
        [("Acme Cover", 1, "$100"), ("General", 2, None), (None, 3, None)],
    )
    cells = output.read("heat_map_cells")
    assert {row.analysis for row in cells.collect()} == set(analysis.COUNT_ANALYSES)
    assert_same_rows(
        cells.filter("analysis = 'temporal_analysis'").drop("analysis"),
        [
            (None, None, 1, 1, 2),
            (None, "2024", 1, 2, 0),
            ("2", None, 2, 1, 0),
            ("2", "2024", 2, 2, 3),
        ],
    )


def test_read_upload_results_filters_by_upload_id(spark, odd, out):
    output = uploads.run_upload_analysis(spark, UPLOADS.path(odd), out)
    failed = output.read("outcomes").filter("NOT succeeded").select("upload_id")
    assert_same_rows(failed, [(10,), (11,), (12,), (13,), (23,)])
    results = uploads.read_upload_results(spark, out, 21).drop("volume_rank")
    assert_same_rows(
        results,
        fetch_sql_rows(f"FROM ({RESULTS_PER_UPLOAD}) WHERE upload_id = 21", odd),
    )


def test_upload_analysis_accepts_csv_folder(spark, csv_files, out):
    outcomes = uploads.run_upload_analysis(spark, csv_files, out).read("outcomes")
    assert_same_rows(
        outcomes.select("file_name", "succeeded"), [("a.csv", True), ("b.csv", False)]
    )


def test_upload_dashboard_handles_edge_case_files(spark, tmp_path, out):
    south = {"region": "South", "area_type": "Rural"}
    high_billing_record = make_csv_record(
        **south, insurance_provider="Zed", billing_amount=1234.5
    )
    contents = {
        "_jan.csv": "\n".join(
            [
                HEADER,
                make_csv_record(),
                make_csv_record() + ",extra",
                high_billing_record,
            ]
        ),
        "_old/feb.csv": HEADER,
        "nothing 100%.csv": "",
        ".broken.CSV": '"never closed',
    }
    markers = dict.fromkeys(
        ["_SUCCESS", "._jan.csv", ".DS_Store", "_temporary/0/part.csv"], ""
    )
    output = uploads.run_upload_dashboard(
        spark, write_files(tmp_path / "in", contents | markers), out
    )
    statuses = output.read("outcomes").join(output.read("validation"), "upload_id")
    assert_same_rows(
        statuses.select(
            "file_name", "succeeded", "status", "records", "ragged_records"
        ),
        [
            ("_jan.csv", True, "ok", 3, 1),
            ("feb.csv", True, "header_only", 0, 0),
            ("nothing 100%.csv", True, "empty", 0, 0),
            (".broken.CSV", False, "unreadable", None, None),
        ],
    )

    january_upload_id = statuses.filter("status = 'ok'").first().upload_id
    results, cells, preview = (
        uploads.read_upload_results(spark, out, january_upload_id, table)
        for table in ("results", "heat_map_cells", "preview")
    )
    assert_same_rows(
        results.select("billing_rank", "key_1", "billing_label").dropna(),
        [(1, "Zed", "$1,234"), (2, "Acme Cover", "$100")],
    )
    top_hospitals = results.select("volume_rank", "key_1", "patients").dropna()
    assert_same_rows(top_hospitals, [(1, "General", 3)])
    regional = cells.filter("analysis = 'regional_distribution'")
    assert_same_rows(
        regional.select("row_label", "col_no", "patients"),
        [("North", 1, 0), ("North", 2, 2), ("South", 1, 1), ("South", 2, 0)],
    )
    assert preview.count() == results.count() == 10


def test_aid_dashboard_ranks_across_all_part_files_of_run(spark, count_files, out):
    output = aid_page.run_aid_dashboard(spark, f"{count_files}/run-1", out, entries=3)
    top_groups = output.read("top_groups")
    assert_same_rows(
        top_groups.select("key_rank", "region", "total_patients", "cumulative_pct"),
        [(1, "N", 5.0, 50.0), (2, "N", 3.0, 80.0), (3, "S", 2.0, 100.0)],
    )
    assert {row.prediction_source for row in top_groups.collect()} == {
        aid_page.SIMULATED
    }
    assert_same_rows(
        output.read("region_totals"), [("run-1", "N", 2, 8.0), ("run-1", "S", 1, 2.0)]
    )


def test_noisy_evaluation_tables_are_consistent(spark, count_files, out):
    output = aid_page.run_noisy_evaluation(spark, count_files, out)
    scores = output.read("scores").collect()
    assert len(scores) == 2
    assert_same_rows(
        output.read("confusion_matrix"),
        [(run.count_run_id, "No", run.tn, run.fp, aid_page.SIMULATED) for run in scores]
        + [
            (run.count_run_id, "Yes", run.fn, run.tp, aid_page.SIMULATED)
            for run in scores
        ],
    )
    accuracies = output.read("classification_report").filter("report_row = 'accuracy'")
    assert_same_rows(
        accuracies.select("count_run_id", "f1_score"),
        [(run.count_run_id, run.accuracy) for run in scores],
    )


def test_restart_recomputes_counts_only_if_input_changed(spark, csv_files, out):
    # Simulate the partial staging output left by a killed run.
    write_files(
        Path(out), {"key_counts/_staging-0/counts/part-0": "Half_Done_Low_Yes\t99\n"}
    )
    counts_folder = VersionedFolder(spark, f"{out}/key_counts")
    with pytest.raises(ValueError):
        aid_page.run_count_to_dashboard(spark, csv_files, out, entries=0)
    top_groups = aid_page.run_count_to_dashboard(spark, csv_files, out, entries=1).read(
        "top_groups"
    )
    assert_same_rows(top_groups, [(1, "North", "Urban", "Low", "Yes", 3, 100.0)])
    assert len(counts_folder.versions()) == 1

    write_files(Path(csv_files), {"c.csv": f"{HEADER}\n{make_csv_record()}"})
    top_groups = aid_page.run_count_to_dashboard(spark, csv_files, out, entries=1).read(
        "top_groups"
    )
    assert (top_groups.first().total_patients, len(counts_folder.versions())) == (4, 2)


def test_performance_report_uses_only_retained_samples(spark, odd, out):
    output = monitoring.run_performance_report(spark, METRIC_SAMPLES.path(odd), out)
    long_run_filter = "run_id = 1"
    kpis = (
        output.read("key_figures").filter(long_run_filter).orderBy("kpi_no").collect()
    )
    assert [row.kpi_text for row in kpis] == [
        "600.0",
        "9.0",
        "4.5",
        "0.0",
        "3.90",
        "0.00",
    ]
    bins = output.read("cpu_histogram").filter(long_run_filter).collect()
    assert (len(bins), sum(row.samples for row in bins)) == (20, 1000)
    assert max(row.upper_edge for row in bins) == 9.0
    assert output.read("series").filter(long_run_filter).count() == 1000
    intensities = [
        row.intensity
        for row in output.read("intensity").filter(long_run_filter).collect()
    ]
    assert (len(intensities), min(intensities), max(intensities)) == (
        1000,
        0,
        pytest.approx(1),
    )


@pytest.mark.parametrize(
    "command", ["count", "load", "analyse", "train", "performance"]
)
def test_missing_input_fails_before_writing_output(
    spark, tmp_path, out, capsys, command
):
    with pytest.raises(SystemExit, match="1"):
        main([command, str(tmp_path / "missing"), out])
    assert "Input not found" in capsys.readouterr().err
    assert not Path(out).exists()


def test_cli_runs_batch_and_streaming_jobs(spark, odd, csv_files, out, capsys):
    main(["load", csv_files, f"{out}/loaded"])
    assert "records: 5" in capsys.readouterr().out
    main(["retain", METRIC_SAMPLES.path(odd), f"{out}/retained", "--keep", "1"])
    retained = (
        VersionedFolder(spark, f"{out}/retained").current().read("retained_samples")
    )
    assert {row.recency for row in retained.collect()} == {1}
    main(["report", "hospitals.hospital_volume", odd, f"{out}/top"])
    assert (
        VersionedFolder(spark, f"{out}/top").current().read("hospital_volume").count()
        == 15
    )
    main(["follow", "insurer-billing", ADMISSIONS.path(odd), f"{out}/live", "--once"])
    assert not VersionedFolder(spark, f"{out}/live").current().read("rows").isEmpty()


@pytest.mark.parametrize("command", [[], *([name] for name in JOBS)], ids=str)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([*command, "--help"])
    assert "usage: wardlens" in capsys.readouterr().out
