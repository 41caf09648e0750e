"""CLI with one subcommand per job, plus ``report`` for reports and ``follow`` for streams."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from wardlens.plans import (
    aid_model,
    aid_page,
    analysis,
    audits,
    counting,
    loading,
    monitoring,
    uploads,
    upserts,
)
from wardlens.sources.tables import InvalidInputError
from wardlens.sources.versions import Version, VersionedFolder
from wardlens.streaming import admissions as live_admissions
from wardlens.streaming import aid as live_aid
from wardlens.streaming import monitoring as live_monitoring


def run_report(
    spark: SparkSession, report: str, data_folder: str, output_folder: str
) -> Version:
    """Publish one report on the landed tables, named like ``hospitals.hospital_volume``."""
    module, _, name = report.rpartition(".")
    report_df = pkgutil.resolve_name(f"wardlens.plans.{module}:{name}")(
        spark, data_folder
    )
    with VersionedFolder(spark, output_folder).publish() as output:
        output.write(name, report_df)
    return output


JOBS = {
    "count": counting.run_patient_count,
    "merge-counts": counting.run_key_count_merge,
    "export-counts": counting.run_key_count_export,
    "load": loading.run_admission_load,
    "load-to-report": loading.run_load_to_report,
    "calendar": loading.run_calendar_table,
    "audit": audits.run_file_audit,
    "analyse": analysis.run_admission_analysis,
    "analyse-table": analysis.run_table_analysis,
    "load-uploads": uploads.run_upload_load,
    "analyse-uploads": uploads.run_upload_analysis,
    "upload-dashboard": uploads.run_upload_dashboard,
    "deliver-counts": upserts.run_key_count_delivery,
    "refresh-summary": upserts.run_summary_refresh,
    "apply-uploads": upserts.run_upload_batch,
    "compact-uploads": upserts.run_upload_compaction,
    "aid-dashboard": aid_page.run_aid_dashboard,
    "count-to-dashboard": aid_page.run_count_to_dashboard,
    "evaluate-noise": aid_page.run_noisy_evaluation,
    "train": aid_model.run_aid_forest,
    "train-stays": aid_model.run_stay_forest,
    "evaluate": aid_model.run_forest_evaluation,
    "rules": aid_model.run_forest_rules,
    "model-dashboard": aid_model.run_model_dashboard,
    "retain": monitoring.run_retention,
    "performance": monitoring.run_performance_report,
    "report": run_report,
}
LIVE_TABLES = {
    "patient-counts": live_admissions.PatientCounts,
    "monthly-admissions": live_admissions.MonthlyAdmissions,
    "insurer-billing": live_admissions.InsurerBilling,
    "busiest-hospitals": live_admissions.BusiestHospitals,
    "uploads": live_admissions.IngestedUploads,
    "series-reports": live_monitoring.SeriesReports,
    "live-performance": live_monitoring.LivePerformance,
    "hourly-resources": live_monitoring.HourlyResources,
    "aid-scores": live_aid.DailyAidScores,
    "pending-aid": live_aid.PendingAidPredictions,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command on a session configured by ``spark-submit`` or Spark's defaults."""
    parser = _parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    builder = SparkSession.builder
    if not options.pop("spark_ui"):
        builder = builder.config("spark.ui.enabled", "false")
    try:
        output = command(builder.getOrCreate(), **options)
    except (FileNotFoundError, FileExistsError, InvalidInputError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if output:
        print(f"published: {output.folder}")
        for key, value in output.read_summary().items():
            print(f"{key}: {value}")


def _run_stream(
    spark: SparkSession, table: str, input_path: str, table_folder: str, once: bool
) -> None:
    live_table = LIVE_TABLES[table](spark, table_folder)
    if once:
        live_table.catch_up(input_path)
    else:
        live_table.start(input_path).awaitTermination()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wardlens", description="Hospital admission analytics."
    )
    parser.add_argument(
        "--spark-ui", action="store_true", help="let Spark serve its web page"
    )
    commands = parser.add_subparsers(metavar="command", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_arguments(
            commands.add_parser(name, help=summary, description=description), job
        )

    follow_parser = commands.add_parser(
        "follow", help="Keep a live table current as files land."
    )
    follow_parser.set_defaults(command=_run_stream)
    follow_parser.add_argument("table", choices=LIVE_TABLES)
    follow_parser.add_argument("input_path")
    follow_parser.add_argument("table_folder")
    follow_parser.add_argument(
        "--once", action="store_true", help="stop after what has landed so far"
    )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a job's required parameters as positional arguments and the rest as options."""
    parser.set_defaults(command=job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        name, default = parameter.name, parameter.default
        if default is parameter.empty:
            parser.add_argument(
                name, nargs=None if parameter.annotation is str else "+"
            )
        elif isinstance(default, bool):
            parser.add_argument(f"--{name}", action="store_true")
        else:
            parser.add_argument(
                f"--{name.replace('_', '-')}", type=type(default), default=default
            )
