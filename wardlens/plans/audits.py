"""Data quality audits for silent data loss from permissive parsing and composite string keys."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.fields import ADMISSION_FIELDS, GROUP_FIELDS, NUMERIC_FIELDS
from wardlens.functions import csv
from wardlens.functions.keys import SEPARATOR, composite_key, split_key
from wardlens.functions.labels import is_yes_or_no
from wardlens.functions.values import decimal_number, is_finite, real_day, whole_number
from wardlens.operators.aggregates import count_by
from wardlens.operators.columns import with_pushdown_barrier
from wardlens.sources.admission_files import (
    FIELD_POSITIONS,
    KEY_POSITIONS,
    LINE_KEY,
    MIN_KEY_FIELDS,
    read_admission_lines,
    parse_valid_lines,
    split_data_lines,
)
from wardlens.sources.scratch import new_scratch_path
from wardlens.sources.tables import ADMISSION_LINES, ADMISSIONS
from wardlens.sources.versions import Version, VersionedFolder

FAULTY_LINES = "faulty_lines"
FILE_AUDIT = "files"

_STRUCTURE_ERRORS = ("blank", "invalid", "narrow", "short", "wide")
# Maps each value error to the field to validate and its parser.
_VALUE_CHECKS = {
    "bad_age": ("age", whole_number),
    "bad_date": ("date_of_admission", real_day),
    "bad_bill": ("billing_amount", decimal_number),
}


def faulty_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines that fail validation, with an array of failure ``reasons``.

    A line has either one structural error or, if it has all 21 fields, up to three value errors.
    """
    field_count = F.array_size("fields")
    expected_count = len(ADMISSION_FIELDS)
    structure_error = (
        F.when(csv.is_blank("raw_line"), "blank")
        .when(F.isnull("fields"), "invalid")
        .when(field_count < MIN_KEY_FIELDS, "narrow")
        .when(field_count < expected_count, "short")
        .when(field_count > expected_count, "wide")
    )
    raw_values = {
        field: F.when(
            field_count == expected_count,
            csv.non_empty_field("fields", FIELD_POSITIONS[field]),
        )
        for field, _ in _VALUE_CHECKS.values()
    }
    value_errors = [
        F.when(F.isnotnull(field) & parse(field).isNull(), error)
        for error, (field, parse) in _VALUE_CHECKS.items()
    ]
    parsed = split_data_lines(lines).withColumns(raw_values)
    validated = with_pushdown_barrier(
        parsed, "faults", F.concat_ws(",", structure_error, *value_errors)
    )
    return validated.filter("faults != ''").selectExpr(
        *LINE_KEY, "split(faults, ',') AS reasons", "raw_line"
    )


def audit_files(lines: DataFrame, faulty_lines: DataFrame) -> DataFrame:
    """Count each file's data lines by structure, and its invalid values, without reparsing."""
    categorized = lines.selectExpr(
        "file_id", "if(line_no = 1, 'header', 'data') AS kind"
    ).unionByName(faulty_lines.selectExpr("file_id", "explode(reasons) AS kind"))
    columns = {kind: f"{kind}_lines" for kind in ("data", *_STRUCTURE_ERRORS)}
    columns |= {kind: f"{kind}s" for kind in _VALUE_CHECKS}
    counts = [
        F.expr(f"count_if(kind = '{kind}') AS {name}") for kind, name in columns.items()
    ]
    malformed_count = " + ".join(columns[kind] for kind in _STRUCTURE_ERRORS)
    return (
        categorized.groupBy("file_id")
        .agg(*counts)
        .selectExpr(
            "file_id",
            *(
                columns[kind]
                for kind in ("data", "blank", "invalid", "narrow", "short")
            ),
            f"data_lines - ({malformed_count}) AS full_lines",
            *(columns[kind] for kind in ("wide", *_VALUE_CHECKS)),
        )
    )


def run_file_audit(spark: SparkSession, input_path: str, output_folder: str) -> Version:
    """Audit raw admission files and publish the ``faulty_lines`` and ``files`` tables."""
    lines = read_admission_lines(spark, input_path)
    with VersionedFolder(spark, output_folder).publish() as output:
        output.write(FAULTY_LINES, faulty_lines(lines))
        output.write(FILE_AUDIT, audit_files(lines, output.read(FAULTY_LINES)))
    return output


def csv_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the file audit and return line and error counts for each admission file."""
    folder = new_scratch_path(spark, "file-audit")
    return run_file_audit(spark, ADMISSION_LINES.path(sf_dir), folder).read(FILE_AUDIT)


def reader_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return region and risk groups whose counts differ between the analysis and counting jobs.

    The analysis indexes fields from the start of a record and the counting job from the end, so
    they read different fields whenever a record does not have exactly 21.
    """
    group_keys = ("region", "emergency_risk")

    def build_key_struct(positions: Mapping[str, int], reader: Column) -> Column:
        keys = [
            csv.non_empty_field("fields", positions[key]).alias(key)
            for key in group_keys
        ]
        return F.struct(*keys, reader.alias("reader"))

    has_key_fields = F.array_size("fields") >= MIN_KEY_FIELDS
    key_structs = F.array(
        build_key_struct(FIELD_POSITIONS, F.lit("analysis")),
        build_key_struct(KEY_POSITIONS, F.when(has_key_fields, "counting")),
    )
    return (
        parse_valid_lines(ADMISSION_LINES.read(spark, sf_dir))
        .select(F.inline(key_structs))
        .groupBy(*group_keys)
        .agg(
            F.expr("count_if(reader = 'analysis') AS by_position"),
            F.expr("count_if(reader = 'counting') AS from_end"),
        )
        .selectExpr("*", "from_end - by_position AS difference")
        .filter("difference != 0")
    )


def ambiguous_key_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find patient groups whose composite key is ambiguous because a value contains the separator.

    A group is ``lost`` if its aid status is Yes or No but the value the aid page parses is neither.
    Only ambiguous keys can collide, and the number of groups per key is bounded by the number of
    ways to split that key into four parts.
    """
    has_separator = " OR ".join(
        f"contains({name}, '{SEPARATOR}')" for name in GROUP_FIELDS
    )
    ambiguous_rows = (
        ADMISSIONS.read(spark, sf_dir).filter(has_separator).fillna("", GROUP_FIELDS)
    )
    return (
        count_by(ambiguous_rows, GROUP_FIELDS)
        .withColumn("composite_key", composite_key(GROUP_FIELDS))
        .withColumn(
            "aid_as_read", F.get(split_key("composite_key"), len(GROUP_FIELDS) - 1)
        )
        .withColumn(
            "lost",
            is_yes_or_no("eligible_for_financial_aid") & ~is_yes_or_no("aid_as_read"),
        )
        .withColumn(
            "groups_sharing_key", F.count("*").over(Window.partitionBy("composite_key"))
        )
    )


def admission_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the records and each field's null, empty and invalid values in a single scan."""
    invalid_conditions = {
        "date_of_admission": F.expr("date_of_admission != ''")
        & real_day("date_of_admission").isNull(),
        "billing_amount": ~is_finite("billing_amount"),
    }
    profiles = []
    for name, position in FIELD_POSITIONS.items():
        empty_count = "0L" if name in NUMERIC_FIELDS else f"count_if({name} = '')"
        invalid_count = f"count_if(bad_{name})" if name in invalid_conditions else "0L"
        profiles.append(
            f"'{name}', {position}, count(*), count(*) - count({name}), {empty_count}, {invalid_count}"
        )
    columns = "column_name, field_no, records, null_values, empty_values, bad_values"
    return (
        ADMISSIONS.read(spark, sf_dir)
        .withColumns(
            {f"bad_{name}": condition for name, condition in invalid_conditions.items()}
        )
        .selectExpr(f"stack({len(profiles)}, {', '.join(profiles)}) AS ({columns})")
    )
