"""Helpers for building small test input rows and files. All names and values are synthetic."""

import csv
import io
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from wardlens.fields import ADMISSION_FIELDS, ADMISSION_HEADER
from wardlens.sources.tables import Table

HEADER = ",".join(ADMISSION_HEADER.values())
START = datetime(2024, 12, 1, 23, 59)

_DEFAULT_STAY = {
    "patient_name": "Ola Example",
    "age": 40,
    "gender": "Female",
    "blood_type": "A+",
    "medical_condition": "Asthma",
    "date_of_admission": "2024-02-05",
    "doctor": "Kim Sample",
    "hospital": "General",
    "insurance_provider": "Acme Cover",
    "billing_amount": 100.0,
    "room_number": "101",
    "admission_type": "Urgent",
    "discharge_date": "2024-02-07",
    "medication": "Placebo",
    "test_results": "Normal",
    "region": "North",
    "area_type": "Urban",
    "emergency_risk": "Low",
    "insurance_type": "Public",
    "eligible_for_financial_aid": "Yes",
    "income_bracket": "Middle",
}
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def make_stay(**overrides: Any) -> dict[str, Any]:
    """Return the 21 default fields of a hospital stay with any overrides applied."""
    return _DEFAULT_STAY | overrides


def make_csv_record(**overrides: Any) -> str:
    """Build a stay and serialize it as a CSV record."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(
        make_stay(**overrides)[name] for name in ADMISSION_FIELDS
    )
    return buffer.getvalue().removesuffix("\r\n")


def make_ingested_stays(stays: Sequence[Mapping[str, Any]]) -> list[dict[str, Any]]:
    """Add sequential IDs and hourly ingestion timestamps to stays, unless already set."""
    return [
        {
            "admission_id": row_number,
            "received_at": START + timedelta(hours=row_number),
            **fields,
        }
        for row_number, fields in enumerate(stays, 1)
    ]


def make_upload(
    upload_id: int, file_name: str, hour_offset: int, *records: str
) -> tuple:
    """Build an upload row containing the standard CSV header and the given records."""
    return (
        upload_id,
        file_name,
        START + timedelta(hours=hour_offset),
        "\n".join([HEADER, *records, ""]),
    )


def make_key_count_lines(lines_by_run: Mapping[int, Sequence[str]]) -> list[tuple]:
    """Build key-count line rows, numbered sequentially across all runs."""
    lines = [
        (run_id, line)
        for run_id, run_lines in lines_by_run.items()
        for line in run_lines
    ]
    return [
        (n, run_id, f"part-{n % 2}", line) for n, (run_id, line) in enumerate(lines, 1)
    ]


def sample(run_id: int, series: str, elapsed_ms: int, value: float | None) -> tuple:
    return run_id, series, elapsed_ms, START + timedelta(milliseconds=elapsed_ms), value


def write_table(data_dir: Path, table: Table, rows: Sequence[Mapping | tuple]) -> str:
    """Append rows to a table in `data_dir` as a new Parquet file and return the table path."""
    columns = [column.split() for column in table.schema.split(", ")]
    schema = pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in columns)
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    table_path = Path(table.path(str(data_dir)))
    table_path.mkdir(parents=True, exist_ok=True)
    part_path = table_path / f"part-{len(list(table_path.iterdir())):03d}.parquet"
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(row_dicts, schema), table_path / ".landing")
    (table_path / ".landing").rename(part_path)
    return str(table_path)


def write_files(output_dir: Path, contents_by_name: Mapping[str, str]) -> str:
    """Write UTF-8 text files without newline translation and return the output directory."""
    for name, text in contents_by_name.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(text.encode())
    return str(output_dir)
