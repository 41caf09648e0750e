"""Tests for file readers and atomic output publishing."""

from pathlib import Path
from urllib.parse import unquote

import pytest

from tests.comparing import assert_same_rows
from tests.odd_tables import SPECIAL_CHAR_LABELS, LABELS, BOM
from tests.tables import HEADER, make_csv_record, write_files
from wardlens.settings import WHOLE_FILE_BYTES
from wardlens.sources.admission_files import read_admission_csv
from wardlens.sources.key_count_files import (
    KEY_COUNTS_SCHEMA,
    read_all_key_counts,
    read_key_count_lines,
    read_key_counts,
    write_key_counts,
)
from wardlens.sources.scratch import checkpoint_rows, new_scratch_path
from wardlens.sources.tables import LABEL_PAIRS, InvalidInputError
from wardlens.sources.task_files import create
from wardlens.sources.text_files import read_numbered_lines
from wardlens.sources.versions import VersionedFolder


@pytest.mark.parametrize("whole_up_to", [0, 100, 100_000])
def test_line_numbers_match_for_whole_file_and_split_reads(
    spark, tmp_path, configure, either_size, whole_up_to
):
    configure(WHOLE_FILE_BYTES.name, whole_up_to)
    configure("spark.sql.files.maxPartitionBytes", 700)
    configure("spark.sql.files.openCostInBytes", 0)
    files = {
        "long": [f"line {n}" * (n % 4) for n in range(400)],
        "short": ["a\rb", "", "c"],
    }
    files["blank end"] = ["", "a", ""]
    contents = {
        "long": "\n".join(files["long"]) + "\n",
        "deeper/short": BOM + "\r\n".join(files["short"]),
        "blank end": "\na\n\r\n",
    }
    lines = read_numbered_lines(spark, write_files(tmp_path, contents)).collect()
    assert_same_rows(
        [(Path(unquote(file)).name, line_no, line) for file, line_no, line in lines],
        [
            (name, *numbered_line)
            for name in files
            for numbered_line in enumerate(files[name], 1)
        ],
    )


def test_admission_csv_maps_columns_by_position(spark, tmp_path):
    lines = [
        "Other,Header",
        make_csv_record(hospital='St "A", B\nWing', age="x"),
        make_csv_record(billing_amount="1d") + ",more",
        "Only a name",
    ]
    folder = write_files(tmp_path, {"a.csv": "\n".join(lines), "b.csv": HEADER})
    admissions = read_admission_csv(spark, folder, multi_line=True)
    assert_same_rows(
        admissions.select("hospital", "age", "billing_amount", "income_bracket"),
        [
            ('St "A", B\nWing', None, 100.0, "Middle"),
            ("General", 40, None, "Middle"),
            (None,) * 4,
        ],
    )


def test_admission_csv_supports_backslash_escaped_quotes(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": HEADER + '\n"Ola \\"O\\", Example",40'})
    admissions = read_admission_csv(spark, folder, escape="\\")
    assert_same_rows(
        admissions.select("patient_name", "age"), [('Ola "O", Example', 40)]
    )


@pytest.mark.parametrize(
    "keys", [[*LABELS[2:], *SPECIAL_CHAR_LABELS, "\0", "#", "\\"], [BOM + "first"]]
)
def test_key_counts_round_trip(spark, tmp_path, keys):
    counts = [(key, count) for count, key in enumerate(keys)]
    writable = [(key, count) for key, count in counts if not set(key) & set("\t\r\n")]
    with VersionedFolder(spark, str(tmp_path)).publish() as version:
        write_key_counts(version, spark.createDataFrame(counts, KEY_COUNTS_SCHEMA))
    assert_same_rows(read_key_counts(version), writable)
    assert_same_rows(read_all_key_counts(version), counts)
    lines = read_key_count_lines(spark, str(tmp_path)).select("raw_line")
    assert_same_rows(lines, [(f"{key}\t{count}",) for key, count in writable])


def test_line_ids_are_unique_and_independent_of_location_and_file_layout(
    spark, tmp_path
):
    lines = [f"R{n % 40}_U_Low_Yes\t1\n" for n in range(300)]
    original_path = write_files(tmp_path / "here/run-7", {"part-0": "".join(lines)})
    split_files = {"run-7/a": "".join(lines[:99:-1]), "run-7/b": "".join(lines[:100])}
    original, moved = (
        dict(read_key_count_lines(spark, path).select("line_id", "raw_line").collect())
        for path in (original_path, write_files(tmp_path / "there", split_files))
    )
    assert original == moved and len(original) == 300


def test_schema_check_accepts_partition_columns_and_rejects_missing_columns(
    spark, odd, tmp_path
):
    pairs = LABEL_PAIRS.read(spark, odd)
    path = LABEL_PAIRS.path(str(tmp_path))
    pairs.write.parquet(path, partitionBy="batch_id")
    assert_same_rows(
        LABEL_PAIRS.read_path(spark, path).select(pairs.columns), pairs.collect()
    )
    with pytest.raises(
        InvalidInputError, match="lacks the label_pairs columns batch_id$"
    ):
        LABEL_PAIRS.stream(spark, f"{path}/batch_id=1")


def test_failed_run_preserves_previous_output(spark, tmp_path):
    folder = VersionedFolder(spark, write_files(tmp_path, {"notes.txt": "not ours"}))
    with folder.publish() as first:
        first.write("numbers", spark.range(3))
    before = sorted(tmp_path.rglob("*"))

    with pytest.raises(Exception, match="broken"), folder.publish() as second:
        failing_df = spark.range(1).selectExpr("int(raise_error('broken')) AS id")
        second.write_all({"numbers": spark.range(5), "more": failing_df})
    assert sorted(tmp_path.rglob("*")) == before
    assert folder.current().read("numbers").count() == 3


def test_task_file_writes_are_atomic_and_idempotent(tmp_path):
    path = f"file:{tmp_path}/shard"
    for _ in range(2):
        with create(path) as out:
            out.write(b"whole")
    with pytest.raises(MemoryError), create(path) as out:
        out.write(b"half")
        raise MemoryError
    assert {file.name: file.read_bytes() for file in tmp_path.iterdir()} == {
        "shard": b"whole"
    }


def test_output_is_not_visible_until_committed(spark, tmp_path):
    reader = VersionedFolder(spark, str(tmp_path))
    with VersionedFolder(spark, str(tmp_path)).publish() as version:
        version.write_summary(records=3)
        with pytest.raises(FileNotFoundError):
            reader.current()
    assert reader.current().read_summary() == {"records": 3}


def test_concurrent_publish_rejects_second_commit(spark, tmp_path):
    slow = VersionedFolder(spark, str(tmp_path))
    fast = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileExistsError), slow.publish(label="slow"), fast.publish(
        label="fast"
    ):
        pass
    assert [version.label for version in slow.versions()] == ["fast"]


def test_discard_own_preserves_versions_from_other_runs(spark, tmp_path):
    earlier_run, this_run = (VersionedFolder(spark, str(tmp_path)) for _ in range(2))
    for folder in (earlier_run, this_run, this_run):
        with folder.publish():
            pass
    this_run.discard_own(lambda number: number < 2)
    assert [version.number for version in this_run.versions()] == [0, 2]


def test_intermediate_results_use_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "trial").startswith(f"file:{checkpoint_dir}/")
    before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpoint_rows(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) > before
