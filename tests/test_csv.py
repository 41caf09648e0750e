"""Test the CSV expressions exhaustively on short strings against a character-level parser."""

from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wardlens.functions import csv


def parse_csv_record(
    text: str, pos: int, line_terminators: tuple[str, ...]
) -> tuple[list[str], int]:
    """Parse the record starting at `pos` and return its fields and end index."""

    def is_field_end() -> bool:
        return pos == len(text) or text.startswith((",", *line_terminators), pos)

    fields = []
    while True:
        field = ""
        if text.startswith('"', pos):
            segments = []
            while text.startswith('"', pos):
                closing_quote_pos = text.index('"', pos + 1)
                segments.append(text[pos + 1 : closing_quote_pos])
                pos = closing_quote_pos + 1
            field = '"'.join(segments)
            if not is_field_end():
                raise ValueError("Text follows a closing quote")
        while not is_field_end():
            field, pos = field + text[pos], pos + 1
        fields.append(field)
        if not text.startswith(",", pos):
            return fields, pos
        pos += 1


def read_line(text: str) -> list[str] | None:
    try:
        return parse_csv_record(text, 0, ())[0]
    except ValueError:
        return None


def parse_csv_text(text: str) -> list[list[str]] | None:
    text = text.removeprefix(csv.BYTE_ORDER_MARK)
    start = 0
    records = []
    while start < len(text):
        try:
            fields, end = parse_csv_record(text, start, ("\n", "\r\n"))
        except ValueError:
            return None
        if text[start:end].strip(" "):
            records.append(fields)
        start = end + (2 if text.startswith("\r\n", end) else 1)
    return records


def generate_all_strings(spark, alphabet: str, max_length: int):
    texts = [
        "".join(chars)
        for n in range(max_length + 1)
        for chars in product(alphabet, repeat=n)
    ]
    return spark.createDataFrame(pa.table({"text": texts}))


@pytest.mark.parametrize(("alphabet", "longest"), [('a,"', 9), (',"\n\r 😀', 5)])
def test_single_records_match_reference_parser(spark, alphabet, longest):
    is_valid = csv.is_valid_record("text")
    texts_df = generate_all_strings(spark, alphabet, longest).withColumn(
        "end", csv.trim_to_last_fields("text", 2)
    )
    parsed_df = texts_df.select(
        "text",
        F.when(is_valid, csv.split_fields("text")),
        F.when(is_valid, csv.split_fields("`end`")),
    )
    for text, fields, last_fields in parsed_df.collect():
        assert fields == read_line(text), repr(text)
        assert fields is None or last_fields[-2:] == fields[-2:], repr(text)


@pytest.mark.parametrize(
    ("alphabet", "longest"), [('a,"\n', 7), (f'a,"\n\r {csv.BYTE_ORDER_MARK}', 5)]
)
def test_whole_files_match_reference_parser(spark, alphabet, longest):
    records_df = generate_all_strings(spark, alphabet, longest).withColumn(
        "records", csv.split_records("text")
    )
    for text, records, is_valid in records_df.withColumn(
        "valid", csv.all_records_valid("records")
    ).collect():
        assert (list(map(read_line, records)) if is_valid else None) == parse_csv_text(
            text
        ), repr(text)


def test_multi_megabyte_input_does_not_overflow_stack(spark):
    concat_args = """'"', repeat('a""\\n', 500000), '"', repeat(',"b",c"', 200000)"""
    result_df = (
        spark.range(1)
        .selectExpr(f"concat({concat_args}, repeat('\\n', 500000)) AS text")
        .select(F.explode(csv.split_records("text")).alias("record"))
        .select(csv.is_valid_record("record"), F.array_size(csv.split_fields("record")))
    )
    assert result_df.collect() == [(True, 400_001)]
