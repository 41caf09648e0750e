"""RFC 4180 CSV parsing with native Spark SQL expressions.

Spark's CSV reader can neither report a record's field count nor reject malformed quoting, and the
admission jobs need both. A field that starts with a quote is quoted; any other quote is a literal.
Quoting is invalid if a quoted field is never closed or text follows its closing quote.

No quantifier in the patterns can backtrack, so matching takes linear time and constant stack space
even on multi-megabyte inputs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_UP_TO_QUOTE = r'(?>[^"]*)'
_UP_TO_COMMA = r"(?>[^,]*)"
_QUOTED = rf'"{_UP_TO_QUOTE}(?:""{_UP_TO_QUOTE})*+"'

# When parsing a single record, CR and LF are literal characters.
_QUOTED_FIELD = rf"(?<![^,]){_QUOTED}(?![^,])"
_VALID_RECORD = rf'\A{_UP_TO_QUOTE}(?:(?:{_QUOTED_FIELD}|(?<=[^,])"){_UP_TO_QUOTE})*+\z'
_NEXT_FIELD = rf"\G({_QUOTED}|{_UP_TO_COMMA}),"
_NEXT_CONTENT = rf'\G"?+((?<="){_UP_TO_QUOTE}|{_UP_TO_COMMA})"?+,'

# When parsing a whole file, LF and CRLF terminate a record unless they are quoted.
_UNQUOTED_TEXT = r'(?>[^"\r\n]*)'
_SPECIAL_TOKEN = rf'(?<![^,\n]){_QUOTED}(?=,|\r?\n|\z)|(?<=[^,\n])"|\r(?!\n)'
_RECORD = rf"({_UNQUOTED_TEXT}(?:(?:{_SPECIAL_TOKEN}){_UNQUOTED_TEXT})*+)(?:\r?\n|\z)"
_BLANK_LINES = r"(?: *+\r?\n)*+(?! *+\z)"
_NEXT_RECORD = rf"\G{_BLANK_LINES}(?:{_RECORD}|(?s:.*))"
_NEXT_LINE = r"(?!\z)([^\n]*)\n?"


def is_blank(line: str) -> Column:
    """Return whether a line is empty or contains only spaces."""
    return F.expr(f"ltrim({line}) = ''")


def is_valid_record(record: str) -> Column:
    """Return whether a single record has valid quoting."""
    return F.expr(f"NOT contains({record}, '\"') OR {record} RLIKE r'{_VALID_RECORD}'")


def split_lines(text: str) -> Column:
    """Split a file into physical lines, ignoring quoting and dropping the BOM and LFs."""
    return F.expr(f"regexp_extract_all({_strip_bom_sql(text)}, r'{_NEXT_LINE}', 1)")


def split_records(text: str) -> Column:
    """Split a file into records, dropping the BOM, line terminators and blank lines.

    A record with invalid quoting and all text after it are returned as a single empty string.
    """
    return F.expr(f"regexp_extract_all({_strip_bom_sql(text)}, r'{_NEXT_RECORD}', 1)")


def all_records_valid(records: Column | str) -> Column:
    """Return whether a file has valid quoting, given its ``split_records`` output."""
    return ~F.array_contains(records, "")


def split_fields(record: str) -> Column:
    """Split a valid record into unquoted fields, with fast paths for simpler quoting."""
    terminated = f"concat({record}, ',')"
    unquoted = """replace(substring(field, 2, length(field) - 2), '""', '"')"""
    return F.expr(f"""CASE
            WHEN NOT contains({record}, '"') THEN split({record}, ',')
            WHEN NOT contains({record}, '""')
                THEN regexp_extract_all({terminated}, r'{_NEXT_CONTENT}', 1)
            ELSE transform(regexp_extract_all({terminated}, r'{_NEXT_FIELD}', 1),
                           field -> if(startswith(field, '"'), {unquoted}, field))
        END""")


def trim_to_last_fields(record: str, num_fields: int) -> Column:
    """Trim a valid record to its last ``num_fields`` fields, unless they contain a quote.

    A comma is only guaranteed to be a delimiter if no quote appears after it.
    """
    suffix = f"substring_index({record}, ',', {-num_fields})"
    return F.expr(f"if(contains({suffix}, '\"'), {record}, {suffix})")


def field(fields: str, position: int) -> Column:
    """Return the field at a 1-based position (from the end if negative), or null if missing."""
    return F.expr(_field_at_sql(fields, position))


def non_empty_field(fields: str, position: int) -> Column:
    """Like ``field``, but also return null for an empty field, quoted or not."""
    field_sql = _field_at_sql(fields, position)
    return F.expr(f"if({field_sql} = '', NULL, {field_sql})")


def _field_at_sql(fields: str, position: int) -> str:
    index = position - 1 if position > 0 else f"array_size({fields}) - {-position}"
    return f"get({fields}, {index})"


def _strip_bom_sql(text: str) -> str:
    return f"if(startswith({text}, '{BYTE_ORDER_MARK}'), substring({text}, 2), {text})"
