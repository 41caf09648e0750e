"""Shared DuckDB SQL expressions and base queries over the landed tables."""

from wardlens.fields import ADMISSION_FIELDS


def parse_date_sql(text: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    is_well_formed = f"regexp_full_match({text}, '{pattern}') AND {text} >= '0001'"
    return f"CASE WHEN {is_well_formed} THEN try_cast({text} AS DATE) END"


def whole_number(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS INT) END"


def decimal_number(text: str) -> str:
    pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {finite_or_null_sql(cast_expr)} END"


def finite_or_null_sql(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0), 0)"


def _split_fields_sql(record: str) -> str:
    raw_fields = f"regexp_extract_all({record} || ',', '({_FIELD_PATTERN}),', 1)"
    return f"""[if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f) FOR f IN {raw_fields}]"""


_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",][^,]*|'
_FILE_FIELD_PATTERN = r'"(?:[^"]|"")*"|[^",\n][^,\n]*|'
_FILE_RECORD_PATTERN = f"(?:{_FILE_FIELD_PATTERN})(?:,(?:{_FILE_FIELD_PATTERN}))*"
_FIELD_PARSERS = {"age": whole_number, "billing_amount": decimal_number}
_TYPED_FIELDS = ", ".join(
    _FIELD_PARSERS.get(name, str)(f"nullif(fields[{position}], '')") + f" AS {name}"
    for position, name in enumerate(ADMISSION_FIELDS, 1)
)
_CALENDAR_COLUMNS = f"""
    {parse_date_sql("date_of_admission")} AS admission_date,
    year(admission_date)::INT AS admission_year, month(admission_date)::INT AS admission_month"""

DATED_ADMISSIONS = f"(SELECT *, {_CALENDAR_COLUMNS} FROM admissions)"

DATA_LINES = f"""(
    SELECT file_id, line_no, regexp_full_match(raw_line, ' *') AS blank,
           regexp_full_match(raw_line, '(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*') AS valid,
           {_split_fields_sql("raw_line")} AS fields
    FROM admission_lines WHERE line_no != 1)"""

VALID_LINES = f"(FROM {DATA_LINES} WHERE valid AND NOT blank)"

LINE_RECORDS = f"""(
    SELECT *, {_CALENDAR_COLUMNS} FROM (SELECT file_id, line_no, {_TYPED_FIELDS} FROM {VALID_LINES}))"""

SPLIT_UPLOADS = rf"""(
    SELECT upload_id, file_name, uploaded_at,
           regexp_full_match(content, '{_FILE_RECORD_PATTERN}(?:\r?\n{_FILE_RECORD_PATTERN})*') AS readable,
           [regexp_replace(r, '\r?\n$', '')
            FOR r IN regexp_extract_all(content, '{_FILE_RECORD_PATTERN}(?:\r?\n|$)')
            IF NOT regexp_full_match(r, ' *(\r?\n)?')] AS texts,
           [{_split_fields_sql("r")} FOR r IN texts] AS records
    FROM (SELECT *, regexp_replace(csv_text, '^\x{{FEFF}}', '') AS content FROM uploads))"""

DATED_UPLOAD_RECORDS = f"""(
    SELECT *, {_CALENDAR_COLUMNS} FROM (
        SELECT upload_id, record_no, len(fields)::INT AS field_count, {_TYPED_FIELDS}
        FROM (SELECT upload_id, generate_subscripts(records, 1) - 1 AS record_no,
                     unnest(records) AS fields
              FROM {SPLIT_UPLOADS} WHERE readable)
        WHERE record_no > 0))"""

PARSED_KEY_COUNTS = f"""(
    SELECT line_id, count_run_id, parts[1] AS composite_key, pieces[1] AS region,
           pieces[2] AS area_type, pieces[3] AS emergency_risk, pieces[4] AS aid_eligible,
           {decimal_number("parts[2]")} AS total_patients
    FROM (SELECT *, string_split(raw_line, chr(9)) AS parts, string_split(parts[1], '_') AS pieces
          FROM key_count_lines))"""

VALID_KEY_COUNTS = f"""(
    FROM {PARSED_KEY_COUNTS} WHERE aid_eligible IN ('Yes', 'No') AND total_patients IS NOT NULL)"""

MERGEABLE_KEY_COUNTS = r"""(
    SELECT count_run_id, split_part(raw_line, chr(9), 1) AS composite_key,
           try_cast(split_part(raw_line, chr(9), 2) AS BIGINT) AS patients
    FROM key_count_lines WHERE regexp_full_match(raw_line, '[^\t]+\t *[+-]?[0-9]{1,12} *'))"""

READINGS = "(SELECT DISTINCT * FROM metric_samples WHERE isfinite(metric_value))"

CONFUSION_COUNTS = """
    count(*) FILTER (aid_eligible = 'Yes' AND predicted_aid = 'Yes') AS tp,
    count(*) FILTER (aid_eligible = 'No' AND predicted_aid = 'Yes') AS fp,
    count(*) FILTER (aid_eligible = 'Yes' AND predicted_aid = 'No') AS fn,
    count(*) FILTER (aid_eligible = 'No' AND predicted_aid = 'No') AS tn"""

SCORES = f"""
    {safe_divide_sql("tp + tn", "tp + fp + fn + tn")} AS accuracy, {safe_divide_sql("tp", "tp + fp")} AS yes_precision,
    {safe_divide_sql("tp", "tp + fn")} AS yes_recall, {safe_divide_sql("2 * tp", "2 * tp + fp + fn")} AS f1"""


def histogram_sql(query: str, key: str, count_alias: str) -> str:
    """Build SQL for a 20-bin histogram per key; ``query`` must return ``key`` and ``v``."""
    return f"""
        WITH grouped AS (
            SELECT {key}, min(v) AS low, max(v) AS high, list(v) AS vs FROM ({query}) GROUP BY ALL
        ), binned AS (
            SELECT {key}, low, high, unnest(range(20))::INT AS bin_no,
                   [if(high = low, 0, least(19, floor((v - low) / (high - low) * 20)))
                    FOR v IN vs] AS bins
            FROM grouped)
        SELECT {key}, bin_no, low + (high - low) * bin_no / 20 AS lower_edge,
               low + (high - low) * (bin_no + 1) / 20 AS upper_edge,
               len([b FOR b IN bins IF b = bin_no]) AS {count_alias}
        FROM binned"""


def box_stats_sql(query: str, keys: str, count_alias: str) -> str:
    """Build SQL for box plot statistics per group; ``query`` must return ``keys`` and ``v``."""
    return f"""
        WITH boxes AS (
            SELECT {keys}, count(*) AS {count_alias}, quantile_cont(v, 0.25) AS q1,
                   quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3, list(v) AS vs
            FROM ({query}) GROUP BY ALL
        ), fenced AS (
            SELECT *, [v FOR v IN vs IF v >= q1 - 1.5 * (q3 - q1) - 1e-6
                                    AND v <= q3 + 1.5 * (q3 - q1) + 1e-6] AS inside
            FROM boxes)
        SELECT * EXCLUDE (vs, inside), list_min(inside) AS whisker_low,
               list_max(inside) AS whisker_high, {count_alias} - len(inside) AS outliers
        FROM fenced"""
