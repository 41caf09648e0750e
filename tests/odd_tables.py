"""Edge-case test rows for every table. The data is synthetic and deliberately corrupted."""

from datetime import timedelta
from math import inf, nan

from tests.tables import (
    HEADER,
    START,
    make_key_count_lines,
    make_ingested_stays,
    make_csv_record,
    sample,
    make_stay,
    make_upload,
)
from wardlens.fields import ADMISSION_FIELDS
from wardlens.sources import tables

BOM = "\N{BYTE ORDER MARK}"
# The last two labels sort in opposite orders by code point and by UTF-16 code unit.
LABELS = [
    None,
    "",
    " North",
    "north",
    "Vall\xe9e",
    "Valle\N{COMBINING ACUTE ACCENT}e",
    "Ａ",
    "😀",
]
SPECIAL_CHAR_LABELS = [
    "North_East",
    "West\tAnnex",
    "Two\nLines",
    "Old\rMac",
    '"Old" Town',
    "A, B",
    BOM + "E",
]
DATES = [
    "2024-1-5",
    "2023-02-29",
    "2024-02-29",
    " 2024-02-05",
    "2024-02-05 00:00",
    "2024-02-05\n",
]
DATES += [
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    "２０２４-02-05",
    "2024-11-30",
    "",
]
NUMBERS = [
    "12",
    " 12 ",
    "+7",
    "-3",
    "12.0",
    "1.2e2",
    "-.5",
    "5.",
    "1e999",
    "12d",
    "nan",
    "1,204",
]
NUMBERS += [
    "Infinity",
    "x",
    "",
    "0x1F",
    "١٢",
    "2147483648",
    "-2147483648",
    "000000000000012",
]

_STAYS = [
    *(
        make_stay(region=label, hospital=label, insurance_provider=label)
        for label in LABELS + SPECIAL_CHAR_LABELS
    ),
    *(
        make_stay(area_type=label, medical_condition=label, emergency_risk=label)
        for label in LABELS
    ),
    *(make_stay(date_of_admission=text, billing_amount=1234.5) for text in DATES),
    *(
        make_stay(eligible_for_financial_aid=label)
        for label in ("No", "Pending", "yes", "Yes ", "", None)
    ),
    *(
        make_stay(billing_amount=amount)
        for amount in (nan, inf, -inf, None, 0.0, -0.0, -50.0, 1e12)
    ),
    *(
        make_stay(hospital=f"Tied {n % 17}", billing_amount=float(n * n))
        for n in range(40)
    ),
    make_stay(insurance_provider="No bills", billing_amount=nan),
    make_stay(insurance_provider="Half", billing_amount=1234.5),
    make_stay(insurance_provider="Almost nothing", billing_amount=-0.2),
    make_stay(insurance_provider="Refunds", billing_amount=-2500.7),
    make_stay(region="North", area_type="East_Urban"),
    make_stay(region="Only unknown", medical_condition=None, emergency_risk=None),
    make_stay(emergency_risk="Low_No", eligible_for_financial_aid="Yes"),
    dict.fromkeys(ADMISSION_FIELDS),
    dict.fromkeys(ADMISSION_FIELDS),
]

_RECORDS = [
    make_csv_record(),
    make_csv_record(),
    *(
        make_csv_record(region=label, hospital=label)
        for label in LABELS + SPECIAL_CHAR_LABELS
    ),
    *(
        make_csv_record(age=text, billing_amount=text, hospital=f"Clinic {text}")
        for text in NUMBERS
    ),
    *(
        make_csv_record(date_of_admission=text, eligible_for_financial_aid="No")
        for text in DATES
    ),
    make_csv_record(medication="long note " * 3000),
    make_csv_record().replace("North", 'No""rth').replace("Low", '""'),
    make_csv_record() + ",",
    "stray," + make_csv_record(),
    "," * 20,
    "a,b,c,d,e",
    'a,"b,c",d,e,f',
    "South,Rural,High,Public,No,Low",
    "\t",
    '""',
    HEADER,
]
_MALFORMED_RECORDS = [
    'never,"closed,a,b,c,d,e',
    '"text"after,a,b,c,d,e,f',
    '"',
    make_csv_record() + ',"x" ',
]

_FILES = {
    1: [HEADER, *_RECORDS, "", "  ", *_MALFORMED_RECORDS],
    2: [BOM + HEADER],
    3: ['"', make_csv_record()],
}

_UPLOADS = [
    make_upload(1, "all.csv", 0, *_RECORDS),
    (
        2,
        "crlf.csv",
        START,
        BOM
        + "\r\n".join(
            ["", HEADER, " ", make_csv_record(region="\r\n"), make_csv_record()]
        ),
    ),
    (
        3,
        "quoted.csv",
        START,
        BOM + '"' + HEADER.replace(",", '","') + '"\n' + make_csv_record() + "\r",
    ),
    (4, "semicolons.csv", START, f"{HEADER}\n{make_csv_record()}\n".replace(",", ";")),
    (5, "blank.csv", START, " \n\r\n  "),
    make_upload(6, "header.csv", 0),
    *(
        make_upload(10 + n, "broken.csv", n, make_csv_record(), text)
        for n, text in enumerate(_MALFORMED_RECORDS)
    ),
    make_upload(20, "again.csv", 5, make_csv_record(), make_csv_record()),
    make_upload(
        21, "again.csv", 5, make_csv_record(), make_csv_record(), make_csv_record()
    ),
    make_upload(22, "again.csv", 1, make_csv_record()),
    make_upload(23, "again.csv", 9, _MALFORMED_RECORDS[0]),
    make_upload(24, "Again.csv", 0, make_csv_record()),
    make_upload(7, "emptied.csv", 0, make_csv_record()),
    (30, "emptied.csv", START + timedelta(hours=1), ""),
]

_KEYS = [
    "a_b",
    "",
    "___",
    "___Yes",
    "N_U_Low_Yes_x",
    "N_E_U_Low_Yes",
    '"N_U_High_No',
    " N_U__No",
]
_RUNS = {
    1: [f"North_Urban_Low_Yes\t{count}" for count in NUMBERS],
    2: [
        *(f"{key}\t5" for key in _KEYS),
        "",
        "no tab",
        "N_U_Low_No\t1\t2",
        "N_U_low_Pending\t9",
    ],
    3: [
        f"{region}_Rural_Moderate_No\t7"
        for region in [*LABELS, *LABELS, "Line\nBreak", BOM]
    ],
    4: ["N_U_High_Yes\t3", "N_U_High_No\t-3"],
    9: ["Big_U_Low_Yes\t999999999999"] * 2 + ["Big_U_Low_No\t1000000000000"],
    10: ["nothing usable"],
}

_PREDICTION_PAIRS = [
    *(
        (1, "North", actual, predicted, 10)
        for actual in ("Yes", "Yes", "No")
        for predicted in ("Yes", "No")
    ),
    (1, None, "Yes", "Yes", None),
    (1, "", "No", "Yes", -4),
    (1, "North", "yes", "Yes", 1),
    (2, "South", "No", "No", 0),
    (3, "North", "Yes", "No", 5),
    (4, "West", None, "Yes", 1),
    (4, "West", "No", "Pending", 1),
]

_SAMPLES = [
    # This run exceeds the retention limit, so its peak and counter reset fall outside the retained window.
    *(
        sample(1, "cpu_percent", 500 * n, 99.0 if n == 0 else n % 7 * 1.5)
        for n in range(1010)
    ),
    *(
        sample(1, "disk_read_bytes", 500 * n, 2.0**30 if n < 5 else n * 4096.0)
        for n in range(1010)
    ),
    *[sample(1, "cpu_percent", 504_500, 1009 % 7 * 1.5)] * 30,
    *(
        sample(1, "cpu_percent", 600_000 + n, invalid_value)
        for n, invalid_value in enumerate([None, nan, inf, -inf])
    ),
    *(sample(2, "system_memory_percent", n, 50.0) for n in range(3)),
    *(
        sample(2, "cpu_percent", n, value)
        for n, value in enumerate([0.1, 0.2, 0.3, 0.4, 0.7, 9.0])
    ),
    *(sample(2, "process_memory_bytes", n, n * 1e6) for n in (1, 2, 2, 3)),
    *(
        sample(2, "network_sent_bytes", n, value)
        for n, value in enumerate([5e6, 6e6, 1e3])
    ),
    sample(3, "cpu_percent", -20, 12.5),
    sample(4, "cpu_percent", 70, nan),
    sample(5, "CPU_percent", 3_600_000, 1.0),
]

_HISTORIES = [
    (1, "timestamp", [0.0, 0.5, None, 0.5, nan, 2.25]),
    (1, "cpu_percent", [10.0, nan, 30.0, 0.25, 5.0, 6.0, 1234.56]),
    (1, "system_memory_percent", [50.0]),
    (1, "process_memory_mb", []),
    (1, "disk_read_mb", [inf, 1.0, 1.125]),
    (1, "disk_write_mb", [1.001, 1.0]),
    (1, "temperature", [1.0]),
    (2, "cpu_percent", [1.0]),
    (3, "timestamp", []),
    (4, "timestamp", [None, nan]),
    (5, "timestamp", [7.0]),
]

EDGE_CASE_ROWS = {
    tables.ADMISSIONS: make_ingested_stays(_STAYS),
    tables.ADMISSION_LINES: [
        (file_id, line_no, line)
        for file_id, lines in _FILES.items()
        for line_no, line in enumerate(lines, 1)
    ][::-1],
    tables.UPLOADS: _UPLOADS,
    tables.KEY_COUNT_LINES: make_key_count_lines(_RUNS),
    tables.LABEL_PAIRS: [
        (
            batch_id,
            region,
            "Urban",
            "Low",
            actual,
            predicted,
            size,
            START + timedelta(seconds=20 * n),
        )
        for n, (batch_id, region, actual, predicted, size) in enumerate(
            _PREDICTION_PAIRS
        )
    ],
    tables.METRIC_SAMPLES: _SAMPLES,
    tables.METRIC_HISTORIES: _HISTORIES,
}
