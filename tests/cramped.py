"""Generate random low-cardinality tables in which ties, duplicates and boundary values are frequent.

All data is synthetic, and much of it is intentionally malformed.
"""

import datetime
import random

from skytally.schema import CAUSE_COLUMNS, REPORTED_COLUMNS
from tests.building import make_archive_row, make_zip

AIRLINES = [
    ("07", "Seven"),
    ("7", "seven"),
    ("NA", 'Né "Air", Inc.'),
    ("NA", "Other"),
    ("X", "Seven"),
    ("Y", None),
]
AIRLINES += [(None, "Nobody"), ("07", "Seven"), ("Z", "\U0001f6eb"), ("Z", "\uff21")]
AIRPORTS = [
    (1, "A, QA: Hub"),
    (2, "B, QB:  Twin : North"),
    (3, "C: Twin"),
    (4, "No colon"),
    (5, "Bare:"),
    (6, None),
]
AIRPORTS += [(1, "A, QA: Hub"), (1, "A:\tOld hub\u00a0"), (None, "D: Codeless")]

_COLUMN_VALUES = {
    "Reporting_Airline": [
        "07",
        "07",
        "07",
        "07",
        "7",
        "NA",
        "NA",
        "X",
        "Y",
        "Z",
        "na",
        "07 ",
        "",
    ],
    "Tail_Number": ["Z-1", "Z-1", "Z-1", "z-1", "UNKNOWN", ""],
    "Flight_Number_Reporting_Airline": [1, 1, 1, 2],
    "OriginAirportID": [1, 1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7_000_000_000],
    "DestAirportID": [1, 1, 1, 2, 2, 2, 2, 3, 4, 5, 6, 8],
    "CRSDepTime": [
        0,
        1,
        29,
        30,
        59,
        100,
        130,
        400,
        401,
        975,
        1200,
        2100,
        2259,
        2300,
        2330,
        2359,
        2400,
        -5,
    ],
    "DepDelayMinutes": [0, 0, 0, 1, 14, 15, 30, 31, 90, 1500],
    "ArrDelayMinutes": [0, 0, 1, 14, 15, 30, 31, 31, 90, 90, 1500],
    "Cancelled": [0] * 9 + [1],
    "Diverted": [0] * 9 + [1],
    "CRSElapsedTime": [-5, 0, 1, 29, 30, 30, 60, 60, 150, 1440, 3000],
    "Distance": [0, 100, 100, 250, 251, 900],
    **dict.fromkeys(CAUSE_COLUMNS.values(), [None, -3, 0, 9]),
}

_EDGE_CASE_FIELDS = [
    '""',
    " 5",
    "5 ",
    "+5",
    "5.",
    ".5",
    "1e3",
    "NaN",
    "-0",
    "007",
    "2147483648",
    "9" * 20,
    '"1,204"',
    "#ERR",
]
_EDGE_CASE_FIELDS += [
    "2023-02-29",
    "2024-1-5",
    "2024-02-29",
    '"say ""hi"", twice"',
    '""""',
    "\\",
    '"\\"',
    "null",
    "\u0663",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every source table, keyed by table name."""
    rng = random.Random(seed)
    flights = _generate_flights(rng, 5000)
    reissue_candidates = flights + _generate_flights(rng, 900)
    reissued = [
        report
        for report in reissue_candidates
        if report["file_month"] in (1, 11) and rng.random() < 0.8
    ]
    paths = [
        f"raw/flights/{name}"
        for name in ("2023/12.csv", "2024/01.csv", "2024/02.csv", "misc/a b+c.csv")
    ]
    paths += [
        "raw/flights/2024/01.csv.tmp",
        "raw/flights/2024/old/03.csv",
        "raw/flights/top.csv",
    ]
    files = {path: _generate_csv_lines(rng, 150) for path in paths} | {
        "raw/flights/2024/07.csv": _generate_csv_lines(rng, 0)
    }
    lines = [
        {"path": path, "line": line}
        for path, (_, *body) in files.items()
        for line in body
    ]
    return {
        "flights": _assign_record_ids(rng, flights),
        "reissued_flights": _assign_record_ids(rng, reissued),
        "airlines": [
            {"Code": code, "Description": description} for code, description in AIRLINES
        ],
        "airports": [
            {"Code": code, "Description": description} for code, description in AIRPORTS
        ],
        "lookup_files": [
            {
                "path": "raw/airlines.csv",
                "content": _make_lookup_csv([*AIRLINES[1:], ("na", " New ")], "\r\n")
                + "\r\nQ",
            },
            {
                "path": "raw/airports.csv",
                "content": _make_lookup_csv([*AIRPORTS[:5], ("TBD", "E: Soon")], "\n")
                + "\n  \n",
            },
        ],
        "flight_files": [
            {"path": path, "header_line": file_lines[0]}
            for path, file_lines in files.items()
        ],
        "flight_lines": [
            {"line_id": 3 * index} | line for index, line in enumerate(lines)
        ],
        "flight_archives": _generate_archives(rng),
    }


def _generate_flights(rng: random.Random, count: int) -> list[dict]:
    reports = []
    for _ in range(count):
        date = datetime.date(2023, 10, 25) + datetime.timedelta(days=rng.randrange(100))
        file_date = date + datetime.timedelta(
            days=rng.choice([0] * 12 + [-31, 31, 62, 150])
        )
        report = {
            "Year": date.year,
            "Quarter": (date.month + 2) // 3,
            "Month": date.month,
            "FlightDate": date,
        }
        report |= {
            column: rng.choice(values) for column, values in _COLUMN_VALUES.items()
        }
        if rng.random() < 0.04:
            report |= {
                "Year": rng.choice([2022, 2023]),
                "Month": rng.choice([0, 1, 12, 13]),
            }
        report = {
            column: None if rng.random() < 0.03 else value
            for column, value in report.items()
        }
        reports.append(
            report | {"file_year": file_date.year, "file_month": file_date.month}
        )
    return reports + [
        report | {"file_year": 2024, "file_month": 3}
        for report in reports[: count // 20]
    ]


def _assign_record_ids(rng: random.Random, reports: list[dict]) -> list[dict]:
    return [
        report | {"record_id": record_id}
        for report, record_id in zip(reports, rng.sample(range(10**6), len(reports)))
    ]


def _format_field(value) -> str:
    if isinstance(value, str):
        return '"' + value.replace('"', '""') + '"'
    return "" if value is None else str(value)


def _make_lookup_csv(pairs: list[tuple], line_ending: str) -> str:
    return line_ending.join(
        ["Code,Description", *(",".join(map(_format_field, pair)) for pair in pairs)]
    )


def _generate_csv_lines(rng: random.Random, count: int) -> list[str]:
    header = rng.sample(
        [*REPORTED_COLUMNS, "Remarks", "year"], len(REPORTED_COLUMNS)
    ) + rng.choice([[], [None]])
    lines = [",".join(map(_format_field, header))]
    for report in _generate_flights(rng, count):
        fields = [
            (
                rng.choice(_EDGE_CASE_FIELDS)
                if rng.random() < 0.01
                else _format_field(report.get(name))
            )
            for name in header
        ]
        row_variants = [
            fields,
            fields[: rng.randrange(len(fields))],
            [*fields, "x", ""],
            [rng.choice(["", "  ", ","])],
        ]
        lines.append(",".join(rng.choices(row_variants, weights=[20, 1, 1, 1])[0]))
    return lines + lines[: min(count, 3)]


def _generate_archives(rng: random.Random) -> list[dict]:
    def generate_csv(count: int = 40) -> str:
        line_ending = rng.choice(["\n", "\r\n"])
        return line_ending.join(_generate_csv_lines(rng, count)) + rng.choice(
            ["", line_ending, line_ending * 2]
        )

    months = [
        "2019_12",
        "2020_1",
        "2020_1",
        "2021_12",
        "2022_1",
        "2023_12",
        "2024_1",
        "2024_1",
        "2024_2",
        "2024_01",
    ]
    return [
        *(
            make_archive_row(f"v{index} é+%/.._{month}.zip", generate_csv())
            for index, month in enumerate(months)
        ),
        make_archive_row("header_2022_3.zip", generate_csv(0)),
        make_archive_row(
            "two_2024_1.zip",
            make_zip(
                {
                    "z.csv": generate_csv(),
                    "a.csv": generate_csv(),
                    "b.CSV": generate_csv(),
                }
            ),
        ),
        make_archive_row("none_2020_2.zip", make_zip({"b.CSV": generate_csv()})),
        make_archive_row("cut_2024_1.zip", make_zip({"a.csv": generate_csv()})[:-30]),
        make_archive_row("gone_2020_3.zip", generate_csv(), http_status=404),
        make_archive_row("page_2020_4.zip", b"<html>Try later</html>"),
        make_archive_row("thirteenth_2020_13.zip", generate_csv()),
        make_archive_row("shouting_2020_5.ZIP", generate_csv()),
        make_archive_row("broken.zip", b""),
    ]
