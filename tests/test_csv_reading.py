"""Tests for CSV parsing and raw zone reads. All malformed values and lines are synthetic."""

import csv
import io
import itertools
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skytally.audits.raw_files import (
    check_headers,
    count_unreadable,
    inferred_columns,
    split_lines,
)
from skytally.functions.csv_text import header_names, strict_cast
from skytally.loads.conversion import (
    convert_flights,
    convert_lookups,
    summarize_periods,
)
from skytally.months import FileMonth
from skytally.series.queries import series_airline
from skytally.sources.raw_text import read_raw_text_from_zone
from skytally.sources.raw_zone import RawZone
from skytally.sources.tables import literal_table
from tests.building import LOOKUP_FILES, make_flight_csv, parse_date, write_files
from tests.comparing import get_physical_plan, rows

RECORDS = st.lists(
    st.lists(st.text('a1 ,"\\#é\t', max_size=6), min_size=3, max_size=3),
    min_size=20,
    max_size=60,
)


def to_csv_text(records: list[list[str]], quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    return buffer.getvalue()


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(records=RECORDS, quoting=st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]))
def test_csv_round_trip_preserves_fields(spark, tmp_path_factory, records, quoting):
    expected = [[field or None for field in record] for record in records]
    text = to_csv_text(records, quoting)

    lines_df = literal_table(
        spark, ([line] for line in text.splitlines()), {"line": "string"}
    )
    assert [
        row[0] for row in lines_df.select(header_names(F.col("line"))).collect()
    ] == expected

    zone = RawZone(
        spark,
        write_files(
            tmp_path_factory.mktemp("zone"),
            {"raw/flights/2024/01.csv": "a,b,c\n" + text},
        ),
    )
    parsed_df = zone.read_history(dict.fromkeys("abc", "string"), numbered=True)
    assert [
        list(row) for row in parsed_df.orderBy("record_id").select(*"abc").collect()
    ] == expected


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            "int",
            {"0730": 730, "-5": -5},
            ["+5", " 5", "5\n", "5.0", "2147483648", "1,204", "\u0663", "--"],
        ),
        ("bigint", {"2147483648": 2147483648}, ["9" * 20, "1E2"]),
        (
            "double",
            {"5": 5.0, "-5.25": -5.25},
            ["5.", ".5", "1e3", "NaN", "Infinity", "5d", "12 min"],
        ),
        (
            "date",
            {"2024-02-29": parse_date("2024-02-29")},
            ["2023-02-29", "2024-1-5", "2024", "2024-01-05 x", "0000-01-01"],
        ),
    ],
)
def test_strict_cast_parses_only_well_formed_values(spark, kind, readable, unreadable):
    input_df = literal_table(
        spark, ([text] for text in [*readable, *unreadable]), {"text": "string"}
    )
    assert dict(
        input_df.select("text", strict_cast(F.col("text"), kind)).collect()
    ) == readable | dict.fromkeys(unreadable)


def test_integer_cast_accepts_only_digits_with_optional_minus(spark):
    alphabet = "09-+./: \t\x00\x7fe\u00a0"
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product(alphabet, repeat=length)
    ]
    input_df = literal_table(spark, ([text] for text in texts), {"text": "string"})
    parsed_df = input_df.select(
        "text", strict_cast(F.col("text"), "bigint").alias("value")
    ).dropna()
    assert dict(parsed_df.collect()) == {
        text: int(text) for text in texts if re.fullmatch("-?[0-9]+", text)
    }


def test_lines_exceeding_read_buffer_are_not_truncated(spark, tmp_path):
    buffer_size = 1 << 16
    lengths = [*range(buffer_size - 24, buffer_size + 2), 5 * buffer_size]
    records = [
        ["x" * length + suffix, " b ", 'c"', "7"]
        for length in lengths
        for suffix in ("", ' ,"')
    ]
    text = "a,b,c,d\n" + to_csv_text(records, csv.QUOTE_MINIMAL)
    zone = RawZone(spark, write_files(tmp_path, {"raw/flights/2024/01.csv": text}))
    assert rows(zone.read_history(dict.fromkeys("abcd", "string")), *"abcd") == sorted(
        map(tuple, records)
    )
    assert rows(zone.read_history({"d": "int"}), "d") == [(7,)] * len(records)


@pytest.fixture
def drifting_zone(spark, tmp_path):
    files = {
        "raw/flights/2024/01.csv": "Year,DepDelayMinutes,ArrDelayMinutes,\n2024,1,2,\n\n  \n2024,abc,3,\n2024,4\n",
        "raw/flights/2024/02.csv/first.csv": '\ufeff"ArrDelayMinutes","Remarks","DepDelayMinutes"\r\n5,"a, b",6,x\r\n',
        "raw/flights/2024/02.csv/second.csv": "DepDelayMinutes,ArrDelayMinutes\n7,",
        "raw/flights/2024/03.csv": "Year,DepDelayMinutes\n",
        "raw/flights/2024/04.csv": "",
        "raw/flights/2024/01.csv.tmp": "Year\n1999\n",
        "raw/flights/2024/._01.csv": "Year\n1999\n",
        "raw/flights/2024/old/01.csv": "Year\n1999\n",
        "raw/flights/2024/02.csv/old/first.csv": "Year\n1999\n",
    }
    return RawZone(spark, write_files(tmp_path / "a lake+é%41[1]{a,b}*", files))


def test_each_file_is_parsed_with_its_own_header(drifting_zone):
    assert rows(
        drifting_zone.read_history(),
        "file_month",
        "Year",
        "DepDelayMinutes",
        "ArrDelayMinutes",
    ) == [
        (1, 2024, None, 3.0),
        (1, 2024, 1.0, 2.0),
        (1, 2024, 4.0, None),
        (2, None, 6.0, 5.0),
        (2, None, 7.0, None),
    ]


def test_read_month_preserves_declared_schema_when_empty(drifting_zone):
    assert (
        rows(drifting_zone.read_month("2024", "02"), "path")
        == [("raw/flights/2024/02.csv",)] * 2
    )
    for month in (3, 4):
        assert (
            drifting_zone.read_month(2024, month).dtypes
            == drifting_zone.read_history().dtypes
        )
        assert drifting_zone.read_month(2024, month).isEmpty()


def test_raw_zone_lists_available_months(drifting_zone):
    assert drifting_zone.months() == [FileMonth(2024, month) for month in (1, 2, 3, 4)]


@pytest.mark.parametrize(
    ("year", "month"),
    [(2024, 0), (2024, 13), (24, 1), (2024, None), ("2024", "../1"), (2024, 1.5)],
)
def test_read_month_rejects_invalid_month(drifting_zone, year, month):
    with pytest.raises(ValueError, match="month"):
        drifting_zone.read_month(year, month)


def test_read_month_raises_on_missing_file(drifting_zone):
    with pytest.raises(FileNotFoundError, match="2024/05.csv"):
        drifting_zone.read_month(2024, 5)


def test_read_history_casts_only_selected_columns_in_single_scan(drifting_zone):
    plan = get_physical_plan(drifting_zone.read_history().select("Year"))
    assert (
        plan.count("try_cast"),
        plan.count(") Scan text"),
        plan.count("hashpartitioning"),
    ) == (1, 1, 0)


@pytest.mark.parametrize("batch_rows", [1, 10_000])
def test_loads_and_audits_read_the_same_lines(
    spark, tmp_path, dataset, configure, batch_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    header = "Tail_Number,ArrDelayMinutes"
    lines = [
        " ",
        header,
        "\t",
        '"lone\rreturn",5.00',
        '"cut inside, quo',
        "  ",
        "Z-1,7",
        header,
    ]
    zone = RawZone(
        spark,
        write_files(tmp_path / "lake", {"raw/flights/2024/01.csv": "\r\n".join(lines)}),
    )
    assert rows(zone.read_history(), "Tail_Number", "ArrDelayMinutes") == [
        ("\t", None),
        ("Tail_Number", None),
        ("Z-1", 7.0),
        ("cut inside, quo", None),
        ("lone\rreturn", 5.0),
    ]
    assert rows(check_headers(read_raw_text_from_zone(zone)), "n_lines") == [(5,)]
    assert [
        df.count() for df in split_lines(read_raw_text_from_zone(zone), dataset)
    ] == [2, 3]


def test_lookups_use_the_same_parsing_rules_as_flights(spark, tmp_path):
    text = '\ufeff\nDescription,Code\r\n"Alpha\rAir",AA\r\n\t\r\n \r\n'
    zone = RawZone(
        spark, write_files(tmp_path, LOOKUP_FILES | {"raw/airlines.csv": text})
    )
    assert rows(zone.read_lookups().airlines) == [(None, "\t"), ("AA", "Alpha\rAir")]


def test_paths_are_parsed_per_file_not_per_line(drifting_zone):
    assert not re.search(
        r"regexp_extract\(|decode", get_physical_plan(drifting_zone.read_history())
    )


def test_reads_with_inferred_schema(drifting_zone):
    schema = inferred_columns(read_raw_text_from_zone(drifting_zone))
    assert schema == {
        "Year": "int",
        "DepDelayMinutes": "string",
        "ArrDelayMinutes": "int",
        "Remarks": "string",
    }
    assert rows(
        drifting_zone.read_month(2024, 2, schema), "ArrDelayMinutes", "Remarks"
    ) == [(None, None), (5, "a, b")]


def test_count_unreadable_ignores_missing_values(drifting_zone):
    assert rows(count_unreadable(read_raw_text_from_zone(drifting_zone))) == [
        ("DepDelayMinutes", "abc", 1, 1, "raw/flights/2024/01.csv")
    ]


def test_audits_report_schema_drift_and_quarantine_malformed_lines(
    drifting_zone, dataset
):
    raw_text = read_raw_text_from_zone(drifting_zone)
    assert rows(check_headers(raw_text), "moved_columns", "n_lines") == [
        ("", 0),
        ("", 3),
        ("DepDelayMinutes,ArrDelayMinutes", 1),
        ("DepDelayMinutes,ArrDelayMinutes", 1),
    ]
    valid_df, quarantine_df = split_lines(raw_text, dataset)
    assert rows(valid_df, "DepDelayMinutes", "ArrDelayMinutes") == [
        (1.0, 2.0),
        (7.0, None),
    ]
    assert rows(quarantine_df, "reason", "bad_columns", "line") == [
        ("bad_value", "DepDelayMinutes", "2024,abc,3,"),
        ("too_few_fields", "", "2024,4"),
        ("too_many_fields", "", '5,"a, b",6,x'),
    ]


def test_record_ids_preserve_line_order_across_files_and_splits(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "70000")
    values_by_file = {
        "2023/12.csv": range(40_000),
        "2024/01.csv": range(40_000, 40_010),
        "2024/02.csv": range(40_010, 70_000),
    }
    files = {
        f"raw/flights/{name}": "\n".join(["n", *map(str, values)])
        for name, values in values_by_file.items()
    }
    numbered_df = RawZone(spark, write_files(tmp_path, files)).read_history(
        {"n": "int"}, numbered=True
    )
    ids, ordered_values = zip(*rows(numbered_df, "record_id", "n"))
    assert list(ordered_values) == list(range(70_000))
    assert len(set(ids)) == 70_000


def test_conversion_creates_data_dir_and_overwrites_on_rerun(spark, tmp_path):
    output_dir = str(tmp_path / "data")
    write_files(
        tmp_path,
        LOOKUP_FILES | {"raw/flights/2024/01.csv": make_flight_csv("2020-05-05")},
    )
    zone = RawZone(spark, str(tmp_path))
    convert_flights(zone, output_dir)

    write_files(
        tmp_path,
        {
            f"raw/flights/2024/0{month}.csv": make_flight_csv(f"2024-01-0{month}")
            for month in (1, 2)
        },
    )
    convert_lookups(zone, output_dir)
    summary_df = summarize_periods(convert_flights(zone, output_dir))
    assert rows(summary_df) == [
        (2024, 1, 2, parse_date("2024-01-01"), parse_date("2024-01-02"), 2, 14.0, 10.0)
    ]
    assert (tmp_path / "data/flights.parquet/Year=2024/Month=1").is_dir()
    assert (
        rows(series_airline(spark, output_dir), "airlane_name", "n_flights")
        == [("Alpha Air", 1)] * 2
    )
