"""Tests for parsing numbers, timestamps and text. Malformed values are synthetic."""

import csv
from datetime import date

from pyspark.sql.functions import col, concat_ws, from_json, lit, size, transform

from spendlake.functions.csv_text import split_fields, split_records
from spendlake.functions.numbers import (
    array_median,
    floor_divide,
    parse_number,
    safe_divide,
    whole_count,
)
from spendlake.functions.text import MISSING_TOKENS, fold_id, is_present
from spendlake.functions.timestamps import (
    format_iso_timestamp,
    parse_timestamp,
    utc_date,
    utc_hour,
    week_start,
)
from spendlake.operators.rejections import recover_timestamps
from spendlake.plans.audits.queries import freeform_timestamp_recovery
from tests.support import make_df, make_raw_df, collect_records, values


def assert_maps(spark, column_fn, cases: dict, input_type: str = "string") -> None:
    input_df = make_df(
        spark, [(value,) for value in cases], f"given {input_type}"
    ).repartition(1)
    actual = collect_records(
        input_df.select("given", column_fn(col("given")).alias("result"))
    )
    assert {record["given"]: record["result"] for record in actual} == cases


def test_parse_number(spark):
    valid_cases = {
        "10.0": 10,
        " 7 ": 7,
        "+5": 5,
        ".5": 0.5,
        "5.": 5,
        "1E3": 1000,
        "-3": -3,
        "2e-2": 0.02,
        "007": 7,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        ".",
        "-",
        "1,204",
        "1 2",
        "1d",
        "1f",
        "0x1F",
        "0x1p3",
        "inf",
        "NaN",
        "1e999",
        "\t1",
        "1\n",
        "١",
    ]
    assert_maps(spark, parse_number, valid_cases | dict.fromkeys(invalid_inputs))


def test_parses_supported_timestamp_formats(spark):
    cases = {
        "2026-04-13": "2026-04-13T00:00:00",
        " 20260413 10:11 ": "2026-04-13T10:11:00",
        "2026/4/3 10:11:12": "2026-04-03T10:11:12",
        "04/05/2026": "2026-04-05T00:00:00",
        "13/4/2026": "2026-04-13T00:00:00",
        "APR 3, 2026": "2026-04-03T00:00:00",
        "03 apr 2026 23:59": "2026-04-03T23:59:00",
        "2026-04-14T00:30+02:00": "2026-04-13T22:30:00",
        "2026-04-13 10:11Z": "2026-04-13T10:11:00",
        "2026-09-27T03:00": "2026-09-27T03:00:00",
        "2026-04-13T10:11:12.123456789-00:30": "2026-04-13T10:41:12.123456",
        "1969-12-31T23:59:59.5": "1969-12-31T23:59:59.500000",
        "0001-01-01": "0001-01-01T00:00:00",
    }
    assert_maps(
        spark,
        lambda text: format_iso_timestamp(parse_timestamp(text)),
        {text: f"{iso}+00:00" for text, iso in cases.items()},
    )


def test_invalid_or_unsupported_timestamps_parse_to_null(spark):
    out_of_range = [
        "2026-02-29",
        "31/04/2026",
        "2026-04-13T24:00:00",
        "2026-04-13 23:59:60",
        "9999-12-31T23:00:00-05:00",
    ]
    unsupported = [
        None,
        "",
        "12:30:00",
        "123456",
        "1776074400",
        "2026-4-3",
        "2026-04-13Z",
        "4/13/26",
        "20260413T10:00",
        "today",
    ]
    assert_maps(
        spark,
        parse_timestamp,
        dict.fromkeys([*out_of_range, *unsupported, "0000-01-01", "2026-04-13\n"]),
    )


def test_calendar_buckets_are_in_utc(spark):
    def format_buckets(text):
        timestamp = parse_timestamp(text)
        return concat_ws(
            " ",
            utc_date(timestamp),
            utc_hour(timestamp),
            week_start(utc_date(timestamp)),
        )

    cases = {
        "2026-04-13T01:59:59+02:00": "2026-04-12 23 2026-04-06",
        "1969-12-31T23:59:59.9": "1969-12-31 23 1969-12-29",
    }
    assert_maps(spark, format_buckets, cases)


def test_recovers_freeform_timestamps(spark):
    parseable = {
        "1776074400": "2026-04-13T10:00:00",
        "1776074400250": "2026-04-13T10:00:00.250000",
        "1776074400.5": "2026-04-13T10:00:00.500000",
        "Mon, 13 Apr 2026 09:05:00 +0200": "2026-04-13T07:05:00",
        "Mon Apr 13 09:05:00 UTC 2026": "2026-04-13T09:05:00",
        "Monday, April 13th, 2026 at 9:05 PM": "2026-04-13T21:05:00",
        "1st of August 2026 12:00 a.m.": "2026-08-01T00:00:00",
        "13/Apr/2026:09:05:00 -0530": "2026-04-13T14:35:00",
        "05.04.2026 9:05": "2026-04-05T09:05:00",
        "05-04-2026": "2026-05-04T00:00:00",
        "13-Sept-2026": "2026-09-13T00:00:00",
        "2026-4-3": "2026-04-03T00:00:00",
        "20260413T090500Z": "2026-04-13T09:05:00",
        "20260413090500": "2026-04-13T09:05:00",
        "2026-04-13t09:05:00,25 GMT+2": "2026-04-13T07:05:00.250000",
    }
    unparseable = [
        "pending",
        "2026-02-30",
        "4/13/26",
        "2026-04-13 25:00",
        "Apr 13 2026 13:00 pm",
        "2026-04-13 09:05 EST",
        "12:30",
    ]
    raw_df = make_raw_df(
        spark,
        *(
            {"event_timestamp": text}
            for text in [*parseable, *unparseable, "2026-04-13", "NA", None]
        ),
    )
    result_df = recover_timestamps(raw_df).withColumn(
        "iso", format_iso_timestamp("event_timestamp")
    )
    assert {
        text: (status, iso)
        for text, status, iso in values(result_df, "timestamp_text", "status", "iso")
    } == {
        **{text: ("recovered", f"{iso}+00:00") for text, iso in parseable.items()},
        **dict.fromkeys(unparseable, ("unreadable", None)),
    }


def test_timestamp_recovery_still_flags_other_validation_errors(spark):
    result_df = recover_timestamps(
        make_raw_df(spark, {"event_timestamp": "1776074400", "cost": -1})
    )
    assert values(result_df, "status", "event_date") == [
        ("other_faults", date(2026, 4, 13))
    ]


def test_epoch_seconds_in_dataset_are_parsed_exactly(spark, training_dir):
    epoch_rows = [
        row
        for row in collect_records(freeform_timestamp_recovery(spark, training_dir))
        if row["timestamp_text"].isdigit()
    ]
    assert epoch_rows and all(
        row["event_timestamp"].timestamp() == int(row["timestamp_text"])
        for row in epoch_rows
    )


def test_missing_and_blank_text(spark):
    missing_values = [
        None,
        *MISSING_TOKENS,
        " ",
        "\t\n",
        "\u00a0",
        "\u3000 ",
        "\x1c\x1f",
        "\x85",
    ]
    assert_maps(
        spark,
        is_present,
        dict.fromkeys(missing_values, False)
        | dict.fromkeys([" NA", "na", "0", "\u200b"], True),
    )


def test_id_normalization(spark):
    assert_maps(
        spark,
        fold_id,
        {
            " Ev-01 ": "ev-01",
            "007": "7",
            "000": "0",
            "0x": "0x",
            "É\t": "É\t",
            "01\n": "01\n",
        },
    )


def test_division_and_rounding(spark):
    assert_maps(
        spark,
        lambda divisor: safe_divide(lit(3.0), divisor),
        {2.0: 1.5, 0.0: 0.0, None: 0.0},
        "double",
    )
    assert_maps(
        spark, whole_count, {0.5: 0, 1.5: 2, 2.5: 2, 2.75: 3, 1e300: None}, "double"
    )
    assert_maps(
        spark,
        lambda number: floor_divide(number, 10),
        {-1: -1, 19: 1, 2**62 + 5: (2**62 + 5) // 10},
        "bigint",
    )
    assert_maps(
        spark,
        lambda text: array_median(from_json(text, "array<int>")),
        {"[9,1,2]": 2, "[4,1,9,2]": 3, "[]": None},
    )


def test_split_fields_matches_stdlib_csv_reader(spark):
    lines = [
        "a,b",
        "a,,",
        ",",
        '"a,b",c',
        '"say ""hi""",x',
        '5" disk,"x"',
        '""',
        '"a\nb", c ',
        "back\\,slash",
        '"\\",y',
        '""""',
    ]
    assert_maps(spark, split_fields, {line: next(csv.reader([line])) for line in lines})


def test_splits_very_long_fields_and_records(spark):
    def count_fields_per_record(text):
        return transform(split_records(text), lambda record: size(split_fields(record)))

    long_record = '"' + 'x""\n' * 100_000 + '"' + ",y" * 50_000
    assert_maps(
        spark, count_fields_per_record, {f"{long_record}\n\nlast": [50_001, 1, 1]}
    )
