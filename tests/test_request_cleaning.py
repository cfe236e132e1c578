"""Test parsing of user-entered coordinates, dates, hours, fields and day counts."""

import unicodedata
from datetime import date, datetime

from tests.helpers import create_df, collect_rows
from weatherframe.catalog import FIELDS
from weatherframe.operators import requests
from weatherframe.operators.free_text_dates import read_free_text_dates


def run_cleaning_step(
    spark,
    step,
    column,
    inputs,
    *output_cols,
    table="prediction_requests",
    **extra_values,
):
    """Run ``step`` with each input string in ``column`` and map each input to its output values."""
    rows = [
        {"request_id": n, column: text, **extra_values} for n, text in enumerate(inputs)
    ]
    results = sorted(
        collect_rows(step(create_df(spark, table, rows))),
        key=lambda row: row["request_id"],
    )
    values = [tuple(row[name] for name in output_cols) for row in results]
    return {
        text: value if len(value) > 1 else value[0]
        for text, value in zip(inputs, values)
    }


def test_parses_coordinates_and_applies_defaults(spark):
    numbers = {
        "0": 0.0,
        " -12.5 ": -12.5,
        "+1.5e2": 150.0,
        "7.": 7.0,
        ".5": 0.5,
        "999": 999.0,
    }
    non_finite = ["nan", "-NaN", "INF", " +Infinity ", "1e999"]
    unparseable = [
        None,
        "",
        " ",
        "10,5",
        "10d",
        "0x10",
        "1e",
        ".",
        "1 0",
        "10\n",
        "\t10",
        "١٠",
    ]
    expected = {
        **{text: (value, False) for text, value in numbers.items()},
        **dict.fromkeys(non_finite, (None, False)),
        **dict.fromkeys(unparseable, (10.7626, True)),
    }
    step = requests.default_coordinates
    output_cols = ("latitude", "latitude_defaulted")
    assert (
        run_cleaning_step(spark, step, "latitude", expected, *output_cols) == expected
    )


def test_coordinates_are_defaulted_independently(spark):
    df = create_df(
        spark, "latitude string, longitude string", [("junk", "105"), ("nan", None)]
    )
    actual = collect_rows(requests.default_coordinates(df))
    assert [(r["latitude"], r["longitude"]) for r in actual] == [
        (10.7626, 105.0),
        (None, 106.6602),
    ]


def test_normalizes_dates(spark):
    april_22 = """2026-04-22|22-04-2026|22/04/2026|22.4.2026|20260422|22 Apr 2026|22 APRIL 2026
        |22-04-26|04-22-2026|2026-04-22 8:30|2026-04-22T18:30:00+07:00|2026/4/22""".split(
        "|"
    )
    invalid_dates = [
        None,
        "",
        " ",
        "junk",
        "31-02-2026",
        "29-02-2026",
        "0000-01-01",
        "22  Apr 2026",
    ]
    invalid_dates += [
        "22 Apri 2026",
        "04-22-26",
        "2026-22-04",
        "2026-04-22\n",
        "20261301",
        "2026-04",
    ]
    expected = {
        **{text.strip(): date(2026, 4, 22) for text in april_22},
        **dict.fromkeys(invalid_dates),
        "05-04-2026": date(2026, 4, 5),
        " 2026-04-05 ": date(2026, 4, 5),
        "29-02-2024": date(2024, 2, 29),
        "1-1-0001": date(1, 1, 1),
        "10-10-1582": date(1582, 10, 10),
        "1-2-99": date(2099, 2, 1),
    }
    actual = run_cleaning_step(
        spark, requests.normalize_dates, "date_input", expected, "target_date"
    )
    assert actual == expected


def test_year_day_month_option_prefers_day_before_month(spark):
    expected = {"2026-04-05": date(2026, 5, 4), "2026-04-22": date(2026, 4, 22)}

    def parse_year_day_month(df):
        return requests.normalize_dates(df, year_day_month=True)

    assert (
        run_cleaning_step(
            spark, parse_year_day_month, "date_input", expected, "target_date"
        )
        == expected
    )


def test_parses_and_validates_hours(spark):
    hours = {
        "0": 0,
        "23": 23,
        "7h": 7,
        "07:45": 7,
        "-5": 5,
        "3pm": 3,
        "0" * 40 + "9": 9,
    }
    expected = {
        **{
            text: (f"2026-04-22 {hour:02d}:00:00", None) for text, hour in hours.items()
        },
        **dict.fromkeys(["24", "1230", "9" * 40], (None, "hour_out_of_range")),
        **dict.fromkeys(["", "noon"], (None, "bad_hour")),
        None: (None, "missing_param"),
    }
    step = requests.with_target_datetime
    output_cols = ("datetime", "problem")
    actual = run_cleaning_step(
        spark, step, "hour_input", expected, *output_cols, date_input="22-04-2026"
    )
    assert actual == expected


def test_date_error_takes_precedence_over_hour_error(spark):
    expected = {
        None: "missing_param",
        "": "missing_param",
        " ": "bad_date",
        "1-1-26": "bad_hour",
    }
    step = requests.with_target_datetime
    assert (
        run_cleaning_step(
            spark, step, "date_input", expected, "problem", hour_input="x"
        )
        == expected
    )


def test_requested_fields_are_preserved_verbatim(spark):
    default_fields = list(FIELDS["hourly"])
    expected = {
        None: default_fields,
        "": default_fields,
        "rain, nope,": ["rain", " nope", ""],
    }
    step = requests.resolve_fields
    table = "weather_requests"
    actual = run_cleaning_step(
        spark, step, "fields_input", expected, "requested_fields", table=table
    )
    assert actual == expected


def test_parses_and_validates_day_counts(spark):
    expected = {
        **{None: (None, None), "": (None, None), "0": (0, None), " -007 ": (-7, None)},
        **dict.fromkeys(["2.0", " ", "week", "2147483648"], (None, "bad_day_count")),
    }
    step = requests.build_fetch_specs
    table = "weather_requests"
    actual = run_cleaning_step(
        spark, step, "past_days", expected, "past_days", "problem", table=table
    )
    assert actual == expected


def test_parses_free_text_dates(spark):
    absolute = [
        "Sunday, 5th of April 2026",
        "April 5, 2026",
        "Apr. 5th 2026 at 3 pm",
        "05-Apr-26",
        "5apr2026",
        "Sun, 05 Apr 2026 18:30:00 +0700",
        "Sun Apr 05 2026 18:30:00 GMT+0700 (Indochina Time)",
        "Sun Apr  5 18:30:00 UTC 2026",
        "2026-04-05Z",
        "2026-04-05+07:00",
        "20260405T183000Z",
        "6:30 PM 5/4/2026",
        "Chủ nhật, ngày 5 tháng 4 năm 2026",
        "7h30 ngày 05/04/2026",
        "Wed, 05 Apr 2026 07:00:00 EST",
        "April 5, 2026 10:00 PST",
        "2026-04-05 CET",
        "2026-04-05 Asia/Bangkok",
        "5 April 2026 -0500",
        "5 April 2026 3pm America/Port-au-Prince",
        "2026 April 5T23:30:00.000 UTC-08:00",
        unicodedata.normalize("NFD", " THỨ  BẢY, 5 THÁNG 4, 2026 "),
    ]
    partial = {"5 April": (2026, 4, 5), "5/4": (2026, 4, 5), "4/22": (2026, 4, 22)}
    partial |= {
        "Sept 2027": (2027, 9, 1),
        "2027-02": (2027, 2, 1),
        "2027": (2027, 1, 1),
    }
    relative = {
        "Today": 8,
        "tomorrow at 9:00": 9,
        "the day after tomorrow": 10,
        "hôm qua": 7,
    }
    relative |= {
        "ngày mai": 9,
        "in 3 days": 11,
        "1 week ago": 1,
        "Friday": 10,
        "wed": 8,
    }
    relative |= {"next Wednesday": 15, "last wednesday": 1, "last tuesday": 7}
    relative |= {
        "thứ sáu": 10,
        "Thứ 2": 13,
        "chủ nhật": 12,
        "3 ngày nữa": 11,
        "3 ngày trước": 5,
    }
    invalid_dates = [
        None,
        "",
        "someday",
        "31st February 2026",
        "32/5/2026",
        "dd-mm-yyyy",
        "%20" * 2000,
    ]
    invalid_dates += ["in 99999999999999999999 days", "800000 days ago", "EST"]
    expected = {
        "05-04-2026": (date(2026, 4, 5), "standard"),
        **dict.fromkeys(absolute, (date(2026, 4, 5), "worded")),
        **{text: (date(*parts), "partial") for text, parts in partial.items()},
        **{text: (date(2026, 4, day), "relative") for text, day in relative.items()},
        **dict.fromkeys(invalid_dates, (None, None)),
    }
    wednesday = {"received_at": datetime(2026, 4, 8, 23, 30)}
    output_cols = ("target_date", "wording")
    actual = run_cleaning_step(
        spark, read_free_text_dates, "date_input", expected, *output_cols, **wednesday
    )
    assert actual == expected
