"""Generators for small input tables with a high density of edge cases.

All rows are synthetic, including the deliberately corrupted files and payloads. The data is skewed:
one hot location, point, API call and prediction key each account for about a third of their table.
Duplicate keys are common, and the hot point's history is long enough to span multiple time series
blocks.
"""

import json
import math
import random
import unicodedata
from datetime import datetime
from itertools import count

from tests.helpers import time_at
from weatherframe.catalog import (
    FIELDS,
    MEASURE_HEADERS,
    MEASURES,
    MODELS,
    READING_FIELDS,
    SUN_TIME_FIELDS,
    VARIABLES,
)

SITE_ROWS = [
    (0, "Zêm Vrạ", 10.0, 106.0),
    (1, "An, Bình", 10.0, 107.0),
    (2, "North", 10.9, 106.5),
    (3, "Twin of North", 10.9, 106.5),
    (4, "Date line", -16.0, 179.9),
]
PROVINCES = [name for _, name, _, _ in SITE_ROWS]
_INVALID_PROVINCES = [
    unicodedata.normalize("NFD", "Zêm Vrạ"),
    "NORTH",
    " North",
    "",
    None,
]
_MALFORMED_HOUR_KEYS = [
    "2026-03-08T02:00:00",
    "2026-03-08 02:00",
    "2026-02-30 01:00:00",
    None,
]
_MALFORMED_HOUR_KEYS += [
    "2026-03-08 24:00:00",
    "2026-03-08 02:00:00\n",
    "0000-03-08 02:00:00",
]
_BEARINGS = [0.0, 22.5, 180.0, 337.5, 360.0, -45.0, 765.0]


def to_epoch_seconds(local_time, offset_s=25200):
    return int((local_time - datetime(1970, 1, 1)).total_seconds()) - offset_s


def make_payload_document(
    interval, start, n_steps, step_s=3600, offset_s=25200, base=0.0
):
    """Build a valid payload whose measurements are ``base + field_index + step / 8``."""
    start_s = to_epoch_seconds(start, offset_s)
    field_names = FIELDS[interval]
    if interval == "current":
        block = {
            "start_s": start_s,
            "variables": [
                {"value": base + field_index} for field_index in range(len(field_names))
            ],
        }
    else:
        block = {
            "start_s": start_s,
            "end_s": start_s + n_steps * step_s,
            "step_s": step_s,
        }
        block["variables"] = [
            (
                {"longs": [start_s + field_index + step for step in range(n_steps)]}
                if name in SUN_TIME_FIELDS
                else {
                    "floats": [base + field_index + step / 8 for step in range(n_steps)]
                }
            )
            for field_index, name in enumerate(field_names)
        ]
    return {"utc_offset_s": offset_s, interval: block}


def _sample_with_outliers(rng, default, outliers, outlier_rate=0.1):
    return rng.choice(outliers) if rng.random() < outlier_rate else default


def _random_measurement(rng, low, high):
    return _sample_with_outliers(
        rng, round(rng.uniform(low, high), 2), [None, math.nan, math.inf, -math.inf]
    )


def _generate_points():
    coordinates = [
        (10.0, 106.0),
        (10.0, 106.0),
        (10.2, 106.4),
        (10.6, 106.6),
        (10.7626, 106.6602),
    ]
    coordinates += [
        (10.0, 106.5),
        (-16.1, -179.9),
        (90.0, 0.0),
        (0.0, 0.0),
        (10.001, 106.001),
    ]
    provinces = [*PROVINCES, "Unknown", None]
    elevations = [5.0, None, math.nan]
    return [
        (point_id, provinces[point_id % 7], lat, lon, elevations[point_id % 3])
        for point_id, (lat, lon) in enumerate(coordinates, 1)
    ]


def _generate_readings(rng):
    reading_ids, rows = count(1), []
    for point_id in range(1, 13):
        default_hours = range(rng.randrange(-60, 0), 180)
        hours = {1: range(-700, 700), 2: [*default_hours, *range(1240, 1450)]}.get(
            point_id, default_hours
        )
        temperature = 30.0
        for hour in hours:
            if rng.random() < 0.1 or 100 < hour < 108 or 300 < hour < 400:
                continue
            if hour % 50 > 9:
                temperature = rng.choice(
                    [26.1, 34.1, 34.2, 35.0 if hour % 200 < 130 else 30.0]
                )
            for _ in range(rng.choice([1, 1, 1, 2, 3])):
                row = {name: _random_measurement(rng, 0, 45) for name in READING_FIELDS}
                row |= {
                    "reading_id": next(reading_ids),
                    "point_id": point_id,
                    "province": _sample_with_outliers(
                        rng, PROVINCES[point_id % 3], _INVALID_PROVINCES
                    ),
                    "local_ts": time_at(hour),
                    "landed_at": time_at(hour + rng.choice([24, 24, 500])),
                    "temperature_2m": _sample_with_outliers(
                        rng, temperature, [None, math.nan], 0.05
                    ),
                    "relative_humidity_2m": _random_measurement(rng, -5, 105),
                    "precipitation": rng.choice(
                        [0.0, 0.0, 0.0, 0.1, 0.09, -0.1, 2.5, 12.0, None]
                    ),
                    "wind_speed_10m": rng.choice([0.0, 1.99, 2.0, 10.0, None]),
                    "wind_direction_10m": rng.choice(_BEARINGS),
                    "et0_fao_evapotranspiration": _random_measurement(rng, 0, 3.6),
                }
                rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _generate_prediction(rng):
    is_hot_key = rng.random() < 1 / 3
    hour_key = str(
        time_at(
            2
            if is_hot_key
            else rng.choice([rng.randrange(30), rng.randrange(-200, 200)])
        )
    )
    return {
        "province": _sample_with_outliers(
            rng, PROVINCES[0 if is_hot_key else rng.randrange(3)], _INVALID_PROVINCES
        ),
        "datetime": _sample_with_outliers(
            rng, hour_key, [*_MALFORMED_HOUR_KEYS, "2026-05-03 12:00:00"]
        ),
        **{
            name: _sample_with_outliers(
                rng, _random_measurement(rng, -3, 103), [0.1, 0.0], 0.3
            )
            for name in MEASURES
        },
    }


def _generate_loaded_predictions(rng):
    return [
        {
            "src_ord": n,
            "run_id": n % 40,
            "issued_at": time_at(n % 8 * 12 - 70, n % 2 / 4),
        }
        | _generate_prediction(rng)
        for n in range(1500)
    ]


def _generate_csv_text(rng):
    header = [
        "province",
        "datetime",
        *rng.sample(MEASURE_HEADERS, 10),
        "note",
        "precipitation_gbt",
    ]
    rng.shuffle(header)
    header += ["province"]
    edge_case_cells = [
        "",
        " 1.5 ",
        "1e2",
        "1e999",
        "n/a",
        "10d",
        '"2.5"',
        '"a""b"',
        '"open',
        'a"b',
        ".5",
    ]

    def generate_cell(row, name):
        text = str(row.get(name.lower()) or "").strip("\n")
        return _sample_with_outliers(
            rng, f'"{text}"' if "," in text else text, edge_case_cells, 0.04
        )

    lines = [
        ",".join(_sample_with_outliers(rng, name, [f'"{name}"']) for name in header)
    ]
    for _ in range(rng.randrange(25)):
        row = _generate_prediction(rng)
        line = ",".join(generate_cell(row, name) for name in header[:-1]) + ",ignored"
        lines.append(
            _sample_with_outliers(
                rng, line, ["", " ", line[: len(line) // 2], line + ",1,2"], 0.15
            )
        )
    prefix = rng.choice(
        ["", "", "\N{BYTE ORDER MARK}", "\n", "\N{BYTE ORDER MARK}\r\n"]
    )
    return (
        prefix
        + rng.choice(["\n", "\r\n"]).join(lines)
        + rng.choice(["", "\n", "\r\n\r\n"])
    )


def _generate_prediction_files(rng):
    invalid_texts = [
        None,
        "",
        "\n\n",
        "province;datetime\nNorth;x",
        "datetime\nx",
        "Province,datetime",
    ]
    texts = invalid_texts + [_generate_csv_text(rng) for _ in range(24)]
    return [
        (file_id, "inbox/same name.csv", time_at(rng.randrange(4)), text)
        for file_id, text in enumerate(texts + texts[-2:], -3)
    ]


def _generate_model_reports(rng):
    def generate_metrics():
        rmse_values = [1.5, 2, 0, "1.5", None, [1], {"a": 1}]
        return {
            v: {m: {"RMSE": rng.choice(rmse_values)} for m in MODELS} for v in VARIABLES
        }

    texts = [
        json.dumps(generate_metrics(), indent=rng.choice([None, 2])) for _ in range(12)
    ]
    texts += [
        None,
        "",
        texts[0][:-1],
        texts[1] + " x",
        f"[{texts[2]}]",
        '{"precipitation": 3}',
    ]
    return [
        (n, rng.choice([1, 2, 3, 999, None]), time_at(), text)
        for n, text in enumerate(texts)
    ]


_COORDINATES = [("10", "106"), ("10.0", "106.5"), (" 10.9 ", "+1.065e2"), ("106", "10")]
_COORDINATES += [
    ("nan", "106"),
    ("10", "-Infinity"),
    ("1e999", "1"),
    ("10,5", "106d"),
    ("", "107"),
]
_COORDINATES += [
    ("-0", "0"),
    ("0.", ".0"),
    ("-16", "-179.95"),
    ("90", "45"),
    ("370", "-614"),
]


def _generate_prediction_requests(rng):
    dates = [
        "08-03-2026",
        "8/3/26",
        "8 MARCH 2026",
        "20260309",
        " 2026.3.8 ",
        "03-13-2026",
    ]
    dates += [
        "2026-03-08T18:30:00",
        "2026-13-03",
        "31-02-2026",
        "0001-01-01",
        "0000-01-01",
    ]
    dates += ["8 Sept 2026", "2026-03-08\n", "٢٠٢٦-03-08", " ", "", None, "9" * 5000]
    hours = [
        "2h",
        "02:45",
        "-2",
        "at 0002",
        "24",
        "1" * 30,
        "0" * 30,
        "٣",
        "noon",
        "",
        None,
    ]
    return [
        (
            request_id,
            time_at(rng.randrange(-30, 30), rng.choice([0, 899.999999, 900])),
            rng.choice([7, None, rng.randrange(50)]),
            *_sample_with_outliers(rng, (None, None), _COORDINATES, 2 / 3),
            _sample_with_outliers(rng, "2026-03-08", dates, 0.5),
            _sample_with_outliers(rng, str(rng.randrange(24)), hours, 0.3),
            rng.choice([None, "", "precipitation"]),
        )
        for request_id in range(1200)
    ]


def _generate_weather_requests(rng):
    date_ranges = [
        ("2026-03-07", "2026-03-09"),
        ("2026-03-09", "2026-03-07"),
        ("2026-03-08", None),
    ]
    date_ranges += [
        ("0001-01-01", "9999-12-31"),
        ("2026-3-8", "2026-03-09"),
        ("", "2026-03-09"),
    ]
    counts = ["", "0", " +3 ", "2.5", "2147483648", " ", "-1", "2147483647"]
    fields = ["", "rain", "rain,rain, rain,nope,", "sunrise,weather_code", ","]
    return [
        (
            request_id,
            time_at(
                rng.randrange(-4, 4), rng.choice([0, 0, 0.000001, 1800, 3599.999999])
            ),
            None,
            _sample_with_outliers(
                rng, None, ["forecast", "archive", "air_quality", "Archive", ""], 0.3
            ),
            _sample_with_outliers(rng, None, [*FIELDS, *FIELDS, "", "Hourly"], 0.4),
            _sample_with_outliers(rng, None, fields, 0.6),
            *_sample_with_outliers(
                rng, (None, None), [*_COORDINATES, *_COORDINATES[:1] * 8], 0.4
            ),
            *_sample_with_outliers(rng, (None, None), date_ranges, 0.2),
            _sample_with_outliers(rng, None, counts),
            _sample_with_outliers(rng, None, counts, 0.05),
        )
        for request_id in range(700)
    ]


def _generate_payload_text(rng, interval):
    step_s = {"daily": 86400, "minutely_15": rng.choice([900, 1000])}.get(
        interval, 3600
    )
    n_steps = rng.choice([0, 1, 7, 50])
    offset_s = rng.choice([25200, 25200, -3600])
    start = time_at(rng.randrange(-3, 3))
    base = float(rng.randrange(30))
    document = make_payload_document(interval, start, n_steps, step_s, offset_s, base)
    block = document[interval]
    variables = document[interval]["variables"]
    variables[rng.randrange(8)] = rng.choice([{}, None, {"floats": [None] * n_steps}])
    overrides = [
        {"step_s": 0},
        {"step_s": -1},
        {"end_s": None},
        {"start_s": None},
        {"end_s": 0},
    ]
    overrides += [
        {"variables": variables[1:]},
        {"variables": [*variables, {"floats": [1]}]},
    ]
    overrides += [
        {"variables": None},
        {"end_s": block["start_s"] + n_steps * step_s - 1},
    ]
    block |= _sample_with_outliers(rng, {}, overrides, 0.25)
    text = json.dumps(document)
    malformed_texts = [
        text[:-2],
        text + "x",
        f"[{text}]",
        "",
        "null",
        "{}",
        text.replace(interval, "other"),
    ]
    return _sample_with_outliers(rng, text, malformed_texts)


def _generate_weather_payloads(rng):
    rows = []
    for payload_id in range(260):
        interval = _sample_with_outliers(rng, "hourly", list(FIELDS), 0.7)
        status = rng.choice([200, 200, 200, 200, 500, 404, None])
        row = (
            payload_id,
            time_at(rng.randrange(-4, 3), rng.choice([0, 0, 1800])),
            _sample_with_outliers(rng, "forecast", ["archive", "air_quality"], 0.2),
            interval,
            *_sample_with_outliers(
                rng, (10.7626, 106.6602), [(10.0, 106.0), (-0.0, 0.0), (0.0, 0.0)], 0.35
            ),
            *_sample_with_outliers(
                rng, (None, None), [("2026-03-07", "2026-03-09"), ("", "")]
            ),
            _sample_with_outliers(rng, None, [0, 3]),
            None,
            rng.choice([1, 1, 2]),
            status,
            None,
            _generate_payload_text(rng, interval) if status == 200 else None,
        )
        rows += [row] * rng.choice([1, 1, 1, 3])
    return rows


def generate_edge_case_tables(seed=1):
    """Return a mapping from each input table name to its rows, in shuffled order."""
    rng = random.Random(seed)
    tables = {
        "provinces": list(SITE_ROWS),
        "weather_points": _generate_points(),
        "hourly_readings": _generate_readings(rng),
        "predictions_raw": _generate_loaded_predictions(rng),
        "prediction_files": _generate_prediction_files(rng),
        "model_reports": _generate_model_reports(rng),
        "prediction_requests": _generate_prediction_requests(rng),
        "weather_requests": _generate_weather_requests(rng),
        "weather_payloads": _generate_weather_payloads(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
