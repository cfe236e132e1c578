"""Tests for loading prediction files and accuracy reports. Malformed inputs are synthetic."""

import csv
import json
import random

import pytest
from pyspark.sql.functions import col

from tests.helpers import (
    assert_same_rows,
    time_at,
    create_df,
    collect_rows,
    settings,
    run_reference_sql,
    read_table_rows,
    write_tables,
)
from weatherframe.functions.json_text import is_well_formed
from weatherframe.plans import prediction_quality, prediction_service
from weatherframe.sources.model_reports import read_model_reports
from weatherframe.sources.prediction_files import parse_deliveries, read_predictions
from weatherframe.sources.text_folders import write_text_files
from weatherframe.storage.folders import Folder
from weatherframe.storage.snapshots import Output


def test_csv_field_parsing_matches_stdlib(spark):
    lines = [
        '"a,b","c""d"',
        'a"b,c',
        '"a"b,c',
        '"",""""',
        '"open,still',
        "a",
        ",x,y",
        ' "a",b ',
    ]
    lines += ['"' + 'x""' * 20_000 + '",long']
    text = "\n".join(["province,datetime", *lines])
    parsed_df = parse_deliveries(
        create_df(spark, "csv_text string", [(text,)])
    ).rows.orderBy("line_no")
    expected = [
        [field or None for field in [*next(csv.reader([line])), ""][:2]]
        for line in lines
    ]
    assert [[row.province, row.datetime] for row in parsed_df.collect()] == expected


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [
        f"{n},hour {n},North" if n % 7 else f"\r\n{n},hour {n},North"
        for n in range(1, 501)
    ]
    text = "\r\n" * 400 + "\r\n".join(["precipitation_GBT,datetime,province", *lines])
    (tmp_path / "large file.csv").write_bytes(text.encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
        loaded = read_predictions(spark, str(tmp_path))
    actual = loaded.rows.select(
        "line_no", "precipitation_gbt", "temperature_2m_gbt"
    ).collect()
    assert sorted(actual) == [(n, n, None) for n in range(1, 501)]
    assert [row.problem for row in loaded.files.collect()] == [None]


def test_invalid_files_are_reported_with_reason(spark, tmp_path):
    expected = {
        "province,datetime": None,
        "": "empty_file",
        "\n\r\n": "empty_file",
        "province;datetime\na;b": "no_province_column",
        "province,date\na,b": "no_datetime_column",
    }
    for number, text in enumerate(expected):
        (tmp_path / f"{number} ơ%.csv").write_bytes(text.encode())
    loaded = read_predictions(spark, str(tmp_path))
    assert [row.problem for row in loaded.files.orderBy("path").collect()] == [
        *expected.values()
    ]
    assert loaded.rows.isEmpty()


@pytest.mark.parametrize("folder", ["missing", "."])
def test_no_input_files_returns_empty_dataframes_with_schema(spark, tmp_path, folder):
    loaded = read_predictions(spark, str(tmp_path / folder), missing_ok=True)
    assert loaded.rows.isEmpty() and loaded.files.isEmpty()
    assert dict(loaded.rows.dtypes)["precipitation_gbt"] == "double"
    assert read_model_reports(spark, str(tmp_path / folder), missing_ok=True).isEmpty()


def test_load_prediction_files_supports_unmounted_storage(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(Folder, "mounted_path", lambda folder: None)
    loaded = prediction_service.load_prediction_files(spark, awkward_dir)
    assert_same_rows(
        collect_rows(loaded), run_reference_sql(awkward_dir, "load_prediction_files")
    )


def test_missing_folder_raises_by_default(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_predictions(spark, str(tmp_path / "missing"))


REPORTS = [
    '{"a": 1, "a": {"b/c": [2, "3", null, {"~": -4e2}]}, "": true, "\\u01a0": 0.5}',
    "\n [ 1,\r\n [], {} ]\t",
    "7",
    '"text"',
    "null",
    "123456789012345678901234567890",
    "[" * 200 + "1" + "]" * 200,
    *[
        None,
        "",
        " ",
        "{",
        '{"a": 1} x',
        "1 2",
        "1,2",
        "{'a': 1}",
        "[NaN]",
        "[01]",
        "[1,]",
        "{}]",
    ],
    *['"raw\nnewline"', "\N{BYTE ORDER MARK}{}", "{} // note"],
    *['{"a":1}],"x":[2', '{"a":1}],"sealed":true} junk', '1,"x":2', '1},{"x":2'],
]


def parse_strict_json(text):
    """Parse strict JSON with the standard library; return (True, value), or (False, {}) if invalid."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return True, json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return False, {}


def test_json_validation_matches_stdlib_on_fuzzed_input(spark):
    rng = random.Random(1)
    values = ['{"a":1}', "[1,[]]", '"s"', "7", "null", "{}", ""]
    fragments = [
        *'[]{}:," \\',
        "]}",
        '"x":',
        ',"enclosed":[',
        ',"value":',
        '{"x":',
        "1",
        "{}",
    ]
    texts = [
        "".join(
            [
                *rng.choices(fragments, k=n % 3),
                rng.choice(values),
                *rng.choices(fragments, k=n % 5),
            ]
        )
        for n in range(20_000)
    ]
    texts_df = create_df(spark, "text string", [(text,) for text in texts])
    actual = dict(texts_df.select("text", is_well_formed(col("text"))).collect())
    assert actual == {text: parse_strict_json(text)[0] for text in texts}


@pytest.mark.parametrize("depth", [1200, 20_000])
def test_all_report_jobs_handle_deeply_nested_json(spark, tmp_path, depth):
    rmse_entry = '"precipitation": {"GBT": {"RMSE": 2}}'
    nested_json = (
        '{"a]": 0, "a]": '
        + '[{"b":' * depth
        + "1.5"
        + "}]" * depth
        + f", {rmse_entry}}}"
    )
    reports = [
        (1, 1, time_at(), nested_json),
        (2, 1, time_at(), nested_json.replace("1.5}", "1.5]")),
    ]
    data_dir = write_tables(tmp_path, model_reports=reports)
    loaded = prediction_service.load_model_reports(spark, data_dir).orderBy("report_id")
    assert loaded.collect() == [
        (1, 1, True, "object", 2, nested_json),
        (2, 1, False, "object", 0, "{}"),
    ]
    metrics = prediction_service.flatten_report_figures(spark, data_dir).collect()
    assert sorted(metrics) == [
        (1, "/a]" + "/0/b" * depth, 1.5),
        (1, "/precipitation/GBT/RMSE", 2),
    ]
    comparison_df = prediction_quality.reported_versus_measured_error(spark, data_dir)
    assert comparison_df.select("report_id", "reported_rmse").collect() == [(1, 2)]


def test_zero_byte_report_is_marked_unreadable(spark, tmp_path):
    (tmp_path / "empty.json").touch()
    assert [
        row.readable for row in read_model_reports(spark, str(tmp_path)).collect()
    ] == [False]


def extract_numeric_leaves(value, path=""):
    if isinstance(value, dict):
        children = {
            name.replace("~", "~0").replace("/", "~1"): child
            for name, child in value.items()
        }
    elif isinstance(value, list):
        children = dict(enumerate(value))
    else:
        return [(path, float(value))] if type(value) in (int, float) else []
    return [
        leaf
        for segment, child in children.items()
        for leaf in extract_numeric_leaves(child, f"{path}/{segment}")
    ]


@pytest.fixture(params=["written_here", "sample"])
def reports_dir(request, tmp_path, sample_dir):
    if request.param == "sample":
        return sample_dir
    reports = [
        (report_id, report_id % 3 or None, time_at(), text)
        for report_id, text in enumerate(REPORTS)
    ]
    return write_tables(tmp_path / "tables", model_reports=reports)


def test_load_model_reports(spark, reports_dir, tmp_path):
    output = Output(spark, str(tmp_path / "out"))
    loaded = collect_rows(
        prediction_service.load_model_reports(spark, reports_dir, output.root)
    )
    expected = []
    for report in read_table_rows(reports_dir, "model_reports"):
        readable, value = parse_strict_json(report["json_text"])
        json_type = {dict: "object", list: "array"}.get(type(value), "scalar")
        n_members = 0 if json_type == "scalar" else len(value)
        expected.append(
            (
                report["report_id"],
                report["run_id"],
                readable,
                json_type,
                n_members,
                value,
            )
        )
    actual = [
        tuple((row | {"report": json.loads(row["report"])}).values()) for row in loaded
    ]
    assert sorted(actual) == sorted(expected)
    unreadable_ids = {
        row.report_id for row in output.table("unreadable_reports").read().collect()
    }
    assert unreadable_ids == {row[0] for row in expected if not row[2]}


def test_flattening_reports_extracts_numeric_leaves(spark, reports_dir):
    expected = [
        (report["report_id"], *metric)
        for report in read_table_rows(reports_dir, "model_reports")
        for metric in extract_numeric_leaves(parse_strict_json(report["json_text"])[1])
    ]
    actual = prediction_service.flatten_report_figures(spark, reports_dir).collect()
    assert sorted(actual) == sorted(expected)


def test_write_text_files_rejects_executor_local_storage(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Folder, "mounted_path", lambda _: str(tmp_path))
    texts_df = create_df(spark, "file_id bigint, text string", [(1, "a")])
    with pytest.raises(Exception, match="is not shared with this executor"):
        write_text_files(texts_df, "file_id", "text", "csv")
    assert not any(tmp_path.iterdir())
