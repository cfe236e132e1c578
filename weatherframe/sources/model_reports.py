"""Readers for accuracy reports: schemaless JSON documents with each model run's error metrics."""

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, inline, lit, pandas_udf, when

from weatherframe.catalog import MODELS, VARIABLES
from weatherframe.functions.json_text import (
    count_members,
    parse_members_permissive,
    is_well_formed,
)
from weatherframe.operators.frames import (
    explode_structs,
    named_struct,
    with_column_evaluated_once,
)
from weatherframe.sources.text_folders import extract_id_from_path, read_texts

_JSON_WHITESPACE = " \t\r\n"
_JSON_TOKEN_PATTERN = r'[][{}]|"(?:[^"\\]|\\.)*"|[^][{}",:\s]+'


def read_model_reports(
    spark: SparkSession, path: str, missing_ok: bool = False
) -> DataFrame:
    """Return one row per JSON file, with its top-level type (``shape``) and member count.

    A file is ``readable`` if it contains exactly one well-formed JSON value.
    """
    raw_df = read_texts(spark, path, whole_files=True, missing_ok=missing_ok)
    files_df = raw_df.groupBy("path").agg(F.max("text").alias("text"))
    validated_df = with_column_evaluated_once(
        files_df, "readable", is_well_formed(col("text"))
    )
    content = when(col("readable"), btrim("text", lit(_JSON_WHITESPACE))).otherwise(
        "{}"
    )
    report = col("report")
    is_object = report.startswith("{")
    is_array = report.startswith("[")
    return validated_df.withColumn("report", content).select(
        extract_id_from_path("report_id").alias("report_id"),
        "path",
        "readable",
        when(is_object, "object")
        .when(is_array, "array")
        .otherwise("scalar")
        .alias("shape"),
        count_members(report).alias("n_members"),
        "report",
    )


def extract_reported_errors(reports_df: DataFrame) -> DataFrame:
    """Return one row per numeric ``<variable>.<model>.RMSE`` in each well-formed ``json_text``."""
    model_fields = ",".join(f"{model}:struct<RMSE:double>" for model in MODELS)
    schema = ",".join(f"{variable}:struct<{model_fields}>" for variable in VARIABLES)
    parsed_df = with_column_evaluated_once(
        reports_df, "json_text", parse_members_permissive(col("json_text"), schema)
    )
    exploded_rmse = explode_structs(
        named_struct(
            variable=name,
            model=model,
            reported_rmse=col("json_text")[name][model]["RMSE"],
        )
        for name in VARIABLES
        for model in MODELS
    )
    return (
        parsed_df.select("*", exploded_rmse)
        .drop("json_text")
        .where(col("reported_rmse").isNotNull())
    )


def _escape_pointer_token(name: str) -> str:
    """Escape a member name as a JSON Pointer (RFC 6901) token that is safe to store as UTF-8."""
    return name.replace("~", "~0").replace("/", "~1").encode(errors="replace").decode()


def _parse_json_iteratively(text: str) -> object:
    """Parse well-formed JSON whose nesting exceeds the standard parser's recursion limit."""
    stack = [[]]
    for token in re.findall(_JSON_TOKEN_PATTERN, text):
        if token in ("[", "{"):
            stack.append([])
            continue
        value = (
            stack.pop() if token in ("]", "}") else json.loads(token, parse_int=float)
        )
        stack[-1].append(dict(zip(value[::2], value[1::2])) if token == "}" else value)
    return stack[0][0]


def _iter_numeric_values(text: str) -> Iterator[dict]:
    try:
        stack = [("", json.loads(text, parse_int=float))]
    except RecursionError:
        stack = [("", _parse_json_iteratively(text))]
    while stack:
        path, value = stack.pop()
        if isinstance(value, float):
            yield {"figure_path": path, "figure": value}
        elif isinstance(value, dict):
            stack += (
                (f"{path}/{_escape_pointer_token(name)}", item)
                for name, item in value.items()
            )
        elif isinstance(value, list):
            stack += ((f"{path}/{index}", item) for index, item in enumerate(value))


def extract_report_metrics(reports_df: DataFrame) -> DataFrame:
    """Flatten each well-formed ``json_text`` to one row per numeric value, with its JSON Pointer.

    Uses a pandas UDF because Spark has no built-in function to traverse JSON of arbitrary depth.
    """

    @pandas_udf("array<struct<figure_path:string,figure:double>>")
    def extract_metrics(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: list(_iter_numeric_values(text)))

    passthrough_columns = [name for name in reports_df.columns if name != "json_text"]
    valid_json = when(is_well_formed(col("json_text")), col("json_text")).otherwise(
        "{}"
    )
    return reports_df.select(*passthrough_columns, inline(extract_metrics(valid_json)))
