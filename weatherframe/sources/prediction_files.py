"""Readers for prediction CSV files, which may have reordered, missing or extra columns.

Spark's CSV source assumes one column order for all files, so this module parses each line using
its own file's header. Keys stay unmodified strings; measures that are not finite numbers are null.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    count,
    first,
    floor,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode_outer,
    regexp_replace,
    split,
    transform,
    when,
    xxhash64,
)

from weatherframe.catalog import MEASURE_HEADERS, MEASURES, PREDICTION_KEY
from weatherframe.functions.csv_cells import split_cells
from weatherframe.functions.numbers import finite, parse_decimal
from weatherframe.operators.frames import with_column_evaluated_once
from weatherframe.operators.keyed import broadcast_if_small, lookup_join
from weatherframe.sources.text_folders import extract_id_from_path, read_texts
from weatherframe.storage.scratch import checkpoint

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_CHUNK_LINES = 2000
_EXPECTED_HEADERS = (*PREDICTION_KEY, *MEASURE_HEADERS)

# Sort order for rows read from a directory: file ID if present, then path and line number.
FILE_ORDER_COLUMNS = ("file_id", "path", "line_no")


class LoadedFiles(NamedTuple):
    """Typed rows from the valid files, and one row per file with its validation ``problem``."""

    rows: DataFrame
    files: DataFrame

    @property
    def rejected(self) -> DataFrame:
        return self.files.filter(col("problem").isNotNull())


def _with_header_layout(files_df: DataFrame, header: Column) -> DataFrame:
    """Add ``_layout`` (each expected column's index, or -1 if missing) and the file's ``problem``."""
    headers_df = with_column_evaluated_once(files_df, "_names", split_cells(header))
    column_indices = transform(
        lit(list(_EXPECTED_HEADERS)),
        lambda name: array_position("_names", name).cast("int") - 1,
    )
    province_index = get("_layout", 0)
    datetime_index = get("_layout", 1)
    rejection_reason = (
        when(province_index.isNull(), "empty_file")
        .when(province_index < 0, "no_province_column")
        .when(datetime_index < 0, "no_datetime_column")
    )
    layout_df = with_column_evaluated_once(headers_df, "_layout", column_indices).drop(
        "_names"
    )
    return layout_df.withColumn("problem", rejection_reason)


def _parse_csv_lines(lines_df: DataFrame, passthrough_columns: list[str]) -> DataFrame:
    """Parse each ``text`` line into typed columns using the indices in ``_layout``."""
    cells_df = with_column_evaluated_once(lines_df, "_cells", split_cells(col("text")))
    aligned_df = with_column_evaluated_once(
        cells_df, "_bound", transform("_layout", lambda i: get("_cells", i))
    )
    measures = F.slice("_bound", len(PREDICTION_KEY) + 1, len(MEASURES))
    parsed_df = aligned_df.withColumn(
        "_numbers", transform(transform(measures, parse_decimal), finite)
    )
    return parsed_df.select(
        *passthrough_columns,
        *(
            nullif(get("_bound", i), lit("")).alias(name)
            for i, name in enumerate(PREDICTION_KEY)
        ),
        *(get("_numbers", i).alias(name) for i, name in enumerate(MEASURES)),
    )


def parse_deliveries(deliveries_df: DataFrame) -> LoadedFiles:
    """Parse a table that stores one whole CSV file per row in ``csv_text``.

    Other columns pass through, and ``line_no`` numbers each file's data lines from 1. Lines are
    repartitioned in chunks before parsing so that a very large file does not cause task skew.
    """
    passthrough_columns = [name for name in deliveries_df.columns if name != "csv_text"]
    text = regexp_replace("csv_text", _BYTE_ORDER_MARK, "")
    line_arrays_df = deliveries_df.select(
        *passthrough_columns,
        array_remove(split(text, r"\r?\n|\r\z"), "").alias("_lines"),
    )
    files_df = _with_header_layout(line_arrays_df, get("_lines", 0))
    lines_df = files_df.filter(col("problem").isNull()).select(
        *passthrough_columns,
        "_layout",
        posexplode_outer("_lines").alias("line_no", "text"),
    )
    chunk_id = floor(col("line_no") / _CHUNK_LINES)
    repartitioned_df = lines_df.filter(col("line_no") > 0).repartition(
        *passthrough_columns, chunk_id
    )
    rows_df = _parse_csv_lines(repartitioned_df, [*passthrough_columns, "line_no"])
    return LoadedFiles(rows_df, files_df.select(*passthrough_columns, "problem"))


def _index_splits(lines_df: DataFrame) -> DataFrame:
    """Return each file split's header layout and offset (``_shift``) from ``_row`` to line number."""
    splits_df = lines_df.groupBy("_file", "split").agg(
        F.max("path").alias("path"),
        F.min("_row").alias("_first_row"),
        min_by("text", "_row").alias("_first_line"),
        count("_row").alias("_n_lines"),
    )
    file_window = Window.partitionBy("_file").orderBy("split")
    n_preceding_lines = F.sum("_n_lines").over(file_window) - col("_n_lines")
    full_file_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = splits_df.withColumn(
        "path", F.max("path").over(full_file_window)
    ).select(
        "_file",
        "path",
        "split",
        extract_id_from_path("file_id").alias("file_id"),
        (n_preceding_lines - col("_first_row")).alias("_shift"),
        first("_first_line", ignorenulls=True).over(full_file_window).alias("_header"),
    )
    return _with_header_layout(offsets_df, col("_header")).drop("_header")


def read_predictions(
    spark: SparkSession, path: str, missing_ok: bool = False
) -> LoadedFiles:
    """Read a CSV file or a directory of CSV files. Rows include ``FILE_ORDER_COLUMNS``.

    Files are read line by line, so a large file is split across tasks. Headers and line numbers
    are then derived from each split's first line and line count.
    """
    raw_df = read_texts(spark, path, whole_files=False, missing_ok=missing_ok)
    # Skip empty lines when assigning IDs so that IDs are consecutive within a split.
    row_id = when(~col("text").isin("", "\r"), monotonically_increasing_id())
    text = regexp_replace("text", r"\r\z", "")
    # Use a path hash as a compact file key. Only the file's null-text row retains the full path.
    file_columns = {
        "_file": xxhash64("path"),
        "path": when(col("text").isNull(), col("path")),
    }
    # Split boundaries depend on the available executors, so checkpoint to compute them only once.
    lines_df = checkpoint(
        raw_df.withColumns({"_row": row_id, "text": text, **file_columns})
    )
    split_index_df = broadcast_if_small(_index_splits(lines_df))

    valid_splits_df = split_index_df.filter(col("problem").isNull())
    numbered_df = lookup_join(
        lines_df.drop("path"), valid_splits_df, ["_file", "split"], "inner"
    )
    numbered_df = numbered_df.withColumn("line_no", col("_row") + col("_shift"))
    rows_df = _parse_csv_lines(
        numbered_df.filter(col("line_no") > 0), list(FILE_ORDER_COLUMNS)
    )
    return LoadedFiles(
        rows_df,
        split_index_df.filter(col("split") == 0).select("file_id", "path", "problem"),
    )


def with_file_headers(predictions_df: DataFrame) -> DataFrame:
    """Select the key and measure columns and rename them to the prediction CSV headers."""
    return predictions_df.select(*PREDICTION_KEY, *MEASURES).toDF(*_EXPECTED_HEADERS)
