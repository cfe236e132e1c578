"""Jobs that ingest predictions, maintain the serving tables, and answer prediction requests."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from weatherframe.catalog import MEASURES, PREDICTION_KEY
from weatherframe.operators import deliveries, predictions
from weatherframe.operators.frames import literal_dataframe, ensure_min_parallelism
from weatherframe.operators.keyed import broadcast_if_small
from weatherframe.operators.outcomes import OUTCOME_COLUMNS
from weatherframe.operators.prediction_answers import (
    ANSWER_COLUMNS,
    answer_predictions,
    is_unanswered,
    lookup_predictions,
    prepare_requests,
    write_responses,
)
from weatherframe.sources.model_reports import (
    read_model_reports,
    extract_report_metrics,
)
from weatherframe.sources.prediction_files import FILE_ORDER_COLUMNS, read_predictions
from weatherframe.sources.tables import (
    double_columns_ddl,
    read_parquet,
    read_table,
    table_path,
)
from weatherframe.sources.text_folders import write_text_files
from weatherframe.storage.snapshots import Output, SnapshotTable

_SERVED_SCHEMA = (
    f"province string, datetime string, file_id bigint, {double_columns_ddl(MEASURES)}"
)


def _build_answers(
    spark: SparkSession, data_dir: str, date_style: str = "standard"
) -> DataFrame:
    """Build the answer to each prediction request from ``predictions_raw``."""
    return answer_predictions(
        ensure_min_parallelism(
            read_table(spark, data_dir, "prediction_requests"), "request_id"
        ),
        read_table(spark, data_dir, "predictions_raw").drop("run_id", "issued_at"),
        read_table(spark, data_dir, "provinces"),
        date_style=date_style,
    )


def answer_prediction_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_style: str = "standard",
) -> DataFrame:
    """Answer each prediction request with the three models' predictions or a failure reason.

    Returns one row per request. The location is snapped to the nearest province, the date and hour
    are normalized, and the first prediction loaded for that exact key is used. ``reason`` is the
    first applicable value of ``bad_coordinate``, ``missing_param``, ``bad_date``, ``bad_hour``,
    ``hour_out_of_range``, ``not_ready``, ``not_found`` and ``ok``.

    ``date_style`` may also be ``year_day_month``, which parses ``2026-04-05`` as 4 May, or
    ``free_text``, which accepts the formats supported by ``parse_free_text_dates``.

    Writes the flat ``answers`` table and the nested ``responses`` as JSON Lines.
    """
    output = Output(spark, output_dir)
    answers = (
        output.table("answers")
        .replace(_build_answers(spark, data_dir, date_style))
        .read()
    )
    write_responses(answers, output)
    return answers.select(*ANSWER_COLUMNS)


def export_prediction_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_style: str = "standard",
) -> DataFrame:
    """Write the response documents as JSON Lines and return the written rows.

    Returns one row per request with its outcome, ``data`` (nested by variable and model, or null on
    error) and ``meta`` (the parsed request and its lookup key).
    """
    return write_responses(
        _build_answers(spark, data_dir, date_style), Output(spark, output_dir)
    ).read()


def _write_load_report(files_by_kind: dict[str, DataFrame], output: Output) -> None:
    """Write a file manifest with any load errors, plus loaded and rejected counts per file kind."""
    listings = (
        files.select(lit(kind).alias("kind"), "path", "problem")
        for kind, files in files_by_kind.items()
    )
    manifest = output.table("files").replace(reduce(DataFrame.union, listings)).read()
    counts = (
        manifest.filter(col("kind") == kind).agg(
            lit(kind).alias("kind"),
            count_if(col("problem").isNull()).alias("n_loaded"),
            count("problem").alias("n_rejected"),
        )
        for kind in files_by_kind
    )
    output.table("load_summary", file_format="json").replace(
        reduce(DataFrame.union, counts)
    )


def answer_from_folders(
    spark: SparkSession,
    requests_path: str,
    predictions_dir: str,
    reports_dir: str,
    output_dir: str | None = None,
    sites_path: str | None = None,
    date_style: str = "standard",
) -> DataFrame:
    """Load directories of prediction CSV files and accuracy reports, then answer requests.

    The first line for each key is used. Missing directories and invalid files do not fail the job;
    if no lines are loaded, valid requests are ``not_ready``. Uses the built-in provinces if
    ``sites_path`` is omitted. Writes ``answers``, ``responses``, ``reports``, the ``files``
    manifest and ``load_summary``.
    """
    output = Output(spark, output_dir)
    load_result = read_predictions(spark, predictions_dir, missing_ok=True)
    reports = read_model_reports(spark, reports_dir, missing_ok=True)
    reports = output.table("reports").replace(reports).read()

    report_files = reports.withColumn("problem", when(~col("readable"), "unreadable"))
    _write_load_report(
        {"predictions": load_result.files, "reports": report_files}, output
    )

    requests = ensure_min_parallelism(
        read_parquet(spark, requests_path, "prediction_requests"), "request_id"
    )
    sites = read_parquet(spark, sites_path, "provinces") if sites_path else None
    answers = answer_predictions(
        requests, load_result.rows, sites, FILE_ORDER_COLUMNS, date_style
    )
    answers = output.table("answers").replace(answers).read()
    write_responses(answers, output)
    line_no = col("line_no").cast("int")
    return answers.select(
        "request_id", *OUTCOME_COLUMNS, *PREDICTION_KEY, "file_id", line_no, *MEASURES
    )


def _stage_prediction_files(spark: SparkSession, data_dir: str) -> str:
    return write_text_files(
        read_table(spark, data_dir, "prediction_files"), "file_id", "csv_text", "csv"
    )


def _stage_report_files(spark: SparkSession, data_dir: str) -> str:
    return write_text_files(
        read_table(spark, data_dir, "model_reports"), "report_id", "json_text", "json"
    )


def answer_from_prediction_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_style: str = "standard",
) -> DataFrame:
    """Stage the delivered files and reports in directories and answer requests from them.

    Returns one row per request, as in ``answer_from_folders``. Files take precedence in ID order.
    ``file_id`` and ``line_no`` identify the source line of each answer.
    """
    return answer_from_folders(
        spark,
        table_path(data_dir, "prediction_requests"),
        _stage_prediction_files(spark, data_dir),
        _stage_report_files(spark, data_dir),
        output_dir,
        table_path(data_dir, "provinces"),
        date_style,
    )


def answer_from_store(
    spark: SparkSession,
    requests_path: str,
    store_dir: str,
    output_dir: str | None = None,
    sites_path: str | None = None,
    date_style: str = "free_text",
) -> DataFrame:
    """Answer a batch of requests from a stored prediction table without modifying it.

    The store is either ``served_predictions`` from ``merge_prediction_deliveries`` or
    ``prediction_store`` from ``publish_prediction_store``. If it is missing or empty, valid
    requests are ``not_ready``. ``file_id`` identifies the source delivery, if any. Uses the
    built-in provinces if ``sites_path`` is omitted. Writes ``answers`` and ``responses``.
    """
    output = Output(spark, output_dir)
    store = SnapshotTable(spark, store_dir)
    served = literal_dataframe(spark, [], _SERVED_SCHEMA)
    if store.version:
        served = served.unionByName(store.read(), allowMissingColumns=True).select(
            *served.columns
        )
    requests = ensure_min_parallelism(
        read_parquet(spark, requests_path, "prediction_requests"), "request_id"
    )
    sites = read_parquet(spark, sites_path, "provinces") if sites_path else None
    prepared = prepare_requests(requests, sites, date_style)
    answers = lookup_predictions(prepared, served, ready=not served.isEmpty())
    answers = output.table("answers").replace(answers).read()
    write_responses(answers, output)
    return answers.select("request_id", *OUTCOME_COLUMNS, *served.columns)


def answer_from_prediction_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_style: str = "free_text",
) -> DataFrame:
    """Refresh the prediction store once and serve both request tables from it.

    Returns one row per request in ``prediction_requests`` and ``worded_requests``, with the table
    name in ``source``. Updates the ``merge_prediction_deliveries`` tables and writes the
    ``answer_from_store`` tables to a subdirectory named after each source.
    """
    output = Output(spark, output_dir)
    merge_prediction_deliveries(spark, data_dir, output.root)

    def answer_request_table(source: str) -> DataFrame:
        answers = answer_from_store(
            spark,
            table_path(data_dir, source),
            output.path("served_predictions"),
            output.path(source),
            table_path(data_dir, "provinces"),
            date_style,
        )
        return answers.select(lit(source).alias("source"), "*")

    return answer_request_table("prediction_requests").union(
        answer_request_table("worded_requests")
    )


def load_prediction_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV files with differing headers into one typed table that records line order.

    Returns one row per data line of each file with province and datetime header columns. Columns
    are matched by exact name, keys are not normalized, and non-numeric or non-finite measures
    become null.

    Writes ``prediction_lines``, and ``rejected_files`` with the reason for each rejection.
    """
    output = Output(spark, output_dir)
    load_result = read_predictions(
        spark, _stage_prediction_files(spark, data_dir), missing_ok=True
    )
    output.table("rejected_files").replace(load_result.rejected)
    lines = load_result.rows.select(
        "file_id", col("line_no").cast("int"), *PREDICTION_KEY, *MEASURES
    )
    return output.table("prediction_lines").replace(lines).read()


def load_model_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load JSON accuracy reports with any schema, replacing malformed reports with ``{}``.

    Returns one row per report with its ``readable`` flag, top-level ``shape`` and ``n_members``.

    Writes ``reports`` and ``unreadable_reports``.
    """
    output = Output(spark, output_dir)
    runs = read_table(spark, data_dir, "model_reports").select("report_id", "run_id")
    parsed_reports = read_model_reports(
        spark, _stage_report_files(spark, data_dir), missing_ok=True
    )
    reports = (
        output.table("reports")
        .replace(runs.join(parsed_reports.drop("path"), "report_id"))
        .read()
    )
    unreadable = reports.filter(~col("readable")).select("report_id", "run_id")
    output.table("unreadable_reports").replace(unreadable)
    return reports


def flatten_report_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the accuracy reports into queryable rows of numeric values and their paths.

    Returns one row per JSON number at any depth of a well-formed report. ``figure_path`` is its
    JSON Pointer. Numeric strings are ignored.
    """
    reports = read_table(spark, data_dir, "model_reports")
    return extract_report_metrics(reports.select("report_id", "json_text"))


def filter_predictions(
    spark: SparkSession,
    data_dir: str,
    province: str = "Zêm Vrạ",
    datetime: str = "2026-05-03 12:00:00",
) -> DataFrame:
    """Return every stored prediction for one province and hour, nested by variable and model.

    Both strings must match exactly. Duplicates are retained to expose rows shadowed by the served
    prediction.
    """
    raw_predictions = read_table(spark, data_dir, "predictions_raw").drop("issued_at")
    matching = predictions.filter_predictions(raw_predictions, province, datetime)
    return predictions.nest_predictions(predictions.with_finite_measures(matching))


def publish_prediction_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the first prediction per province and hour as a date-partitioned lookup table.

    Returns one row per exact key. ``target_date`` is null for a datetime no request can produce.

    Writes ``prediction_store`` and quarantines rows with incomplete keys in ``keyless_predictions``.
    """
    output = Output(spark, output_dir)
    raw_predictions = read_table(spark, data_dir, "predictions_raw")
    output.table("keyless_predictions").replace(
        raw_predictions.filter(~predictions.has_key())
    )
    served = predictions.with_target_date(
        predictions.get_served_predictions(raw_predictions.drop("issued_at"))
    )
    store = output.table("prediction_store", partition_by="target_date").replace(served)
    return store.read().select(
        *PREDICTION_KEY, "target_date", "src_ord", "run_id", *MEASURES
    )


def merge_prediction_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered files into the served predictions, giving newer deliveries precedence.

    Returns one row per key, with an ``outcome`` of ``kept``, ``updated`` or ``inserted``. The first
    line for a key in the latest file overwrites the entire row, even with null values.

    Updates ``served_predictions`` and ``rejected_files`` incrementally. Each run processes only the
    predictions loaded and files delivered since the previous run, and writes only their keys.
    """
    output = Output(spark, output_dir)
    served_table = output.table(
        "served_predictions", partition_by="target_date", key=PREDICTION_KEY
    )
    deliveries.merge_loaded_predictions(
        served_table, read_table(spark, data_dir, "predictions_raw")
    )
    deliveries.merge_delivered_files(
        served_table, read_table(spark, data_dir, "prediction_files"), output
    )
    merged = deliveries.with_merge_outcome(served_table.read())
    return merged.select(*PREDICTION_KEY, "outcome", "file_id", *MEASURES)


def reanswer_after_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_style: str = "standard",
) -> DataFrame:
    """Retry requests that had no matching prediction against newly delivered files.

    Returns one row per retried request with its new answer. Only deliveries are searched, since
    these keys are missing from the raw predictions. If several deliveries contain a key, the latest
    is used.

    Writes all initial answers to ``answers``, with unmatched requests in a separate partition,
    then overwrites only that partition.
    """
    initial_answers = _build_answers(spark, data_dir, date_style).select(
        *ANSWER_COLUMNS,
        lit(None).cast("long").alias("file_id"),
        is_unanswered().cast("long").alias("n_retries"),
    )
    answers_table = (
        Output(spark, output_dir)
        .table("answers", partition_by="n_retries")
        .replace(initial_answers)
    )

    files = read_table(spark, data_dir, "prediction_files")
    updates = deliveries.deliveries_to_served_rows(files).select(
        *PREDICTION_KEY, "file_id", *MEASURES
    )
    delivered_predictions = broadcast_if_small(updates)
    raw_predictions = read_table(spark, data_dir, "predictions_raw").filter(
        predictions.has_key()
    )
    ready = not (delivered_predictions.isEmpty() and raw_predictions.isEmpty())

    null_problem_col = lit(None).cast("string").alias("problem")
    pending_requests = answers_table.read(["1"]).select(
        "request_id", *PREDICTION_KEY, null_problem_col
    )
    retry_answers = lookup_predictions(
        pending_requests, delivered_predictions, ready
    ).select(*ANSWER_COLUMNS, "file_id")
    retried = answers_table.put_partition(retry_answers, 1).read(["1"])
    return retried.select(
        "request_id", "code", "reason", *PREDICTION_KEY, "file_id", *MEASURES
    )
