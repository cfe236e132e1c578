"""Streaming jobs for prediction requests and delivered prediction files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    to_date,
    trunc,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from weatherframe.operators.nearest import build_site_index
from weatherframe.operators.prediction_answers import (
    ANSWER_COLUMNS,
    lookup_predictions,
    prepare_requests,
)
from weatherframe.operators.predictions import filter_reachable, get_served_predictions
from weatherframe.operators.upserts import upsert, read_matching_rows
from weatherframe.sources.prediction_files import parse_deliveries
from weatherframe.storage.scratch import checkpoint
from weatherframe.storage.snapshots import Output, SnapshotTable
from weatherframe.streaming.runner import build_foreach_batch_writer


def answer_requests(
    requests: DataFrame,
    predictions: DataFrame,
    sites: DataFrame | None,
    output: Output,
    date_style: str = "standard",
) -> DataStreamWriter:
    """Append each request's answer to the ``answer_log`` Parquet directory exactly once.

    The served predictions and the site index are built once at startup, not for every batch.
    """
    served = (
        output.table("predictions_at_start")
        .replace(get_served_predictions(predictions))
        .read()
    )
    has_predictions = not predictions.isEmpty()
    site_index = build_site_index(output.spark, sites)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        answers = lookup_predictions(
            prepare_requests(batch_df, site_index, date_style), served, has_predictions
        )
        output.append_batch("answer_log", answers.select(*ANSWER_COLUMNS), batch_id)

    return build_foreach_batch_writer(requests, output, "answer_log", process_batch)


def count_request_windows(
    requests: DataFrame,
    sites: DataFrame | None,
    output: Output,
    date_style: str = "standard",
) -> DataStreamWriter:
    """Count requests per province in one-hour windows that slide every 15 minutes.

    Each batch adds its counts to the totals stored in ``request_windows`` for the affected windows.
    """
    key = ["province", "window_start"]
    table = output.table("request_windows", partition_by="window_date", key=key)
    site_index = build_site_index(output.spark, sites)

    def sum_counts(counts: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in ("n_requests", "n_invalid"))
        return counts.groupBy(*key, "window_date").agg(*totals)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if _is_batch_committed(table, batch_id):
            return
        counts = (
            prepare_requests(batch_df, site_index, date_style)
            .filter(col("province").isNotNull())
            .groupBy("province", window("received_at", "1 hour", "15 minutes"))
            .agg(count("*").alias("n_requests"), count("problem").alias("n_invalid"))
            .withColumn("window_start", col("window.start"))
            .withColumn("window_date", to_date("window_start"))
            .drop("window")
        )
        upsert(table, checkpoint(counts), sum_counts, batch=batch_id)

    return build_foreach_batch_writer(
        requests, output, "request_windows", process_batch
    )


def track_deliveries(
    files: DataFrame, sites: DataFrame, output: Output
) -> DataStreamWriter:
    """Append deliveries to ``delivered_lines`` and track province coverage in ``delivery_reach``.

    Invalid files go to ``rejected_deliveries``. Coverage is a running total: each batch adds its
    files and any hours that earlier batches have not recorded in ``delivered_hours``.
    """
    hours_table = output.table(
        "delivered_hours", partition_by="month", key=["province", "local_ts"]
    )
    coverage_table = output.table("delivery_reach")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if _is_batch_committed(coverage_table, batch_id):
            return
        parsed = parse_deliveries(batch_df)
        output.append_batch("rejected_deliveries", parsed.rejected, batch_id)
        reachable_lines = filter_reachable(
            output.append_batch("delivered_lines", parsed.rows, batch_id), sites
        )

        month = trunc(to_date("local_ts"), "month").alias("month")
        new_hours = checkpoint(
            reachable_lines.select(*hours_table.key, month).distinct()
        )
        if hours_table.version:
            existing_hours = read_matching_rows(
                hours_table, new_hours, hours_table.key
            ).filter(col("batch") < batch_id)
            new_hours = checkpoint(
                new_hours.join(existing_hours, hours_table.key, "anti")
            )
        hours_table.upsert(
            lambda: new_hours.withColumn("batch", lit(batch_id).cast("long"))
        )

        partial_coverage = _compute_coverage(reachable_lines, new_hours)
        if coverage_table.version:
            partial_coverage = partial_coverage.unionByName(coverage_table.read())
        coverage_table.replace(_aggregate_coverage(partial_coverage), batch=batch_id)

    return build_foreach_batch_writer(files, output, "delivery_reach", process_batch)


def _is_batch_committed(table: SnapshotTable, batch_id: int) -> bool:
    return table.note.get("batch") == batch_id


def _compute_coverage(lines: DataFrame, new_hours: DataFrame) -> DataFrame:
    delivery_stats = lines.groupBy("province").agg(
        count_distinct("file_id").alias("n_files"),
        F.min("local_ts").alias("first_hour"),
        F.max("local_ts").alias("last_hour"),
        F.max("delivered_at").alias("last_delivered_at"),
    )
    hour_counts = new_hours.groupBy("province").agg(count("*").alias("n_hours"))
    return delivery_stats.unionByName(hour_counts, allowMissingColumns=True)


def _aggregate_coverage(partial_coverage: DataFrame) -> DataFrame:
    return partial_coverage.groupBy("province").agg(
        F.sum("n_files").alias("n_files"),
        F.sum("n_hours").alias("n_hours"),
        F.min("first_hour").alias("first_hour"),
        F.max("last_hour").alias("last_hour"),
        F.max("last_delivered_at").alias("last_delivered_at"),
    )
