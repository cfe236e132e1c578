"""Incrementally upsert loaded predictions and delivered files into the served table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from weatherframe.catalog import MEASURES, PREDICTION_KEY
from weatherframe.operators.keyed import broadcast_if_small
from weatherframe.operators.predictions import (
    has_key,
    get_served_predictions,
    with_target_date,
)
from weatherframe.operators.upserts import upsert
from weatherframe.sources.prediction_files import parse_deliveries
from weatherframe.storage.scratch import cached, checkpoint
from weatherframe.storage.snapshots import Output, SnapshotTable


def predictions_to_served_rows(predictions: DataFrame) -> DataFrame:
    """Return the first loaded prediction per key, in the served table's schema."""
    served = get_served_predictions(
        predictions.select("src_ord", *PREDICTION_KEY, *MEASURES)
    )
    null_delivery_columns = {
        "delivered_at": lit(None).cast("timestamp_ntz"),
        "file_id": lit(None).cast("long"),
        "line_no": lit(None).cast("int"),
    }
    return with_target_date(served.withColumns(null_delivery_columns))


def deliveries_to_served_rows(deliveries: DataFrame) -> DataFrame:
    """Return the top-ranked row per key from the delivered files, in the served table's schema."""
    parsed_rows = parse_deliveries(
        deliveries.select("file_id", "delivered_at", "csv_text")
    ).rows
    keyed_rows = parsed_rows.filter(has_key()).withColumn(
        "src_ord", lit(None).cast("long")
    )
    return newest_delivery(with_target_date(keyed_rows))


def newest_delivery(versions: DataFrame) -> DataFrame:
    """Keep the first line of the latest file per key, falling back to the first loaded row.

    The selected row retains its ranking columns, so merging is idempotent and unaffected by late
    or out-of-order rows. ``src_ord`` is the key's minimum even when a delivered row is selected.
    """
    position = coalesce("line_no", "src_ord")
    rank_columns = ["delivered_at", "file_id", bitwise_not(position).alias("earliness")]
    grouped = versions.groupBy(*PREDICTION_KEY, "target_date").agg(
        F.min("src_ord").alias("src_ord"),
        F.max(struct(*rank_columns, "line_no", *MEASURES)).alias("winner"),
    )
    return grouped.select("*", "winner.*").drop("winner", "earliness")


def merge_loaded_predictions(served: SnapshotTable, predictions: DataFrame) -> None:
    """Upsert predictions loaded since the table last recorded their count and high-water mark.

    If any new rows fall below the high-water mark, all predictions are merged again.
    """
    n_merged = served.note.get("n_loaded", 0)
    high_water_mark = served.note.get("last_src_ord")
    is_new = lit(True) if high_water_mark is None else col("src_ord") > high_water_mark
    load_stats = predictions.agg(count("*"), count_if(is_new), F.max("src_ord"))
    n_loaded, n_new, last_src_ord = load_stats.first()
    is_append_only = n_loaded - n_new == n_merged
    if n_new or not is_append_only or not served.version:
        updates = predictions_to_served_rows(
            predictions.filter(is_new) if is_append_only else predictions
        )
        upsert(
            served,
            updates,
            newest_delivery,
            n_loaded=n_loaded,
            last_src_ord=last_src_ord,
        )


def merge_delivered_files(
    served: SnapshotTable, deliveries: DataFrame, output: Output
) -> None:
    """Upsert files not yet in the ``merged_files`` ledger and record rejects in ``rejected_files``.

    The ledger is written last, so some files may be merged twice after an interrupted run. This is
    safe because the merge is idempotent.
    """
    ledger, new_ids = output.table("merged_files", key=["file_id"]), deliveries.select(
        "file_id"
    )
    if ledger.version:
        new_ids = broadcast_if_small(new_ids.join(ledger.read(), "file_id", "anti"))
        min_file_id = new_ids.agg(F.min("file_id")).first()[0]
        if min_file_id is None:
            return
        # Pushing down the lower bound lets the scan skip the CSV text of earlier deliveries.
        deliveries = deliveries.filter(col("file_id") >= min_file_id).join(
            new_ids, "file_id", "semi"
        )
    with cached(deliveries) as new_deliveries:
        rejected_table = output.table("rejected_files", key=["file_id"])
        rejected_table.upsert(lambda: parse_deliveries(new_deliveries).rejected)
        upsert(
            served,
            checkpoint(deliveries_to_served_rows(new_deliveries)),
            newest_delivery,
            **served.note
        )
    ledger.upsert(lambda: new_ids)


def with_merge_outcome(served: DataFrame) -> DataFrame:
    """Add ``outcome``: whether the deliveries ``kept``, ``updated`` or ``inserted`` the row."""
    outcome = when(col("file_id").isNull(), "kept").when(
        col("src_ord").isNull(), "inserted"
    )
    return served.withColumn("outcome", outcome.otherwise("updated"))
