"""Incrementally ingest API responses from the landing table into one typed table per interval."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from weatherframe.catalog import FIELDS
from weatherframe.operators.blocks import decode_blocks, get_quarantined_payloads
from weatherframe.operators.keyed import broadcast_if_small, first_per_key, lookup_join
from weatherframe.operators.nearest_search import LOCATION_COLUMNS
from weatherframe.operators.series import current_snapshots, expand_series
from weatherframe.storage.scratch import cached
from weatherframe.storage.snapshots import Output, SnapshotTable

TYPED_TABLES = {interval: f"{interval}_series" for interval in FIELDS} | {
    "current": "snapshots"
}

_SOURCE_COLUMNS = ("endpoint", *LOCATION_COLUMNS)


def ingest_new_responses(
    landing: SnapshotTable, completed_calls: DataFrame, output: Output
) -> None:
    """Load responses added since the last run into the typed tables and ``replies_quarantine``.

    Each table gets one partition, keyed by the batch's first landing version. ``failed_calls`` is
    written last and stores the last landing version as the high-water mark. If a run fails before
    then, the retry overwrites the same partitions, so no rows are duplicated. ``fetched_calls``
    maps each response to its first request.
    """
    first_version = output.table("failed_calls").note.get("landing", 0) + 1
    last_version = landing.version

    def write_partition(table_name: str, df: DataFrame) -> None:
        output.table(table_name, partition_by="first_landing").put_partition(
            df, first_version
        )

    with cached(
        decode_blocks(landing.read(map(str, range(first_version, last_version + 1))))
    ) as blocks:
        write_partition("replies_quarantine", get_quarantined_payloads(blocks))
        for interval, table_name in TYPED_TABLES.items():
            if interval == "current":
                write_partition(
                    table_name, current_snapshots(blocks, keep=_SOURCE_COLUMNS)
                )
            else:
                write_partition(
                    table_name, expand_series(blocks, interval, keep=_SOURCE_COLUMNS)
                )

    succeeded = col("outcome") == "fetched"
    calls_table = output.table("fetched_calls")
    new_fetches = completed_calls.filter(succeeded).select(
        "fetch_id", "first_request_id"
    )
    all_fetches = (
        new_fetches.union(calls_table.read()) if calls_table.version else new_fetches
    )
    calls_table.replace(first_per_key(all_fetches, ["fetch_id"], ["first_request_id"]))
    output.table("failed_calls").replace(
        completed_calls.filter(~succeeded), landing=last_version
    )


def read_ingested_steps(output: Output) -> DataFrame:
    """Union the typed tables, with each time step's ``field_values`` in catalog order."""

    def read_steps(interval: str) -> DataFrame:
        field_values = (
            array(*FIELDS[interval]).cast("array<double>").alias("field_values")
        )
        interval_col = lit(interval).alias("interval_name")
        typed_df = output.table(TYPED_TABLES[interval]).read()
        return typed_df.select(
            "fetch_id",
            "local_ts",
            "endpoint",
            interval_col,
            *LOCATION_COLUMNS,
            field_values,
        )

    all_steps = reduce(DataFrame.union, map(read_steps, TYPED_TABLES))
    fetched_calls = broadcast_if_small(output.table("fetched_calls").read())
    fetch_id, local_ts, *other_cols = all_steps.columns
    joined = lookup_join(all_steps, fetched_calls, [fetch_id])
    return joined.select(fetch_id, local_ts, "first_request_id", *other_cols)
