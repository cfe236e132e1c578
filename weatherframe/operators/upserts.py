"""Merge landed batches into stored tables, tolerating replays, late data and interrupted jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from weatherframe.catalog import READING_FIELDS
from weatherframe.functions import clock
from weatherframe.operators.frames import compute_num_tasks
from weatherframe.operators.history import (
    POINT_DAY_KEY,
    READING_KEY,
    VERSION_ORDER,
    local_date,
    get_skew_safe_versions,
)
from weatherframe.operators.keyed import broadcast_if_small, last_per_key, lookup_join
from weatherframe.operators.series import hourly_versions, newest_versions
from weatherframe.storage.scratch import checkpoint_as_parquet, cached, checkpoint
from weatherframe.storage.snapshots import (
    Output,
    SnapshotTable,
    collect_partition_values,
)

# Target number of versions per task, small enough to sort in memory.
VERSIONS_PER_TASK = 500_000


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, n_batches: int
) -> list[DataFrame]:
    """Split a backlog into ``n_batches`` equal intervals of arrival time, oldest first."""
    arrival = col(arrival_col)
    first, last = df.agg(
        clock.to_epoch_micros(F.min(arrival)), clock.to_epoch_micros(F.max(arrival))
    ).first()
    if first is None:
        return [df]
    batches = []
    for i in range(1, n_batches):
        cutoff = clock.from_seconds(
            lit((first + (last - first) * i // n_batches) // 1_000_000)
        )
        batches.append(df.filter(arrival < cutoff))
        df = df.filter(arrival >= cutoff)
    return [*batches, df]


def read_matching_rows(
    table: SnapshotTable,
    df: DataFrame,
    columns: Sequence[str],
    without: Sequence[str] = (),
) -> DataFrame:
    """Read the stored rows that match a row of ``df`` on the partition and ``columns``.

    Only those partitions are scanned, and for a typical batch size the stored rows are not
    shuffled. The columns listed in ``without`` are dropped.
    """
    partitions = collect_partition_values(df, col(table.partition_by))
    lookup_keys = broadcast_if_small(df.select(*columns).distinct())

    def filter_matching(stored: DataFrame) -> DataFrame:
        return stored.drop(*without).join(lookup_keys, list(columns), "semi")

    # Non-key columns may differ between layers, so they can only be matched on a key's latest row.
    can_push_down = set(columns) <= {*table.key, table.partition_by}
    return (
        table.read(partitions, filter_matching)
        if can_push_down
        else filter_matching(table.read(partitions))
    )


def upsert(
    table: SnapshotTable,
    updates: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    **note: int,
) -> None:
    """Upsert one row per key in ``updates``, merging new and stored rows with ``combine``."""

    def merge_rows() -> DataFrame:
        if not table.version:
            return combine(updates)
        return combine(
            updates.unionByName(read_matching_rows(table, updates, table.key))
        )

    table.upsert(merge_rows, **note)


def _colocate_versions(
    versions: DataFrame,
    counts: DataFrame | None,
    stored: DataFrame | None,
    key: Sequence[str],
) -> DataFrame:
    """Union new and stored versions, flagged by ``_stored``, and range-partition evenly by key."""
    candidates = versions.withColumn("_stored", lit(False))
    n_stored = 0
    if stored is not None:
        if counts is not None:
            # With many nearly empty partitions in the union, Spark would resample the new versions.
            n_stored = stored.count()
            stored = stored.coalesce(n_stored // VERSIONS_PER_TASK + 1)
        stored = stored.withColumn("_stored", lit(True))
        candidates = candidates.unionByName(stored, allowMissingColumns=True)
    if counts is None:
        n_tasks = compute_num_tasks(candidates, VERSIONS_PER_TASK)
    else:
        avg_group_size = counts.agg(
            try_divide(F.sum("count") + n_stored, count("*"))
        ).first()[0]
        n_tasks = compute_num_tasks(counts, VERSIONS_PER_TASK / (avg_group_size or 1))
    return candidates.repartitionByRange(n_tasks, *key)


def _read_merged_rows(
    table: SnapshotTable, stored: DataFrame | None, version: int
) -> DataFrame:
    """Return the rows written by ``version`` plus the earlier ``stored`` rows it did not replace."""
    written = table.written_by(version)
    if stored is None:
        return written
    overlapping_writes = table.written_by(
        version, collect_partition_values(stored, col(table.partition_by))
    )
    return written.unionByName(
        checkpoint_as_parquet(stored.join(overlapping_writes, table.key, "anti"))
    )


def upsert_latest(
    table: SnapshotTable,
    versions: DataFrame,
    order_by: Sequence[str],
    lookup_cols: Sequence[str] = (),
    counts: DataFrame | None = None,
    read_back: bool = False,
) -> DataFrame | None:
    """Upsert the latest version of each key, only if it sorts after the stored one.

    The versions are shuffled once, into the write layout, so heavily skewed keys should be reduced
    first. Only the key and ordering columns of stored rows are read. They are looked up by key, or
    by ``lookup_cols``, coarser columns that the key determines.

    Passing ``counts`` of the versions by those columns and the partition avoids extra scans to plan
    the merge. With ``read_back`` the stored values are read as well, and the result is what
    :func:`read_matching_rows` would return after the write, without a second table lookup.
    """
    group_cols = list(dict.fromkeys([table.partition_by, *table.key]))
    value_cols = [
        name
        for name in versions.columns
        if name not in (*group_cols, *order_by, *lookup_cols)
    ]
    lookup_df, join_keys = versions if counts is None else counts, list(
        lookup_cols or table.key
    )
    version, stored = 0, None

    def select_newer_versions() -> DataFrame:
        nonlocal version, stored
        version, stored_keys = table.version, None
        if version and read_back:
            stored = checkpoint_as_parquet(
                read_matching_rows(table, lookup_df, join_keys)
            )
            stored_keys = stored.drop(*value_cols)
        elif version:
            stored_keys = checkpoint(
                read_matching_rows(table, lookup_df, join_keys, without=value_cols)
            )
        candidates = _colocate_versions(versions, counts, stored_keys, group_cols)
        latest = last_per_key(candidates, group_cols, [*order_by, "_stored"])
        output_cols = dict.fromkeys([*table.key, *order_by, *versions.columns])
        return latest.filter(~col("_stored")).select(*output_cols)

    table.upsert(select_newer_versions, laid_out=True)
    return (
        _read_merged_rows(table, stored, version + 1).dropna(subset=join_keys)
        if read_back
        else None
    )


def history_table(output: Output, name: str = "history") -> SnapshotTable:
    """Return a table of deduplicated readings, partitioned by date."""
    return output.table(name, partition_by="local_date", key=READING_KEY)


def count_landed_per_day(landed: DataFrame) -> DataFrame:
    """Return the ``count`` of landed rows per point and day, checkpointed for merge planning."""
    return checkpoint(landed.groupBy("point_id", local_date()).count())


def merge_readings(
    history: SnapshotTable,
    landed: DataFrame,
    columns: tuple[str, ...] = ("province", *READING_FIELDS),
    daily_counts: DataFrame | None = None,
    read_back: bool = False,
) -> DataFrame | None:
    """Upsert landed readings into a :func:`history_table`, writing only newer versions.

    Stored rows keep their version, so the merge is idempotent and independent of batch order. It
    is planned from ``daily_counts``, the output of :func:`count_landed_per_day`, if given. With
    ``read_back`` it returns the deduplicated readings of each point and day present in ``landed``.
    """
    versions = get_skew_safe_versions(landed, *columns, counts=daily_counts)
    dated = versions.withColumn("local_date", local_date())
    return upsert_latest(
        history, dated, VERSION_ORDER, POINT_DAY_KEY, daily_counts, read_back
    )


def merge_hourly_payloads(
    series: SnapshotTable, ledger: SnapshotTable, payloads: DataFrame
) -> None:
    """Upsert hourly payloads into one series per location, counting each fetch only once.

    The ledger is a write-ahead log that records each fetch under the series version that will
    include it. If the job fails between the two writes, the series never reaches that version, so
    the entry is ignored and the next merge overwrites it.
    """
    version = series.version
    new_payloads = payloads.filter(col("interval_name") == "hourly")
    if version:
        merged_fetches = ledger.read().filter(col(ledger.partition_by) <= version)
        new_payloads = lookup_join(
            new_payloads, merged_fetches.select("fetch_id"), ["fetch_id"], "anti"
        )
    ledger.put_partition(new_payloads.select("fetch_id").distinct(), version + 1)
    with cached(hourly_versions(new_payloads)) as versions:
        upsert(series, versions, newest_versions)
