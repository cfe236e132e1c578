"""Windows, runs and recurrences over series with at most one row per hour or day.

A window over a whole series would put a very long one into a single task. These helpers split the
time axis into blocks instead, process the blocks in parallel, and exchange only a few boundary or
summary rows per block. ``position`` always names a column of whole hours or days that is unique
within the keys.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_append,
    arrays_zip,
    col,
    collect_list,
    element_at,
    explode,
    floor,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from weatherframe.operators.frames import get_shuffle_partitions
from weatherframe.storage.scratch import checkpoint

BLOCK_SIZE = 1024
SCAN_BLOCK_SIZE = 128

_BATCH_ROWS = 20_000

# Minimum distinct keys per task for hash partitions to be roughly balanced.
_MIN_TASK_KEYS = 50


def _block(position: Column, block_size: int) -> Column:
    return floor(position / block_size)


def _replicate_to_blocks(
    df: DataFrame, position: str, before: int, after: int, block_size: int
) -> DataFrame:
    """Replicate each row to every ``_block`` whose windows can include it."""
    pos = col(position)
    target_blocks = sequence(
        _block(pos - after, block_size), _block(pos + before, block_size)
    )
    return df.withColumn("_block", explode(target_blocks))


def with_bounded_window(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    compute: Callable[[DataFrame, WindowSpec], DataFrame],
    before: int = 0,
    after: int = 0,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add window columns that look at most ``before`` positions back and ``after`` ahead.

    ``compute`` receives the rows and a window ordered by time. Rows near a block boundary are
    replicated to the adjacent block for the computation, and the replicas are dropped afterwards.
    """
    window = Window.partitionBy(*keys, "_block").orderBy(position)
    computed = compute(
        _replicate_to_blocks(df, position, before, after, block_size), window
    )
    return computed.where(col("_block") == _block(col(position), block_size)).drop(
        "_block"
    )


def with_last_and_mean(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    values: Mapping[tuple[str, str], Column],
    max_lag: int,
    min_lag: int,
    n_tasks: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add the last and the mean of the non-null values ``max_lag`` to ``min_lag`` positions back.

    ``values`` maps each pair of (last, mean) output names to its input. The results equal those of
    a range window, which Spark would re-aggregate for every row. Here the blocks are repartitioned
    into ``n_tasks`` partitions, each held in memory and summed in vectorized batches. Rows with the
    same first key stay clustered in the output, unless its cardinality is too low to fill the tasks.
    """
    cardinality = df.agg(approx_count_distinct(keys[0])).first()[0]
    partition_keys = keys[:1] if cardinality >= _MIN_TASK_KEYS * n_tasks else keys
    partitioned = _replicate_to_blocks(
        df, position, max_lag, 0, block_size
    ).repartition(n_tasks, *partition_keys, "_block")
    input_cols = [f"_value_{n}" for n in range(len(values))]
    stride = max_lag + block_size
    partitioned = partitioned.withColumns(
        {name: v.cast("double") for name, v in zip(input_cols, values.values())}
    )
    double_cols = [name for name, dtype in partitioned.dtypes if dtype == "double"]
    passthrough_cols = df.columns
    output_cols = [name for names in zip(*values) for name in names]

    def unpack_doubles(batch: pa.RecordBatch) -> pa.RecordBatch:
        flat = batch["_doubles"].flatten()
        for index, name in enumerate(double_cols):
            batch = batch.append_column(
                name, flat.take(np.arange(index, len(flat), len(double_cols)))
            )
        return batch.drop_columns("_doubles")

    def sort_partition(partition: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return the sorted rows and their offsets, with a disjoint range per key and block."""
        group_ids = np.zeros(len(partition), np.int64)
        for name in (*keys, "_block"):
            key = partition[name].dictionary_encode(null_encoding="encode")
            composite_ids = group_ids * len(key.dictionary) + key.indices.to_numpy()
            group_ids, _ = pd.factorize(composite_ids, sort=True)
        offsets_in_block = (
            partition[position].to_numpy() - partition["_block"].to_numpy() * block_size
        )
        offsets = group_ids * stride + max_lag + offsets_in_block
        order = np.argsort(offsets)
        return partition.take(order), offsets.take(order)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        partition, offsets = sort_partition(
            pa.concat_batches([unpack_doubles(first), *map(unpack_doubles, batches)])
        )
        non_replica_indices = np.flatnonzero(offsets % stride >= max_lag)
        for batch_start in range(0, len(non_replica_indices), _BATCH_ROWS):
            batch_indices = non_replica_indices[batch_start : batch_start + _BATCH_ROWS]
            starts = offsets.searchsorted(offsets[batch_indices] - max_lag)
            ends = offsets.searchsorted(offsets[batch_indices] - min_lag, "right")
            lookback = partition.select(input_cols)[starts[0] : ends[-1]]
            aggregates = _compute_range_last_and_mean(
                lookback, starts - starts[0], ends - starts[0]
            )
            columns = partition.select(passthrough_cols).take(batch_indices).columns
            yield pa.record_batch(
                [*columns, *aggregates], [*passthrough_cols, *output_cols]
            )

    # Spark converts one array column to Arrow much faster than the equivalent separate columns.
    packed = partitioned.withColumn("_doubles", array(*double_cols)).drop(*double_cols)
    schema = df.withColumns(dict.fromkeys(output_cols, lit(None).cast("double"))).schema
    return packed.mapInArrow(process_partition, schema)


def _compute_range_last_and_mean(
    batch: pa.RecordBatch, starts: np.ndarray, ends: np.ndarray
) -> list[pa.Array]:
    """Return each column's last non-null value per row range, then each one's mean; null if none."""
    # Terms are added in time order. Differences of running sums would round differently.
    row_indices = (starts + step for step in range((ends - starts).max()))
    term_indices = [
        np.where(indices < ends, indices, len(batch)) for indices in row_indices
    ]
    last_values, means = [], []
    for column in batch.columns:
        n_valid = np.append(
            0, column.is_valid().to_numpy(zero_copy_only=False).cumsum()
        )
        counts = n_valid[ends] - n_valid[starts]
        padded = np.append(column.fill_null(0.0).to_numpy(), 0.0)
        totals = sum(padded.take(indices) for indices in term_indices)
        last = np.append(0.0, column.drop_null().to_numpy()).take(n_valid[ends])
        last_values.append(pa.array(last, mask=counts == 0))
        means.append(pa.array(totals / np.maximum(counts, 1), mask=counts == 0))
    return last_values + means


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    aggregations: Mapping[str, tuple[Callable[[str], Column], Column]],
    max_step: int = 1,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the ``first`` and ``last`` of each maximal run of positions at most ``max_step`` apart.

    ``aggregations`` maps each additional column to an aggregate function and its input. The
    function must also be able to merge its own partial results, like ``sum``, ``min`` and ``max``.
    """

    def merge_segments(segments: DataFrame, block: Column) -> DataFrame:
        window = Window.partitionBy(*keys, "_block").orderBy("first")
        continues_run = col("first") - lag("last").over(window) <= max_step
        return (
            segments.withColumn("_block", block)
            .withColumn("_opens", when(continues_run, 0).otherwise(1))
            .withColumn("_run", F.sum("_opens").over(window))
            .groupBy(*keys, "_block", "_run")
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                *(
                    aggregate(name).alias(name)
                    for name, (aggregate, _) in aggregations.items()
                ),
            )
            .drop("_block", "_run")
        )

    unit_segments = df.select(
        *keys,
        col(position).alias("first"),
        col(position).alias("last"),
        *(value.alias(name) for name, (_, value) in aggregations.items()),
    )
    block_segments = merge_segments(unit_segments, _block(col("first"), block_size))
    # Only a block's first and last segment can continue in another. Merge them under a null block.
    lookback_block = _block(col("first") - max_step, block_size)
    lookahead_block = _block(col("last") + max_step, block_size)
    return merge_segments(
        block_segments, when(lookback_block == lookahead_block, lookback_block)
    )


def explode_spans(
    spans: DataFrame, keys: Sequence[str], position: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return a row per key and position from ``first`` to ``last``, splitting spans across tasks."""
    blocks = sequence(_block(col("first"), block_size), _block(col("last"), block_size))
    start = col("_block") * block_size
    positions = sequence(
        greatest("first", start), least("last", start + block_size - 1)
    )
    # Set the partition count explicitly, or AQE would coalesce these few rows before the explode.
    segments = spans.withColumn("_block", explode(blocks))
    partitioned = segments.repartition(get_shuffle_partitions(spans), *keys, "_block")
    return partitioned.select(*keys, explode(positions).alias(position))


@dataclass(frozen=True)
class Recurrence:
    """A numeric state updated by one step per row, where consecutive steps compose into one."""

    initial: float
    apply: Callable[[Column, Column], Column]
    compose: Callable[[Column, Column], Column]

    def _combined(self, steps: Column) -> Column:
        return F.aggregate(F.slice(steps, 2, size(steps)), get(steps, 0), self.compose)

    def _states_before(self, steps: Column, start: Column) -> Column:
        def append_next_state(states: Column, step: Column) -> Column:
            return array_append(states, self.apply(element_at(states, -1), step))

        all_but_last = F.slice(steps, 1, size(steps) - 1)
        return F.aggregate(
            all_but_last, array(start).cast("array<double>"), append_next_state
        )

    def with_state_before(
        self,
        df: DataFrame,
        keys: Sequence[str],
        position: str,
        step: Column,
        output_col: str,
        block_size: int = SCAN_BLOCK_SIZE,
    ) -> DataFrame:
        """Add the state before each row's step, using a parallel prefix scan.

        Each block composes its steps into one. A scan over those gives the state at the start of
        every block, from which each block replays its own rows.
        """
        passthrough_cols = [
            name for name in df.columns if name not in (*keys, position)
        ]
        entry = struct(position, step.alias("_step"), *passthrough_cols)
        blocks = df.groupBy(
            *keys, _block(col(position), block_size).alias("_block")
        ).agg(sort_array(collect_list(entry)).alias("_rows"))
        blocks = checkpoint(blocks)
        summary = struct("_block", self._combined(col("_rows._step")).alias("_step"))
        series = blocks.groupBy(*keys).agg(
            sort_array(collect_list(summary)).alias("_blocks")
        )
        start_states = self._states_before(
            col("_blocks._step"), lit(self.initial)
        ).alias("_start")
        block_starts = series.select(
            *keys,
            inline(arrays_zip(col("_blocks._block").alias("_block"), start_states)),
        )
        states = self._states_before(col("_rows._step"), col("_start")).alias(
            output_col
        )
        replayed = blocks.join(block_starts, [*keys, "_block"]).select(
            *keys, inline(arrays_zip("_rows", states))
        )
        return replayed.select(*keys, "_rows.*", output_col).drop("_step")
