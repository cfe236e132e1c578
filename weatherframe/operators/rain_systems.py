"""Track rain systems across space and time using connected-component labelling.

Readings are first aggregated to a fixed-size global grid of half-degree cells, so each day's wet
cell-hours form a bounded graph that a single task can label. Days overlap by one hour, and a
cell-hour with two labels creates an edge between them. These edges are resolved recursively over
increasingly long periods, so even an arbitrarily long-lived system needs only a few passes and is
never collected into a single task.
"""

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    sequence,
    struct,
)

from weatherframe.functions import clock
from weatherframe.functions.numbers import round_to_precision
from weatherframe.operators.keyed import lookup_join
from weatherframe.storage.scratch import checkpoint

CELLS_PER_DEGREE = 2

# A node ID packs a cell-hour's hour, row and column into one integer. The base exceeds the
# number of cells around the globe, so a neighbour offset never wraps into another row or hour.
_NODE_ID_BASE = 1024
_NEIGHBOUR_OFFSETS = (
    dt * _NODE_ID_BASE**2 + dy * _NODE_ID_BASE + dx
    for dt, dy, dx in product((-1, 0, 1), repeat=3)
)
_FORWARD_OFFSETS = tuple(offset for offset in _NEIGHBOUR_OFFSETS if offset > 0)


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run union-find on index pairs, mapping each index to the lowest index in its component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _build_label_table(
    group: pa.Table, nodes: np.ndarray, roots: np.ndarray
) -> pa.Table:
    period = np.full(len(nodes), group["period"][0].as_py())
    return pa.table({"period": period, "node": nodes, "label": nodes[roots]})


def _label_adjacent_cells(cell_hours: pa.Table) -> pa.Table:
    nodes = np.unique(cell_hours["node"].to_numpy())
    roots = np.arange(len(nodes))
    for offset in _FORWARD_OFFSETS:
        candidate_indices = np.minimum(
            np.searchsorted(nodes, nodes + offset), len(nodes) - 1
        )
        matched_indices = np.flatnonzero(nodes[candidate_indices] == nodes + offset)
        roots = _union_components(
            roots, matched_indices, candidate_indices[matched_indices]
        )
    return _build_label_table(cell_hours, nodes, roots)


def _label_edge_components(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["label"].to_numpy(), links["other"].to_numpy()])
    nodes, indices = np.unique(endpoints, return_inverse=True)
    return _build_label_table(
        links, nodes, _union_components(np.arange(len(nodes)), *np.split(indices, 2))
    )


_LABELS_SCHEMA = "period long, node long, label long"


def _resolve_global_labels(local_labels: DataFrame, fan_in: int) -> DataFrame:
    """Recursively merge per-period labels into one global ``label`` per ``node``."""
    nodes = checkpoint(
        local_labels.groupBy("node").agg(
            F.min("label").alias("label"),
            collect_set("label").alias("labels"),
            F.max("period").alias("period"),
        )
    )
    edges = nodes.select(
        (col("period") / fan_in).cast("long").alias("period"),
        "label",
        explode(array_remove("labels", col("label"))).alias("other"),
    )
    node_labels = nodes.select("node", "label")
    if edges.isEmpty():
        return node_labels
    parent_labels = (
        edges.distinct()
        .groupBy("period")
        .applyInArrow(_label_edge_components, _LABELS_SCHEMA)
    )
    label_mapping = _resolve_global_labels(parent_labels, fan_in).toDF(
        "label", "merged"
    )
    global_label = coalesce("merged", "label").alias("label")
    return lookup_join(node_labels, label_mapping, ["label"]).select(
        "node", global_label
    )


def wet_cell_hours(
    readings: DataFrame, points: DataFrame, threshold_mm: float = 1.0
) -> DataFrame:
    """Return the cell-hours whose mean precipitation is at least ``threshold_mm``."""

    def to_cell_index(coordinate: str) -> Column:
        return floor(col(coordinate) * CELLS_PER_DEGREE).cast("int")

    cells = points.select(
        "point_id",
        to_cell_index("latitude").alias("cell_y"),
        to_cell_index("longitude").alias("cell_x"),
    )
    return (
        lookup_join(readings, cells, ["point_id"], "inner")
        .groupBy("local_ts", "cell_y", "cell_x")
        .agg(avg("precipitation").alias("mean_mm"))
        .filter(round_to_precision(col("mean_mm")) >= threshold_mm)
    )


def find_rain_systems(
    cell_hours: DataFrame, period_hours: int = 24, fan_in: int = 128
) -> DataFrame:
    """Return one row per connected component (diagonals included), keyed by its first cell-hour."""
    hour = clock.to_epoch_hour(col("local_ts"))
    node_id = (hour * _NODE_ID_BASE + col("cell_y")) * _NODE_ID_BASE + col("cell_x")
    nodes = checkpoint(cell_hours.withColumn("node", node_id))
    periods = sequence(floor((hour - 1) / period_hours), floor(hour / period_hours))
    period_nodes = nodes.select(explode(periods).alias("period"), "node")
    local_labels = period_nodes.groupBy("period").applyInArrow(
        _label_adjacent_cells, _LABELS_SCHEMA
    )

    labelled_nodes = nodes.join(_resolve_global_labels(local_labels, fan_in), "node")
    per_cell = labelled_nodes.groupBy("label", "cell_y", "cell_x").agg(
        F.min("local_ts").alias("first_ts"),
        F.max("local_ts").alias("last_ts"),
        count("*").alias("n_hours"),
        F.max("mean_mm").alias("peak_mm"),
    )
    systems = per_cell.groupBy("label").agg(
        F.min(struct("first_ts", "cell_y", "cell_x")).alias("origin"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n_hours").alias("n_cell_hours"),
        count("*").alias("n_cells"),
        round_to_precision(F.max("peak_mm")).alias("peak_mm"),
    )
    return systems.select("origin.*", "last_ts", "n_cell_hours", "n_cells", "peak_mm")
