"""Exact maximum inner product search using a pivot distance index.

The index follows Jagadish et al., "iDistance" (2005): each vector is keyed by its nearest pivot
and its distance to that pivot. The triangle inequality gives a lower bound on the distance from a
query to any vector in an annulus around a pivot. Combined with the vector norms, this gives an
upper bound on their inner products with the query.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from weatherframe.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    rank_within_key,
    concat_ranges,
    to_lists,
)
from weatherframe.llm.frames import sample_by_id, stored
from weatherframe.operators.keyed import first_per_key, top_per_key
from weatherframe.storage.scratch import checkpoint

_SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score long"
_VECTORS_PER_PIVOT = 2048
_SAMPLE_PER_PIVOT = 32
_ANNULUS_VECTORS = 256
_MAX_SCORE = 2**63 - 1
# Bounds are widened by this fraction of the squared norms, which far exceeds any rounding error.
_BOUND_TOLERANCE = 1e-9


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null for a null or non-finite vector."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


class Annuli(NamedTuple):
    """The inner radius, outer radius and maximum vector norm of each annulus around a pivot."""

    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray

    def ceilings(self, queries: np.ndarray, pivot: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each (query, annulus) pair."""
        query_norm = np.linalg.norm(queries, axis=1)[:, None]
        distance = np.linalg.norm(queries - pivot, axis=1)[:, None]
        min_distance = np.maximum(
            np.maximum(self.inner - distance, distance - self.outer), 0
        )
        distance_bound = (query_norm**2 + self.longest**2 - min_distance**2) / 2
        radius_bound = (queries @ pivot)[:, None] + query_norm * self.outer
        tolerance = (
            1
            + _BOUND_TOLERANCE
            * (query_norm + distance + self.longest + self.outer) ** 2
        )
        return np.maximum(
            np.minimum(distance_bound, radius_bound) + tolerance, -_MAX_SCORE
        )


class PivotIndex(NamedTuple):
    """Vectors keyed by pivot (``entries``), with each non-empty pivot's extent and cell count."""

    entries: DataFrame
    pivots: np.ndarray
    extents: dict[int, Annuli]
    n_cells: list[int]


def build_pivot_index(
    vectors: DataFrame,
    vectors_per_pivot: int = _VECTORS_PER_PIVOT,
    max_pivots: int = 1024,
    cell_vectors: int = 8192,
) -> PivotIndex:
    """Build a pivot index over ``vectors`` (vec_id, vector of integers).

    Pivots are fitted with k-means on a sample of 32 vectors per pivot; they affect performance
    only. A large pivot's vectors are hash-partitioned by id into cells of about ``cell_vectors``.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    smallest vector. Shorter vectors are zero-padded to the maximum dimension.
    """
    valid = stored(_clean_vectors(vectors, "vec_id"))
    n_vectors, dimensions = valid.agg(count("*"), F.max(F.size("vector"))).first()
    n_pivots = min(max(math.ceil(n_vectors / vectors_per_pivot), 1), max_pivots)
    sample = sample_by_id(valid, "vec_id", n_pivots * _SAMPLE_PER_PIVOT).toArrow()
    pivots = _fit_pivots(_to_matrix(sample["vector"], dimensions or 1), n_pivots)

    @arrow_udf("struct<pivot int, distance double, length double>")
    def get_key(batch: pa.Array) -> pa.Array:
        matrix = _to_matrix(batch, pivots.shape[1])
        nearest = _find_nearest_pivots(matrix, pivots)
        distance, norm = (
            np.linalg.norm(x, axis=1) for x in (matrix - pivots[nearest], matrix)
        )
        fields = [nearest.astype(np.int32), distance, norm]
        return pa.StructArray.from_arrays(fields, ["pivot", "distance", "length"])

    entries = stored(
        valid.withColumn("key", get_key("vector")).select("key.*", "vec_id", "vector")
    )
    extent = (F.min("distance"), F.max("distance"), F.max("length"))
    extents, n_cells = {}, [1] * len(pivots)
    for pivot, size, *bounds in (
        entries.groupBy("pivot").agg(count("*"), *extent).collect()
    ):
        extents[pivot], n_cells[pivot] = Annuli(*np.array(bounds)), math.ceil(
            size / cell_vectors
        )
    cell = pmod(xxhash64("vec_id"), lit(n_cells)[F.col("pivot")]).cast("int")
    return PivotIndex(entries.withColumn("cell", cell), pivots, extents, n_cells)


def search_top_k(
    index: PivotIndex, queries: DataFrame, k: int = 10, block_queries: int = 4096
) -> DataFrame:
    """Find the exact top ``k`` inner products for each row of ``queries`` (query_id, vector).

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties are broken by the
    smaller id, and the vector with the same id as the query is excluded.

    Each query first probes one cell of its nearest pivot. The k-th score there is a lower bound,
    used to prune pivots whose upper bound falls below it. Each task processes one cell and a block
    of about ``block_queries`` queries. It scans annuli in descending order of upper bound,
    tightening the lower bound, and stops at the first annulus that cannot reach it.

    Queries are cleaned in the same way as indexed vectors. A query with fewer than ``k`` candidates
    returns all of them, or no rows if it has none. Scores are clamped to the range of a long.
    """
    queries = _clean_vectors(queries, "query_id")
    pivots, extents = index.pivots, index.extents
    n_cells = lit(index.n_cells)[F.col("pivot")]

    @arrow_udf("int")
    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        return pa.array(
            _find_nearest_pivots(_to_matrix(vectors, pivots.shape[1]), pivots),
            pa.int32(),
        )

    @arrow_udf("array<int>")
    def find_candidate_pivots(vectors: pa.Array, lower_bounds: pa.Array) -> pa.Array:
        matrix = _to_matrix(vectors, pivots.shape[1])
        upper_bounds = np.full((len(matrix), len(pivots)), -np.inf)
        for pivot, extent in extents.items():
            upper_bounds[:, [pivot]] = extent.ceilings(matrix, pivots[pivot])
        mask = upper_bounds >= lower_bounds.to_numpy()[:, None]
        return to_lists(
            np.nonzero(mask)[1].astype(np.int32), lengths_to_offsets(mask.sum(axis=1))
        )

    def search_cells(probes: DataFrame) -> DataFrame:
        # Replicate each cell once per block of queries that probe it. Unprobed pivots are skipped.
        n_probes = dict(probes.groupBy("pivot").count().collect())
        probes_per_cell = (
            n_probes.get(pivot, 0) / n for pivot, n in enumerate(index.n_cells)
        )
        n_blocks = lit([math.ceil(n / block_queries) for n in probes_per_cell])[
            F.col("pivot")
        ]
        all_blocks = explode(when(n_blocks > 0, sequence(lit(0), n_blocks - 1)))
        query_block = pmod(xxhash64("query_id"), n_blocks).cast("int")
        cells, blocks = (
            df.withColumn("block", block).groupBy("pivot", "cell", "block")
            for df, block in ((index.entries, all_blocks), (probes, query_block))
        )
        cogrouped = cells.cogroup(blocks)
        return cogrouped.applyInArrow(
            lambda cell, block: _search_cell(cell, block, pivots, k),
            _SEARCH_RESULT_SCHEMA,
        )

    min_score = lit(-_MAX_SCORE)
    assigned_queries = checkpoint(
        queries.withColumn("pivot", find_nearest_pivot("vector"))
    )
    initial_cell = pmod(F.hash("query_id"), n_cells)
    lower_bounds = (
        search_cells(
            assigned_queries.withColumns({"cell": initial_cell, "floor": min_score})
        )
        .groupBy("query_id")
        .agg(when(count("*") == k, F.min("score")).alias("floor"))
    )
    routed_queries = checkpoint(
        assigned_queries.join(lower_bounds, "query_id", "left")
        .withColumn("floor", coalesce("floor", min_score))
        .withColumn("pivot", find_candidate_pivots("vector", "floor"))
    )
    all_cells = explode(sequence(lit(0), n_cells - 1))
    probes = routed_queries.withColumn("pivot", explode("pivot")).withColumn(
        "cell", all_cells
    )
    top_k = top_per_key(
        search_cells(probes), ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _clean_vectors(df: DataFrame, id_column: str) -> DataFrame:
    typed = df.select(
        F.col(id_column).cast("long"), F.col("vector").cast("array<long>")
    )
    non_null = typed.dropna().filter(forall("vector", lambda x: x.isNotNull()))
    return first_per_key(non_null, [id_column], ["vector"])


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating each to ``dimensions``.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    truncated = pc.list_slice(vectors, 0, dimensions)
    lengths = pc.list_value_length(truncated).to_numpy()
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    matrix[segment_ids(lengths), concat_ranges(0, lengths)] = pc.list_flatten(
        truncated
    ).to_numpy()
    return matrix


def _find_nearest_pivots(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return ((pivots**2).sum(axis=1) - 2 * (matrix @ pivots.T)).argmin(axis=1)


def _fit_pivots(sample: np.ndarray, n_pivots: int, n_iterations: int = 8) -> np.ndarray:
    pivots = (
        sample[:n_pivots].astype(float)
        if len(sample)
        else np.zeros((1, sample.shape[1]))
    )
    chunks = np.array_split(sample, _SAMPLE_PER_PIVOT)
    for _ in range(n_iterations):
        nearest = np.concatenate(
            [_find_nearest_pivots(chunk, pivots) for chunk in chunks]
        )
        for pivot in np.unique(nearest):
            pivots[pivot] = sample[nearest == pivot].mean(axis=0)
    return pivots


def _search_cell(
    cell: pa.Table, probes: pa.Table, pivots: np.ndarray, k: int
) -> pa.Table:
    """Return each query's top ``k`` vectors in a cell, excluding scores below its lower bound."""
    query_ids = probes["query_id"].to_numpy()
    lower_bounds = probes["floor"].to_numpy().copy()
    top_k = np.empty((3, 0), np.int64)
    if len(cell) and len(probes):
        cell = cell.sort_by("distance")
        vec_ids = cell["vec_id"].to_numpy()
        vectors, queries = (
            _to_matrix(rows["vector"], pivots.shape[1]) for rows in (cell, probes)
        )
        upper_bounds = _build_annuli(cell).ceilings(
            queries, pivots[cell["pivot"][0].as_py()]
        )
        for step in iter_annulus_steps(upper_bounds, lower_bounds):
            candidates = [top_k]
            for query_rows, vector_rows in step:
                scores = _exact_inner_products(
                    queries[query_rows], vectors[vector_rows]
                )
                scores[query_ids[query_rows, None] == vec_ids[vector_rows]] = (
                    -_MAX_SCORE - 1
                )
                kth = np.sort(scores, axis=1)[:, -min(k, scores.shape[1])]
                row, col = np.nonzero(
                    scores >= np.maximum(kth, lower_bounds[query_rows])[:, None]
                )
                candidates.append(
                    [query_rows[row], vec_ids[vector_rows][col], scores[row, col]]
                )
            top_k = np.concatenate(candidates, axis=1)
            top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
            rank = rank_within_key(top_k[0])
            lower_bounds[top_k[0, rank == k - 1]] = top_k[2, rank == k - 1]
            top_k = top_k[:, rank < k]
    return pa.table(
        {"query_id": query_ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
    )


def iter_annulus_steps(
    upper_bounds: np.ndarray, lower_bounds: np.ndarray
) -> Iterator[list[tuple[np.ndarray, slice]]]:
    """Yield the (query indices, vector row slice) pairs to scan at each step.

    The caller may increase ``lower_bounds`` in place between steps.
    """
    all_queries = np.arange(len(lower_bounds))
    for annulus_ids in np.argsort(-upper_bounds, axis=1).T:
        active_queries = all_queries[
            upper_bounds[all_queries, annulus_ids] >= lower_bounds
        ]
        if not len(active_queries):
            return
        start_rows = annulus_ids[active_queries] * _ANNULUS_VECTORS
        yield [
            (
                active_queries[start_rows == start],
                slice(start, start + _ANNULUS_VECTORS),
            )
            for start in np.unique(start_rows)
        ]


def _build_annuli(sorted_cell: pa.Table) -> Annuli:
    starts = np.arange(0, len(sorted_cell), _ANNULUS_VECTORS)
    distance = sorted_cell["distance"].to_numpy()
    norm = sorted_cell["length"].to_numpy()
    outer = np.maximum.reduceat(distance, starts)
    max_norm = np.maximum.reduceat(norm, starts)
    return Annuli(distance[starts], outer, max_norm)


def _exact_inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute inner products in float64 if every partial sum is exact, else with Python ints."""
    left = queries.astype(float)
    right = vectors.astype(float)
    if np.abs(left).sum(axis=1).max() * np.abs(right).max() < 2**52:
        return (left @ right.T).astype(np.int64)
    products = queries.astype(object) @ vectors.astype(object).T
    return products.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
