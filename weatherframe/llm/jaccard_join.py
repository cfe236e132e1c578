"""Jaccard similarity self-join on word n-grams, using MinHash LSH bands as join keys.

Pairs are never materialized as rows, because a group of near-duplicates has quadratically many.
Instead:

1. Texts with identical words are deduplicated into one representative, weighted by its copy count.
2. Texts that share a band hash are candidates. They are grouped under the smallest neighbouring id,
   and large groups are split into slices of bounded size.
3. The texts in a large group are compared with its most central text. Those very similar to it form
   the group's core. Jaccard distance satisfies the triangle inequality, so all core texts are
   linked to each other and need no pairwise comparison.
4. Every other pair of slices that shares a band hash is assigned to a tile. Each tile compares its
   texts exactly and emits only link counts and a spanning forest. No pair appears in two tiles.
5. The forests are merged into clusters.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from weatherframe.llm.arrays import iter_sorted_groups, lengths_to_offsets, to_lists
from weatherframe.llm.components import connected_components
from weatherframe.llm.frames import (
    measured,
    stored,
    sanitize_utf8_text,
    with_text_udf_column,
)
from weatherframe.llm.minhash import Banding, Shingles, choose_banding
from weatherframe.operators.frames import named_struct, get_shuffle_partitions
from weatherframe.operators.keyed import first_per_key, lookup_join
from weatherframe.storage.scratch import checkpoint

SLICE_SHINGLES = 2**19

# Fixed overhead per text, in shingles, so the shingle budget also bounds the texts per slice.
_SHINGLES_PER_TEXT = 512
_MIN_SLICE_TEXTS = 64
_ROUNDING_MARGIN = 1e-9


def similarity_classes(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
    max_hashes: int = 192,
    slice_shingles: int = SLICE_SHINGLES,
    count_links: bool = True,
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``class_id`` and ``n_links`` per ``doc_id``.

    Two documents are linked if the Jaccard similarity of their lowercased word n-gram sets is at
    least ``threshold``. A cluster is a connected component of links, identified by its smallest id.
    Every link is verified on the full sets. A pair exactly at the threshold is found with
    probability ``recall``, and more similar pairs with higher probability. If ``count_links`` is
    false, ``n_links`` is omitted. The clusters are the same, but a core may then include every text
    linked to its centre.

    A text shorter than a shingle forms a single shingle, so it is linked only to its duplicates.
    Null, empty and blank texts are duplicates of each other. Rows with the same id are treated as
    one document, represented by the text with the smallest hash. Rows with a null id are ignored,
    and empty input produces empty output.
    """
    df = documents.select(col("doc_id").cast("long"), sanitize_utf8_text()).dropna(
        subset="doc_id"
    )
    df = df.withColumn("text_hash", xxhash64("text"))
    signatures = stored(
        _compute_signatures(
            df, shingle_words, choose_banding(threshold, recall, max_hashes)
        )
    )
    representative = F.min(struct("doc_id", "text_hash", "n_shingles", "bands")).alias(
        "first"
    )
    unique_docs = signatures.groupBy("digest").agg(
        representative, count("*").alias("n_copies")
    )
    unique_docs = stored(unique_docs.select("digest", "n_copies", "first.*"))

    bucket_members = _find_shared_buckets(unique_docs)
    candidates = _assign_slices(
        _assign_groups(bucket_members, unique_docs), slice_shingles
    )
    text_key = ["doc_id", "text_hash"]
    texts = stored(
        df.join(measured(candidates.select(*text_key)), text_key).select(
            "doc_id", "text"
        )
    )

    core_threshold = (
        (1 + threshold) / 2 + _ROUNDING_MARGIN if count_links else threshold
    )
    core_matches = _verify(
        _assign_centre_tiles(candidates), texts, shingle_words, core_threshold
    )
    candidates = _assign_slices(
        _split_core_groups(candidates, core_matches), slice_shingles
    )
    pairwise_links = _verify(
        _assign_pairwise_tiles(candidates, bucket_members),
        texts,
        shingle_words,
        threshold,
    )
    verified_links = checkpoint(
        pairwise_links.unionByName(_build_core_links(candidates))
    )

    roots = connected_components(
        verified_links.select(col("doc_id").alias("node"), "root")
    )
    link_counts = verified_links.groupBy("doc_id").agg(
        F.sum("n_links").alias("n_links")
    )
    clusters = (
        unique_docs.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .join(link_counts, "doc_id", "left")
        .select(
            "digest",
            coalesce("root", "doc_id").alias("class_id"),
            (zeroifnull("n_links") + col("n_copies") - 1).alias("n_links"),
        )
    )
    result = lookup_join(signatures, clusters, ["digest"], "inner").select(
        "doc_id", "class_id", "n_links"
    )
    return result if count_links else result.drop("n_links")


def deduplicate_by_cluster(documents: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep the rows with the smallest id in each cluster, plus any unclustered rows."""
    duplicate_ids = clusters.filter(col("doc_id") != col("class_id")).select("doc_id")
    keyed = documents.select("doc_id", struct("*").alias("row"))
    return keyed.join(measured(duplicate_ids), "doc_id", "left_anti").select("row.*")


def _compute_signatures(
    df: DataFrame, shingle_words: int, banding: Banding
) -> DataFrame:
    """Compute the word ``digest``, ``n_shingles`` and band hashes (``bands``) for each id."""

    def compute_chunk_signatures(texts: pa.Array) -> pa.Array:
        shingles = Shingles(texts, shingle_words)
        hashes_by_text = np.split(
            shingles.hashes, lengths_to_offsets(shingles.counts)[1:-1]
        )
        bands = shingles.band_hashes(banding).ravel()
        fields = {
            "digest": pa.array(map(xxh3_128_digest, hashes_by_text), pa.binary()),
            "n_shingles": pa.array(shingles.counts),
            "bands": to_lists(bands, np.arange(0, len(bands) + 1, banding.bands)),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    signature_schema = "struct<digest binary, n_shingles long, bands array<long>>"
    signatures = with_text_udf_column(
        df, "signature", compute_chunk_signatures, signature_schema
    )
    signatures = signatures.select("doc_id", "text_hash", "signature.*")
    return first_per_key(signatures, ["doc_id"], ["text_hash"])


def _find_shared_buckets(unique_docs: DataFrame) -> DataFrame:
    """Return the members of each multi-document ``bucket``, with its ``size`` and smallest id."""
    bucket_members = unique_docs.select("doc_id", explode("bands").alias("bucket"))
    aggregates = F.min("doc_id").alias("leader"), count("*").alias("size")
    shared_buckets = (
        bucket_members.groupBy("bucket").agg(*aggregates).filter(col("size") > 1)
    )
    return checkpoint(
        lookup_join(bucket_members, measured(shared_buckets), ["bucket"], "inner")
    )


def _assign_groups(bucket_members: DataFrame, unique_docs: DataFrame) -> DataFrame:
    """Assign each candidate a ``group`` and a ``centrality`` (the total size of its buckets)."""
    leaders = bucket_members.groupBy("doc_id").agg(
        F.min("leader").alias("leader"), F.sum("size").alias("centrality")
    )
    # One pointer-jumping step, to the leader's leader, puts a dense cluster into a single group.
    group = named_struct(leader=col("leader"), is_core=False)
    leader_groups = leaders.select(col("doc_id").alias("leader"), group.alias("group"))
    grouped = lookup_join(leaders, leader_groups, ["leader"], "inner").drop("leader")
    return checkpoint(grouped.join(unique_docs.drop("digest", "bands"), "doc_id"))


def _assign_slices(candidates: DataFrame, slice_shingles: int) -> DataFrame:
    """Add each text's ``slice`` and its group's ``n_slices``, ``centre`` and ``group_copies``."""
    # Split even groups that would fit in one tile, so there are enough tiles to keep all tasks busy.
    memory_slices = F.sum(col("n_shingles") + _SHINGLES_PER_TEXT) / slice_shingles
    max_parallel_slices = lit(math.sqrt(8 * get_shuffle_partitions(candidates)))
    parallel_slices = least(count("*") / _MIN_SLICE_TEXTS, max_parallel_slices)
    group_stats = candidates.groupBy("group").agg(
        ceil(greatest(memory_slices, parallel_slices)).alias("n_slices"),
        F.max(struct("centrality", "doc_id"))["doc_id"].alias("centre"),
        F.sum("n_copies").alias("group_copies"),
    )
    with_stats = lookup_join(
        candidates.drop(*group_stats.columns[1:]), group_stats, ["group"], "inner"
    )
    return checkpoint(
        with_stats.withColumn("slice", pmod(xxhash64("doc_id"), "n_slices"))
    )


def _split_core_groups(candidates: DataFrame, core_matches: DataFrame) -> DataFrame:
    core_flags = core_matches.select("doc_id", lit(True).alias("is_core")).distinct()
    group = col("group").withField("is_core", col("is_core").isNotNull())
    return checkpoint(
        candidates.join(core_flags, "doc_id", "left").withColumn("group", group)
    )


def _build_core_links(candidates: DataFrame) -> DataFrame:
    n_links = (col("group_copies") - col("n_copies")).alias("n_links")
    return candidates.filter("group.is_core").select(
        "doc_id", n_links, col("centre").alias("root")
    )


def _slice_indices(count_column: str) -> Column:
    return sequence(lit(0), col(count_column) - 1)


def _assign_centre_tiles(candidates: DataFrame) -> DataFrame:
    """Create one tile per slice of a large group, comparing that slice with the group's centre."""
    is_centre = col("doc_id") == col("centre")
    slices = when(is_centre, _slice_indices("n_slices")).otherwise(array("slice"))
    assignments = candidates.filter(col("n_slices") > 1).withColumn(
        "slice", explode(slices)
    )
    return _select_tile_assignments(
        assignments, struct("group", "slice"), is_centre, ~is_centre
    )


def _assign_pairwise_tiles(
    candidates: DataFrame, bucket_members: DataFrame
) -> DataFrame:
    """Pair each text with every slice of the groups in its buckets, excluding its own core."""
    other = struct("group", "n_slices").alias("other")
    bucket_groups = (
        bucket_members.join(candidates, "doc_id").select("bucket", other).distinct()
    )
    doc_group_pairs = (
        lookup_join(bucket_members, bucket_groups, ["bucket"], "inner")
        .select("doc_id", "other")
        .distinct()
    )
    assignments = (
        doc_group_pairs.join(candidates, "doc_id")
        .filter(~col("group.is_core") | (col("group") != col("other.group")))
        .withColumn("other_slice", explode(_slice_indices("other.n_slices")))
    )
    source = struct("group", "slice")
    target = named_struct(group=col("other.group"), slice=col("other_slice"))
    return _select_tile_assignments(
        assignments,
        sort_array(array(source, target)),
        source <= target,
        source >= target,
    )


def _select_tile_assignments(
    assignments: DataFrame, tile: Column, on_left: Column, on_right: Column
) -> DataFrame:
    side_flags = on_left.alias("on_left"), on_right.alias("on_right")
    return assignments.select(
        "doc_id", "n_copies", tile.cast("string").alias("tile"), *side_flags
    )


def _verify(
    seats: DataFrame, texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return the link count and component ``root`` of each linked text in each tile.

    ``seats`` holds the document-to-tile assignments.
    """

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_sorted_groups(batches, "tile"):
            yield _verify_tile(tile, shingle_words, threshold)

    # Pin the partition count, or AQE would coalesce the narrow assignments before texts are joined.
    return (
        seats.repartition(get_shuffle_partitions(seats), "doc_id")
        .join(texts, "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(verify_tiles, "doc_id long, n_links long, root long")
    )


def _verify_tile(
    tile: pa.Table, shingle_words: int, threshold: float
) -> pa.RecordBatch:
    doc_ids, unique_indices = np.unique(tile["doc_id"].to_numpy(), return_index=True)
    tile = tile.take(unique_indices)
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("on_left", "on_right")
    )
    adjacency = np.zeros((len(doc_ids), len(doc_ids)), bool)
    similarity = Shingles(tile["text"], shingle_words).jaccard(left, right)
    adjacency[np.ix_(left, right)] = similarity >= threshold
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    n_links = adjacency @ tile["n_copies"].to_numpy()
    columns = {
        "doc_id": doc_ids,
        "n_links": n_links,
        "root": doc_ids[_label_components(adjacency)],
    }
    return pa.record_batch(columns).filter(n_links > 0)


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the smallest node index in its component."""
    roots = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if (min_roots == roots).all():
            return roots
        np.minimum.at(min_roots, roots, min_roots)
        roots = min_roots[min_roots]
