"""Detect benchmark passages in a corpus with a prefix-filtered set similarity join."""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from weatherframe.llm.arrays import iter_text_chunks
from weatherframe.llm.frames import (
    measured,
    stored,
    text_bytes,
    configure_arrow_batch_size,
    with_partition_hash,
    with_text_udf_column,
)
from weatherframe.llm.prefix_index import (
    MatchConfig,
    PrefixIndex,
    BenchmarkWindows,
    split_words,
)
from weatherframe.llm.words import window_hashes
from weatherframe.operators.frames import named_struct
from weatherframe.operators.keyed import lookup_join

PART_BYTES = 8 * 2**20
MAX_BROADCAST_PARTS = 3

_MATCH_RESULT_SCHEMA = (
    "struct<n_words long, passages array<struct<start long, end long, item_id string>>>"
)
_ARROW_PASSAGE_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "item_id": pa.string()}
)
_ARROW_MATCH_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "passages": pa.list_(_ARROW_PASSAGE_TYPE)}
)


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    max_clean_percent: float = 5,
    part_bytes: int = PART_BYTES,
    max_broadcast_parts: int = MAX_BROADCAST_PARTS,
) -> DataFrame:
    """Report the passages in each document that match the ``benchmark`` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    Returns ``doc_id``, ``text_hash``, ``n_words``, ``passages`` (``start`` and ``end`` word offsets
    and a string ``item_id``), their sorted ``item_ids``, ``n_hit`` (the number of words they cover)
    and ``contaminated``. A document is contaminated if ``n_hit`` is positive and at least
    ``max_clean_percent`` percent of ``n_words``.

    The first pass counts the benchmark's shingles in the corpus to order them by frequency. A match
    must contain one of a window's rarest shingles, so the second pass joins only on those, applies
    the length and positional filters, and verifies the remaining candidates. A benchmark that fits
    in ``max_broadcast_parts`` parts of ``part_bytes`` is broadcast part by part, which avoids
    shuffling the corpus. A larger one uses a shuffle join, with the same result.

    Null texts have no words, in both documents and items. Rows are deduplicated by id and text, and
    a null id is treated like any other id. Items with a null id count towards ``n_hit`` but are
    omitted from ``item_ids``. An empty benchmark leaves every document clean, and an empty corpus
    produces no rows.
    """
    texts = documents.select("doc_id", col("text").cast("string"))
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    n_parts = math.ceil((items.agg(F.sum(text_bytes())).first()[0] or 1) / part_bytes)
    items = items.withColumn("item", xxhash64("item_id", "text"))
    items = items.withColumn("part", pmod("item", lit(n_parts))).distinct()
    if n_parts <= max_broadcast_parts:
        parts = (
            items.where(col("part") == part_id).toArrow() for part_id in range(n_parts)
        )
        matches = reduce(
            DataFrame.union,
            (_search_by_broadcast(texts, part, matching) for part in parts),
        )
    else:
        matches = _search_by_shuffle(texts, stored(items), matching, part_bytes)
    passages = sort_array(flatten(collect_set("passages")))
    n_hit, n_words = col("n_hit"), col("n_words")
    return (
        matches.groupBy("doc_id", "text_hash")
        .agg(
            F.max("n_words").alias("n_words"),
            array_distinct(passages).alias("passages"),
        )
        .withColumn(
            "item_ids", sort_array(array_distinct(array_compact("passages.item_id")))
        )
        .withColumn("n_hit", _count_covered_words(col("passages")))
        .withColumn(
            "contaminated", (n_hit > 0) & (100 * n_hit >= max_clean_percent * n_words)
        )
    )


def drop_contaminated(documents: DataFrame, report: DataFrame) -> DataFrame:
    """Drop the documents flagged as contaminated in a :func:`find_benchmark_passages` report."""
    join_key = struct("doc_id", xxhash64(col("text").cast("string")).alias("text_hash"))
    contaminated_keys = report.where("contaminated").select(
        struct("doc_id", "text_hash").alias("key")
    )
    keyed = documents.select(join_key.alias("key"), struct("*").alias("row"))
    return keyed.join(measured(contaminated_keys), "key", "left_anti").select("row.*")


def _search_by_broadcast(
    texts: DataFrame, items: pa.Table, matching: MatchConfig
) -> DataFrame:
    """Return each document's ``n_words`` and the ``passages`` that match one benchmark part."""
    windows = BenchmarkWindows(items, matching)
    index = PrefixIndex(windows, _count_shingle_frequencies(texts, windows), matching)
    find_passages = partial(_match_passages, index, items["item_id"].to_pylist())
    matches = with_text_udf_column(texts, "found", find_passages, _MATCH_RESULT_SCHEMA)
    return matches.select("doc_id", xxhash64("text").alias("text_hash"), "found.*")


def _count_shingle_frequencies(
    texts: DataFrame, windows: BenchmarkWindows
) -> np.ndarray:
    """Count the occurrences of each benchmark shingle across the corpus."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = windows.frequencies_in(batch["text"] for batch in batches)
        yield pa.record_batch(
            {"shingle": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    configure_arrow_batch_size(texts.sparkSession)
    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle long, n long"
    )
    totals = partial_counts.groupBy("shingle").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(len(windows.known), np.int64)
    frequencies[totals["shingle"].to_numpy()] = totals["n"].to_numpy()
    return frequencies


def _search_by_shuffle(
    texts: DataFrame, items: DataFrame, matching: MatchConfig, part_bytes: int
) -> DataFrame:
    """Like :func:`_search_by_broadcast`, but for a benchmark too large for a single process.

    The corpus is hash-partitioned into blocks, and each block is compared only with its candidate
    items. A block with many candidates is replicated across several tiles, so each side of a tile
    holds about ``part_bytes``.
    """

    def search_tile(block: pa.Table, tile_items: pa.Table) -> pa.Table:
        # The filters are exact for any consistent shingle order, so block-local frequencies suffice.
        windows = BenchmarkWindows(tile_items, matching)
        block_texts = block["text"].combine_chunks()
        index = PrefixIndex(windows, windows.frequencies_in([block_texts]), matching)
        find_passages = partial(
            _match_passages, index, tile_items["item_id"].to_pylist()
        )
        matches = pa.chunked_array(
            map(find_passages, iter_text_chunks(block_texts)), _ARROW_MATCH_RESULT_TYPE
        )
        return block.select(["doc_id", "text_hash"]).append_column("found", matches)

    n_blocks = math.ceil((texts.agg(F.sum(text_bytes())).first()[0] or 1) / part_bytes)
    keys = {"block": pmod("draw", lit(n_blocks)), "text_hash": xxhash64("text")}
    blocks = with_partition_hash(texts).withColumns(keys).select(*texts.columns, *keys)
    candidates = stored(_find_candidate_pairs(blocks, items, matching))
    n_tiles = ceil(F.sum("n_bytes") / part_bytes).alias("n_tiles")
    tile_counts = measured(candidates.groupBy("block").agg(n_tiles))
    all_tiles = explode(sequence(lit(0), coalesce("n_tiles", lit(1)) - 1))
    candidate_items = lookup_join(candidates, items, ["item"], "inner")
    blocks_by_tile, items_by_tile = (
        lookup_join(side, tile_counts, ["block"])
        .withColumn("tile", tile)
        .groupBy("block", "tile")
        for side, tile in (
            (blocks, all_tiles),
            (candidate_items, pmod("item", "n_tiles")),
        )
    )
    schema = f"doc_id {dict(texts.dtypes)['doc_id']}, text_hash long, found {_MATCH_RESULT_SCHEMA}"
    matches = blocks_by_tile.cogroup(items_by_tile).applyInArrow(search_tile, schema)
    return matches.select("doc_id", "text_hash", "found.*")


def _find_candidate_pairs(
    blocks: DataFrame, items: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return (``block``, ``item``) pairs sharing a prefix shingle, with the item's ``n_bytes``."""

    def extract_shingles(part: pa.Table) -> pa.Table:
        shingles = BenchmarkWindows(part, matching).known.to_numpy().view(np.int64)
        return pa.table(
            {
                "part": np.full(len(shingles), part["part"][0].as_py()),
                "shingle": shingles,
            }
        )

    def extract_prefixes(part: pa.Table, counts: pa.Table) -> pa.Table:
        windows = BenchmarkWindows(part, matching)
        counts_by_shingle = pd.Series(
            counts["n"].to_numpy(), counts["shingle"].to_numpy().view(np.uint64)
        )
        frequencies = counts_by_shingle.reindex(windows.known, fill_value=0).to_numpy()
        row_indices, shingles = PrefixIndex(windows, frequencies, matching).prefixes()
        prefix_items = part.select(["item", "n_bytes"]).take(row_indices)
        return prefix_items.append_column("shingle", [shingles.view(np.int64)])

    parts = items.withColumn("n_bytes", text_bytes()).groupBy("part")
    part_shingles = stored(
        parts.applyInArrow(extract_shingles, "part long, shingle long")
    )
    block_shingles = _count_block_shingles(blocks, _shingle_widths(items, matching))
    block_shingles = stored(
        lookup_join(
            block_shingles,
            part_shingles.select("shingle").distinct(),
            ["shingle"],
            "left_semi",
        )
    )
    totals = block_shingles.groupBy("shingle").agg(F.sum("n").alias("n"))
    cogrouped = parts.cogroup(
        lookup_join(part_shingles, totals, ["shingle"], "inner").groupBy("part")
    )
    prefixes = cogrouped.applyInArrow(
        extract_prefixes, "item long, n_bytes long, shingle long"
    )
    candidates = lookup_join(block_shingles, prefixes.distinct(), ["shingle"], "inner")
    return candidates.select("block", "item", "n_bytes").distinct()


def _shingle_widths(items: DataFrame, matching: MatchConfig) -> list[int]:
    """Collect the benchmark's few distinct shingle widths. A short item is one narrower shingle."""
    word_counts = with_text_udf_column(
        items, "n", lambda chunk: pa.array(split_words(chunk).counts), "long"
    )
    widths = word_counts.where(col("n") > 0).select(
        least("n", lit(matching.shingle_words))
    )
    return [width for (width,) in widths.distinct().collect()]


def _count_block_shingles(blocks: DataFrame, widths: list[int]) -> DataFrame:
    """Count occurrences (``n``) by ``block`` and ``shingle``, so a hot key has one row per block."""

    def count_shingles(block: pa.Table) -> pa.Table:
        hashes = [np.empty(0, np.uint64)]
        for words in map(split_words, iter_text_chunks(block["text"])):
            hashes += [
                window_hashes(words.hashes(), n)[words.window_starts(n)] for n in widths
            ]
        shingles, counts = np.unique(
            np.concatenate(hashes).view(np.int64), return_counts=True
        )
        block_ids = np.full(len(shingles), block["block"][0].as_py())
        return pa.table({"block": block_ids, "shingle": shingles, "n": counts})

    grouped = blocks.select("block", "text").groupBy("block")
    return grouped.applyInArrow(count_shingles, "block long, shingle long, n long")


def _match_passages(
    index: PrefixIndex, item_ids: list[str | None], texts: pa.Array
) -> pa.Array:
    """Return each text's word count and its matching spans, merged per benchmark item."""
    words = split_words(texts)
    spans_by_pair = defaultdict(list)
    passages = [[] for _ in range(len(texts))]
    for text_index, item_index, start, end in index.matches(words):
        spans_by_pair[text_index, item_index].append((start, end))
    for (text_index, item_index), spans in spans_by_pair.items():
        passages[text_index] += [
            (start, end, item_ids[item_index]) for start, end in _merge_spans(spans)
        ]
    return pa.array(zip(words.counts.tolist(), passages), _ARROW_MATCH_RESULT_TYPE)


def _merge_spans(spans: list[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _count_covered_words(sorted_passages: Column) -> Column:
    def accumulate_coverage(acc: Column, passage: Column) -> Column:
        end = greatest(acc["end"], passage["end"])
        return named_struct(
            n=acc["n"] + end - greatest(acc["end"], passage["start"]), end=end
        )

    zero = lit(0).cast("long")
    return aggregate(
        sorted_passages, named_struct(n=zero, end=zero), accumulate_coverage
    )["n"]
