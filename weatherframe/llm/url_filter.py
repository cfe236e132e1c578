"""URL allow/block filtering by host and path, using a memory-mapped index of sorted digests."""

import math
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    right,
    split,
    struct,
    transform,
    translate,
    xxhash64,
)
from xxhash import xxh64_intdigest

from weatherframe.llm.arrays import iter_sorted_groups, segment_ids, concat_ranges
from weatherframe.operators.frames import with_column_evaluated_once
from weatherframe.operators.keyed import last_per_key, lookup_join
from weatherframe.storage.scratch import checkpoint, new_scratch_dir

MAX_INDEX_BYTES = 4 * 2**30
SHARD_BYTES = 64 * 2**20

# Use Spark's xxhash64 seed so that digests computed in Python match those computed by Spark.
_SEED = 42
_BYTES_PER_ENTRY = 40
_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_MATCHED_RULE_TYPE = pa.struct({"rule": pa.string(), "verdict": pa.string()})


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    default_verdict: str = "allow",
    shard_bytes: int = SHARD_BYTES,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Parse ``url`` into ``host`` and ``path``, and add the matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path runs from there to ``?`` or ``#``. A rule (``host``, ``path``, ``verdict``) matches its
    host and all subdomains by path prefix. The longest combined host and path takes precedence,
    with ties broken by the longer host. Unmatched rows get a null ``rule`` and the default verdict.

    Rules are written to files sorted by 64-bit digest. Each executor memory-maps the files, so its
    workers share one copy and the pages are not shuffled. If the estimated index size exceeds
    ``max_index_bytes``, matching falls back to a join that gives the same result.

    A null URL, or one without ``://``, has an empty host and path. Rows are matched independently.
    A rule without a path matches all paths, and ``block`` overrides ``allow`` for the same host and
    path. Rules that lack a verdict or host, or can never match a URL, are ignored.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (regexp_extract(url, _HOST_PATH_PATTERN, group) for group in (1, 2))
    parsed_pages = pages.withColumns({"host": _ascii_lower(host), "path": path})

    entries = checkpoint(_build_index_entries(rules))
    index_size = F.sum(octet_length("key") + _BYTES_PER_ENTRY)
    n_bytes, max_key_length = (
        n or 0 for n in entries.agg(index_size, F.max(F.length("key"))).first()
    )
    if n_bytes <= max_index_bytes:
        shard_files = _distribute_shards(
            entries, max(math.ceil(n_bytes / shard_bytes), 1)
        )
        pages_with_rule = with_column_evaluated_once(
            parsed_pages, "rule", _match_rule_by_index(shard_files, max_key_length)
        )
    else:
        pages_with_rule = _match_rule_by_join(parsed_pages, entries, max_key_length)
    verdict = coalesce("rule.verdict", lit(default_verdict))
    return pages_with_rule.withColumns({"rule": col("rule.rule"), "verdict": verdict})


class ShardedDigestIndex:
    """Entries sorted by ``digest`` in one memory-mapped file per shard; None is an empty shard."""

    def __init__(self, paths: Sequence[str | None]) -> None:
        self._shards = [
            path and pa.ipc.open_stream(pa.memory_map(path)).read_next_batch()
            for path in paths
        ]

    def find(self, keys: set[str]) -> dict[str, dict]:
        """Return the entries found for ``keys``, comparing full keys to rule out hash collisions."""
        lookup_keys = pa.array(list(keys), pa.string())
        digests = (xxh64_intdigest(key.encode(), _SEED) for key in keys)
        digests = np.fromiter(digests, np.uint64).view(np.int64)
        entries_by_key = {}
        for shard_id, entries in enumerate(self._shards):
            if entries is None:
                continue
            key_indices = np.flatnonzero(digests % len(self._shards) == shard_id)
            shard_digests = entries["digest"].to_numpy()
            starts = np.searchsorted(shard_digests, digests[key_indices], side="left")
            n_hits = (
                np.searchsorted(shard_digests, digests[key_indices], side="right")
                - starts
            )
            hits = entries.take(concat_ranges(starts, n_hits))
            matches = hits.filter(
                pc.equal(
                    hits["key"], lookup_keys.take(key_indices[segment_ids(n_hits)])
                )
            )
            entries_by_key.update(
                (entry["key"], entry) for entry in matches.to_pylist()
            )
        return entries_by_key


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_index_entries(rules: DataFrame) -> DataFrame:
    """Build one row per ``key``: a rule's ``verdict``, or the ``path_lengths`` of a host's rules.

    Lookups then probe only the path prefix lengths in use, however many rules the host has.
    """
    host, path, verdict = (
        col(name).cast("string") for name in ("host", "path", "verdict")
    )
    host = _ascii_lower(host)
    path = coalesce(path, lit(""))
    valid_rules = rules.filter(
        verdict.isNotNull() & host.rlike(r"^[^/]+\z") & path.rlike(r"^(/|\z)")
    )
    rule_entries = valid_rules.select(concat(host, path).alias("key"), verdict)
    host_entries = valid_rules.select(
        host.alias("key"), F.length(path).alias("path_length")
    )
    return (
        rule_entries.unionByName(host_entries, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            F.max("verdict").alias("verdict"),
            collect_set("path_length").alias("path_lengths"),
        )
    )


def _distribute_shards(entries: DataFrame, n_shards: int) -> list[str | None]:
    """Write shards as Arrow streams, distribute them to executors and return the file names."""

    def serialise_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_sorted_groups(batches, "shard"):
            sorted_entries = (
                shard.drop_columns("shard").sort_by("digest").combine_chunks()
            )
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, sorted_entries.schema) as writer:
                writer.write_table(sorted_entries)
            yield pa.record_batch({"content": [sink.getvalue().to_pybytes()]})

    spark = entries.sparkSession
    scratch_dir = new_scratch_dir(spark)
    digest = xxhash64("key")
    shards = (
        entries.withColumns({"digest": digest, "shard": pmod(digest, lit(n_shards))})
        .repartitionById(n_shards, col("shard").cast("int"))
        .mapInArrow(serialise_shards, "content binary")
    )
    # The text writer outputs each value's bytes unchanged, one file per task.
    shards.select(col("content").cast("string")).write.text(
        scratch_dir, compression="none"
    )
    shard_files = [None] * n_shards
    part_files = spark.read.load(scratch_dir, "binaryFile").filter(col("length") > 0)
    for (path,) in part_files.select("path").collect():
        spark.sparkContext.addFile(path)
        name = path.rpartition("/")[2]
        shard_files[int(name.split("-")[1])] = name
    return shard_files


def _match_rule_by_index(shard_files: list[str | None], max_key_length: int) -> Column:
    def get_domain_suffixes(host: str) -> list[str]:
        host_suffix = f".{host}"[-max_key_length - 1 :]
        return [
            host_suffix[i + 1 :] for i, char in enumerate(host_suffix) if char == "."
        ]

    @arrow_udf("struct<rule string, verdict string>")
    def match_rule(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        index = ShardedDigestIndex(
            [name and SparkFiles.get(name) for name in shard_files]
        )
        domains_by_host = {
            host: get_domain_suffixes(host) for host in hosts.unique().to_pylist()
        }
        host_entries = index.find(set().union(*domains_by_host.values()))
        candidate_keys = [
            [
                domain + path[:length]
                for domain in filter(host_entries.__contains__, domains_by_host[host])
                for length in host_entries[domain]["path_lengths"]
            ]
            for host, path in zip(hosts.to_pylist(), paths.to_pylist())
        ]
        entries = index.find(set().union(*candidate_keys)).values()
        verdicts = {
            entry["key"]: entry["verdict"] for entry in entries if entry["verdict"]
        }
        longest_matches = (
            max(filter(verdicts.get, keys), key=len, default=None)
            for keys in candidate_keys
        )
        return pa.array(
            [(key, verdicts.get(key)) for key in longest_matches], _MATCHED_RULE_TYPE
        )

    return match_rule("host", "path")


def _match_rule_by_join(
    parsed_pages: DataFrame, entries: DataFrame, max_key_length: int
) -> DataFrame:
    """Run the host and path prefix lookups as joins over the distinct (host, path) pairs."""
    host_suffix = right(concat(lit("."), "host"), lit(max_key_length + 1))
    labels = split(host_suffix, r"\.")
    domains = transform(
        labels, lambda _, i: array_join(F.slice(labels, i + 2, 2**30), ".")
    )
    domain_keys = (
        parsed_pages.select("host", "path")
        .distinct()
        .withColumn("key", explode(domains))
    )
    candidate_keys = (
        lookup_join(domain_keys, entries.drop("verdict"), ["key"], "inner")
        .select(
            "host",
            "path",
            col("key").alias("domain"),
            explode("path_lengths").alias("n"),
        )
        .withColumn("key", concat("domain", left("path", "n")))
    )
    matched_rules = lookup_join(
        candidate_keys, entries.dropna(subset="verdict"), ["key"], "inner"
    ).select(
        struct("host", "path").alias("place"),
        array(F.length("key"), F.length("domain")).alias("lengths"),
        struct(col("key").alias("rule"), "verdict").alias("rule"),
    )
    keyed_pages = parsed_pages.select(
        struct("*").alias("row"), struct("host", "path").alias("place")
    )
    joined = lookup_join(
        keyed_pages, last_per_key(matched_rules, ["place"], ["lengths"]), ["place"]
    )
    return joined.select(col("row").withField("rule", col("rule")).alias("row")).select(
        "row.*"
    )
