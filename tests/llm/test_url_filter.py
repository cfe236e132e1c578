"""Test allow/block filtering on synthetic URLs."""

import random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.helpers import assert_same_rows, get_final_plan, create_df, collect_rows
from tests.llm import plain
from tests.llm.helpers import create_url_rules_df
from weatherframe.llm.url_filter import ShardedDigestIndex, filter_urls

FILTER_CONFIGS = [{}, {"shard_bytes": 500}, {"max_index_bytes": 0}]


def run_url_filter(spark, urls, rules, **options):
    pages_df = create_df(spark, "url string", [(url,) for url in urls])
    return filter_urls(pages_df, create_url_rules_df(spark, rules), **options)


@pytest.mark.parametrize("options", FILTER_CONFIGS)
def test_verdicts_match_brute_force_reference(spark, options):
    rng = random.Random(1)

    def random_host():
        return ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randrange(1, 4)))

    def random_path():
        return rng.choice(["", "/" + "".join(rng.choices("xé/", k=rng.randrange(4)))])

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(60)
    ]
    rules = [rule for rule in rules if rule[:2] != ("a", "")]
    urls = [
        f"http://{random_host()}{random_path()}{rng.choice(['', '?/x', '#x://b'])}"
        for _ in range(1500)
    ]
    urls += [
        None,
        "",
        "a/x",
        "://",
        "x://A.B/X",
        "x://É",
        "x://a./x",
        "x://u@a:80/",
        "x://.a\n/x",
    ]
    urls += ["x://" + "a." * 100_000 + "b/" + "x" * 100_000]
    expected = [
        {"url": url, **plain.evaluate_url_rules(url, rules, "unknown")} for url in urls
    ]
    actual_df = run_url_filter(spark, urls, rules, default_verdict="unknown", **options)
    assert_same_rows(collect_rows(actual_df), expected)


@pytest.mark.parametrize("options", [{"shard_bytes": 10}, {"max_index_bytes": 0}])
def test_handles_edge_case_rules(spark, options):
    rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("a", "/", None),
        ("a", "b", "block"),
    ]
    rules += [("B", None, "block"), ("b", "", "allow")]
    rules += [("c", "/xy", "block"), ("x.c", "/", "allow")]
    actual_df = run_url_filter(
        spark, [None, "x://a/", "x://ab", "x://b", "x://x.c/xy"], rules, **options
    )
    verdicts = actual_df.orderBy("url").select("rule", "verdict").collect()
    assert verdicts == [(None, "allow")] * 3 + [("b", "block"), ("x.c/", "allow")]


def test_empty_rules_return_default_verdict_without_shuffle(spark):
    actual_df = run_url_filter(spark, ["x://a/"], [])
    assert "Exchange" not in get_final_plan(actual_df)
    assert actual_df.collect() == [("x://a/", "a", "/", None, "allow")]


def test_digest_collision_does_not_cause_false_match(tmp_path):
    low_digest, high_digest = sorted(
        np.uint64(xxh64_intdigest(k, 42)).view(np.int64) for k in ("a", "b")
    )
    # The keys "x" and "y" simulate strings whose digests collide with those of the lookup keys.
    collision_batch = pa.record_batch(
        {
            "digest": [low_digest, low_digest, high_digest, high_digest],
            "key": list("xaya"),
        }
    )
    with pa.ipc.new_stream(str(tmp_path / "shard"), collision_batch.schema) as writer:
        writer.write_batch(collision_batch)
    assert list(ShardedDigestIndex([str(tmp_path / "shard")]).find({"a", "b"})) == ["a"]
