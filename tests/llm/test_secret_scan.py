"""Test secret scanning. All credentials in this file are fake and grant no access."""

import random
import re

import pytest

from tests.llm import plain
from tests.llm.helpers import create_documents_df
from weatherframe.llm.secret_scan import (
    BASE_RULES,
    FORMAT_RULES,
    TrigramIndex,
    find_secrets,
    redact_secrets,
)
from weatherframe.llm.trigram_queries import MATCH_ALL, build_trigram_query


def candidates(pattern, texts):
    query = build_trigram_query(pattern)
    index = TrigramIndex([text.encode() for text in texts], query.trigrams())
    return index.candidates(query).tolist()


def random_pattern(rng, depth=0):
    atoms = [
        "a",
        "b",
        "ab",
        "abc",
        "cab",
        "B",
        "é",
        "[ab]",
        "[^a]",
        "[a-c]",
        ".",
        r"\b",
        "(?=a)",
    ]
    if depth == 3 or rng.random() < 0.3:
        return rng.choice(atoms)
    template = rng.choice(
        ["{}{}", "{}{}", "{}{}", "({}|{})", "(?:{})?{}", "(?:{})+{}", "(?i:{}){}"]
    )
    template = rng.choice([template, template, "(?:{}){{2,5}}{}", "(?:{}){{2}}{}"])
    return template.format(
        random_pattern(rng, depth + 1), random_pattern(rng, depth + 1)
    )


def test_trigram_index_has_no_false_negatives():
    rng = random.Random(1)
    texts = ["".join(rng.choices("aabbcABé ", k=rng.randrange(14))) for _ in range(400)]
    n_selective_patterns = 0
    for pattern in (random_pattern(rng) for _ in range(500)):
        candidate_ids = set(candidates(pattern, texts))
        assert candidate_ids >= {
            n for n, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
        }
        n_selective_patterns += len(candidate_ids) < len(texts)
    assert n_selective_patterns > 200


@pytest.mark.parametrize(
    "pattern, expected",
    [
        ("(?i)api_?key", [0, 1]),
        ("key.*token", [3]),
        ("(token|secret)=", [2]),
        ("[0-9]+", range(5)),
    ],
)
def test_posting_list_intersection_and_union(pattern, expected):
    assert candidates(
        pattern, ["APIKEY", "api_key", "secret=", "token key", ""]
    ) == list(expected)


def test_only_rule_without_required_trigrams_needs_full_scan():
    rules = BASE_RULES + FORMAT_RULES
    assert [
        rule.kind for rule in rules if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_base_rule_spans_match_reference_scan(spark):
    rng = random.Random(2)
    fragments = [
        "Token",
        "api_key",
        "paſſword",
        "secret",
        *": = ' \" 😀 -".split(),
        " ",
        "AKIA",
        "\n",
    ]
    fragments += ["ABCDEFGH", "0123456789ab", "xyz"]
    texts = {n: "".join(rng.choices(fragments, k=40)) for n in range(2000)}
    actual = find_secrets(create_documents_df(spark, texts), BASE_RULES).collect()
    assert all(row.secrets == plain.find_base_secrets(row.text) for row in actual)
    assert {span.kind for row in actual for span in row.secrets} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_known_secret_formats(spark):
    examples = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nAAAA\n-----END RSA PRIVATE KEY-----",
        "github_token": "ghp_" + "X" * 36,
        "slack_token": "xoxb-" + "X" * 12,
        "web_token": "eyJXXXXXXXX.eyJXXXXXXXX.XXXX",
        "bearer": "Bearer " + "X" * 20,
        "url_password": "://someone:made-up@",
    }
    actual_df = find_secrets(
        create_documents_df(spark, list(enumerate(examples.values())))
    ).orderBy("doc_id")
    expected = [[(kind, 0, len(text))] for kind, text in examples.items()]
    assert [row.secrets for row in actual_df.collect()] == expected


def test_scans_and_redacts_edge_case_rows(spark):
    filler = "é " * 1_000_000
    overlapping = f"a token={'0' * 24} b secret: madeup"
    rows = [
        (1, None),
        (2, ""),
        (3, overlapping),
        (3, overlapping),
        (None, filler + "f" * 24),
    ]
    actual = (
        redact_secrets(find_secrets(create_documents_df(spark, rows)))
        .orderBy("doc_id")
        .collect()
    )
    assert [len(row.secrets) for row in actual] == [1, 0, 0, 3, 3]
    assert actual[0].secrets == [("hex", 2_000_000, 2_000_024)]
    redacted = "a [secret] b [secret]"
    assert [row.text for row in actual] == [
        filler + "[secret]",
        None,
        "",
        redacted,
        redacted,
    ]
