"""Secret scanning, with a trigram index as a prefilter to skip most regex evaluations."""

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, concat, greatest, lit, substr, when

from weatherframe.llm.arrays import lengths_to_offsets
from weatherframe.llm.frames import with_text_udf_column
from weatherframe.llm.trigram_queries import TrigramQuery, build_trigram_query
from weatherframe.operators.frames import named_struct


class SecretRule(NamedTuple):
    """A regex (``re.ASCII``) whose ``group`` must capture at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[self.group] or "") >= self.min_length:
                yield match.span()


# Assignments to credential-like names, cloud access key ids and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]*"),
    SecretRule("bearer", r"\bBearer [\w.~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s/:@]+:[^\s/@]+@"),
)

_SPANS_SCHEMA = "array<struct<kind string, start long, end long>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class TrigramIndex:
    """An inverted index from each given trigram to a sorted posting list of text indices."""

    def __init__(self, texts: Sequence[bytes], trigrams: set[bytes]) -> None:
        self._all = np.arange(len(texts))
        data = b"".join([*texts, b"\0\0\0"]).lower()
        codes = np.ndarray(len(data) - 3, "<u4", data, strides=(1,)) & 0xFFFFFF
        trigram_codes = {
            trigram: int.from_bytes(trigram, "little") for trigram in trigrams
        }
        is_indexed_prefix = np.zeros(2**16, bool)
        is_indexed_prefix[[code & 0xFFFF for code in trigram_codes.values()]] = True
        offsets = np.flatnonzero(is_indexed_prefix[codes.astype(np.uint16)])
        text_starts = lengths_to_offsets([len(text) for text in texts])
        text_indices, codes = (
            np.searchsorted(text_starts, offsets, side="right") - 1,
            codes[offsets],
        )
        self._postings = {
            trigram: np.unique(text_indices[codes == code])
            for trigram, code in trigram_codes.items()
        }

    def candidates(self, query: TrigramQuery | bytes) -> np.ndarray:
        """Return the indices of texts that satisfy ``query``. An empty query matches all texts."""
        if isinstance(query, bytes):
            return self._postings[query]
        if not query.needs_all:
            return reduce(np.union1d, map(self.candidates, query.parts))
        matches = self._all
        for part in query.parts:
            if len(matches):
                matches = np.intersect1d(
                    matches, self.candidates(part), assume_unique=True
                )
        return matches


def find_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each match in the text.

    Each rule finds its leftmost non-overlapping matches, then applies its minimum length. Spans are
    zero-based, end-exclusive code point offsets, sorted by start and then by rule order.

    Each task indexes its own texts one chunk at a time, using only the trigrams the rules need, so
    there is no shuffle. A rule runs only on texts that satisfy its trigram query; a rule with no
    required trigrams runs on all texts.

    Null or empty text has no secrets. Rows are scanned independently of ids and duplicates.
    """
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    trigrams = set().union(*(query.trigrams() for query in queries))

    def scan(texts: pa.Array) -> pa.Array:
        encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        index = TrigramIndex(encoded, trigrams)
        spans_by_row = [[] for _ in encoded]
        for rule, query in zip(rules, queries):
            for row in index.candidates(query).tolist():
                text = encoded[row].decode(errors="replace")
                spans_by_row[row] += [(rule.kind, *span) for span in rule.spans(text)]
        return pa.array(
            [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row],
            _ARROW_SPANS_TYPE,
        )

    return with_text_udf_column(documents, "secrets", scan, _SPANS_SCHEMA)


def redact_secrets(scanned: DataFrame, placeholder: str = "[secret]") -> DataFrame:
    """Redact the ``secrets`` spans in ``text``, merging overlapping spans into one placeholder."""

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = substr("text", acc["end"] + 1, span["start"] - acc["end"])
        redacted_text = concat(acc["text"], preceding_text, lit(placeholder))
        return named_struct(
            text=when(span["start"] >= acc["end"], redacted_text).otherwise(
                acc["text"]
            ),
            end=greatest(acc["end"], span["end"]),
        )

    def append_remainder(acc: Column) -> Column:
        return concat(acc["text"], substr("text", acc["end"] + 1))

    initial_value = named_struct(text="", end=lit(0).cast("long"))
    return scanned.withColumn(
        "text", aggregate("secrets", initial_value, redact_span, append_remainder)
    )
