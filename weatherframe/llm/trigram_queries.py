"""Boolean trigram queries that every match of a regular expression must satisfy.

Based on R. Cox, "Regular Expression Matching with a Trigram Index" (2012). A trigram is three
UTF-8 bytes with ASCII letters lowercased. Patterns are parsed with ``re.ASCII``.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from re import _constants as codes
from re import _parser
from typing import NamedTuple

_MAX_EXACT_STRINGS = 64
_MAX_UNROLLED = 3
_REPEAT_OPCODES = (codes.MAX_REPEAT, codes.MIN_REPEAT, codes.POSSESSIVE_REPEAT)
_ZERO_WIDTH_OPCODES = (codes.AT, codes.ASSERT, codes.ASSERT_NOT)


class TrigramQuery(NamedTuple):
    """An AND (if ``needs_all``) or OR over ``parts``, which are trigrams or nested queries."""

    needs_all: bool
    parts: frozenset

    def trigrams(self) -> set[bytes]:
        trigram_sets = (
            {part} if isinstance(part, bytes) else part.trigrams()
            for part in self.parts
        )
        return set().union(*trigram_sets)


MATCH_ALL = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build the prefilter query for ``pattern``, or ``MATCH_ALL`` if no trigram is required."""
    return _sequence_query(_parser.parse(pattern, re.ASCII))


def _and_query(parts: Iterable[TrigramQuery | bytes]) -> TrigramQuery:
    return TrigramQuery(True, frozenset(parts) - {MATCH_ALL})


def _or_query(parts: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = frozenset(parts)
    return MATCH_ALL if MATCH_ALL in alternatives else TrigramQuery(False, alternatives)


def _exact_set_query(exact_set: set[bytes]) -> TrigramQuery:
    return _or_query(
        _and_query(text[i : i + 3] for i in range(len(text) - 2)) for text in exact_set
    )


def _sequence_query(nodes: Sequence) -> TrigramQuery:
    """Split the nodes into segments with small exact sets, and AND the segments' queries."""
    clauses, segment_set = [], {b""}
    for opcode, operand in _flatten_groups(nodes):
        node_set = _node_exact_set(opcode, operand)
        extended_set = _concat_exact_sets(segment_set, node_set)
        if extended_set is None:
            clauses += [
                _exact_set_query(segment_set),
                MATCH_ALL if node_set else _inexact_node_query(opcode, operand),
            ]
        segment_set = extended_set or node_set or {b""}
    return _and_query([*clauses, _exact_set_query(segment_set)])


def _inexact_node_query(opcode: int, operand) -> TrigramQuery:
    """Build the query for a node that matches too many strings to enumerate."""
    if opcode is codes.BRANCH:
        return _or_query(map(_sequence_query, operand[1]))
    if opcode in _REPEAT_OPCODES:
        min_repeats, _, body = operand
        return _sequence_query(list(body) * min(min_repeats, _MAX_UNROLLED))
    return MATCH_ALL


def _flatten_groups(nodes: Sequence) -> Iterator[tuple]:
    for opcode, operand in nodes:
        # Don't flatten Unicode-mode groups: they may case-fold non-ASCII letters to ASCII.
        if opcode is codes.SUBPATTERN and not operand[1] & re.UNICODE:
            yield from _flatten_groups(operand[3])
        else:
            yield opcode, operand


def _node_exact_set(opcode: int, operand) -> set[bytes] | None:
    """Return all strings a node can match, or None if that set is too large or unknown."""
    if opcode in _ZERO_WIDTH_OPCODES:
        return {b""}
    if opcode is codes.LITERAL:
        return {chr(operand).encode(errors="surrogatepass").lower()}
    if opcode is codes.RANGE:
        return _union_exact_sets(
            _node_exact_set(codes.LITERAL, code_point)
            for code_point in range(operand[0], operand[1] + 1)
        )
    if opcode is codes.IN:
        return _union_exact_sets(_node_exact_set(*member) for member in operand)
    if opcode is codes.BRANCH:
        return _union_exact_sets(map(_sequence_exact_set, operand[1]))
    if opcode in _REPEAT_OPCODES and operand[1] <= _MAX_UNROLLED:
        min_repeats, max_repeats, body = operand
        return _union_exact_sets(
            _sequence_exact_set(list(body) * n)
            for n in range(min_repeats, max_repeats + 1)
        )
    return None


def _sequence_exact_set(nodes: Sequence) -> set[bytes] | None:
    exact_set = {b""}
    for node in _flatten_groups(nodes):
        exact_set = _concat_exact_sets(exact_set, _node_exact_set(*node))
    return exact_set


def _concat_exact_sets(
    prefixes: set[bytes] | None, suffixes: set[bytes] | None
) -> set[bytes] | None:
    if (
        prefixes is None
        or suffixes is None
        or len(prefixes) * len(suffixes) > _MAX_EXACT_STRINGS
    ):
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _union_exact_sets(exact_sets: Iterable[set[bytes] | None]) -> set[bytes] | None:
    merged = set()
    for exact_set in exact_sets:
        if exact_set is None or len(merged | exact_set) > _MAX_EXACT_STRINGS:
            return None
        merged |= exact_set
    return merged
