"""Naive reference implementations of the corpus transforms. They share no code with the library."""

import math
import re
import string
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations

ASCII_WHITESPACE = " \t\n\v\f\r"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SECRET_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def sha256_hex(text):
    return sha256((text or "").encode()).hexdigest()


def words_of(text):
    return re.findall(f"[^{ASCII_WHITESPACE}]+", text or "")


def alphanumeric_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def sliding_windows(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def dedup_substrings(texts, width):
    """Return each document's words, excluding n-grams that occur in a document with a lower ID."""
    seen_ngrams, kept_words = set(), {}
    for doc_id in sorted(texts):
        words = words_of(texts[doc_id])
        ngrams = sliding_windows(words, width)
        duplicate_starts = (
            start for start, ngram in enumerate(ngrams) if ngram in seen_ngrams
        )
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        kept_words[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        seen_ngrams.update(ngrams)
    return kept_words


def dedup_lines(texts, min_documents, keep_first):
    def normalize(line):
        return line.strip(ASCII_WHITESPACE).translate(_LOWER)

    lines_by_doc = {
        doc_id: (texts[doc_id] or "").split("\n") for doc_id in sorted(texts)
    }
    doc_freq = Counter(
        key
        for lines in lines_by_doc.values()
        for key in set(map(normalize, lines))
        if key
    )
    seen, kept_lines = set(), defaultdict(list)
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            if (
                doc_freq[normalize(line)] < min_documents
                or keep_first
                and normalize(line) not in seen
            ):
                kept_lines[doc_id].append(line)
            seen.add(normalize(line))
    return kept_lines


def find_base_secrets(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in _SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_benchmark_matches(texts, items, width=13):
    """Map each document ID to its word positions in benchmark n-grams and the matching item IDs."""
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := alphanumeric_words(text):
            for ngram in sliding_windows(words, min(width, len(words))):
                items_by_ngram[ngram].add(item_id)
    ngram_sizes = set(map(len, items_by_ngram))
    matches = {}
    for doc_id, text in texts.items():
        words, matched_positions, item_ids = alphanumeric_words(text), set(), set()
        for size in ngram_sizes:
            for start, ngram in enumerate(sliding_windows(words, size)):
                if ngram in items_by_ngram:
                    matched_positions.update(range(start, start + size))
                    item_ids |= items_by_ngram[ngram]
        matches[doc_id] = matched_positions, sorted(
            str(item_id) for item_id in item_ids - {None}
        )
    return matches


def evaluate_url_rules(url, rules, default="allow"):
    without_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", without_scheme)[0]
    path = re.split("[?#]", without_scheme[len(host) :])[0]
    host = host.translate(_LOWER)
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return {"host": host, "path": path, "rule": rule, "verdict": verdict}


def brute_force_top_k(vectors, queries, k):
    """Return the top ``k`` neighbors by dot product as ``(query_id, rank, vec_id, score)`` rows.

    Both ``vectors`` and ``queries`` map IDs to integer vectors.
    """
    neighbors = []
    for query_id, query in queries.items():
        scores = {
            i: sum(map(math.prod, zip(query, vector))) for i, vector in vectors.items()
        }
        ranked_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        neighbors += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(ranked_ids[:k], 1)
        ]
    return sorted(neighbors)


def build_shingle_set(text, width=5):
    words = words_of((text or "").lower())
    return set(sliding_windows(words, width)) or {tuple(words)}


def compute_similarity_clusters(texts, threshold=0.8, width=5):
    """Map each document ID to its ``(class_id, n_links)`` in the Jaccard similarity graph.

    Clusters are connected components. Every pair of documents that shares a shingle is compared.
    """
    shingle_sets = {
        doc_id: build_shingle_set(text, width) for doc_id, text in texts.items()
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    for doc_ids, n_shingles in Counter(map(tuple, inverted_index.values())).items():
        overlaps.update(dict.fromkeys(combinations(doc_ids, 2), n_shingles))
    neighbors = defaultdict(set)
    for (left, right), n_shared in overlaps.items():
        if (
            n_shared / (len(shingle_sets[left]) + len(shingle_sets[right]) - n_shared)
            >= threshold
        ):
            neighbors[left].add(right)
            neighbors[right].add(left)
    clusters = {}
    for root_id in sorted(texts):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in clusters:
                clusters[doc_id] = root_id, len(neighbors[doc_id])
                stack += neighbors[doc_id]
    return clusters
