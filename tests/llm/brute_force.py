"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import math
import re
import string
from collections import Counter, defaultdict

import numpy as np

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

SECRET_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = split_on_whitespace((text or "").translate(ASCII_LOWERCASE_TABLE))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def compute_jaccard_components(
    texts: dict[int, str | None], width: int = 5, percent: int = 80
) -> dict[int, tuple[int, int, int]]:
    """Return each document's shingle count, connected component id and number of links."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    postings = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            postings[shingle].append(doc_id)
    links = {}
    for doc_id, doc_shingles in shingle_sets.items():
        overlaps = Counter(
            other
            for shingle in doc_shingles
            for other in postings[shingle]
            if other != doc_id
        )
        links[doc_id] = [
            other
            for other, count in overlaps.items()
            if 100 * count
            >= percent * (len(doc_shingles) + len(shingle_sets[other]) - count)
        ]
    components: dict[int, int] = {}
    for root_id in sorted(shingle_sets):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in components:
                components[doc_id] = root_id
                stack += links[doc_id]
    return {
        doc_id: (len(shingle_sets[doc_id]), components[doc_id], len(links[doc_id]))
        for doc_id in shingle_sets
    }


def compute_contamination(
    texts: list[str | None], items: list[tuple], window: int = 10
) -> list[tuple[int, int, list[str]]]:
    """Return each text's word count, contaminated word count and sorted matching item ids."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                (text or "").translate(ASCII_LOWERCASE_TABLE),
            )
        )

    items_by_window = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for i in range(max(len(words) - window + 1, bool(words))):
            items_by_window[words[i : i + window]].add(item_id)
    lengths = set(map(len, items_by_window))
    results = []
    for words in map(tokenize, texts):
        hit_positions, matched_ids = set(), set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if item_ids := items_by_window.get(words[i : i + length]):
                    hit_positions.update(range(i, i + length))
                    matched_ids |= item_ids
        results.append(
            (len(words), len(hit_positions), sorted(map(str, matched_ids - {None})))
        )
    return results


def secrets(text: str | None) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(), pattern_index, match.end(), kind)
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            SECRET_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


def nearest(
    ids: np.ndarray, vectors: np.ndarray, query_ids, k: int = 5
) -> dict[int, list[tuple[int, float]]]:
    """Return each query's ``k`` nearest neighbors, excluding itself, with their cosine similarities."""
    norms = np.linalg.norm(vectors, axis=1)
    neighbors = {}
    for row in np.flatnonzero(np.isin(ids, query_ids)):
        cosines = (vectors * vectors[row]).sum(axis=1) / (norms * norms[row])
        top_k = [
            other for other in np.lexsort((ids, -cosines))[: k + 1] if other != row
        ][:k]
        neighbors[int(ids[row])] = [
            (int(ids[other]), float(cosines[other])) for other in top_k
        ]
    return neighbors


def maximal_segments(scores: list[float], start: int = 0) -> list[tuple[int, int]]:
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse on either side of it."""
    spans = [
        (a, b)
        for a in range(len(scores))
        for b in range(a + 1, len(scores) + 1)
        if sum(scores[a:b]) > 0
    ]
    if not spans:
        return []
    a, b = max(
        spans, key=lambda span: (sum(scores[span[0] : span[1]]), span[0] - span[1])
    )
    return [
        *maximal_segments(scores[:a], start),
        (start + a, start + b),
        *maximal_segments(scores[b:], start + b),
    ]


def apply_infilling(
    doc_id: int | None,
    text: str | None,
    unit_pattern: str,
    percent: int,
    sentinels: tuple[str, str, str],
) -> tuple:
    """A text's number of units, form, output, and the lengths of its prefix and middle."""
    text, digest = (
        text or "",
        hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest(),
    )
    units = re.findall(unit_pattern, text)
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in sentinels)
        or draws[2] % 100 >= percent
    ):
        return len(units), "plain", text, None, None
    middle_start, middle_end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join,
        (units[:middle_start], units[middle_start:middle_end], units[middle_end:]),
    )
    p, s, m = (
        sentinel + part
        for sentinel, part in zip(sentinels, (prefix, suffix, middle), strict=True)
    )
    form, output = ("spm", s + p + m) if draws[3] % 100 < 80 else ("psm", p + s + m)
    return len(units), form, output, len(prefix), len(middle)


def ranked(
    documents: list[tuple],
    items: list[tuple],
    k: int,
    k1_tenths: int = 20,
    b_percent: int = 50,
) -> list[tuple]:
    """Score every document against every item with BM25 and return each item's top ``(item_id, rank, doc_id, score)``."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
            (text or "").translate(ASCII_LOWERCASE_TABLE),
        )

    term_counts = [
        (doc_id, counts)
        for doc_id, text in documents
        if (counts := Counter(tokenize(text)))
    ]
    num_docs = len(term_counts)
    total_terms = sum(counts.total() for _, counts in term_counts)
    doc_frequencies = Counter(term for _, counts in term_counts for term in counts)
    idf = {
        term: math.floor(1000 * math.log((2 * num_docs + 2) / (2 * df + 1)))
        for term, df in doc_frequencies.items()
    }

    def bm25_score(terms: set[str], counts: Counter) -> int:
        length_norm = (
            100 - b_percent + b_percent * counts.total() * num_docs // total_terms
        )
        shared = terms & counts.keys()
        return sum(
            idf[term]
            * (10**9 * counts[term] // (1000 * counts[term] + k1_tenths * length_norm))
            for term in shared
        )

    query_terms, results = defaultdict(set), []
    for item_id, text in items:
        query_terms[item_id].update(tokenize(text))
    for item_id, terms in query_terms.items():
        top_k = sorted(
            (-bm25_score(terms, counts), doc_id is None, doc_id)
            for doc_id, counts in term_counts
        )[:k]
        results += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return results
