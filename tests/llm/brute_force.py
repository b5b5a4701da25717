"""Brute-force reference implementations of the operators."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def find_connected_components(ids, edges):
    """Map each id to the smallest id in its connected component."""
    parent = {i: i for i in ids}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {i: find(i) for i in ids}


def shingles(text, width=5):
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    starts = range(max(1, len(words) - width + 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def near_duplicates(texts, threshold_percent):
    """Map each id to its shingle count, component id and whether it is kept."""
    shingle_sets = {i: shingles(text) for i, text in texts.items()}
    inverted_index = defaultdict(list)
    for i, shingle_set in shingle_sets.items():
        for shingle in shingle_set:
            inverted_index[shingle].append(i)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap
        >= threshold_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    return {
        i: (len(shingle_sets[i]), root, i == root)
        for i, root in find_connected_components(shingle_sets, edges).items()
    }


def find_similar_pairs(matrix, threshold):
    """Return the row index pairs whose cosine similarity is at least ``threshold``."""
    norms = np.linalg.norm(matrix, axis=1)
    cosines = matrix @ matrix.T / np.outer(norms, norms)
    return np.argwhere(np.triu(cosines >= threshold, 1)).tolist()


def remove_repeated_spans(texts, min_length):
    """Map each id to its removed spans and remaining bytes."""
    first_doc_ids, result = {}, {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if first_doc_ids.setdefault(data[start : start + min_length], i) < i:
                mask[start : start + min_length] = b"\1" * min_length
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        result[i] = (
            spans,
            bytes(byte for byte, is_removed in zip(data, mask) if not is_removed),
        )
    return result


def remove_boilerplate(pages, ratio, min_pages):
    """Return the text of each ``(host, text)`` pair with boilerplate lines removed."""

    def split_lines(text):
        return [(line, line.strip(" \t\r\v\f")) for line in (text or "").split("\n")]

    page_counts = Counter(host for host, _ in pages)
    doc_freq = Counter(
        (host, key) for host, text in pages for key in {k for _, k in split_lines(text)}
    )

    def should_keep(host, key):
        return (
            not key
            or doc_freq[host, key] < min_pages
            or doc_freq[host, key] / page_counts[host] <= ratio
        )

    return [
        text
        and "\n".join(line for line, key in split_lines(text) if should_keep(host, key))
        for host, text in pages
    ]


def find_secret_matches(text):
    """Return ``(kind, start, end)`` for every secret pattern match, sorted by start offset."""
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_regex, re.ASCII | re.IGNORECASE), 2, 8),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
        ("hex", re.compile("[0-9a-f]+"), 0, 32),
    ]
    matches = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(matches, key=lambda secret: secret[1])


def compute_source_targets(sizes, weights, ratio, max_epochs):
    """Compute each source's target, redistributing the excess until none exceeds its cap."""
    capped = {}
    while uncapped := {
        source: w for source, w in weights.items() if source not in capped
    }:
        budget = ratio * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: budget * w / sum(uncapped.values())
            for source, w in uncapped.items()
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s, share in shares.items()
            if share > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped
    return capped


def sainte_lague(votes, seats):
    """Return the winner of each seat in allocation order, using the Sainte-Lague method."""
    seat_counts, winners = Counter(), []
    for _ in range(seats):
        winners.append(
            max(
                sorted(votes),
                key=lambda name: votes[name] / (2 * seat_counts[name] + 1),
            )
        )
        seat_counts[winners[-1]] += 1
    return winners


def top_k(queries, corpus, k):
    """Return the top ``k`` hits per query by dot product. Inputs are ``(id, {term: weight})``."""
    hits = sorted(
        (query_id, -sum(w * row.get(term, 0) for term, w in query.items()), row_id)
        for query_id, query in queries
        for row_id, row in corpus
        if row_id != query_id
    )
    return [
        (query_id, rank, row_id, -neg_score)
        for query_id, query_hits in groupby(hits, key=lambda hit: hit[0])
        for rank, (_, neg_score, row_id) in zip(range(1, k + 1), query_hits)
    ]


def compute_chain_posterior(scores, is_first, transition):
    """Compute the posterior by enumerating every tag sequence.

    Return the marginals, the expected number of adjacent tagged pairs and the log normaliser.
    """
    tags = (np.arange(1 << len(scores))[:, None] >> np.arange(len(scores))) & 1
    pair_counts = (tags[:, 1:] * tags[:, :-1] * ~is_first[1:]).sum(axis=1)
    weights = np.exp(tags @ scores + transition * pair_counts)
    total = weights.sum()
    return weights @ tags / total, weights @ pair_counts / total, math.log(total)
