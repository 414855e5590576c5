"""Brute-force reference implementations of the corpus operators, for small inputs."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def kept_words(texts, n):
    """Return each text's words, excluding those covered by an n-gram that is repeated in the corpus."""
    doc_words = [split_words(text) for text in texts]
    doc_ngrams = [
        [" ".join(words[i : i + n]) for i in range(len(words) - n + 1)]
        for words in doc_words
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    deduplicated = []
    for words, ngrams in zip(doc_words, doc_ngrams):
        duplicate_indices = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(n)
        }
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in duplicate_indices]
        )
    return deduplicated


def shingles(text, size):
    words = split_words((text or "").encode().lower().decode())
    return frozenset(
        " ".join(words[i : i + size])
        for i in range(max(len(words) - size + 1, min(len(words), 1)))
    )


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def near_duplicate_components(texts, shingle_size):
    """Map document ids to component ids. Prefix filter: matching sets must share a shingle from their rarest 20%."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    inverted_index = defaultdict(list)
    doc_freq = Counter(
        shingle for shingle_set in shingle_sets.values() for shingle in shingle_set
    )
    for doc_id, shingle_set in shingle_sets.items():
        for shingle in sorted(
            shingle_set, key=lambda shingle: (doc_freq[shingle], shingle)
        )[: len(shingle_set) // 5 + 1]:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }
    return connected_components(
        texts,
        [
            (a, b)
            for a, b in candidate_pairs
            if 100 * len(shingle_sets[a] & shingle_sets[b])
            >= 80 * len(shingle_sets[a] | shingle_sets[b])
        ],
    )


def pattern_spans(text, whole_matches=False):
    """Return (kind, start, end) for each secret that matches a known pattern."""
    assignment_regex = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = [
        ("assign", assignment_regex, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, regex, group, min_length in patterns
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def water_filling_targets(sizes, weights, budget, max_epochs):
    """Allocate the budget to sources by weight, capping each at its epoch limit and redistributing the excess."""
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        level = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_limit = [
            source
            for source in uncapped
            if level * weights[source] > max_epochs * sizes[source]
        ]
        if not over_limit:
            return capped | {source: level * weights[source] for source in uncapped}
        capped |= {source: max_epochs * sizes[source] for source in over_limit}
    return capped


def top_k_neighbors(vectors, query_ids, k, score_fn):
    """Return (query id, rank, neighbour id, score) for each query's top k vectors, excluding the query itself."""
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[vec_id] for vec_id in ids])
    rows = []
    for query_id in query_ids:
        scores = score_fn(matrix, np.array(vectors[query_id]))
        top_indices = [
            i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id
        ][:k]
        rows += [
            (query_id, rank, ids[i].item(), scores[i].item())
            for rank, i in enumerate(top_indices, 1)
        ]
    return rows


def cosines(matrix, vector):
    return (matrix * vector).sum(axis=1) / (
        np.linalg.norm(matrix, axis=1) * np.linalg.norm(vector)
    )


def min_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = [
        (*loads[:i], load + first, *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    ]
    return min(
        (
            min_bin_count(rest, capacity, bins)
            for bins in candidates
            if max(bins) <= capacity
        ),
        default=math.inf,
    )
