"""Sets of word shingles inside a task: building, summarising and comparing them."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from oddsift.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    group_sums,
    run_offsets,
    splitmix64,
    expand_group_indices,
)
from oddsift.llm.texts import Words, as_bytes, iter_slices

SIGNATURE_LENGTH = 128
TOKEN_TYPE = np.uint16

_MINHASH_MULTIPLIERS = (
    splitmix64(
        np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64) * GOLDEN_GAMMA
    ).astype(np.uint32)
    | 1
)
_MAX_BATCH_ELEMENTS = 2**22


@dataclass(frozen=True)
class ShingleSets:
    """Set i is the sorted 64-bit hashes ``members[bounds[i] : bounds[i + 1]]``."""

    members: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, length: int) -> ShingleSets:
        """The runs of ``length`` words, with A to Z lowered. A shorter text is one shingle, unless it has no word."""
        members = [np.zeros(0, np.uint64)]
        sizes = [np.zeros(0, np.int64)]
        for part in iter_slices(texts):
            words = Words([text.lower() for text in as_bytes(texts[part])])
            counts = np.maximum(words.counts - length + 1, np.minimum(words.counts, 1))
            text, place = expand_group_indices(counts)
            hashes = words.sequence_hashes(
                words.bounds[text] + place, np.minimum(words.counts, length)[text]
            )
            for start, end in pairwise(sizes_to_offsets(counts).tolist()):
                hashes[start:end].sort()
            distinct = run_offsets(hashes, text)[:-1]
            members.append(hashes[distinct])
            sizes.append(np.bincount(text[distinct], minlength=len(counts)))
        return cls(np.concatenate(members), sizes_to_offsets(np.concatenate(sizes)))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def part(self, start: int, end: int) -> ShingleSets:
        bounds = self.bounds[start : end + 1]
        return ShingleSets(self.members[bounds[0] : bounds[-1]], bounds - bounds[0])

    def fingerprints(self) -> np.ndarray:
        """128 bits per set, which equal sets share."""
        halves = (self.members, splitmix64(self.members + GOLDEN_GAMMA))
        return np.column_stack(
            [group_sums(half, self.bounds, np.uint64) for half in halves]
        )

    def signatures(self) -> np.ndarray:
        """Per set, a short hash of its first member in each of many random orders.

        Two sets agree in one such minwise token with a probability equal to their Jaccard similarity.
        """
        lowest = np.zeros((SIGNATURE_LENGTH, len(self.sizes)), np.uint64)
        filled = np.flatnonzero(self.sizes)
        values = self.members.astype(np.uint32) | 1
        starts = self.bounds[filled]
        for row, multiplier in zip(lowest, _MINHASH_MULTIPLIERS):
            row[filled] = np.minimum.reduceat(values * multiplier, starts)
        return splitmix64(lowest.T).astype(TOKEN_TYPE)

    def similar(self, leading: int, threshold: Fraction) -> np.ndarray:
        """Whether each of the ``leading`` first sets has a Jaccard similarity of ``threshold`` or more with each set.

        Members of a single set cannot be shared. The others are counted by products of incidence matrices.
        """
        sizes = self.sizes
        order = np.argsort(self.members)
        holders = np.diff(run_offsets(self.members[order]))
        owner = expand_group_indices(sizes)[0][order][np.repeat(holders > 1, holders)]
        member = expand_group_indices(holders[holders > 1])[0]
        count = np.count_nonzero(holders > 1)

        shared = np.zeros((leading, len(sizes)), np.int64)
        step = max(1, _MAX_BATCH_ELEMENTS // len(sizes))
        for first in range(0, count, step):
            entries = slice(*np.searchsorted(member, [first, first + step]))
            incidence = np.zeros((len(sizes), min(step, count - first)), np.float32)
            incidence[owner[entries], member[entries] - first] = 1
            shared += (incidence[:leading] @ incidence.T).astype(np.int64)
        unions = sizes[:leading, None] + sizes - shared
        return (shared > 0) & (
            shared * threshold.denominator >= unions * threshold.numerator
        )
