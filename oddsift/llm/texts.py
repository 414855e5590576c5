"""Vectorized word and n-gram operations on batches of texts. Null texts are treated as empty."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from oddsift.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    run_offsets,
    splitmix64,
    expand_group_indices,
)

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SLICE_ROWS = 1024
_SLICE_BYTES = 2**17
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))


def word_count(text: Column) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def iter_slices(
    texts: pa.Array, size: int = _SLICE_BYTES, rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Split a batch into row slices of about ``size`` bytes and at most ``rows`` rows, to keep arrays small."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    bounds = run_offsets(
        sizes_to_offsets(sizes)[:-1] // size, np.arange(len(sizes)) // rows
    )
    return (slice(start, end) for start, end in pairwise(bounds.tolist()))


def slice_batches(
    batches: Iterable[pa.RecordBatch], **limits: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying ``iter_slices`` to its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], **limits)
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def as_strings(texts: pa.Array) -> list[str]:
    """Decode texts as UTF-8, substituting replacement characters for invalid bytes."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


class Words:
    """The words of a batch of texts, indexed consecutively. Text i has words ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, texts: list[bytes]):
        self.data = b" ".join([*texts, b" " * 8])
        self.offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        codes = np.frombuffer(self.data, np.uint8)
        boundaries = np.flatnonzero(
            np.diff(
                (codes == 0x20) | (codes - np.uint8(0x09) <= 0x0D - 0x09), prepend=True
            )
        )
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        chunk_counts = (self.ends - self.starts + 7) >> 3
        word_indices, chunk_indices = expand_group_indices(chunk_counts)
        byte_offsets = self.starts[word_indices] + 8 * chunk_indices
        remaining = (self.ends[word_indices] - byte_offsets).view(np.uint64)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        chunks = uint64_view[byte_offsets] << (64 - 8 * np.minimum(remaining, 8))
        return np.add.reduceat(
            splitmix64(chunks + remaining * GOLDEN_GAMMA),
            sizes_to_offsets(chunk_counts)[:-1],
        )

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of ``length`` words within a text."""
        rows, positions = expand_group_indices(np.maximum(self.counts - length + 1, 0))
        return rows, self.bounds[rows] + positions

    def sequence_hashes(
        self, start_indices: np.ndarray, length: int | np.ndarray
    ) -> np.ndarray:
        """Return a 64-bit rolling hash of the ``length`` words at each start index. Cost is independent of length."""
        hashes = self.hashes()
        prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), GOLDEN_GAMMA)), out=prefix_sums[1:]
        )
        inv_powers = np.cumprod(np.full(len(hashes), _GOLDEN_GAMMA_INVERSE))
        return splitmix64(
            (prefix_sums[start_indices + length] - prefix_sums[start_indices])
            * inv_powers[start_indices]
        )


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts, each padded with a space on both sides, and their offsets."""
    joined = "".join(f" {text} " for text in texts)
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), sizes_to_offsets(
        [len(text) + 2 for text in texts]
    )


def hash_char_ngrams(
    codes: np.ndarray, lengths: range, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, yield the n-gram hash at every position and a mask of the n-grams within a single word.

    Code 0 separates words. An n-gram may begin or end with a separator, so prefixes and suffixes get distinct n-grams.
    """
    padded = np.concatenate([codes, np.zeros(lengths[-1], np.uint32)])
    in_word, size = padded != 0, len(codes)
    hashes = np.ones(size, np.uint32)
    interior_in_word = np.ones(size, bool)
    for length in range(1, lengths[-1] + 1):
        last_chars = slice(length - 1, length - 1 + size)
        hashes = ((hashes ^ (hashes >> 15)) + padded[last_chars]) * np.uint32(
            GOLDEN_GAMMA >> 32
        )
        if length in lengths:
            yield hashes >> (32 - bits), (
                interior_in_word if length > 2 else in_word[:size] | in_word[last_chars]
            )
        if length > 1:
            interior_in_word = interior_in_word & in_word[last_chars]
