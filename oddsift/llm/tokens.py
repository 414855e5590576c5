"""Tokenize documents and split the token ids into chunks of the training sequence length."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from oddsift.errors import JobError
from oddsift.llm.arrays import sizes_to_offsets
from oddsift.llm.frames import quoted_col
from oddsift.llm.texts import as_strings, slice_batches

ID_TYPE = np.dtype("<u4")

# A byte-level pre-tokenizer never joins a space to a preceding non-whitespace character, so texts can be split there.
# Any other space is temporarily replaced by a sentinel: the byte 0xFF, which never occurs in UTF-8.
_SPACE_AFTER_NO_WORD = re.compile(r" (?<!\S )")
_MARK = "\udcff"
# A simple word is ASCII letters, optionally followed by this punctuation. Each character is its own byte-level symbol.
_PUNCTUATION, _SPACE_SYMBOL = '.,;:!?)"#$%&*', "Ġ"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})
_MAX_CACHED_WORDS = 650_000
_MAX_CACHED_WORD_LENGTH = 32
_BYTES_AT_ONCE, _TEXTS_AT_ONCE = 2 * 2**20, 10_000
_WORD_BATCH_SIZE = 256


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise JobError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str | Path,
    max_length: int = 2048,
    eos_token_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document chunk: its id, zero-based ``piece``, ``start``, ``length`` and ``ids``. No shuffle.

    Each text is encoded in full with the ``tokenizers`` file, without adding special tokens, and ``eos_token_id`` is
    appended. Longer documents are split into chunks of ``max_length`` tokens, of which only the first may be shorter.
    ``ids`` holds little-endian unsigned 32-bit integers. A null or empty text yields only ``eos_token_id``. Every row
    is a separate document regardless of its id, and other columns are ignored.
    """
    # A broadcast value persists in a worker across tasks, so the encoder's word cache is reused too.
    encoder_state = docs.sparkSession.sparkContext.broadcast(
        vars(CachingEncoder.from_file(tokenizer_path))
    )
    eos_bytes = np.array(eos_token_id, ID_TYPE).tobytes()
    id_size = ID_TYPE.itemsize

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = CachingEncoder(**encoder_state.value)
        for batch in slice_batches(batches, size=_BYTES_AT_ONCE, rows=_TEXTS_AT_ONCE):
            chunks = []
            for row, encoded in enumerate(encoder.encode(as_strings(batch["text"]))):
                packed_ids = encoded + eos_bytes
                bounds = [
                    0,
                    *reversed(range(len(packed_ids) // id_size, 0, -max_length)),
                ]
                for chunk_index, (start, stop) in enumerate(pairwise(bounds)):
                    chunks.append(
                        (
                            row,
                            chunk_index,
                            start,
                            stop - start,
                            packed_ids[start * id_size : stop * id_size],
                        )
                    )
            rows, chunk_indices, starts, lengths, ids = map(pa.array, zip(*chunks))
            columns = [
                batch["id"].take(rows),
                chunk_indices.cast(pa.int32()),
                starts,
                lengths,
                ids,
            ]
            yield pa.record_batch(columns, ["id", "piece", "start", "length", "ids"])
        pa.default_memory_pool().release_unused()

    texts = docs.select(
        quoted_col(id_col).alias("id"), quoted_col(text_col).alias("text")
    )
    schema = f"id {texts.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    return texts.mapInArrow(tokenize_batches, schema).withColumnRenamed("id", id_col)


@dataclass
class CachingEncoder:
    """A tokenizer wrapper that returns packed token ids and, for plain byte-level BPE, caches them per word.

    The cache (``remembered``) is stored as Arrow batches, which use a fraction of the memory of a dictionary.
    """

    tokenizer: Tokenizer
    token_bytes: np.ndarray | None
    remembered: list[pa.RecordBatch]

    @classmethod
    def from_file(cls, path: str | Path) -> CachingEncoder:
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return cls(tokenizer, _token_byte_lengths(json.loads(tokenizer.to_str())), [])

    def encode(self, texts: list[str]) -> list[bytes]:
        if self.token_bytes is None:
            return [self._ids(text).tobytes() for text in texts]
        firsts, middles, lasts = zip(*map(_split_boundary_words, texts))
        word_lists = pc.split_pattern(pa.array(middles, pa.binary()), " ")
        words = word_lists.flatten().dictionary_encode()
        packed_ids = self._word_ids(words.dictionary).take(words.indices)
        middle_ids = pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, packed_ids), b""
        ).to_pylist()
        return [
            b"".join([self._ids(first), ids, self._ids(last)])
            for first, ids, last in zip(firsts, middle_ids, lasts)
        ]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )

    def _merged(self, symbols: str) -> bytes:
        """Apply BPE merges to byte-level symbols that the pre-tokenizer would not split, and return the packed ids."""
        tokens = self.tokenizer.model.tokenize(symbols)
        return b"".join(
            [token.id.to_bytes(ID_TYPE.itemsize, "little") for token in tokens]
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Encode each word with a leading space. The trailing punctuation of a simple word is encoded separately."""
        words = words.view(pa.string())
        stripped = pc.ascii_rtrim(words, _PUNCTUATION)
        is_simple = pc.ascii_is_alpha(stripped)
        stems = (
            pc.if_else(is_simple, stripped, words).view(pa.binary()).dictionary_encode()
        )
        suffixes = pc.if_else(
            is_simple, pc.ascii_ltrim(words, ascii_letters), ""
        ).dictionary_encode()
        stem_ids = self._recalled(stems.dictionary).take(stems.indices)
        suffix_ids = pa.array(
            map(self._merged, suffixes.dictionary.to_pylist()), pa.binary()
        ).take(suffixes.indices)
        return pc.binary_join_element_wise(stem_ids, suffix_ids, b"")

    def _recalled(self, words: pa.Array) -> pa.Array:
        """Look up the ids of distinct words. Cache misses are encoded and added to the cache until it is full."""
        cached = pa.Table.from_batches(self.remembered, _CACHE_SCHEMA)
        cached = cached.filter(pc.is_in(cached["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, cached["word"])))
        batches = (
            misses.slice(start, _WORD_BATCH_SIZE)
            for start in range(0, len(misses), _WORD_BATCH_SIZE)
        )
        encoded = [
            ids
            for batch in batches
            for ids in self._encoded(batch.to_numpy(False).tolist())
        ]
        new_entries = pa.record_batch([misses, encoded], _CACHE_SCHEMA)
        if len(new_entries) and sum(map(len, self.remembered)) < _MAX_CACHED_WORDS:
            self.remembered.append(
                new_entries.filter(
                    pc.binary_length(misses).to_numpy() <= _MAX_CACHED_WORD_LENGTH
                )
            )
        entries = pa.concat_batches([*cached.to_batches(), new_entries])
        return entries["ids"].take(pc.index_in(words, entries["word"]))

    def _encoded(self, words: list[bytes]) -> list[bytes]:
        """Encode words without using the cache.

        Words of only ASCII letters skip the pre-tokenizer. The rest are encoded in one call, and the ids are split
        back into words by byte offset.
        """
        non_alpha = [word for word in words if not word.isalpha()]
        ids = self._ids(_restore_spaces(b" ".join([b"", *non_alpha])))
        bounds = np.searchsorted(
            sizes_to_offsets(self.token_bytes[ids]),
            sizes_to_offsets([len(word) + 1 for word in non_alpha]),
        )
        packed_ids = (
            ids[start:end].tobytes() for start, end in pairwise(bounds.tolist())
        )
        return [
            (
                self._merged(_SPACE_SYMBOL + word.decode())
                if word.isalpha()
                else next(packed_ids)
            )
            for word in words
        ]


def _split_boundary_words(text: str) -> tuple[str, bytes | None, str]:
    """Split a text into its first word, its middle words (if any), and its last word with the preceding space."""
    escaped = _SPACE_AFTER_NO_WORD.sub(_MARK, text).encode(errors="surrogateescape")
    first, space, rest = escaped.partition(b" ")
    middle, _, last = rest.rpartition(b" ")
    return _restore_spaces(first), middle or None, _restore_spaces(space + last)


def _restore_spaces(text: bytes) -> str:
    return text.decode(errors="surrogateescape").replace(_MARK, " ")


def _token_byte_lengths(config: dict) -> np.ndarray | None:
    """Return the byte length of each token by id, or ``None`` if a word's tokenization may depend on its context."""
    model = config["model"]
    added_tokens = config.get("added_tokens", [])
    is_plain_bpe = (
        config.get("normalizer") is None
        and _BYTE_LEVEL.items() <= (config.get("pre_tokenizer") or {}).items()
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
        and all(token["content"][0] in "<[" for token in added_tokens)
    )
    if not is_plain_bpe:
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])
