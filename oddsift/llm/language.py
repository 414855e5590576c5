"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile lists the top character n-grams of lower-cased words in descending order of frequency. The distance between
a text and a language is the out-of-place measure: the sum of the n-gram rank differences between their profiles.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, arrow_udf, col, desc, exists, row_number

from oddsift.errors import JobError
from oddsift.llm.arrays import group_sums, run_offsets, expand_group_indices
from oddsift.llm.frames import quoted_col
from oddsift.llm.texts import (
    SLICE_ROWS,
    as_strings,
    hash_char_ngrams,
    code_points,
    iter_slices,
)

UNDETERMINED = "und"

_NGRAM_LENGTHS = range(1, 5)
# Each n-gram hash is packed into a 32-bit sort key together with the index of its text within the slice.
_NGRAM_BITS = 32 - (SLICE_ROWS - 1).bit_length()
_NGRAM_MASK = 2**_NGRAM_BITS - 1
_RANKING_SHARDS = 16


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language n-gram profiles. ``ranks[i, j]`` is the rank of ``grams[j]`` in ``languages[i]``, or -1 if absent."""

    languages: Sequence[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def identify(self, text: Column | str, text_profile_size: int = 400) -> Column:
        """Return a struct of the nearest language (``lang``) and its ``score`` for each full text, without a shuffle.

        Rank differences are capped at ``size``, which is also the penalty for an n-gram missing from a language's
        profile. The score is ``1 - distance / max_distance``. Frequency ties are broken by n-gram hash, and distance
        ties by language name in code point order. Null texts and texts without letters get ``und`` and 0, as do all
        texts if the model has no languages.
        """

        @arrow_udf("lang string, score double")
        def nearest_language(texts: pa.Array) -> pa.Array:
            nearest_idx = np.full(len(texts), len(self.languages))
            scores = np.zeros(len(texts))
            ngram_to_column = np.full(2**_NGRAM_BITS, len(self.grams), np.int32)
            ngram_to_column[self.grams] = np.arange(len(self.grams))
            ranks = np.pad(self.ranks, ((0, 0), (0, 1)), constant_values=-1)
            ranks[ranks < 0] = -self.size
            for chunk in iter_slices(texts) if self.languages else ():
                ngrams, text_ranks, offsets = _build_text_profiles(
                    texts[chunk], text_profile_size
                )
                columns, max_distance = (
                    ngram_to_column[ngrams],
                    np.diff(offsets) * self.size,
                )
                rank_diffs = (
                    np.minimum(np.abs(lang_ranks.take(columns) - text_ranks), self.size)
                    for lang_ranks in ranks
                )
                distances = np.array(
                    [group_sums(diffs, offsets, np.int64) for diffs in rank_diffs]
                )
                nearest_idx[chunk] = np.where(
                    max_distance > 0, distances.argmin(axis=0), len(self.languages)
                )
                scores[chunk] = (max_distance - distances.min(axis=0)) / np.maximum(
                    max_distance, 1
                )
            labels = pa.array([*self.languages, UNDETERMINED]).take(nearest_idx)
            return pa.StructArray.from_arrays(
                [labels, pa.array(scores)], ["lang", "score"]
            )

        return nearest_language(text)


def fit_profiles(
    docs: DataFrame,
    size: int = 1000,
    max_languages: int = 500,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageProfiles:
    """Fit a profile of the ``size`` most frequent n-grams for each language, using all labelled documents.

    Counts are pre-aggregated within each task, and n-grams are first ranked in shards so that no language becomes a
    hot key. Rows are not deduplicated. Texts without letters and extra columns are ignored. To bound the model size,
    raises ``JobError`` if there are more than ``max_languages`` languages.
    """
    labelled_df = docs.select(
        quoted_col(lang_col).cast("string").alias("lang"),
        quoted_col(text_col).alias("text"),
    ).dropna()
    counts = (
        labelled_df.mapInArrow(
            _count_ngrams_by_language, "lang string, gram long, n long"
        )
        .groupBy("lang", "gram")
        .sum("n")
    )

    def select_top_ngrams(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(desc("sum(n)"), "gram")
        )
        return df.withColumn("place", rank).filter(col("place") <= size)

    candidates = select_top_ngrams(counts, "lang", col("gram") % _RANKING_SHARDS)
    entries = (
        select_top_ngrams(candidates, "lang").limit(size * max_languages + 1).toArrow()
    )
    languages = sorted(pc.unique(entries["lang"]).to_pylist())
    if len(languages) > max_languages:
        raise JobError(
            f"{lang_col} holds more than {max_languages} languages: raise max_languages if that is right"
        )
    ngrams, columns = np.unique(entries["gram"].to_numpy(), return_inverse=True)
    rows = pc.index_in(entries["lang"], pa.array(languages, pa.string())).to_numpy()
    ranks = np.full((len(languages), len(ngrams)), -1, np.int32)
    ranks[rows, columns] = entries["place"].to_numpy() - 1
    return LanguageProfiles(languages, ngrams, ranks, size)


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Sequence[str] | None = None,
    min_score: float = 0.2,
    text_col: str = "text",
) -> DataFrame:
    """Return, unchanged, the rows identified as one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all languages in the model. Null texts and texts without letters are always dropped.
    If the model has no languages, no text can be classified and all other rows are kept.
    """
    if not profiles.languages:
        return docs.filter(quoted_col(text_col).rlike(r"\p{L}"))
    allowed_languages = list(profiles.languages if languages is None else languages)
    prediction = array(profiles.identify(quoted_col(text_col)))
    return docs.filter(
        exists(
            prediction,
            lambda x: x["lang"].isin(allowed_languages) & (x["score"] >= min_score),
        )
    )


def _extract_letter_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower-cased code points, with all but letters and combining marks set to 0, and the text offsets."""
    codes, offsets = code_points([text.lower() for text in as_strings(texts)])
    unique_codes = np.flatnonzero(np.bincount(codes))
    category_lookup = np.zeros(unique_codes[-1] + 1, np.uint8)
    category_lookup[unique_codes] = [
        ord(unicodedata.category(chr(code))[0]) for code in unique_codes
    ]
    categories = category_lookup.take(codes)
    is_letter = categories == ord("L")
    text_has_letter = np.repeat(
        np.logical_or.reduceat(is_letter, offsets[:-1]), np.diff(offsets)
    )
    return codes * (is_letter | ((categories == ord("M")) & text_has_letter)), offsets


def _count_tagged_ngrams(
    codes: np.ndarray, tags: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-gram keys and their counts. A key is a hash with its position's tag in the upper bits."""
    ngrams = hash_char_ngrams(codes, _NGRAM_LENGTHS, _NGRAM_BITS)
    keys = np.sort(
        np.concatenate(
            [(hashes | tags).compress(in_word) for hashes, in_word in ngrams]
        )
    )
    offsets = run_offsets(keys)
    return keys[offsets[:-1]].astype(np.int64), np.diff(offsets)


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(2**_NGRAM_BITS, np.int64)
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in iter_slices(texts):
                ngrams, counts = _count_tagged_ngrams(
                    _extract_letter_codes(texts[chunk])[0], 0
                )
                totals[ngrams] += counts
            seen = np.flatnonzero(totals > 0)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(seen)),
                    "gram": seen,
                    "n": totals[seen],
                }
            )
            totals[seen] = 0


def _build_text_profiles(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ``size`` most frequent n-grams of each text, their ranks within that text, and the text offsets."""
    codes, offsets = _extract_letter_codes(texts)
    tags = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _NGRAM_BITS, np.diff(offsets)
    )
    keys, counts = _count_tagged_ngrams(codes, tags)
    text_idx = keys >> _NGRAM_BITS
    inverted_counts = 2**31 - 1 - counts
    sorted_keys = np.sort(
        (text_idx << 31 | inverted_counts) << _NGRAM_BITS | keys & _NGRAM_MASK
    )
    starts = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    profile_idx, ranks = expand_group_indices(np.minimum(np.diff(starts), size))
    return (
        sorted_keys[starts[profile_idx] + ranks] & _NGRAM_MASK,
        ranks,
        np.searchsorted(profile_idx, np.arange(len(texts) + 1)),
    )
