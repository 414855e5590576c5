"""A text classifier based on averaged subword embeddings (Joulin et al., "Bag of Tricks", EACL 2017).

Word unigrams, word bigrams and within-word character n-grams are hashed into a single learned embedding table.
The mean embedding is passed through a linear layer and a softmax.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from oddsift.llm.arrays import GOLDEN_GAMMA, group_sums, run_offsets, splitmix64
from oddsift.llm.frames import quoted_col, sample_training_rows
from oddsift.llm.texts import (
    Words,
    as_bytes,
    as_strings,
    hash_char_ngrams,
    code_points,
    iter_slices,
)

_BUCKET_BITS = 18
_NGRAM_LENGTHS = range(3, 5)


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. The sample is capped at ``max_examples`` whole texts and ``max_bytes`` in total.

    ``updates`` is the number of single-example gradient steps, so a smaller sample is trained for more epochs.
    """

    classes: int = 2
    dimensions: int = 8
    updates: int = 20_000
    learning_rate: float = 0.1
    max_examples: int = 10_000
    max_bytes: int = 16 * 2**20
    seed: int = 1


@dataclass(frozen=True)
class Classifier:
    """One embedding per feature bucket, plus the output weights and bias. Model size is independent of the data."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probability(self, text: Column | str, label: int = 1) -> Column:
        """Return the probability of ``label`` for each full text, without a shuffle.

        Null and empty texts have no features, so their score depends only on the bias. Identical texts get
        identical scores.
        """
        # The output layer is linear, so it can be applied once per bucket instead of to each mean embedding.
        bucket_logits = np.ascontiguousarray((self.embeddings @ self.output).T)
        bias = self.bias

        @arrow_udf("double")
        def class_probability(texts: pa.Array) -> pa.Array:
            scores = np.zeros(len(texts))
            for batch_slice in iter_slices(texts):
                scores[batch_slice] = _softmax(
                    _mean_logits(texts[batch_slice], bucket_logits) + bias
                )[:, label]
            return pa.array(scores)

        return class_probability(text)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    settings: TrainingSettings = TrainingSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Classifier:
    """Train a classifier in a single task on a bounded sample of labelled documents.

    Labels are zero-based class indices. Null ids, null or invalid labels and extra columns are ignored. Examples are
    deduplicated by text and label, so a text with two labels is an example of both. With no examples, the model
    predicts a uniform distribution for every text.
    """
    valid_labels = labels.select(
        quoted_col(id_col).alias("id"),
        quoted_col(label_col).try_cast("int").alias("label"),
    ).dropna()
    valid_labels = valid_labels.filter(
        col("label").between(0, settings.classes - 1)
    ).distinct()
    sampled_labels = valid_labels.orderBy(xxhash64("id"), "id", "label").limit(
        settings.max_examples
    )
    texts = docs.select(
        quoted_col(id_col).alias("id"), quoted_col(text_col).alias("text")
    )
    examples = texts.join(broadcast(sampled_labels), "id").select("text", "label")
    sample = sample_training_rows(examples, settings.max_examples, settings.max_bytes)
    model_schema = "embeddings binary, output binary, bias binary"
    model_rows = (
        sample.groupBy(lit("sample"))
        .applyInArrow(lambda table: _fit(table, settings), model_schema)
        .collect()
    )
    if not model_rows:
        return _init_classifier(settings)
    embeddings, output, bias = (
        np.frombuffer(layer, np.float32) for layer in model_rows[0]
    )
    return Classifier(
        embeddings.reshape(-1, settings.dimensions),
        output.reshape(-1, settings.classes),
        bias,
    )


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, for each feature type, the hash buckets in text order and the offsets that delimit each text."""
    words = Words(as_bytes(texts))
    hashes = words.hashes()
    yield (hashes >> (64 - _BUCKET_BITS)).astype(np.uint32), words.bounds

    # All repeated-word bigrams share one bucket, so repetition is detected even for out-of-vocabulary words.
    _, starts = words.windows(2)
    bigram_hashes = splitmix64(hashes[starts] * GOLDEN_GAMMA + hashes[starts + 1]) * (
        hashes[starts] != hashes[starts + 1]
    )
    yield (bigram_hashes >> (64 - _BUCKET_BITS)).astype(np.uint32), np.searchsorted(
        starts, words.bounds
    )

    codes, bounds = code_points(as_strings(texts))
    for buckets, in_word in hash_char_ngrams(
        codes * (codes > ord(" ")), _NGRAM_LENGTHS, _BUCKET_BITS
    ):
        positions = np.flatnonzero(in_word)
        yield buckets[positions], np.searchsorted(positions, bounds)


def _mean_logits(texts: pa.Array, bucket_logits: np.ndarray) -> np.ndarray:
    sums = np.zeros((len(bucket_logits), len(texts)))
    counts = np.zeros(len(texts))
    for buckets, bounds in _extract_features(texts):
        sums += [
            group_sums(logits.take(buckets), bounds, np.float64)
            for logits in bucket_logits
        ]
        counts += np.diff(bounds)
    return (sums / np.maximum(counts, 1)).T


def _build_feature_bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature buckets and their relative frequencies."""
    for batch_slice in iter_slices(texts):
        buckets_by_type = [
            [buckets[start:end] for start, end in pairwise(bounds)]
            for buckets, bounds in _extract_features(texts[batch_slice])
        ]
        for text_buckets in zip(*buckets_by_type):
            buckets = np.sort(np.concatenate(text_buckets))
            runs = run_offsets(buckets)
            yield buckets[runs[:-1]], (np.diff(runs) / max(len(buckets), 1)).astype(
                np.float32
            )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _init_classifier(settings: TrainingSettings) -> Classifier:
    shape = (settings.dimensions, settings.classes)
    output = (
        np.random.default_rng(settings.seed)
        .normal(0, settings.dimensions**-0.5, shape)
        .astype(np.float32)
    )
    embeddings = np.zeros((2**_BUCKET_BITS, settings.dimensions), np.float32)
    return Classifier(embeddings, output, np.zeros(settings.classes, np.float32))


def _fit(sample: pa.Table, settings: TrainingSettings) -> pa.Table:
    """Minimise cross-entropy by stochastic gradient descent, with a learning rate that decays linearly to 0.

    Embedding updates are scaled so that the mean embedding changes by the same amount for long and short texts.
    """
    sample = sample.sort_by("ticket")
    bags = list(_build_feature_bags(sample["text"].combine_chunks()))
    labels = sample["label"].to_pylist()
    model = _init_classifier(settings)
    rng = np.random.default_rng(settings.seed)
    embeddings = model.embeddings
    output = model.output
    bias = model.bias
    order = np.concatenate(
        [rng.permutation(len(bags)) for _ in range(0, settings.updates, len(bags))]
    )
    for step, example in enumerate(order[: settings.updates]):
        learning_rate = settings.learning_rate * (1 - step / settings.updates)
        buckets, freqs = bags[example]
        vectors = embeddings.take(buckets, axis=0)
        mean = freqs @ vectors
        error = _softmax(mean @ output + bias)
        error[labels[example]] -= 1
        if len(buckets):
            embeddings[buckets] = vectors - np.outer(
                freqs, output @ error * (learning_rate / (freqs @ freqs))
            )
        output -= learning_rate * np.outer(mean, error)
        bias -= learning_rate * error
    return pa.table(
        {
            "embeddings": [embeddings.tobytes()],
            "output": [output.tobytes()],
            "bias": [bias.tobytes()],
        }
    )
