"""Detect and mask credentials using only Spark SQL functions.

Regex patterns detect well-known formats. Any other long token is scored by two first-order character Markov models,
one for random strings and one for ordinary identifiers, and is flagged if it is clearly more likely under the first.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    elt,
    exists,
    explode,
    flatten,
    get,
    greatest,
    initcap,
    inline,
    instr,
    isnotnull,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha1,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from oddsift.llm.frames import quoted_col, sample_training_rows


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format. Capture ``group`` must end the match and have at least ``min_length`` characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


# A value assigned to a credential-like name, a cloud access key id, and a long hexadecimal string.
PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)
RANDOM_KIND = "random"

# Token characters map to states numbered from 1. State 0 is the start of a token, or any other character.
_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
_NUM_STATES = len(_ALPHABET) + 1


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random string vs. ordinary identifier) for each state transition."""

    log_ratios: Sequence[float]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio per character of a non-empty token. Positive means likely random."""
        ratio_table = split(
            lit(",".join(f"{ratio:.4f}" for ratio in self.log_ratios)), ","
        ).cast("array<double>")
        total = aggregate(
            _transition_indices(token),
            lit(0.0),
            lambda acc, index: acc + get(ratio_table, index),
        )
        return try_divide(total, F.length(token))


def train_model(samples: DataFrame, smoothing: float = 0.1) -> RandomnessModel:
    """Train a model from the transition counts of ``samples``, which have a ``token`` and a boolean ``is_random``.

    A ``smoothing`` fraction of each state's probability is spread uniformly, so one unusual character cannot dominate
    a token's score. Unlabelled samples and null or empty tokens are ignored, and duplicates count each time. With no
    samples, all log ratios are 0. Only the two fixed-size count tables are collected to the driver.
    """
    valid_samples = samples.filter(col("is_random").isNotNull() & (col("token") != ""))
    transitions = valid_samples.select(
        "is_random", explode(_transition_indices(col("token"))).alias("step")
    )
    counts, state_totals = Counter(), Counter()
    for is_random, index, count in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random, index] = count
        state_totals[is_random, index // _NUM_STATES] += count

    def estimate_probability(is_random: bool, index: int) -> float:
        total = state_totals[is_random, index // _NUM_STATES]
        return (
            (1 - smoothing) * counts[is_random, index] / total + smoothing / _NUM_STATES
            if total
            else 1 / _NUM_STATES
        )

    ratios = (
        estimate_probability(True, index) / estimate_probability(False, index)
        for index in range(_NUM_STATES**2)
    )
    return RandomnessModel([math.log(ratio) for ratio in ratios])


def build_training_samples(
    docs: DataFrame,
    max_docs: int = 1000,
    max_bytes: int = 2**20,
    text_col: str = "text",
) -> DataFrame:
    """Generate labelled samples from an unlabelled corpus, using at most ``max_docs`` texts and ``max_bytes`` in total.

    Negative samples are pairs of adjacent tokens outside the known patterns, joined in common naming styles. Positive
    (random) samples are digests of those pairs, in encodings commonly used for keys.
    """
    texts = sample_training_rows(
        docs.select(quoted_col(text_col).alias("text")).dropna(), max_docs, max_bytes
    )
    redacted_text = col("text")
    for pattern in PATTERNS:
        redacted_text = regexp_replace(redacted_text, pattern.regex, " ")
    token_pairs = regexp_extract_all(
        redacted_text, lit(f"{_TOKEN_CHARACTER}++(?: {_TOKEN_CHARACTER}++)?"), 0
    )
    pair = col("pair")
    pair_hash = pmod(xxhash64("pair"), lit(2**30)).cast("int")
    naming_styles = [
        *(translate(pair, " ", separator) for separator in ("", "_", "-", "/")),
        translate(initcap(pair), " ", ""),
        translate(upper(pair), " ", "_"),
        concat_ws("_", translate(pair, " ", "_"), (pair_hash % 10_000).cast("string")),
    ]
    digest = sha1(pair)
    base64 = translate(F.base64(unhex(digest)), "=", "")
    base62 = translate(base64, "+/", "")
    encodings = [
        digest,
        upper(digest),
        base64,
        translate(base64, "+/", "-_"),
        upper(base62),
        lower(base62),
    ]
    samples = (
        _struct(
            token=elt(pair_hash % len(variants) + 1, *variants),
            is_random=lit(is_random),
        )
        for variants, is_random in ((naming_styles, False), (encodings, True))
    )
    return (
        texts.select(explode(token_pairs).alias("pair"))
        .distinct()
        .select(inline(array(*samples)))
    )


def find_secret_spans(
    text: Column,
    model: RandomnessModel,
    patterns: Sequence[SecretPattern] = PATTERNS,
    min_length: int = 20,
    min_ratio: float = 0.5,
    whole_matches: bool = False,
) -> Column:
    """Return all secrets in a text as an array of (``kind``, ``start``, ``end``) structs, without a shuffle.

    Offsets are zero-based code points and ends are exclusive. The array is sorted by start, then by pattern order,
    and is empty for a null text. Matches of one kind do not overlap; those of different kinds may. A token of at
    least ``min_length`` characters that scores above ``min_ratio`` adds a ``random`` span, unless a pattern found
    exactly the same secret. A span covers only the secret or, with ``whole_matches``, the full regex match, such as
    the key name before it.
    """
    token_pattern = SecretPattern(RANDOM_KIND, f"{_TOKEN_CHARACTER}{{{min_length},}}")
    random_spans = _find_matches(
        text, token_pattern, lambda token: model.log_likelihood_ratio(token) > min_ratio
    )
    kinds = lit([pattern.kind for pattern in (*patterns, token_pattern)])

    def add_pattern_index(spans: Column, pattern_index: Column) -> Column:
        start_field = "match_start" if whole_matches else "start"
        return transform(
            spans,
            lambda span: _struct(
                start=span[start_field], number=pattern_index, end=span["end"]
            ),
        )

    def combine_spans(pattern_spans: Column) -> Column:
        value_spans = transform(
            flatten(pattern_spans),
            lambda span: span.withField("match_start", span["start"]),
        )
        spans_by_kind = array_append(
            pattern_spans, array_except(random_spans, value_spans)
        )
        return sort_array(flatten(transform(spans_by_kind, add_pattern_index)))

    sorted_spans = _let(
        array(*(_find_matches(text, pattern) for pattern in patterns)), combine_spans
    )
    return transform(
        sorted_spans,
        lambda span: _struct(
            kind=kinds[span["number"]], start=span["start"], end=span["end"]
        ),
    )


def mask_spans(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """Replace each group of overlapping spans from ``find_secret_spans`` with ``mask``. A null text stays null."""

    def build_masked_text(
        sorted_spans: Column, characters: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def build_masked_segment(span: Column, index: Column) -> Column:
            preceding_text = slice_text(max_ends[index], span["start"])
            return when(
                span["start"] >= max_ends[index], concat(preceding_text, lit(mask))
            )

        trailing_text = slice_text(element_at(max_ends, -1), size(characters))
        return concat(
            array_join(transform(sorted_spans, build_masked_segment), ""), trailing_text
        )

    def apply_mask(sorted_spans: Column) -> Column:
        bindings = _struct(
            characters=split(text, ""),
            reached=_prefix_scan(sorted_spans["end"], greatest),
        )
        masked = _let(
            bindings,
            lambda bound: build_masked_text(
                sorted_spans, bound["characters"], bound["reached"]
            ),
        )
        return when(size(sorted_spans) > 0, masked).otherwise(text)

    return _let(spans, apply_mask)


def _find_matches(
    text: Column,
    pattern: SecretPattern,
    predicate: Callable[[Column], Column] = lambda _: lit(True),
) -> Column:
    """Return ``start``, ``end`` and ``match_start`` for each leftmost match whose secret satisfies ``predicate``.

    Spark SQL has no function that returns the offsets of all matches, so a text containing a secret is split after
    every match and the offsets are computed as a cumulative sum of the segment lengths.
    """
    segments = regexp_extract_all(text, lit(rf"\G(?s:.*?)(?:{pattern.regex})"), 0)
    offsets = _prefix_scan(
        transform(segments, F.length), lambda acc, length: acc + length
    )

    def get_secret_length(value: Column) -> Column:
        return when(
            (F.length(value) >= pattern.min_length) & predicate(value), F.length(value)
        )

    def build_match_span(match: Column, end: Column) -> Column:
        return _struct(start=end - F.length(match), end=end)

    def build_secret_span(length: Column, match_span: Column) -> Column:
        end = match_span["end"]
        return when(
            length.isNotNull(),
            _struct(start=end - length, end=end, match_start=match_span["start"]),
        )

    def locate_secrets(lengths: Column) -> Column:
        matches = regexp_extract_all(text, lit(pattern.regex), 0)
        match_spans = zip_with(
            matches, F.slice(offsets, 2, size(lengths)), build_match_span
        )
        spans = F.filter(zip_with(lengths, match_spans, build_secret_span), isnotnull)
        return when(exists(lengths, isnotnull), spans).otherwise(array())

    values = regexp_extract_all(text, lit(pattern.regex), pattern.group)
    return _let(transform(values, get_secret_length), locate_secrets)


def _transition_indices(token: Column) -> Column:
    """Return the index of the state transition into each character of a token."""

    def to_indices(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: coalesce(get(states, i - 1), lit(0)) * _NUM_STATES + state,
        )

    return _let(
        transform(split(token, ""), lambda character: instr(lit(_ALPHABET), character)),
        to_indices,
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the running aggregate of ``values``. Works in blocks because appending copies the array."""

    def scan_value(acc: Column, value: Column) -> Column:
        return concat(acc, array(combine(element_at(acc, -1), value)))

    def scan_in_blocks(elements: Column) -> Column:
        block_size = sqrt(size(elements)).cast("int") + 1

        def scan_block(acc: Column, start: Column) -> Column:
            block = aggregate(
                F.slice(elements, start + 1, block_size),
                F.slice(acc, -1, 1),
                scan_value,
            )
            return concat(acc, F.slice(block, 2, block_size))

        return aggregate(
            sequence(lit(0), size(elements), block_size), array(lit(0)), scan_block
        )

    return _let(values, scan_in_blocks)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would re-evaluate it at each reference in a lambda."""
    return transform(array(value), body)[0]


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
