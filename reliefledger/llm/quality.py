"""Quality filtering: heuristic length and repetition rules, followed by a calibrated classifier on hashed n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from reliefledger.llm.batches import (
    TokenizedBatch,
    with_batch_columns,
    lengths_to_offsets,
    iter_char_ngrams,
    extend_hashes,
    hash_ngrams,
    segment_sums,
)
from reliefledger.llm.logistic import Calibration, SparseRows, fit_logistic
from reliefledger.llm.rows import sample_training_texts, deterministic_uniform
from reliefledger.operators.skew import broadcast_if_small
from reliefledger.storage.scratch import materialize

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOL_PATTERN = "[#*$%&|<>]"
# Minimum calibrated quality probability required to keep a text that passes the rules.
MIN_PROBABILITY = 0.5

FEATURE_BITS = 18
CHARACTER_ORDER = 3
L2_PENALTY = 1e-4
FOLDS = 3
# Training set limits: a hard cap on labelled rows and an approximate cap on their text size.
MAX_TRAINING_ROWS = 5_000
MAX_TRAINING_BYTES = 4 * 2**20

_METRIC_COLUMNS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model over hashed n-gram features, with probability calibration."""

    coefficients: np.ndarray
    intercept: float
    calibration: Calibration

    def probabilities(self, features: SparseRows) -> np.ndarray:
        return self.calibration(features.times(self.coefficients) + self.intercept)


def score_quality(
    docs: DataFrame,
    model: QualityModel | None,
    *,
    min_probability: float = MIN_PROBABILITY,
    text: str = "text",
) -> DataFrame:
    """Add the rule metrics, ``quality_probability`` and the ``kept`` flag without a shuffle.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points and ``n_symbols`` counts matches
    of ``SYMBOL_PATTERN``. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words``
    counts words covered by a repeated 8-gram. A text is flagged ``base_failed``, and never kept, if it has fewer
    than 20 words or more than 30 percent repeated words. Null and empty texts also fail, with all metrics 0.

    If ``model`` is None, the probability is null and only the rules apply. Long texts are not truncated, and the
    probability threshold is inclusive. All rows are preserved, including duplicates, and existing columns with
    the same names as the new ones are overwritten. Empty input produces empty output.
    """

    def score_batch(texts: pa.Array) -> dict[str, Sequence]:
        words = TokenizedBatch.of(texts)
        metrics = _compute_rule_metrics(texts, words)
        if model is None:
            return metrics | {
                "quality_probability": [None] * len(texts),
                "kept": ~metrics["base_failed"],
            }
        probabilities = model.probabilities(ngram_features(texts, words))
        keep_mask = ~metrics["base_failed"] & (probabilities >= min_probability)
        return metrics | {"quality_probability": probabilities, "kept": keep_mask}

    return with_batch_columns(
        docs,
        text,
        score_batch,
        f"{_METRIC_COLUMNS}, base_failed boolean, quality_probability double, kept boolean",
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel | None, *, text: str = "text", **kwargs: float
) -> DataFrame:
    """Return the rows that ``score_quality`` flags as ``kept``, with exactly the columns of ``docs``."""
    nested_df = docs.select(struct("*").alias("row"), col(text).alias("text"))
    return score_quality(nested_df, model, **kwargs).filter("kept").select("row.*")


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_training_bytes: int = MAX_TRAINING_BYTES,
    text: str = "text",
    doc_id: str = "doc_id",
    quality: str = "quality",
) -> QualityModel | None:
    """Fit logistic regression to documents labelled 1 (good) or 0, and calibrate it by cross-validation.

    Other labels are ignored. Texts that fail the rules are excluded, since they are rejected regardless of the
    model's score. Returns None if either class has no remaining examples.
    """
    valid_labels = (
        labels.select(doc_id, col(quality).cast("int"))
        .toDF("doc_id", "label")
        .filter("label IN (0, 1)")
    )
    texts = docs.select(doc_id, text).toDF("doc_id", "text")
    matched_labels = valid_labels.distinct().join(texts, "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(
        deterministic_uniform("doc_id"), "label"
    ).limit(max_training_rows)
    examples = materialize(
        texts.join(broadcast_if_small(sampled_labels, max_training_rows), "doc_id"),
        "labelled",
    )

    def extract_features(batch: pa.Array) -> dict[str, Sequence]:
        words = TokenizedBatch.of(batch)
        features = ngram_features(batch, words)
        feature_columns = {
            name: np.split(getattr(features, name), features.bounds[1:-1])
            for name in ("slots", "values")
        }
        return _compute_rule_metrics(batch, words) | feature_columns

    sample_df = sample_training_texts(
        examples, "text", "label", max_training_bytes, max_training_rows
    )
    features_df = with_batch_columns(
        sample_df,
        "text",
        extract_features,
        "base_failed boolean, slots array<int>, values array<float>",
    )
    training_data = features_df.filter("NOT base_failed").drop("text").toArrow()
    training_data = training_data.sort_by(
        [("label", "ascending"), ("draw", "ascending")]
    )
    is_positive = training_data["label"].to_numpy() == 1
    return (
        _fit(training_data, is_positive)
        if 0 < is_positive.sum() < len(training_data)
        else None
    )


def ngram_features(texts: pa.Array, words: TokenizedBatch) -> SparseRows:
    """Return each text's hashed word unigrams, word bigrams and character trigrams as square-root frequencies."""
    key_dtype = np.min_scalar_type(len(texts) << FEATURE_BITS)

    def pack_keys(row_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return row_indices.astype(key_dtype) << FEATURE_BITS | (
            hashes >> (64 - FEATURE_BITS)
        ).astype(key_dtype)

    vocabulary = words.distinct.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.ids
    ]
    row_indices = words.owners
    bigram_keys = pack_keys(
        row_indices[1:], extend_hashes(hashes[:-1] * np.uint64(3), hashes[1:])
    )[row_indices[1:] == row_indices[:-1]]
    key_arrays = [pack_keys(row_indices, hashes), bigram_keys]
    for ngrams, offsets in iter_char_ngrams(texts, CHARACTER_ORDER):
        key_arrays.append(
            pack_keys(
                np.repeat(np.arange(len(texts)), np.diff(offsets)), hash_ngrams(ngrams)
            )
        )

    unique_keys, counts = np.unique(np.concatenate(key_arrays), return_counts=True)
    unique_keys = unique_keys.astype(np.int64)
    offsets = np.searchsorted(unique_keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    values = np.sqrt(
        counts / np.repeat(segment_sums(counts, offsets), np.diff(offsets))
    )
    return SparseRows(
        unique_keys & (2**FEATURE_BITS - 1), values, offsets, 2**FEATURE_BITS
    )


def _fit(training_data: pa.Table, is_positive: np.ndarray) -> QualityModel:
    """Fit with balanced class weights, then calibrate to restore the class priors of the labelled rows."""
    active_features, feature_indices = np.unique(
        pc.list_flatten(training_data["slots"]).to_numpy(), return_inverse=True
    )
    offsets = lengths_to_offsets(
        pc.list_value_length(training_data["slots"]).to_numpy()
    )
    features = SparseRows(
        feature_indices,
        pc.list_flatten(training_data["values"]).to_numpy().astype(np.float64),
        offsets,
        len(active_features),
    )
    balanced_weights = np.where(
        is_positive, 1 / is_positive.sum(), 1 / (~is_positive).sum()
    )

    calibration = Calibration(1.0, 0.0)
    if min(is_positive.sum(), (~is_positive).sum()) >= FOLDS:
        folds = np.arange(len(training_data)) % FOLDS
        margins = np.zeros(len(training_data))
        for fold in range(FOLDS):
            fold_coefficients, intercept = fit_logistic(
                features, is_positive, balanced_weights * (folds != fold), L2_PENALTY
            )
            margins[folds == fold] = (
                features.times(fold_coefficients)[folds == fold] + intercept
            )
        calibration = Calibration.fit(
            margins, is_positive, training_data["weight"].to_numpy()
        )

    coefficients = np.zeros(2**FEATURE_BITS, np.float32)
    coefficients[active_features], intercept = fit_logistic(
        features, is_positive, balanced_weights, L2_PENALTY
    )
    return QualityModel(coefficients, intercept, calibration)


def _compute_rule_metrics(
    texts: pa.Array, words: TokenizedBatch
) -> dict[str, Sequence]:
    repeat_counts = _count_repeated_words(words)
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.distinct)),
        "n_symbols": words.total(
            pc.count_substring_regex(words.distinct, SYMBOL_PATTERN)
        ),
        "n_dup_lines": [
            _count_duplicate_lines(utf8)
            for utf8 in texts.cast(pa.large_binary()).to_pylist()
        ],
        "n_repeat_words": repeat_counts,
        "base_failed": (words.counts < MIN_WORDS)
        | (100 * repeat_counts > MAX_REPEAT_PERCENT * words.counts),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedBatch) -> np.ndarray:
    """Return the exact number of words covered by repeated n-grams in each text, using prefix doubling.

    An n-gram can repeat only if both of its halves do, and it is keyed by the pair of their ids.
    """
    total_words = len(words.ids)
    row_indices = words.owners
    starts = np.arange(total_words)
    keys = row_indices << 32 | words.ids
    length = 1
    while True:
        ngram_ids = (
            pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
        if length == REPEAT_WINDOW:
            break
        shift = min(length, REPEAT_WINDOW - length)
        length += shift
        id_by_position = np.full(total_words + shift, -1)
        id_by_position[starts] = ngram_ids
        can_extend = (id_by_position[starts + shift] >= 0) & (
            starts + length <= words.bounds[row_indices[starts] + 1]
        )
        starts = starts[can_extend]
        keys = ngram_ids[can_extend] << 32 | id_by_position[starts + shift]
    newly_covered = np.minimum(np.diff(starts, prepend=-REPEAT_WINDOW), REPEAT_WINDOW)
    return segment_sums(newly_covered, np.searchsorted(starts, words.bounds))
