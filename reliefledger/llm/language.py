"""Language identification with interpolated Kneser-Ney character models (Chen and Goodman, 1999).

N-grams are counted per language in Spark. Each text is assigned the language whose model gives the lowest
per-character cross-entropy, and is rejected if that value exceeds the language's calibrated threshold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    posexplode,
    size,
    split,
    when,
)

from reliefledger.llm.batches import (
    with_batch_columns,
    iter_char_ngrams,
    iter_chunks,
    hash_ngrams,
    segment_sums,
)
from reliefledger.llm.rows import sample_training_texts
from reliefledger.operators.skew import repartition_small_scan

UNDETERMINED = "und"

ORDER = 4
# Row limit and approximate byte limit for the training sample. These also bound the model size.
MAX_TRAINING_ROWS = 50_000
MAX_TRAINING_BYTES = 8 * 2**20
# Fraction of the sample held out to calibrate models trained on the remainder.
CALIBRATION_SHARE = 0.2
# Fraction of in-language texts that may be incorrectly rejected.
FALSE_REJECTION_RATE = 0.01

# The lowest order backs off to a uniform distribution over all Unicode code points.
_CODE_POINTS = 0x110000
# Full texts are rarely misclassified, so confidence is also calibrated on excerpts with these word counts.
_EXCERPT_WORDS = (1, 1, 1, 1, 2, 2, 4, 8)
_TEMPERATURES = np.geomspace(1, 64, 25)


@dataclass(frozen=True)
class _SortedTable:
    """A lookup table keyed by n-gram hash and queried by binary search."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class KneserNey:
    """Discounted n-gram probabilities and context backoff weights for each order, starting with unigrams."""

    discounted: Sequence[_SortedTable]
    backoff: Sequence[_SortedTable]

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> KneserNey:
        """Estimate a model from the distinct highest-order n-grams. Lower orders use continuation counts."""
        discounted, backoff = [], []
        while ngrams.shape[1]:
            n1, n2 = np.sum(counts == 1), np.sum(counts == 2)
            discount = (n1 + 1) / (n1 + 2 * n2 + 2)
            contexts, context_idx, successor_counts = np.unique(
                hash_ngrams(ngrams[:, :-1]), return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_idx, counts)
            hashes, first_idx = np.unique(hash_ngrams(ngrams), return_index=True)
            discounted.insert(
                0,
                _SortedTable(
                    hashes, ((counts - discount) / totals[context_idx])[first_idx]
                ),
            )
            backoff.insert(
                0, _SortedTable(contexts, discount * successor_counts / totals)
            )
            _, first_idx, counts = np.unique(
                hash_ngrams(ngrams[:, 1:]), return_index=True, return_counts=True
            )
            ngrams = ngrams[first_idx, 1:]
        return cls(discounted, backoff)


def compute_surprisals(
    models: Sequence[KneserNey], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """For each model, yield the surprisal in bits of each n-gram's last character given its context."""
    # Sort and deduplicate the hashes once to speed up the lookups in every model.
    suffixes = [ngrams[:, start:] for start in reversed(range(ngrams.shape[1]))]
    lookup_keys = [
        [np.unique(hash_ngrams(part), return_inverse=True) for part in (s, s[:, :-1])]
        for s in suffixes
    ]
    for model in models:
        probs = np.full(len(ngrams), 1 / _CODE_POINTS)
        for (
            discounted,
            backoff,
            ((suffix_hashes, suffix_idx), (contexts, context_idx)),
        ) in zip(model.discounted, model.backoff, lookup_keys):
            probs = (
                discounted.get(suffix_hashes, 0.0)[suffix_idx]
                + backoff.get(contexts, 1.0)[context_idx] * probs
            )
        yield -np.log2(probs)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with a model and cross-entropy threshold per language, and a temperature-scaled posterior."""

    order: int
    languages: Sequence[str]
    models: Sequence[KneserNey]
    limits: np.ndarray
    temperature: float = 1.0

    def bits(self, texts: pa.Array) -> np.ndarray:
        """Return the total surprisal in bits for each text (row) and language (column), ignoring case."""
        total_bits = np.zeros((len(texts), len(self.models)))
        for ngrams, offsets in iter_char_ngrams(pc.utf8_lower(texts), self.order):
            distinct, inverse = _deduplicate_ngrams(ngrams)
            for lang_idx, surprisals in enumerate(
                compute_surprisals(self.models, distinct)
            ):
                total_bits[:, lang_idx] += segment_sums(
                    surprisals[inverse], offsets, np.float64
                )
        return total_bits

    def judge(self, texts: pa.Array) -> dict[str, Sequence]:
        """Classify the texts and return the columns added by ``identify_languages``."""
        is_scorable = _has_letter(texts) & bool(self.models)
        predictions = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        entropy = np.zeros(len(texts))
        rejected = ~is_scorable
        if is_scorable.any():
            scorable_texts = texts.filter(is_scorable)
            bits = self.bits(scorable_texts)
            best_idx = bits.argmin(axis=1)
            predictions[is_scorable] = np.array(self.languages, object)[best_idx]
            score[is_scorable] = _posterior(bits, self.temperature).max(axis=1)
            entropy[is_scorable] = (
                bits.min(axis=1) / pc.utf8_length(scorable_texts).to_numpy()
            )
            rejected[is_scorable] = entropy[is_scorable] > self.limits[best_idx]
        entropy = pa.array(entropy, mask=~is_scorable)
        return {
            "lang_pred": predictions,
            "score": score,
            "cross_entropy": entropy,
            "rejected": rejected,
        }


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its calibrated ``score``, its ``cross_entropy`` in bits per character and ``rejected``.

    ``lang_pred`` is the most likely trained language, with ties broken by name. ``score`` is its probability among
    the trained languages, and ``rejected`` flags texts that are probably in none of them. Texts that are null or
    contain no letters are labelled ``und`` and rejected with score 0, as are all texts if there are no models.

    Long texts are not truncated. All rows are preserved, including duplicates, and existing columns with any of
    the four output names are replaced. Empty input produces empty output.
    """
    schema_ddl = (
        "lang_pred string, score double, cross_entropy double, rejected boolean"
    )
    return with_batch_columns(docs, text, identifier.judge, schema_ddl)


def train_identifier(
    labelled_df: DataFrame,
    *,
    order: int = ORDER,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_training_bytes: int = MAX_TRAINING_BYTES,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
    text: str = "text",
    lang: str = "lang",
) -> LanguageIdentifier:
    """Fit and calibrate models on a sample of whole texts, splitting ``max_training_bytes`` across languages.

    Rows with no language label or no letters are ignored, and texts are deduplicated.
    """
    valid_df = labelled_df.filter(col(text).rlike(r"\p{L}"))
    sample = sample_training_texts(
        valid_df, text, col(lang).cast("string"), max_training_bytes, max_training_rows
    )
    sample = repartition_small_scan(sample).withColumn(
        "held_back", col("draw") < CALIBRATION_SHARE
    )
    counts = _count_ngrams(sample, order)
    calibration_model = _fit_language_models(
        counts.filter(pc.field("fitting") > 0), "fitting", order
    )
    thresholds_by_lang, temperature = _calibrate(
        calibration_model, sample.filter("held_back"), false_rejection_rate
    )
    final_model = _fit_language_models(counts, "all", order)
    thresholds = np.array(
        [thresholds_by_lang.get(language, np.inf) for language in final_model.languages]
    )
    return replace(final_model, limits=thresholds, temperature=temperature)


def _count_ngrams(sample: DataFrame, order: int) -> pa.Table:
    """Count n-grams per language in the full sample (``all``) and in the training split (``fitting``)."""
    column_names = ["label", "held_back", "gram", "n"]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = (
                pa.table(batch)
                .group_by(["label", "held_back"], use_threads=False)
                .aggregate([("text", "list")])
            )
            for label, is_holdout, texts in zip(
                groups["label"], groups["held_back"], groups["text_list"]
            ):
                for chunk in iter_chunks(pc.utf8_lower(texts.values)):
                    for ngrams, _ in iter_char_ngrams(chunk, order):
                        distinct, inverse = _deduplicate_ngrams(ngrams)
                        packed = pa.array(
                            np.ascontiguousarray(distinct)
                            .view(f"V{4 * order}")
                            .ravel()
                            .tolist()
                        )
                        keys = [
                            pa.repeat(key, len(packed)) for key in (label, is_holdout)
                        ]
                        yield pa.record_batch(
                            [*keys, packed, np.bincount(inverse)], column_names
                        )

    counts_df = sample.mapInArrow(
        count_partition, "label string, held_back boolean, gram binary, n long"
    )
    train_count = F.sum(when(col("held_back"), 0).otherwise(col("n")))
    return (
        counts_df.groupBy("label", "gram")
        .agg(F.sum("n").alias("all"), train_count.alias("fitting"))
        .toArrow()
    )


def _fit_language_models(
    counts: pa.Table, column: str, order: int
) -> LanguageIdentifier:
    """Fit one model per language and return an uncalibrated identifier with infinite rejection thresholds."""
    groups = (
        counts.group_by("label", use_threads=False)
        .aggregate([("gram", "list"), (column, "list")])
        .sort_by("label")
    )
    models = [
        KneserNey.estimate(
            np.frombuffer(b"".join(ngrams.as_py()), "<u4").reshape(-1, order),
            freqs.values.to_numpy(),
        )
        for ngrams, freqs in zip(groups["gram_list"], groups[f"{column}_list"])
    ]
    return LanguageIdentifier(
        order, groups["label"].to_pylist(), models, np.full(len(models), np.inf)
    )


def _calibrate(
    model: LanguageIdentifier, holdout_df: DataFrame, false_rejection_rate: float
) -> tuple[dict, float]:
    """Return per-language rejection thresholds and the temperature that minimises the Brier score.

    Each threshold is a quantile of the cross-entropy of that language's held-out texts.
    """
    starts = accumulate(_EXCERPT_WORDS, initial=(size("words") / 2).cast("int") + 1)
    spans = [
        array_join(F.slice("words", start, length), " ")
        for start, length in zip(starts, _EXCERPT_WORDS)
    ]
    exploded = posexplode(array_remove(array("text", *spans), "")).alias("part", "text")
    excerpts = holdout_df.withColumn("words", split("text", " ")).select(
        "label", exploded
    )
    scored = with_batch_columns(
        excerpts,
        "text",
        lambda texts: {"bits": model.bits(texts).tolist()},
        "bits array<double>",
    )
    table = scored.select(
        "label", "part", F.length("text").alias("chars"), "bits"
    ).toArrow()
    languages = pa.array(model.languages, pa.string())
    table = table.filter(pc.is_in(table["label"], languages))
    if not len(table):
        return {}, model.temperature

    bits = np.array(table["bits"].to_pylist())
    labels = pc.index_in(table["label"], languages).to_numpy()
    true_label_idx = np.arange(len(table)), labels
    # Unlike log loss, the Brier score is bounded, so a few long mislabelled texts cannot dominate it.
    one_hot = labels[:, None] == np.arange(len(languages))
    losses = [
        np.square(_posterior(bits, temperature) - one_hot).sum()
        for temperature in _TEMPERATURES
    ]
    entropy = bits[true_label_idx] / table["chars"].to_numpy()
    is_full_text = table["part"].to_numpy() == 0
    entropies = {
        model.languages[label]: entropy[is_full_text & (labels == label)]
        for label in np.unique(labels)
    }
    thresholds = {
        lang: np.quantile(x, 1 - false_rejection_rate, method="higher")
        for lang, x in entropies.items()
    }
    return thresholds, float(_TEMPERATURES[np.argmin(losses)])


def _posterior(bits: np.ndarray, temperature: float) -> np.ndarray:
    odds = np.exp2((bits.min(axis=1, keepdims=True) - bits) / temperature)
    return odds / odds.sum(axis=1, keepdims=True)


def _deduplicate_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and the inverse indices that map each input n-gram to them."""
    encoded = pa.array(hash_ngrams(ngrams)).dictionary_encode()
    inverse = encoded.indices.to_numpy().astype(np.intp)
    distinct_idx = np.empty(len(encoded.dictionary), np.intp)
    distinct_idx[inverse] = np.arange(len(ngrams))
    return ngrams[distinct_idx], inverse


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
