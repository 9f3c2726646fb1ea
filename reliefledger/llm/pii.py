"""Detect and redact personal data (PII) using gradient boosting over candidate spans.

Well-formed addresses and numbers are always detected by rules. In addition, high-recall patterns generate
overlapping candidate spans, boosted trees score them on format and context, and calibrated thresholds filter them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    inline,
    struct,
    transform,
)

from reliefledger.llm.batches import with_batch_columns
from reliefledger.llm.boosting import BoostedTrees
from reliefledger.llm.logistic import Calibration
from reliefledger.llm.pii_candidates import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_certain_spans,
    extract_features,
    generate_candidates,
)
from reliefledger.llm.rows import deterministic_uniform

# Maximum number of candidates used to fit and calibrate the trees.
MAX_TRAINING_CANDIDATES = 100_000
# Fraction of the labelled texts held out for calibration.
CALIBRATION_SHARE = 0.2
# Cost of a false negative relative to a false positive, used when selecting thresholds.
FALSE_NEGATIVE_COST = 2.0

_THRESHOLDS = sorted(np.arange(1, 10) / 10, key=lambda threshold: abs(threshold - 0.5))
_CANDIDATE_BATCH_SIZE = 2**13


@dataclass(frozen=True)
class SpanModel:
    """Span classifier: boosted trees, their calibration and a probability threshold for each of ``KINDS``."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: np.ndarray

    def find(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, str, list[tuple[Span, float | None]]]]:
        """Yield (row index, text, sorted (span, probability) pairs) for texts with PII. Certain spans have None."""
        row_indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        )
        filtered_texts = texts.take(row_indices).to_pylist()
        certain_by_text = [find_certain_spans(text) for text in filtered_texts]
        predicted_by_text = [[] for _ in filtered_texts]
        candidates = (
            (idx, span)
            for idx, text in enumerate(filtered_texts)
            for span in _iter_uncertain_candidates(text, certain_by_text[idx])
        )
        while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
            features = np.array(
                [extract_features(filtered_texts[idx], span) for idx, span in batch],
                np.float32,
            )
            for (idx, span), prob in zip(
                batch, self.calibration(self.trees.margins(features)).tolist()
            ):
                if prob >= self.thresholds[span.kind]:
                    predicted_by_text[idx].append((span, prob))
        for row_idx, text, certain, predicted in zip(
            row_indices.to_pylist(), filtered_texts, certain_by_text, predicted_by_text
        ):
            if certain or predicted:
                yield row_idx, text, sorted(
                    [
                        *((span, None) for span in certain),
                        *_drop_overlapping_spans(predicted, len(text)),
                    ]
                )


def find_personal_data(
    docs: DataFrame, model: SpanModel, text: str = "text"
) -> DataFrame:
    """Add a ``spans`` column of (kind, start, end, certain, probability), sorted by start and then kind.

    Offsets are in code points. ``certain`` spans come from ``find_certain_spans`` and are always kept, even when
    two kinds overlap. The model adds spans that neither start nor end inside those, keeping the most probable when
    predictions overlap. Null or empty texts have no spans, and long texts are scanned in full. All rows are kept,
    including duplicates, and an existing ``spans`` column is replaced. No shuffle is needed, and empty input
    returns no rows.
    """

    def detect_batch(texts: pa.Array) -> dict[str, list]:
        spans_by_row = [[] for _ in range(len(texts))]
        for row_idx, _, spans in model.find(texts):
            spans_by_row[row_idx] = [
                (KINDS[span.kind], span.start, span.end, not prob, prob or 1.0)
                for span, prob in spans
            ]
        return {"spans": spans_by_row}

    span_type = (
        "struct<kind string, start int, end int, certain boolean, probability double>"
    )
    return with_batch_columns(docs, text, detect_batch, f"spans array<{span_type}>")


def redact_personal_data(
    docs: DataFrame, model: SpanModel, text: str = "text", length: str | None = None
) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects with a tag such as ``[EMAIL]``.

    All rows and columns are kept. Overlapping spans are merged and take the first span's tag. If ``length`` names
    a column, it is updated to the redacted text's length in code points. Rows without spans, including those with
    null text, are unchanged.
    """

    def redact_batch(texts: pa.Array) -> dict[str, list]:
        redacted_by_row = {
            row_idx: _redact(raw_text, [span for span, _ in spans])
            for row_idx, raw_text, spans in model.find(texts)
        }
        return {
            "redacted": [redacted_by_row.get(row_idx) for row_idx in range(len(texts))]
        }

    redacted_df = with_batch_columns(
        docs.select(struct("*").alias("row")),
        col("row")[text],
        redact_batch,
        "redacted string",
    )
    row = col("row").withField(text, coalesce("redacted", col("row")[text]))
    if length:
        row = row.withField(length, coalesce(F.length("redacted"), col("row")[length]))
    return redacted_df.select(row.alias("row")).select("row.*")


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def train_span_model(
    labelled_df: DataFrame,
    *,
    max_training_candidates: int = MAX_TRAINING_CANDIDATES,
    false_negative_cost: float = FALSE_NEGATIVE_COST,
) -> SpanModel:
    """Train the model on rows of ``text`` labelled with all their ``spans`` (kind, start, end).

    ``generate_synthetic_examples`` produces suitable input. A candidate is positive only if it exactly matches a
    labelled span. Each kind's threshold minimizes the misclassification cost on held-out texts.
    """

    def featurize_batch(texts: pa.Array) -> dict[str, list]:
        return {
            "candidates": [
                [_build_feature_row(text, span) for span in generate_candidates(text)]
                for text in texts.to_pylist()
            ]
        }

    candidate_type = "struct<kind string, start int, end int, features array<float>>"
    candidates_df = with_batch_columns(
        labelled_df.select("text", "spans"),
        "text",
        featurize_batch,
        f"candidates array<{candidate_type}>",
    )
    is_positive = expr(
        "exists(spans, span -> span.kind = kind AND span.start = start AND span.end = end) IS TRUE"
    )
    examples = (
        candidates_df.select(
            "spans", deterministic_uniform("text").alias("draw"), inline("candidates")
        )
        .withColumns(
            {
                "label": is_positive,
                "unseen": deterministic_uniform("draw") < CALIBRATION_SHARE,
            }
        )
        .drop("spans")
        .orderBy("draw", "start", "end", "kind")
        .limit(max_training_candidates)
        .toArrow()
    )
    labels, is_holdout, kinds = (
        examples[name].to_numpy() for name in ("label", "unseen", "kind")
    )
    if len(set(zip(labels, is_holdout))) < 4:
        raise ValueError(
            "Too few labelled texts: fitting and calibrating each need right and wrong candidates"
        )
    features = (
        pc.list_flatten(examples["features"]).to_numpy().reshape(len(examples), -1)
    )

    trees = BoostedTrees.fit(features[~is_holdout], labels[~is_holdout])
    margins, labels, kinds = (
        trees.margins(features[is_holdout]),
        labels[is_holdout],
        kinds[is_holdout],
    )
    calibration = Calibration.fit(margins, labels, np.ones(len(labels)))
    probs = calibration(margins)
    thresholds = [
        _select_threshold(
            probs[kinds == kind], labels[kinds == kind], false_negative_cost
        )
        for kind in KINDS
    ]
    return SpanModel(trees, calibration, np.array(thresholds))


def _build_feature_row(text: str, span: Span) -> tuple:
    return (
        KINDS[span.kind],
        span.start,
        span.end,
        np.array(extract_features(text, span), np.float32),
    )


def _select_threshold(
    probs: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the lowest-cost threshold. Ties go to the one closest to 0.5."""
    costs = [
        false_negative_cost * np.sum(probs[labels] < threshold)
        + np.sum(probs[~labels] >= threshold)
        for threshold in _THRESHOLDS
    ]
    return _THRESHOLDS[np.argmin(costs)]


def _iter_uncertain_candidates(
    text: str, certain_spans: Sequence[Span]
) -> Iterator[Span]:
    """Yield the candidates that neither duplicate a certain span nor start or end inside one."""
    certain_ranges = {(span.start, span.end) for span in certain_spans}
    interior_mask = bytearray(len(text) + 1)
    for start, end in certain_ranges:
        interior_mask[start + 1 : end] = b"\1" * (end - start - 1)
    for span in generate_candidates(text):
        if not (
            interior_mask[span.start]
            or interior_mask[span.end]
            or (span.start, span.end) in certain_ranges
        ):
            yield span


def _drop_overlapping_spans(
    scored_spans: Sequence[tuple[Span, float]], length: int
) -> Iterator[tuple[Span, float]]:
    covered_mask = bytearray(length)
    for span, prob in sorted(
        scored_spans, key=lambda pair: (-pair[1], pair[0].start - pair[0].end, pair[0])
    ):
        if not any(covered_mask[span.start : span.end]):
            covered_mask[span.start : span.end] = b"\1" * (span.end - span.start)
            yield span, prob


def _redact(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{KINDS[span.kind].upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
