"""Train the PII span classifier and apply it to a corpus without a shuffle."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import batched, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerflow.llm.batches import Columns, to_strings, with_computed_columns
from ledgerflow.llm.boosting import (
    BoostedTrees,
    fit_platt_scaling,
    fit_trees,
    find_precision_threshold,
    sigmoid,
)
from ledgerflow.llm.pii.candidates import (
    MODEL_KINDS,
    features,
    generate_candidates,
    find_candidate_lines,
)
from ledgerflow.llm.pii.examples import Example, generate_synthetic_examples
from ledgerflow.llm.pii.rules import RULE_KINDS, Span, find_rule_spans

KINDS = RULE_KINDS + MODEL_KINDS

_CANDIDATE_BATCH_SIZE = 4096
_CALIBRATE_EVERY = 3


def _find_uncovered_candidates(line: str, rule_spans: Iterable[Span]) -> list[Span]:
    """Return the candidates in a line that are not fully covered by rule matches."""
    covered = bytearray(len(line))
    for _, start, stop in rule_spans:
        covered[start:stop] = b"\1" * (stop - start)
    return [
        span
        for span in generate_candidates(line)
        if 0 in covered[span.start : span.stop]
    ]


@dataclass(frozen=True)
class Detector:
    """Boosted-tree PII classifier with Platt scaling and a probability threshold for each kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def probabilities(self, feature_rows: np.ndarray) -> np.ndarray:
        """Return the calibrated PII probability for each feature row."""
        return sigmoid(self.slope * self.trees.margins(feature_rows) + self.intercept)

    def find(self, texts: Sequence[str]) -> list[dict[Span, float]]:
        """Return each text's spans and scores, sorted by kind and start. Rule matches score 1.

        Candidates covered by rule matches are skipped. If candidates overlap, the highest-scoring
        one is kept.
        """
        rule_scores: list[dict[Span, float]] = [{} for _ in texts]
        model_scores: list[dict[Span, float]] = [{} for _ in texts]

        def iter_candidates() -> Iterator[tuple[int, Span, list[float]]]:
            for text_index, text in enumerate(texts):
                for offset, line in find_candidate_lines(text):
                    rule_spans = list(find_rule_spans(line))
                    rule_scores[text_index] |= {
                        span.shifted(offset): 1.0 for span in rule_spans
                    }
                    for span in _find_uncovered_candidates(line, rule_spans):
                        yield text_index, span.shifted(offset), features(line, span)

        for batch in batched(iter_candidates(), _CANDIDATE_BATCH_SIZE):
            text_indices, spans, feature_rows = zip(*batch)
            for text_index, span, score in zip(
                text_indices, spans, self.probabilities(np.array(feature_rows))
            ):
                if score >= self.thresholds[span.kind]:
                    model_scores[text_index][span] = float(score)
        return [
            _sort_spans(matches | _select_best_spans(candidates))
            for matches, candidates in zip(rule_scores, model_scores)
        ]


def _select_best_spans(scores: Mapping[Span, float]) -> dict[Span, float]:
    covered = bytearray(max((span.stop for span in scores), default=0))
    selected = {}
    for span in sorted(
        scores, key=lambda span: (-scores[span], span.start - span.stop, span)
    ):
        if 1 not in covered[span.start : span.stop]:
            covered[span.start : span.stop] = b"\1" * (span.stop - span.start)
            selected[span] = scores[span]
    return selected


def _sort_spans(scores: Mapping[Span, float]) -> dict[Span, float]:
    sorted_spans = sorted(scores, key=lambda span: (KINDS.index(span.kind), span.start))
    return {span: scores[span] for span in sorted_spans}


def train_detector(
    examples: Iterable[Example], precision: float = 0.98, max_examples: int = 100_000
) -> Detector:
    """Train on the first ``max_examples`` pairs of a short text and its ground-truth spans.

    Two thirds are used to fit the trees. The rest are held out to calibrate the scores and tune
    each kind's threshold to reach ``precision``, with a minimum threshold of 0.5. To train on a
    labelled DataFrame, pass ``df.select("text", "spans").toLocalIterator()``.
    """
    samples = []
    for index, (text, spans) in enumerate(islice(examples, max_examples)):
        true_spans = set(map(tuple, spans or ()))
        for offset, line in find_candidate_lines(text or ""):
            for span in _find_uncovered_candidates(line, find_rule_spans(line)):
                is_pii = span.shifted(offset) in true_spans
                held_out = index % _CALIBRATE_EVERY == 0
                samples.append((features(line, span), is_pii, span.kind, held_out))
    if len({held_out for *_, held_out in samples}) < 2:
        raise ValueError(
            "the examples hold too few candidates to fit and calibrate a model"
        )
    feature_rows, labels, kinds, held_out = map(np.array, zip(*samples))

    trees = fit_trees(feature_rows[~held_out], labels[~held_out])
    feature_rows, labels, kinds = (
        feature_rows[held_out],
        labels[held_out],
        kinds[held_out],
    )
    detector = Detector(
        trees, *fit_platt_scaling(trees.margins(feature_rows), labels), thresholds={}
    )
    scores = detector.probabilities(feature_rows)
    thresholds = {
        kind: max(
            0.5,
            find_precision_threshold(
                scores[kinds == kind], labels[kinds == kind], precision
            ),
        )
        for kind in MODEL_KINDS
    }
    return replace(detector, thresholds=thresholds)


@cache
def default_detector() -> Detector:
    """Return a cached detector trained on the output of ``generate_synthetic_examples``."""
    return train_detector(generate_synthetic_examples())


def find_personal_data(
    documents_df: DataFrame, detector: Detector | None = None
) -> DataFrame:
    """Add the PII ``spans`` (``kind``, ``start``, ``stop``, ``score``) found in each full ``text``.

    Offsets are in code points. Null and empty texts get an empty list. Rows are scored
    independently, so duplicates get identical results. Other columns pass through; an existing
    ``spans`` column is overwritten.
    """
    model = detector or default_detector()

    def detect_batch(batch: pa.RecordBatch) -> Columns:
        detections = model.find(to_strings(batch["text"]))
        return {
            "spans": [
                [(*span, score) for span, score in scores.items()]
                for scores in detections
            ]
        }

    schema = "spans array<struct<kind string, start int, stop int, score double>>"
    return with_computed_columns(documents_df, ["text"], detect_batch, schema)


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a placeholder such as ``[EMAIL]``, merging overlapping spans."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.stop)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.stop)
    return "".join(parts) + text[cursor:]


def redact_personal_data(
    documents_df: DataFrame, detector: Detector | None = None
) -> DataFrame:
    """Redact detected PII in ``text``, keeping all rows and columns. Null texts stay null."""
    model = detector or default_detector()

    def redact_batch(batch: pa.RecordBatch) -> Columns:
        texts = to_strings(batch["text"])
        null_mask = batch["text"].is_null().to_pylist()
        redacted = map(redact, texts, model.find(texts))
        return {
            "text": [
                None if is_null else text for is_null, text in zip(null_mask, redacted)
            ]
        }

    return with_computed_columns(documents_df, ["text"], redact_batch, "text string")
