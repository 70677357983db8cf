"""Classify candidate spans with boosted trees and redact the detected PII."""

from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from cardwatch.llm.arrays import lengths_to_offsets
from cardwatch.llm.batches import with_arrow_columns, unused_name
from cardwatch.llm.boosting import BoostedTrees
from cardwatch.llm.calibration import Calibration
from cardwatch.llm.pii.candidates import (
    CANDIDATE_LINE_PATTERN,
    extract_features,
    generate_candidates,
)
from cardwatch.llm.pii.patterns import PII_KINDS, Span, find_rule_based_spans
from cardwatch.llm.sampling import sample_texts

_FINDING_TYPE = (
    "struct<kind: string, start: int, end: int, chance: double, certain: boolean>"
)
_CANDIDATE_BATCH_SIZE = 8_192
_THRESHOLDS = np.linspace(0.1, 0.9, 17)
# Every nth example is held out from training and used for calibration.
_CALIBRATION_STRIDE = 4


class Finding(NamedTuple):
    """A span to redact. ``chance`` is its PII probability, or 1 if rule-based (``certain``)."""

    kind: str
    start: int
    end: int
    chance: float
    certain: bool


def _find_candidate_lines(texts: pa.Array) -> list[tuple[int, int, str]]:
    """Return (row index, offset in text, line) for each line that may contain PII."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    rows = pc.list_parent_indices(line_lists).to_numpy()
    starts = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    offsets = starts[:-1] - starts[np.searchsorted(rows, rows)]
    indices = pc.indices_nonzero(
        pc.match_substring_regex(lines, CANDIDATE_LINE_PATTERN)
    ).to_numpy()
    columns = (
        rows[indices].tolist(),
        offsets[indices].tolist(),
        lines.take(indices).to_pylist(),
    )
    return list(zip(*columns, strict=True))


def _drop_nested_findings(findings: list[Finding]) -> list[Finding]:
    """Drop findings contained in a retained finding. Rule-based findings are always retained."""
    retained, max_end = [], 0
    for finding in sorted(
        findings, key=lambda f: (f.start, -f.end, not f.certain, -f.chance)
    ):
        if finding.certain or finding.end > max_end:
            retained.append(finding)
            max_end = max(max_end, finding.end)
    return sorted(
        retained,
        key=lambda finding: (finding.start, PII_KINDS.index(finding.kind), finding.end),
    )


class SpanModel(NamedTuple):
    """A calibrated boosted-tree span classifier with a redaction threshold for each PII kind."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]

    def find(self, texts: pa.Array) -> list[list[Finding]]:
        """Return the findings for each text, sorted by start and then by kind."""
        findings_by_row = [[] for _ in range(len(texts))]
        lines = _find_candidate_lines(texts)

        def add_finding(
            row: int, offset: int, span: Span, prob: float, certain: bool
        ) -> None:
            kind, start, end = span
            findings_by_row[row].append(
                Finding(kind, offset + start, offset + end, prob, certain)
            )

        for row, offset, line in lines:
            for span in find_rule_based_spans(line):
                add_finding(row, offset, span, 1.0, True)
        candidates = (
            (*entry, span) for entry in lines for span in generate_candidates(entry[-1])
        )
        while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
            features = np.array(
                [extract_features(line, span) for _, _, line, span in batch], np.uint8
            )
            probs = self.calibration(self.trees.log_odds(features)).tolist()
            for (row, offset, _, span), prob in zip(batch, probs, strict=True):
                if prob >= self.thresholds[span.kind]:
                    add_finding(row, offset, span, prob, False)
        return [_drop_nested_findings(findings) for findings in findings_by_row]


def _labelled_candidates(
    examples: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return candidate features, kinds and labels. Exact matches of an annotation are positive."""
    true_spans = [
        {Span(**span) for span in spans or ()}
        for spans in examples["spans"].to_pylist()
    ]
    features, kinds, labels = [], [], []
    for row, offset, line in _find_candidate_lines(examples["text"].combine_chunks()):
        for span in generate_candidates(line):
            features.append(extract_features(line, span))
            kinds.append(span.kind)
            labels.append(
                (span.kind, offset + span.start, offset + span.end) in true_spans[row]
            )
    if not features:
        raise ValueError("the examples hold too few candidates to learn from")
    return np.array(features, np.uint8), np.array(kinds), np.array(labels)


def _select_threshold(probs: np.ndarray, labels: np.ndarray, miss_cost: float) -> float:
    """Return the threshold with the lowest misclassification cost, or the middle one if tied."""
    predicted = probs >= _THRESHOLDS[:, None]
    costs = miss_cost * (labels & ~predicted).sum(axis=1) + (predicted & ~labels).sum(
        axis=1
    )
    best_thresholds = _THRESHOLDS[costs == costs.min()]
    return float(best_thresholds[(len(best_thresholds) - 1) // 2])


def fit(
    examples: DataFrame,
    miss_cost: float = 2.0,
    max_examples: int = 20_000,
    max_bytes: int = 8 << 20,
) -> SpanModel:
    """Train on rows of ``text`` and ``spans``; each span has a ``kind``, ``start`` and ``end``.

    Uses at most ``max_examples`` distinct texts, up to ``max_bytes`` in total. Thresholds are tuned
    on a holdout set, where a false negative costs ``miss_cost`` times as much as a false positive.
    """
    sample = sample_texts(examples.select("text", "spans"), max_examples, max_bytes)
    table = (
        sample.groupBy("text")
        .agg(F.max("spans").alias("spans"))
        .toArrow()
        .sort_by("text")
    )
    is_holdout = np.arange(len(table)) % _CALIBRATION_STRIDE == 0
    features, _, labels = _labelled_candidates(table.filter(~is_holdout))
    trees = BoostedTrees.fit(features, labels)

    features, kinds, labels = _labelled_candidates(table.filter(is_holdout))
    log_odds = trees.log_odds(features)
    calibration = Calibration.fit(log_odds, labels)
    probs = calibration(log_odds)
    thresholds = {
        kind: _select_threshold(probs[kinds == kind], labels[kinds == kind], miss_cost)
        for kind in PII_KINDS
    }
    return SpanModel(trees, calibration, thresholds)


def detect_pii(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Add a ``findings`` array, sorted by start and then by kind. Null or empty texts have none.

    Rule-based spans are always included and may overlap other findings.
    """
    schema = f"findings array<{_FINDING_TYPE}>"
    return with_arrow_columns(
        documents, lambda texts: {"findings": model.find(texts)}, schema
    )


def _iter_redacted_segments(text: str, findings: Iterable[Finding]) -> Iterator[str]:
    cursor = 0
    for finding in sorted(findings, key=lambda finding: (finding.start, -finding.end)):
        if finding.start > cursor or not cursor:
            yield f"{text[cursor : finding.start]}[{finding.kind.upper()}]"
        cursor = max(cursor, finding.end)
    yield text[cursor:]


def redact(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each finding in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Adjacent or overlapping findings are merged and take the kind of the first. Texts with no
    findings, including nulls, are left unchanged.
    """
    redacted_col = unused_name(documents, "redacted")

    def redact_batch(texts: pa.Array) -> dict:
        text_findings = zip(texts, model.find(texts), strict=True)
        return {
            redacted_col: [
                (
                    "".join(_iter_redacted_segments(text.as_py(), findings))
                    if findings
                    else None
                )
                for text, findings in text_findings
            ]
        }

    with_redacted = with_arrow_columns(
        documents, redact_batch, f"{redacted_col} string"
    )
    return with_redacted.withColumn("text", coalesce(redacted_col, "text")).drop(
        redacted_col
    )
