"""Detection and masking of personally identifiable information (PII).

Regular expressions detect email addresses, IP addresses, card numbers and international phone numbers. A conditional
random field (CRF) detects PII with no fixed format: names, obfuscated email addresses, local phone numbers, account
numbers and secrets.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, xxhash64

from shelfspark.llm.batches import apply_batched_udf, sanitize_text
from shelfspark.llm.rows import unique_column_name
from shelfspark.llm.word_shapes import ShapeTagger
from shelfspark.session import broadcast_value

Span = tuple[str, int, int]

_WORD_PATTERN = re.compile(r"\S+", re.ASCII)
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip_address(text: str) -> bool:
    return "." in text and all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_terms = (
        int(digit) * (1 + pos % 2) for pos, digit in enumerate(reversed(digits))
    )
    return (
        13 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in luhn_terms) % 10 == 0
    )


# The regex and validator for each kind. The first two regexes also match incomplete prefixes, which their validators
# reject. This way a long run of letters or digits is scanned once instead of again from every character.
_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        lambda text: "@" in text,
    ),
    "ip": (r"[0-9]+(?:\.[0-9]+\.[0-9]+\.[0-9]+)?", _is_ip_address),
    "card": (r"[0-9]+(?:[ -][0-9]+)*", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
}
PATTERN_KINDS = tuple(_PATTERNS)


def fit_tagger(examples: DataFrame, *, max_examples: int = 20_000) -> ShapeTagger:
    """Fit the CRF tagger on short ``examples`` (text, spans), sampling at most ``max_examples`` by hash.

    Spans are a list of (kind, start, end) in code points. Nulls are treated as empty text or no span, and a tagger
    fitted on no examples detects nothing. Span kinds should not overlap with ``PATTERN_KINDS``.
    """
    spans = coalesce(col("spans"), array())
    valid_spans = F.filter(
        spans, lambda span: span.kind.isNotNull() & (span.start < span.end)
    )
    sample = examples.select(sanitize_text().alias("text"), valid_spans.alias("spans"))
    sample = (
        sample.orderBy(xxhash64("text"), "text", "spans").limit(max_examples).toArrow()
    )
    return ShapeTagger(
        sample["text"].combine_chunks(), sample["spans"].combine_chunks()
    )


def find_personal_data(documents: DataFrame, tagger: ShapeTagger) -> DataFrame:
    """Add or replace a ``spans`` column with the (kind, start, end) of all PII, in code points, end exclusive.

    Spans are ordered by kind (``PATTERN_KINDS`` in order, then the tagger's kinds by name) and then by start. Spans
    from different patterns may overlap, but tagger spans exclude words that overlap a pattern match. A null text has
    no spans, and each row is processed independently.
    """
    broadcast_tagger = broadcast_value(documents.sparkSession, tagger)

    def detect_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = _detect_spans(texts, broadcast_tagger.value)
        return pa.array(
            [spans_by_row.get(row_idx, []) for row_idx in range(len(texts))],
            pa.list_(_SPAN_TYPE),
        )

    spans = apply_batched_udf(
        documents,
        detect_batch,
        "array<struct<kind string, start long, end long>>",
        sanitize_text(),
    )
    return documents.withColumn("spans", spans)


def mask_personal_data(documents: DataFrame, tagger: ShapeTagger) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, e.g. ``[EMAIL]``. Nulls and texts without PII are unchanged."""
    broadcast_tagger = broadcast_value(documents.sparkSession, tagger)

    def mask_batch(texts: pa.Array) -> pa.Array:
        masked = [None] * len(texts)
        for row_idx, spans in _detect_spans(texts, broadcast_tagger.value).items():
            masked[row_idx] = _mask_spans(texts[row_idx].as_py(), spans)
        return pa.array(masked, pa.string())

    masked_col = unique_column_name(documents)
    masked_docs = documents.withColumn(
        masked_col, apply_batched_udf(documents, mask_batch, "string", sanitize_text())
    )
    return masked_docs.withColumn("text", coalesce(masked_col, "text")).drop(masked_col)


def find_pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches, excluding those that fail validation."""
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _PATTERNS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def _detect_spans(texts: pa.Array, tagger: ShapeTagger) -> dict[int, list[Span]]:
    """Return the PII spans keyed by row index, omitting texts that have none."""
    tagger_spans, spans_by_row = defaultdict(list), {}
    for row_idx, *span in tagger.spans(texts):
        tagger_spans[row_idx].append(tuple(span))
    candidate_rows = np.flatnonzero(pc.match_substring_regex(texts, "[0-9@]"))
    for row_idx in {*candidate_rows.tolist(), *tagger_spans}:
        text = texts[row_idx].as_py()
        pattern_spans = find_pattern_spans(text)
        if spans := pattern_spans + sorted(
            _trim_overlapping_spans(pattern_spans, tagger_spans[row_idx], text)
        ):
            spans_by_row[row_idx] = spans
    return spans_by_row


def _trim_overlapping_spans(
    existing_spans: list[Span], spans: list[Span], text: str
) -> list[Span]:
    """Trim or split ``spans`` to exclude words that overlap any of ``existing_spans``."""
    covered, trimmed = bytearray(len(text)), []
    for _, start, end in existing_spans:
        covered[start:end] = b"\1" * (end - start)
    for kind, start, end in spans:
        words = (word.span() for word in _WORD_PATTERN.finditer(text, start, end))
        for overlaps, run in groupby(words, lambda word: any(covered[slice(*word)])):
            if not overlaps:
                run = list(run)
                trimmed.append((kind, run[0][0], run[-1][1]))
    return trimmed


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
