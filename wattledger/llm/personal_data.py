"""PII detection and redaction for e-mail addresses, IP addresses, card numbers and phone numbers.

Each text is scanned as written, and again after deobfuscation. Spans from the second pass are
mapped back, so all offsets refer to the original text.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from wattledger.llm import documents as docs
from wattledger.llm.deobfuscation import deobfuscate
from wattledger.llm.kernels import Columns, map_texts


class Span(NamedTuple):
    """A PII match covering code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int
    disguised: bool


class _Detector(NamedTuple):
    kind: str
    cue: re.Pattern
    pattern: "regex.Pattern"
    is_valid: Callable[[str], bool]


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip_address(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_phone_number(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


def _build_detector(
    kind: str, prefilter: str, pattern: str, is_valid: Callable[[str], bool]
) -> _Detector:
    return _Detector(kind, re.compile(prefilter), regex.compile(pattern), is_valid)


# A match that fails after a run of characters would also fail from any position within that run.
# (*SKIP) avoids those retries, which keeps the search linear on long runs.
_DETECTORS = (
    _build_detector(
        "email",
        "@",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        bool,
    ),
    _build_detector(
        "ip", r"\.[0-9]", r"[0-9]++(*SKIP)(?:\.[0-9]++){3}", _is_ip_address
    ),
    _build_detector("card", "[0-9]", "[0-9](?:[ -]?[0-9])+", _is_card_number),
    _build_detector("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
)
PII_KINDS = tuple(detector.kind for detector in _DETECTORS)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Return each input row's `doc_id` and `spans`, sorted in `PII_KINDS` order, then by start.

    Within a kind, matches are leftmost and non-overlapping. A match that fails validation (octet
    range, Luhn checksum, digit count) is dropped entirely. A span is `disguised` if it was found
    only after deobfuscation, and may then overlap a plain span. Different kinds may also overlap.

    Texts are scanned in full, in linear time and without a shuffle. Null or empty text has no
    spans. Rows are processed independently: duplicate rows get identical results, null ids stay
    null, other columns are ignored, and empty input gives empty output.
    """
    spans_type = (
        "array<struct<kind: string, start: long, end: long, disguised: boolean>>"
    )
    return _apply_to_texts(documents, spans_in, "spans", spans_type)


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and `text`, replacing each `find_personal_data` span with a tag like `<EMAIL>`.

    Overlapping spans are merged and use the first span's tag. Null text becomes an empty string.
    """
    return _apply_to_texts(documents, _redact_text, "text", "string")


def spans_in(text: str) -> list[Span]:
    """Return the PII spans in a single text."""
    plain_matches = set(_find_matches(text))
    matches = set(plain_matches)
    deobfuscated = deobfuscate(text)
    if deobfuscated.text != text:
        matches |= {
            (kind, *deobfuscated.source_span(*offsets))
            for kind, *offsets in _find_matches(deobfuscated.text)
        }
    sorted_matches = sorted(
        matches, key=lambda match: (PII_KINDS.index(match[0]), match)
    )
    return [
        Span(*match, disguised=match not in plain_matches) for match in sorted_matches
    ]


def _find_matches(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, prefilter, pattern, is_valid in _DETECTORS:
        if prefilter.search(text):
            yield from (
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )


def _redact_text(text: str) -> str:
    parts, cursor = [], 0
    for span in sorted(spans_in(text), key=lambda span: span.start):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _apply_to_texts(
    documents: DataFrame,
    func: Callable[[str], object],
    output_column: str,
    data_type: str,
) -> DataFrame:
    def process_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        texts = (text.decode(errors="replace") for text in batch["text"].to_pylist())
        yield {"doc_id": batch["doc_id"], output_column: list(map(func, texts))}

    texts = documents.select(docs.doc_id(), docs.utf8_text())
    return map_texts(texts, process_batch, f"doc_id long, {output_column} {data_type}")
