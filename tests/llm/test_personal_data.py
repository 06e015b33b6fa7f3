"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_rows,
    create_documents_df,
    make_edge_case_rows,
    read_stored_rows,
)
from wattledger.llm import queries
from wattledger.llm.personal_data import (
    find_personal_data,
    redact_personal_data,
    spans_in,
)


def find_reference_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        luhn_terms = (
            digit * (1 + n % 2)
            for n, digit in enumerate(reversed(extract_digits(value)))
        )
        return (
            13 <= len(extract_digits(value)) <= 19
            and sum(w - 9 * (w > 9) for w in luhn_terms) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": ("[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = (
    "a _ @ . - + ( 0 7 256 1.2.3 4111 4111111111111111 b@c.d é one (at) [dot]".split()
    + [" "]
)


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_unobfuscated_spans_match_reference_patterns(text):
    assert [
        span[:3] for span in spans_in(text) if not span.disguised
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    ("kind", "written"),
    [
        ("email", "jane [at] example [dot] org"),
        ("email", "jane(AT)example(.)org"),
        ("email", "jane dot roe at mail dot example.com"),
        ("email", "jane @ example.com"),
        ("email", "ｊａｎｅ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
        ("email", "j\u0430n\u0435@\u0435xample.org"),
        ("email", "jane\u200b@\u200bexam\u00adple.org"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot Seven"),
        ("card", "four one one one 1111 1111 one-one-one-one"),
        ("card", "𝟒𝟏𝟏𝟏 ١١١١ １１１１ 1111"),
        ("phone", "plus one (five five five) 555\u20110100"),
    ],
)
def test_obfuscated_identifier_is_detected_at_original_offsets(kind, written):
    text = f"😀 two\u200b [dot] é, {written}; nine"
    (span,) = (span for span in spans_in(text) if span.disguised)
    assert (span.kind, text[span.start : span.end]) == (kind, written)


@pytest.mark.parametrize(
    "text",
    [
        "look at the dot product",
        "we met at example.com",
        "one or two, plus three",
        "Привет, мир",
    ],
)
def test_ordinary_prose_has_no_spans(text):
    assert spans_in(text) == []


def test_long_runs_take_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "1.", "a@", "+1(", " at a", "one ", " dot "):
        spans_in(fragment * 50_000 + " @ .1")
    assert time.process_time() - start_time < 20


def test_redaction_preserves_edge_case_rows_and_merges_overlapping_spans(spark):
    text = "Mail jane [at] example [dot] org or j\u0430ne@example.org from 192.0.2.1."
    documents_df = create_documents_df(spark, [(1, text), *make_edge_case_rows()])
    expected = [
        (1, "Mail <EMAIL> or <EMAIL> from <IP>."),
        *((n, t or "") for n, t in make_edge_case_rows()),
    ]
    assert_rows(redact_personal_data(documents_df), ["doc_id", "text"], expected)
    span_counts_df = find_personal_data(documents_df).selectExpr(
        "doc_id", "size(spans)"
    )
    assert_rows(
        span_counts_df, ["*"], [(1, 4), *((n, 0) for n, _ in make_edge_case_rows())]
    )


def test_sample_data_matches_brute_force(spark, sample_folder):
    def build_expected_row(doc_id, text):
        spans = find_reference_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (serialized.count(kind) for kind in ("email", "ip", "card", "phone"))
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
            0,
        )

    result_df = queries.personal_data_spans(spark, sample_folder)
    assert_rows(
        result_df,
        ["*"],
        [build_expected_row(*row) for row in read_stored_rows(sample_folder)],
    )
