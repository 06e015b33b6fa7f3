import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from wattledger.llm.line_dedup import remove_repeated_lines, is_within_edit_distance


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def brute_force_line_dedup(rows, max_edits, min_words):
    seen_lines = []

    def is_new(line):
        words = split_words(line)
        edit_limits = [
            max_edits * (min(len(words), len(other)) >= min_words)
            for other in seen_lines
        ]
        is_duplicate = any(
            edit_distance(words, other) <= limit
            for other, limit in zip(seen_lines, edit_limits)
        )
        seen_lines.append(words)
        return not (words and is_duplicate)

    return [
        (doc_id, "\n".join(filter(is_new, text.split("\n")))) for doc_id, text in rows
    ]


@given(st.text("abc", max_size=7), st.text("abc", max_size=7), st.integers(0, 3))
def test_bounded_edit_distance_matches_full_computation(left, right, max_edits):
    assert is_within_edit_distance(left, right, max_edits) == (
        edit_distance(left, right) <= max_edits
    )


@pytest.mark.parametrize(("max_edits", "min_words"), [(0, 1), (1, 4), (2, 6)])
def test_many_similar_lines_match_brute_force(spark, max_edits, min_words):
    rng = random.Random(max_edits)

    def generate_line():
        return rng.choice([" ", "  "]).join(
            rng.choices("abc", k=rng.randint(0, min_words + 4))
        )

    rows = [
        (n, "\n".join(generate_line() for _ in range(rng.randint(1, 6))))
        for n in range(70)
    ]
    result_df = remove_repeated_lines(
        create_documents_df(spark, rows), max_edits, min_words
    )
    assert_rows(
        result_df,
        ["doc_id", "text"],
        brute_force_line_dedup(rows, max_edits, min_words),
    )


def test_handles_edge_cases_and_boilerplate_line_in_every_document(spark):
    def make_header(n):
        return f"This is page {n} of a site that was made up"

    rows = [(n, f"{make_header(n)}\n\n{generate_text(n, 12)}") for n in range(900)]
    long_line = generate_text("long", 15_000)
    documents_df = create_documents_df(
        spark, [*rows, *make_edge_case_rows(), (2000, f"new {long_line}\nkept")]
    )
    duplicates = [
        (doc_id, dict(make_edge_case_rows())[1007]) for doc_id in (1008, None)
    ]
    expected = [
        rows[0],
        *((n, text.removeprefix(f"{make_header(n)}\n")) for n, text in rows[1:]),
        *(
            (n, "" if (n, text) in duplicates else text)
            for n, text in make_edge_case_rows()
        ),
        (2000, "kept"),
    ]
    result_df = remove_repeated_lines(documents_df)
    assert result_df.columns == documents_df.columns
    assert_rows(
        result_df, ["doc_id", "text", "kept"], [(*row, "kept") for row in expected]
    )
