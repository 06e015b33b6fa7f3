import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    rank,
    read_stored_rows,
    split_words,
)
from wattledger.llm import queries
from wattledger.llm.substring_dedup import remove_repeated_passages
from wattledger.llm.suffix_tree import longest_earlier_repeats


def brute_force_substring_dedup(rows, width):
    """Yield each document's ID, original word count and words remaining after deduplication."""

    def get_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    first_seen_rank = {}
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        for ngram in get_ngrams(text):
            first_seen_rank.setdefault(ngram, rank(doc_id))
    for doc_id, text in rows:
        starts = [
            n
            for n, ngram in enumerate(get_ngrams(text))
            if first_seen_rank[ngram] < rank(doc_id)
        ]
        removed_positions = {start + n for start in starts for n in range(width)}
        words = split_words(text)
        yield doc_id, len(words), [
            word for n, word in enumerate(words) if n not in removed_positions
        ]


def assert_matches_brute_force(spark, rows, width, **size_options):
    result = remove_repeated_passages(
        create_documents_df(spark, rows), width, **size_options
    ).collect()
    actual = [(row.doc_id, row.n_words, split_words(row.text)) for row in result]
    assert sorted(actual, key=repr) == sorted(
        brute_force_substring_dedup(rows, width), key=repr
    )
    assert all(
        row.n_removed == row.n_words - len(split_words(row.text)) for row in result
    )


@given(
    st.lists(
        st.tuples(st.text("ab", min_size=1, max_size=6), st.integers(0, 3)), max_size=12
    )
)
def test_finds_longest_earlier_repeat_for_each_suffix(leaves):
    def common_prefix_length(left, right):
        return max(n for n in range(len(left) + 1) if left[:n] == right[:n])

    expected = [
        max(
            (
                common_prefix_length(text, other_text)
                for other_text, other_doc_id in leaves
                if other_doc_id < doc_id
            ),
            default=0,
        )
        for text, doc_id in leaves
    ]
    suffixes = [" ".join(text).encode() for text, _ in leaves]
    assert (
        longest_earlier_repeats(suffixes, [doc_id for _, doc_id in leaves]) == expected
    )


@pytest.mark.parametrize(("width", "subtree_bytes"), [(6, 1 << 20), (6, 200), (1, 1)])
def test_dense_repeats_match_brute_force_for_any_subtree_size(
    spark, width, subtree_bytes
):
    rng = random.Random(width)
    texts = (
        " ".join(rng.choices("abc", [6, 2, 1], k=rng.randint(0, 60))) for _ in range(80)
    )
    rows = list(enumerate(texts))
    assert_matches_brute_force(
        spark, rows, width, subtree_bytes=subtree_bytes, chunk_bytes=700
    )


def test_edge_cases_and_high_frequency_passage_match_brute_force(spark):
    passage = generate_text("passage", 55)
    rows = [
        (n, f"{generate_text(n, 9)} {passage * (n % 3 == 0)} {generate_text(n % 7, 9)}")
        for n in range(900)
    ]
    assert_matches_brute_force(
        spark, rows + make_edge_case_rows(), 50, subtree_bytes=1000, chunk_bytes=50_000
    )


def test_removes_maximal_spans_and_preserves_other_whitespace(spark):
    rows = [(1, "a b c d"), (2, "c d e"), (3, " x\ta b\nc d e  y\n\na b\n")]
    last_doc = (
        remove_repeated_passages(create_documents_df(spark, rows), 3)
        .where("doc_id = 3")
        .first()
    )
    assert (last_doc.text, last_doc.removed) == (" x\ty\n\na b\n", [(1, 6)])


def test_sample_data_matches_brute_force(spark, sample_folder):
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(remaining_words),
            hashlib.sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for doc_id, n_words, remaining_words in brute_force_substring_dedup(
            read_stored_rows(sample_folder), 50
        )
    ]
    assert_rows(queries.repeated_passages(spark, sample_folder), ["*"], expected)
