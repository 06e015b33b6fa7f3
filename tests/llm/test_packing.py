from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text
from wattledger.llm import queries
from wattledger.llm.packing import assemble_sequences, best_fit_decreasing, plan_packing
from wattledger.llm.tokenizer import Tokenizer

COSTS = {8: 9, 16: 17, 32: 33}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


@given(st.lists(st.integers(1, 32), max_size=40))
def test_each_item_is_packed_once_and_bins_have_minimal_capacity(sizes):
    bins = best_fit_decreasing(sizes, COSTS)
    assert sorted(item for _, items in bins for item in items) == list(
        range(len(sizes))
    )
    for capacity, items in bins:
        assert capacity == min(
            c for c in COSTS if c >= sum(sizes[item] for item in items)
        )


def test_selects_best_fit_bin_and_chooses_capacity_by_cost():
    assert best_fit_decreasing([6, 8, 2], {10: 1}) == [(10, [1, 2]), (10, [0])]
    assert best_fit_decreasing([8] * 4, COSTS) == [(32, [0, 1, 2, 3])]
    assert best_fit_decreasing([8] * 3, COSTS) == [(16, [0, 1]), (8, [2])]
    assert best_fit_decreasing([8] * 2, {8: 64, 16: 256}) == [(8, [0]), (8, [1])]


def test_long_text_matches_unchunked_encoding_and_long_runs_round_trip(tokenizer):
    encoding = tokenizer.encoding()
    encode = tokenizer.encoder()
    text = generate_text(1, 80_000, 9).replace("a ", "a  \n ") + " <|endoftext|>"
    assert list(encode(text.encode())) == [
        *encoding.encode_ordinary(text),
        encoding.eot_token,
    ]
    assert (
        encoding.decode_bytes(encode(b" " * 1_500_000)[:-1].tolist())
        == b" " * 1_500_000
    )


def test_edge_case_rows_round_trip_through_packed_sequences(spark, tokenizer):
    rows = [
        *make_edge_case_rows(),
        *((n, generate_text(n, 1 + n % 40)) for n in range(200)),
    ]
    costs = {64: 70, 128: 134, 256: 262}
    plan_df = plan_packing(
        create_documents_df(spark, rows), tokenizer, costs, shard_pieces=150
    )
    reordered_plan_df = plan_packing(
        create_documents_df(spark, rows[::-1], 7), tokenizer, costs, shard_pieces=150
    )
    assert Counter(plan_df.collect()) == Counter(reordered_plan_df.collect())

    assembled = assemble_sequences(
        create_documents_df(spark, rows), plan_df, tokenizer
    ).collect()
    sequences = {row.sequence_id: row for row in assembled}
    assert all(len(row.tokens) <= row.capacity for row in assembled)
    tokens_by_doc = defaultdict(list)
    for chunk in plan_df.orderBy("token_start").collect():
        sequence = sequences[chunk.sequence_id]
        assert (chunk.offset, chunk.doc_id) in zip(sequence.offsets, sequence.doc_ids)
        tokens = sequence.tokens[chunk.offset : chunk.offset + chunk.n_tokens]
        tokens_by_doc[chunk.doc_id, chunk.doc_hash] += tokens
    decode = tokenizer.encoding().decode
    texts = {(doc_id, decode(tokens)) for (doc_id, _), tokens in tokens_by_doc.items()}
    row_counts = Counter(rows).items()
    assert texts == {
        (n, f"{text or ''}<|endoftext|>" * count) for (n, text), count in row_counts
    }
    assert sum(map(len, tokens_by_doc.values())) == sum(
        len(row.tokens) for row in assembled
    )


def test_heavily_duplicated_row_is_fully_packed_without_shard_skew(spark, tokenizer):
    n_shards, rows = 10, [(None, None)] * 1000
    plan_rows = plan_packing(
        create_documents_df(spark, rows), tokenizer, COSTS, len(rows) // n_shards
    ).collect()
    assert (
        len({(chunk.sequence_id, chunk.offset) for chunk in plan_rows})
        == len(plan_rows)
        == len(rows)
    )
    shard_sizes = Counter(chunk.sequence_id % n_shards for chunk in plan_rows)
    assert max(shard_sizes.values()) <= 2 * len(rows) / n_shards


def test_sample_data_packs_with_under_one_percent_padding(spark, sample_folder):
    plan_df = queries.packed_sequences(spark, sample_folder)
    bins = plan_df.groupBy("sequence_id", "capacity").sum("n_tokens").collect()
    assert sum(n_tokens for *_, n_tokens in bins) > 0.99 * sum(
        capacity for _, capacity, _ in bins
    )
    assert len({capacity for _, capacity, _ in bins}) >= 3
