import random
from itertools import combinations

import pytest
import xxhash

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
from wattledger.llm.components import find_connected_components
from wattledger.llm.pivot_search import find_hamming_pairs
from wattledger.llm.simhash import simhash_groups


def naive_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxhash.xxh64(b" ".join(words[n : n + 3]), seed=42).intdigest() for n in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_clusters(rows):
    fingerprints = [(doc_id, naive_fingerprint(text)) for doc_id, text in rows]
    unvisited, component_ids = {bits for _, bits in fingerprints}, {}
    for doc_id, bits in sorted(fingerprints, key=lambda row: rank(row[0])):
        frontier = {bits} & unvisited
        while frontier:
            unvisited -= frontier
            component_ids |= dict.fromkeys(frontier, doc_id)
            frontier = {
                a for a in unvisited for b in frontier if (a ^ b).bit_count() <= 2
            }
    return [
        (doc_id, f"{bits:016x}", component_ids[bits]) for doc_id, bits in fingerprints
    ]


@pytest.mark.parametrize(
    ("max_distance", "max_cell"), [(0, 4), (1, 4), (2, 4), (2, 999), (3, 60)]
)
def test_finds_each_hamming_pair_once_for_any_cell_size(spark, max_distance, max_cell):
    rng = random.Random(max_distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for _ in range(600)
    )
    unsigned = {rng.choice(centres) ^ mask for mask in flip_masks}
    signed = {bits: bits - 2**64 * (bits >= 2**63) for bits in unsigned}
    expected = [
        (max(signed[a], signed[b]), min(signed[a], signed[b]))
        for a, b in combinations(unsigned, 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    fingerprints_df = spark.createDataFrame(zip(signed.values()), "fingerprint long")
    assert_rows(
        find_hamming_pairs(fingerprints_df, max_distance, max_cell),
        ["high", "low"],
        expected,
    )


def test_connected_components_assigns_one_root_per_chain_and_star_graph(spark):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [sorted(pair) for pair in zip(chain, chain[1:])] + [
        [n, 999] for n in range(100, 999)
    ]
    expected = [(node, -20) for node in chain] + [
        (node, 100) for node in range(100, 1000)
    ]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "low long, high long")
    )
    assert_rows(components_df, ["node", "root"], expected)


def test_edge_cases_and_large_duplicate_groups_match_brute_force(spark):
    words = generate_text("original", 200).split()
    near_duplicates = [
        " ".join([*words[:n], "CHANGED", *words[n + 1 :]]) for n in range(100)
    ]
    rows = [
        *enumerate(near_duplicates),
        *((n, "a copy") for n in range(100, 700)),
        *make_edge_case_rows(),
    ]
    result_df = simhash_groups(create_documents_df(spark, rows))
    hex_expr = "lpad(lower(hex(fingerprint)), 16, '0')"
    assert_rows(
        result_df.selectExpr("doc_id", hex_expr, "component_id"),
        ["*"],
        brute_force_clusters(rows),
    )
    assert all(
        row.is_first == (row.doc_id == row.component_id) for row in result_df.collect()
    )


def test_sample_data_matches_brute_force(spark, sample_folder):
    expected = brute_force_clusters(read_stored_rows(sample_folder))
    assert_rows(queries.near_duplicate_groups(spark, sample_folder), ["*"], expected)
