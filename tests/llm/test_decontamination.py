import random
import re

import pytest

from tests.llm.corpora import (
    assert_rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)
from wattledger.llm import queries
from wattledger.llm.decontamination import (
    build_contamination_report,
    find_benchmark_items,
)

PAIR = ["doc_id", "item_id", "containment"]


def brute_force_matches(rows, items, width=5, threshold=0.8):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").casefold())

    def build_shingles(tokens, width):
        return {tuple(tokens[n : n + width]) for n in range(len(tokens) - width + 1)}

    tokenized_items = [
        (item_id, tokenize(text), min(width, len(tokenize(text))))
        for item_id, text in items
    ]
    item_shingles = [
        (item_id, build_shingles(tokens, n), n)
        for item_id, tokens, n in tokenized_items
        if tokens
    ]
    for doc_id, text in set(rows):
        doc_shingles = {
            n: build_shingles(tokenize(text), n) for n in {n for *_, n in item_shingles}
        }
        scores = {
            (item_id, len(shingles & doc_shingles[n]) / len(shingles))
            for item_id, shingles, n in item_shingles
        }
        yield from (
            (doc_id, item_id, containment)
            for item_id, containment in scores
            if containment >= threshold
        )


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("threshold", [0.3, 0.8])
def test_partial_overlaps_match_brute_force_across_item_sizes(spark, threshold):
    rng = random.Random(1)
    items = [
        (size, generate_text(f"item {size}", size))
        for size in (2, 4, 5, 6, 9, 14, 19, 37, 70, 300)
    ]

    def make_text_with_excerpt(seed):
        words = rng.choice(items)[1].split()
        excerpt = words[: rng.randint(len(words) // 2, len(words))]
        return f"{generate_text(seed, rng.choice([1, 30, 900]))} {' '.join(excerpt)}"

    rows = [(n, make_text_with_excerpt(n)) for n in range(300)]
    matches_df = find_benchmark_items(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, items),
        5,
        threshold,
    )
    assert_rows(matches_df, PAIR, brute_force_matches(rows, items, 5, threshold))


def test_handles_edge_cases_reformatted_copies_and_skewed_item(spark):
    item = generate_text("item", 19)
    embedded_item = " ".join(generate_text("long", 30_000).split()[20_000:20_020])
    reformatted = item.upper().replace(" ", "!!\n")
    at_threshold, below_threshold = (" ".join(item.split()[:n]) for n in (16, 15))
    rows = [
        (1, reformatted),
        (2, at_threshold),
        (3, below_threshold),
        *make_edge_case_rows(),
    ]
    rows += [(n, f"{generate_text(n, 5)} {item}") for n in range(10, 400)]
    items = [(1, item), (1, item), (2, item), (3, embedded_item), (4, None), (5, "?!")]
    items.append((None, generate_text("shared", 30)))
    documents_df = create_documents_df(spark, rows)
    matches_df = find_benchmark_items(documents_df, create_benchmark_df(spark, items))
    assert_rows(matches_df, PAIR, brute_force_matches(rows, items))

    report_df = build_contamination_report(documents_df, matches_df)
    assert report_df.count() == len(rows)
    expected = [(1, True, 2, 1, 1), (2, True, 2, 0.8, 1), (3, False, 0, 0, None)]
    expected.append((1005, True, 1, 1, 3))
    assert_rows(report_df.where("doc_id IN (1, 2, 3, 1005)"), ["*"], expected)


def test_document_containing_entire_benchmark_matches_every_item(spark):
    items = [(n, generate_text(n, 8)) for n in range(2500)]
    documents_df = create_documents_df(
        spark, [(1, "\n".join(text for _, text in items))]
    )
    matches_df = find_benchmark_items(documents_df, create_benchmark_df(spark, items))
    assert_rows(matches_df, PAIR, [(1, n, 1) for n, _ in items])


def test_empty_benchmark_returns_no_matches(spark):
    assert (
        find_benchmark_items(
            create_documents_df(spark, make_edge_case_rows()),
            create_benchmark_df(spark, []),
        ).count()
        == 0
    )


def test_sample_data_matches_brute_force(spark, sample_folder):
    items = read_stored_rows(sample_folder, "benchmark", ["item_id", "text"])
    expected = {
        (doc_id,)
        for doc_id, *_ in brute_force_matches(read_stored_rows(sample_folder), items)
    }
    report_df = queries.benchmark_contamination(spark, sample_folder)
    assert expected
    assert_rows(report_df.where("contaminated"), ["doc_id"], expected)
