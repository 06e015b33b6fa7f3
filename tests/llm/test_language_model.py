import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    read_stored_rows,
    split_words,
)
from wattledger.llm import queries
from wattledger.llm.language_model import (
    KatzModel,
    compute_good_turing_discounts,
    load_model,
    save_model,
    score_with_katz,
)
from wattledger.llm.vocabulary import Vocabulary

END = None


def tokenize_text(text):
    return [word.encode().lower() for word in split_words(text)] + [END]


class ReferenceKatzModel:
    """Textbook Katz backoff model, implemented with dictionaries as a test reference."""

    def __init__(self, texts, order):
        self.order = order
        self.sequels = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(len(context) + 1):
                    self.sequels[context[start:]][word] += 1
        self.losses = []
        for length in range(order):
            counters = (
                word_counts
                for context, word_counts in self.sequels.items()
                if len(context) == length
            )
            count_of_counts = Counter(
                count for word_counts in counters for count in word_counts.values()
            )
            self.losses.append(
                dict(
                    enumerate(
                        compute_good_turing_discounts(
                            [count_of_counts[n] for n in range(7)]
                        )
                    )
                )
            )
        self.seen = cache(self.seen)
        self.backoff = cache(self.backoff)

    def events(self, text):
        tokens = [END, *tokenize_text(text)]
        for n in range(1, len(tokens)):
            yield tuple(tokens[max(0, n - self.order + 1) : n]), tokens[n]

    def seen(self, context):
        counts = self.sequels[context]
        discounts = self.losses[len(context)]
        total = counts.total() + all(
            count not in discounts for count in counts.values()
        )
        return {
            word: (count - discounts.get(count, 0)) / total
            for word, count in counts.items()
        }

    def backoff(self, context):
        lower_order_mass = sum(
            self.probability(context[1:], word) for word in self.seen(context)
        )
        return (1 - sum(self.seen(context).values())) / (
            1 - lower_order_mass if context else 1
        )

    def probability(self, context, word):
        if word in self.seen(context):
            return self.seen(context)[word]
        if context:
            return self.backoff(context) * self.probability(context[1:], word)
        return self.backoff(()) / max(len(self.seen(())), 1)

    def figures(self, text):
        counts = self.sequels[()]
        tokens = tokenize_text(text)
        total = counts.total()
        add_one_score = sum(
            math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens
        )
        score = sum(math.log10(self.probability(*ngram)) for ngram in self.events(text))
        return (
            len(tokens),
            sum(counts[t] > 0 for t in tokens),
            total,
            add_one_score,
            score,
        )


def assert_matches_reference(result_df, baseline_column, rows, is_held_out, order):
    def sort_rows(score_rows):
        return sorted(score_rows, key=lambda row: (repr(row[:4]), row[-1]))

    model = ReferenceKatzModel(
        [text for doc_id, text in rows if not is_held_out(doc_id)], order
    )
    expected = [
        (doc_id, is_held_out(doc_id), *model.figures(text)) for doc_id, text in rows
    ]
    columns = (
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        baseline_column,
        "score",
    )
    actual = sort_rows(map(tuple, result_df.select(*columns).collect()))
    for row, expected_row in zip(actual, sort_rows(expected), strict=True):
        assert row[:-2] == expected_row[:-2] and row[-2:] == pytest.approx(
            expected_row[-2:], rel=1e-9
        )
    return model


def test_total_discounted_mass_equals_singleton_count():
    count_of_counts = [0, 2000, 600, 280, 160, 100, 70]
    discounts = compute_good_turing_discounts(count_of_counts)
    assert len(discounts) == 6 and discounts @ count_of_counts[:6] == pytest.approx(
        2000
    )
    assert 1 - discounts[1] == pytest.approx((2 * 600 / 2000 - 0.21) / (1 - 0.21))
    assert len(compute_good_turing_discounts([0, 2000, 600, 280, 160, 300, 70])) == 4
    assert list(compute_good_turing_discounts([0, 3, 0, 0, 0, 0, 0])) == [0, *[0.5] * 5]


@pytest.mark.parametrize("order", [1, 3])
def test_edge_cases_match_reference_model_and_probabilities_sum_to_one(
    spark, configure, order
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rng = random.Random(order)
    texts = (
        " ".join(f"W{int(rng.paretovariate(0.6))}" for _ in range(n)) for n in range(90)
    )
    rows = [
        *enumerate(texts),
        *[(90, "always together")] * 9,
        (93, "always apart"),
        *make_edge_case_rows(),
    ]
    result_df = score_with_katz(
        create_documents_df(spark, rows), col("doc_id") % 4 == 1, order, 60_000
    )

    def is_held_out(doc_id):
        return doc_id is not None and math.fmod(doc_id, 4) == 1

    model = assert_matches_reference(
        result_df, "add_one_score", rows, is_held_out, order
    )
    known_words = list(model.seen(()))
    for context, _ in model.events("w1 w1 w2 always together unheard-of w1"):
        oov_mass = len(known_words) * model.probability(context, "unknown")
        assert sum(
            model.probability(context, w) for w in known_words
        ) + oov_mass == pytest.approx(1)


def test_heavily_duplicated_row_is_split_across_chunks_and_fully_counted(spark):
    rows = [*[(1, "a b a c")] * 5500, *[(2, "a b d")] * 3, (3, "b c d")]
    documents_df = create_documents_df(spark, rows)
    held_out = col("doc_id") == 2
    vocabulary = Vocabulary.learn(documents_df.where(~held_out))
    corpus_df = vocabulary.encode(documents_df, held_out, chunk_bytes=5000)
    assert (
        max(sum(doc.copies for doc in row.documents) for row in corpus_df.collect())
        < 2750
    )
    scored_df = KatzModel.fit(corpus_df, vocabulary.codec).score(corpus_df, passes=1)
    assert_matches_reference(
        scored_df, "add_one_score", rows, lambda doc_id: doc_id == 2, 2
    )


def test_reloaded_model_scores_new_corpus(spark, tmp_path):
    train_texts = ["a b a b c", "b c c"]
    test_text = "a b d c"
    documents_df = create_documents_df(spark, list(enumerate(train_texts)))
    vocabulary = Vocabulary.learn(documents_df)
    model = KatzModel.fit(vocabulary.encode(documents_df, lit(False)), vocabulary.codec)
    save_model(model, vocabulary, str(tmp_path))

    model, vocabulary = load_model(spark, str(tmp_path))
    scored_df = model.score(
        vocabulary.encode(create_documents_df(spark, [(9, test_text)]), lit(True)),
        passes=1,
    )
    assert scored_df.first().score == pytest.approx(
        ReferenceKatzModel(train_texts, 2).figures(test_text)[-1]
    )


def test_scores_are_zero_without_training_rows(spark):
    result_df = score_with_katz(create_documents_df(spark, [(1, "a b")]), lit(True))
    assert result_df.select(
        "n_tokens", "n_known", "train_tokens", "score"
    ).collect() == [(3, 0, 0, 0)]


def test_sample_data_matches_reference_and_beats_unigram_baseline(spark, sample_folder):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 7 == 2

    result_df = queries.language_model_scores(spark, sample_folder)
    assert_matches_reference(
        result_df, "base_score", read_stored_rows(sample_folder), is_held_out, 2
    )
    score, baseline_score = (
        result_df.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert score > baseline_score
