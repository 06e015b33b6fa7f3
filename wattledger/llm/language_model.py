"""Text scoring with an n-gram language model trained on the corpus, using Katz backoff (1987).

    P(w | h) = c*(h w) / total(h)          if h w was seen
             = backoff(h) P(w | h')        otherwise, where h' is h without its first word

c* is the Good-Turing discounted count, and backoff(h) normalises the probabilities given h to sum
to exactly 1. No n-grams are pruned. The tables stay partitioned: each corpus chunk looks up its
distinct n-grams and then evaluates the recursion for each of its tokens.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    inline,
    lit,
    sequence,
    zeroifnull,
)

from wattledger.llm import arrays, ngram_tables
from wattledger.llm.documents import count_chunks
from wattledger.llm.kernels import Columns
from wattledger.llm.ngram_tables import NgramEntries, ShardLayout
from wattledger.llm.packed import ROUTING_SCHEMA, Cells, unpack_records
from wattledger.llm.storage import PARQUET_OPTIONS, checkpoint_to_parquet
from wattledger.llm.vocabulary import CHUNK_BYTES, UNKNOWN, IdCodec, Vocabulary

MAX_DISCOUNTED_COUNT = 5

_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, copies long, "
    "n_known long, add_one_score double, score double"
)


def score_with_katz(
    documents: DataFrame,
    held_out: Column,
    order: int = 2,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Train a model of the given `order` on documents not `held_out`, then score all documents.

    Tokens are a text's words, ASCII-lowercased, plus one end-of-document token. For each input row,
    returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    the log10 probability `score`, its `perplexity`, and the baseline `add_one_score`, the log10
    probability under an add-one smoothed unigram model. `chunk_bytes` bounds task memory and does
    not affect the result.

    A null or empty text consists of the end token alone, and long texts are not truncated.
    Duplicate rows each count in training and get the same score. Null ids are preserved, and a null
    `held_out` is treated as false. With no training rows, every score is 0. Other columns are
    ignored, and an empty input gives an empty result.
    """
    train_docs = documents.where(~coalesce(held_out, lit(False)))
    vocabulary = Vocabulary.learn(train_docs, chunk_bytes)
    corpus = vocabulary.encode(documents, held_out, chunk_bytes)
    return KatzModel.fit(
        corpus, vocabulary.codec, order, count_chunks(chunk_bytes, 5)
    ).score(corpus)


def compute_good_turing_discounts(count_of_counts: Sequence[int]) -> np.ndarray:
    """Return the discount for each count from 0 up, given the number of n-grams with each count.

    Katz's formula leaves counts above a cutoff undiscounted. The cutoff is lowered until every
    count up to it has a discount strictly between 0 and the count itself. If no cutoff qualifies,
    as in a tiny corpus, this falls back to an absolute discount of 0.5.
    """
    n = np.array(count_of_counts, float)
    for cutoff in range(len(n) - 2, 1, -1):
        counts = np.arange(1, cutoff + 1)
        if (
            n[1 : cutoff + 2].all()
            and (cutoff_ratio := (cutoff + 1) * n[cutoff + 1] / n[1]) < 1
        ):
            adjusted_counts = (counts + 1) * n[counts + 1] / n[counts]
            discounts = (counts - adjusted_counts) / (1 - cutoff_ratio)
            if ((discounts > 0) & (discounts < counts)).all():
                return np.append(0, discounts)
    return np.append(0, np.full(len(n) - 2, 0.5))


@dataclass(frozen=True)
class SmoothingParams:
    """Model parameters stored outside the n-gram tables.

    `losses` holds the output of `compute_good_turing_discounts` for each n-gram length. The mass
    discounted from unigrams is spread over out-of-vocabulary words, which are assumed to be as
    numerous as in-vocabulary words.
    """

    train_tokens: int
    n_words: int
    freed_by_words: float
    losses: tuple[np.ndarray, ...]

    def loss(self, length: int, counts: np.ndarray) -> np.ndarray:
        """Return the discount c - c* for n-grams of the given length."""
        return np.append(self.losses[length - 1], 0).take(counts, mode="clip")

    def probability(
        self, entries: Sequence[NgramEntries], context_indices: np.ndarray
    ) -> np.ndarray:
        """Compute P(w | h) for each token from the `entries` for its n-grams of each length.

        `context_indices` gives the index of each token's context in the lower-order entries.
        """
        *lower_orders, highest_order = entries
        counts = highest_order.counts[: len(context_indices)]
        if lower_orders:
            totals = lower_orders[-1].totals[context_indices]
            unseen_probs = lower_orders[-1].backoffs[
                context_indices
            ] * self.probability(lower_orders, context_indices)
        else:
            totals, oov_mass = _compute_backoff_weights(
                self.train_tokens, self.freed_by_words, covered=0
            )
            unseen_probs = oov_mass / max(self.n_words, 1)
        seen_probs = (counts - self.loss(len(entries), counts)) / np.maximum(totals, 1)
        return np.where(counts > 0, seen_probs, unseen_probs)


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model with one table per n-gram length, starting at unigrams.

    It can score any corpus encoded with the same vocabulary.
    """

    tables: tuple[DataFrame, ...]
    layout: ShardLayout
    smoothing: SmoothingParams

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        codec: IdCodec,
        order: int = 2,
        ngrams_per_shard: int = 1 << 20,
    ) -> "KatzModel":
        """Train on the output of `Vocabulary.encode`, excluding held-out documents."""
        n_tokens = (
            corpus.select(inline("documents")).agg(F.sum("n_tokens")).first()[0] or 0
        )
        layout = ShardLayout(codec, count_chunks(n_tokens, ngrams_per_shard))
        count_tables = [
            checkpoint_to_parquet(_build_count_table(corpus, layout, length))
            for length in range(1, order + 1)
        ]
        model = cls((count_tables[0],), layout, _estimate_smoothing(count_tables))
        for table in count_tables[1:]:
            model = model._extended(table)
        return model

    def score(self, corpus: DataFrame, passes: int = 3) -> DataFrame:
        """Score every document, splitting the chunks across `passes` sequential passes.

        The n-gram lookups are the largest shuffle, so more passes reduce peak disk usage.
        """
        order = len(self.tables)
        codec = self.layout.codec
        smoothing = self.smoothing

        def aggregate_scores(
            chunk: Cells, probabilities: np.ndarray, counts: np.ndarray
        ) -> Columns:
            documents = chunk["documents"][0].values
            lengths = documents.field("n_tokens").to_numpy()
            starts = np.cumsum(lengths) - lengths
            add_one_probs = (counts + 1) / (
                smoothing.train_tokens + smoothing.n_words + 1
            )
            return {name: documents.field(name) for name in documents.type.names} | {
                "n_known": np.add.reduceat(np.sign(counts), starts),
                "add_one_score": np.add.reduceat(np.log10(add_one_probs), starts),
                "score": np.add.reduceat(np.log10(probabilities), starts),
            }

        def score_pass(pass_index: int) -> DataFrame:
            chunks = corpus.where(col("source") % passes == pass_index)
            get_ngrams = partial(_extract_ngrams, codec=codec, length=order)
            scores = self._evaluate(
                chunks, get_ngrams, aggregate_scores, _SCORES_SCHEMA, consecutive=True
            )
            copy_index = explode(sequence(lit(1), "copies"))
            return checkpoint_to_parquet(
                scores.withColumn("copies", copy_index).drop("copies")
            )

        return reduce(DataFrame.union, map(score_pass, range(passes))).withColumns(
            {
                "train_tokens": lit(smoothing.train_tokens).cast("long"),
                "perplexity": F.pow(10.0, -col("score") / col("n_tokens")),
            }
        )

    def _extended(self, next_table: DataFrame) -> "KatzModel":
        """Return a model with `next_table` appended and backoff weights added to its contexts."""
        layout, smoothing = self.layout, self.smoothing

        def emit_context_masses(
            shard: Cells, probabilities: np.ndarray, _: np.ndarray
        ) -> Columns:
            ngrams = layout.grams(shard)
            counts = unpack_records(shard, "counts", np.int64)
            freed = smoothing.loss(ngrams.shape[1], counts)
            return layout.cells(0, ngrams[:, :-1], freed=freed, covered=probabilities)

        schema = f"{ROUTING_SCHEMA}, grams binary, freed binary, covered binary"
        masses = self._evaluate(
            next_table,
            lambda shard: layout.grams(shard)[:, 1:],
            emit_context_masses,
            schema,
        )
        *lower_tables, context_table = self.tables
        weighted_table = checkpoint_to_parquet(
            ngram_tables.with_context_weights(
                context_table, layout, masses, _compute_backoff_weights
            )
        )
        return KatzModel((*lower_tables, weighted_table, next_table), layout, smoothing)

    def _evaluate(
        self,
        df: DataFrame,
        get_ngrams: Callable[[Cells], np.ndarray],
        build_output: Callable[[Cells, np.ndarray, np.ndarray], Columns],
        schema: str,
        consecutive: bool = False,
    ) -> DataFrame:
        """Call `build_output` with each row and its n-grams' last-word probabilities and counts.

        Set `consecutive` for n-grams from running text: each context is then the suffix of the
        previous n-gram and doesn't need a separate lookup.
        """
        order = len(self.tables)
        smoothing = self.smoothing

        def get_lookup_keys(row: Cells) -> list[np.ndarray]:
            ngrams = get_ngrams(row)
            suffix_source = (
                ngrams if consecutive else np.vstack([ngrams[:, 1:], ngrams[:, :-1]])
            )
            return [*(suffix_source[:, -length:] for length in range(1, order)), ngrams]

        def evaluate_row(row: Cells, entries: list[NgramEntries]) -> Columns:
            n_tokens = len(entries[-1].counts)
            context_indices = np.arange(n_tokens) + (-1 if consecutive else n_tokens)
            return build_output(
                row,
                smoothing.probability(entries, context_indices),
                entries[0].counts[:n_tokens],
            )

        return ngram_tables.lookup_ngrams(
            self.tables, self.layout, df, get_lookup_keys, evaluate_row, schema
        )


def save_model(model: KatzModel, vocabulary: Vocabulary, path: str) -> None:
    """Write a model and its vocabulary to a new directory, for scoring other corpora later."""
    tables = {
        f"grams_{length}": table for length, table in enumerate(model.tables, start=1)
    }
    for name, table in {"vocabulary": vocabulary.table, **tables}.items():
        table.write.options(**PARQUET_OPTIONS).parquet(f"{path}/{name}")
    metadata = {
        "id_bytes": vocabulary.codec.id_bytes,
        "word_shards": vocabulary.shards,
        "gram_shards": model.layout.shards,
        "smoothing": asdict(model.smoothing),
    }
    metadata_json = lit(json.dumps(metadata, default=np.ndarray.tolist))
    vocabulary.table.sparkSession.range(1).select(metadata_json).write.text(
        f"{path}/numbers"
    )


def load_model(spark: SparkSession, path: str) -> tuple[KatzModel, Vocabulary]:
    """Load a model and vocabulary written by `save_model`."""
    metadata = json.loads(spark.read.text(f"{path}/numbers").first().value)
    codec = IdCodec(metadata["id_bytes"])
    discounts = tuple(map(np.array, metadata["smoothing"].pop("losses")))
    tables = tuple(
        spark.read.parquet(f"{path}/grams_{n + 1}") for n in range(len(discounts))
    )
    smoothing = SmoothingParams(**metadata["smoothing"], losses=discounts)
    vocabulary_table = spark.read.parquet(f"{path}/vocabulary")
    model = KatzModel(tables, ShardLayout(codec, metadata["gram_shards"]), smoothing)
    return model, Vocabulary(vocabulary_table, metadata["word_shards"], codec)


def _compute_backoff_weights(
    counts: np.ndarray, freed: np.ndarray, covered: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's total count and backoff weight.

    `freed` is the count mass discounted from the context's observed continuations, and `covered` is
    the lower-order probability mass of those words. If nothing was discounted, the total is
    incremented by one so that no word has zero probability.
    """
    pseudocount = np.equal(freed, 0)
    totals = counts + pseudocount
    return totals, (freed + pseudocount) / totals / np.maximum(
        1 - covered, np.finfo(float).eps
    )


def _extract_ngrams(chunk: Cells, codec: IdCodec, length: int) -> np.ndarray:
    """Return the n-gram ending at each token.

    Each document is preceded by one `END` token; earlier positions are padded with `UNKNOWN`.
    """
    tokens = codec.unpack(chunk, "tokens")
    positions = arrays.segment_positions(
        chunk["documents"][0].values.field("n_tokens").to_numpy()
    )
    lagged_tokens = (
        np.where(positions + 1 >= lag, np.roll(tokens, lag), UNKNOWN)
        for lag in range(1, length)
    )
    return np.column_stack([tokens, *lagged_tokens][::-1])


def _build_count_table(
    corpus: DataFrame, layout: ShardLayout, length: int
) -> DataFrame:
    def get_training_ngrams(chunk: Cells) -> tuple[np.ndarray, np.ndarray]:
        documents = chunk["documents"][0].values
        held_out = np.repeat(documents.field("held_out"), documents.field("n_tokens"))
        copies = np.repeat(documents.field("copies"), documents.field("n_tokens"))
        ngrams = _extract_ngrams(chunk, layout.codec, length)
        is_counted = reduce(np.logical_and, ngrams.T != UNKNOWN, ~held_out)
        return ngrams.compress(is_counted, axis=0), copies[is_counted]

    return ngram_tables.count_ngrams(
        corpus, get_training_ngrams, layout, MAX_DISCOUNTED_COUNT + 1
    )


def _estimate_smoothing(tables: Sequence[DataFrame]) -> SmoothingParams:
    count_of_counts_cols = [
        col("n_rare")[count] for count in range(MAX_DISCOUNTED_COUNT + 2)
    ]
    sum_exprs = [
        zeroifnull(F.sum(column))
        for column in ("n_counted", "n_distinct", *count_of_counts_cols)
    ]
    summaries = [table.agg(*sum_exprs).first() for table in tables]
    discounts = tuple(
        compute_good_turing_discounts(summary[2:]) for summary in summaries
    )
    train_tokens, n_words, *count_of_counts = summaries[0]
    return SmoothingParams(
        train_tokens,
        n_words,
        discounts[0] @ count_of_counts[: len(discounts[0])],
        discounts,
    )
