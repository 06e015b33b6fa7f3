"""Quality classifier using kernel ridge regression on document statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which reduces
training to fixed-size normal equations. Each partition computes partial sums over its labelled
documents, so all labels are used without collecting them to the driver. Isotonic regression then
maps ridge scores to probabilities. It is fitted on out-of-fold scores, because in-sample scores
are overconfident.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    pmod,
    stddev_pop,
)

from wattledger.llm.documents import KEY, KEY_SCHEMA, doc_id
from wattledger.llm.kernels import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    take_columns,
)
from wattledger.llm.storage import checkpoint_to_parquet
from wattledger.llm.text_statistics import text_statistics

KEEP_THRESHOLD = 0.3
N_FOLDS = 5

# (numerator, denominator) pairs. The two length features are unbounded, so they are log-scaled.
_RATIO_FEATURES = (
    ("n_distinct_words", "n_words"),
    ("n_stop_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_capitals", "word_chars"),
    ("n_non_letters", "word_chars"),
    ("n_symbols", "word_chars"),
    ("n_dup_lines", "n_lines"),
)
_LENGTH_FEATURES = (("word_chars", "n_words"), ("n_words", "n_lines"))
_N_STATISTICS = len(_RATIO_FEATURES) + len(_LENGTH_FEATURES) + 1


@dataclass(frozen=True)
class FourierFeatures:
    """Feature map whose inner products approximate a Gaussian kernel on standardised statistics."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls,
        mean: np.ndarray,
        std: np.ndarray,
        n_features: int,
        bandwidth: float,
        seed: int,
    ) -> "FourierFeatures":
        """Sample a feature map. `bandwidth` is the kernel's standard deviation in `std` units."""
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(size=(len(mean), n_features)) / (
            bandwidth * std[:, None]
        )
        return cls(mean, frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def design(self, statistics: np.ndarray) -> np.ndarray:
        """Return the design matrix for `statistics`, with a trailing intercept column."""
        cosines = np.cos((statistics - self.centre) @ self.frequencies + self.phases)
        return np.column_stack(
            [cosines * np.sqrt(2 / len(self.phases)), np.ones(len(cosines))]
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and a calibration curve with breakpoints at the scores in `corners`."""

    features: FourierFeatures
    weights: np.ndarray
    corners: np.ndarray
    probabilities: np.ndarray

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row of `statistics`."""
        ridge_scores = self.features.design(statistics) @ self.weights
        return np.interp(ridge_scores, self.corners, self.probabilities).clip(0, 1)


def classify_quality(
    documents: DataFrame, labels: DataFrame, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Train on the binary `labels` (`doc_id`, `quality`) and score every document.

    Returns one row per input row with its key, `doc_id`, a `score` from 0 to 1, and `kept`, which
    is true if the score is at least `threshold`. The score depends only on the full text, so
    identical texts get identical scores and other columns are ignored.

    Null text is scored as an empty string. A row with a null id is scored but has no label. Labels
    that are null, not 0 or 1, or match no document are ignored, and multiple labels for a document
    are averaged. With no valid labels, every score is 0.5. Empty input returns an empty result.
    """
    stats_df = checkpoint_to_parquet(extract_statistics(documents))
    scored_df = score_quality(stats_df, fit_quality_model(stats_df, labels))
    return scored_df.withColumn("kept", col("score") >= threshold)


def extract_statistics(documents: DataFrame) -> DataFrame:
    """Return each row's key, `doc_id` and the `statistics` array used as classifier input."""

    def ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    statistics = array(
        *(ratio(*pair) for pair in _RATIO_FEATURES),
        *(log1p(ratio(*pair)) for pair in _LENGTH_FEATURES),
        log1p("n_words"),
    )
    return text_statistics(documents).select(
        *KEY, "doc_id", statistics.alias("statistics")
    )


def fit_quality_model(
    stats_df: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 4.0,
    ridge: float = 0.01,
    seed: int = 0,
) -> QualityModel:
    """Fit on the labelled rows of the `extract_statistics` output, standardising over all rows."""
    features = FourierFeatures.draw(
        *_compute_mean_and_std(stats_df), n_features, bandwidth, seed
    )
    quality = col("quality").cast("double")
    mean_labels = (
        labels.where(quality.isin(0, 1))
        .groupBy(doc_id())
        .agg(avg(quality).alias("label"))
    )
    # Assign folds by text hash so that duplicate documents cannot leak across folds.
    fold = pmod("doc_hash", lit(N_FOLDS)).alias("fold")
    train_df = checkpoint_to_parquet(
        stats_df.join(mean_labels, "doc_id").select("statistics", "label", fold)
    )

    fold_sums = _build_normal_equations(train_df, features)
    total = fold_sums.sum(axis=0)
    if not total.any():
        return QualityModel(
            features, _solve_ridge(total, ridge), np.zeros(1), np.full(1, 0.5)
        )
    cv_weights = np.stack(
        [_solve_ridge(total - held_out, ridge) for held_out in fold_sums]
    )
    calibration = _fit_calibration(train_df, features, cv_weights)
    return QualityModel(features, _solve_ridge(total, ridge), *calibration)


def score_quality(stats_df: DataFrame, model: QualityModel) -> DataFrame:
    """Return the key, `doc_id` and `score` for each row of the `extract_statistics` output."""

    def score_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield take_columns(batch, [*KEY, "doc_id"]) | {
                "score": model.probability(_column_to_matrix(batch))
            }

    return map_batches(
        stats_df, score_batches, f"{KEY_SCHEMA}, doc_id long, score double"
    )


def _compute_mean_and_std(stats_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    columns = [col("statistics")[i] for i in range(_N_STATISTICS)]
    moments = stats_df.agg(array(*map(avg, columns)), array(*map(stddev_pop, columns)))
    mean, std = np.nan_to_num(np.array(moments.first(), float))
    return mean, np.where(std > 1e-9, std, 1)


def _build_normal_equations(
    train_df: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return the augmented matrix [X'X | X'y] for each fold."""
    size = len(features.phases) + 1
    shape = (N_FOLDS, size, size + 1)
    schema = "equation long, terms array<double>"

    def compute_partial_sums(batches: Batches) -> Iterator[Columns]:
        sums = np.zeros(shape)
        for batch in batches:
            rows = np.column_stack(
                [features.design(_column_to_matrix(batch)), batch["label"].to_numpy()]
            )
            for fold in range(N_FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        equations = sums.reshape(-1, size + 1)
        nonzero_indices = np.flatnonzero(equations.any(axis=1))
        yield {"equation": nonzero_indices, "terms": list(equations[nonzero_indices])}

    def merge_partial_sums(batches: Batches) -> Iterator[Columns]:
        total = np.zeros(size + 1)
        for batch in batches:
            total += _column_to_matrix(batch, "terms").sum(axis=0)
        yield {"equation": batch["equation"][:1], "terms": [total]}

    totals_df = map_groups(
        map_batches(train_df, compute_partial_sums, schema),
        "equation",
        merge_partial_sums,
        schema,
    )
    equations = np.zeros((N_FOLDS * size, size + 1))
    for index, terms in totals_df.collect():
        equations[index] = terms
    return equations.reshape(shape)


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + ridge * np.eye(len(equations)), equations[:, -1]
    )


def _fit_calibration(
    train_df: DataFrame, features: FourierFeatures, cv_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    def score_out_of_fold(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            fold_scores = features.design(_column_to_matrix(batch)) @ cv_weights.T
            scores = fold_scores[np.arange(batch.num_rows), batch["fold"].to_numpy()]
            # Binning caps the curve at 3,001 breakpoints, regardless of the number of labels.
            yield {"features": scores.clip(-1, 2).round(3), "label": batch["label"]}

    scored_df = map_batches(
        train_df, score_out_of_fold, "features double, label double"
    )
    binned_df = scored_df.groupBy("features").agg(
        avg("label").alias("label"), count("*").alias("n")
    )
    calibrator = IsotonicRegression(weightCol="n").fit(binned_df)
    return calibrator.boundaries.toArray(), calibrator.predictions.toArray()


def _column_to_matrix(batch: pa.RecordBatch, name: str = "statistics") -> np.ndarray:
    return batch[name].flatten().to_numpy().reshape(batch.num_rows, -1)
