import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    assert_rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)
from wattledger.llm import queries
from wattledger.llm.quality_classifier import (
    FourierFeatures,
    classify_quality,
    extract_statistics,
    fit_quality_model,
)

LABELS_SCHEMA = "doc_id long, quality int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def generate_mixed_quality_text(n):
    text = generate_text(n, 60 + n, 15)
    return text if n % 3 else text.replace(" ", "$$$ ")


def test_inner_products_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3)) * [1, 10, 100]
    features = FourierFeatures.draw(
        np.zeros(3), np.array([1, 10, 100]), 20_000, 2, seed=0
    )
    feature_matrix = features.design(points)[:, :-1]
    squared_distances = (((points[:, None] - points) / [1, 10, 100]) ** 2).sum(axis=2)
    assert feature_matrix @ feature_matrix.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.03
    )


def test_distributed_fit_matches_in_memory_ridge_regression(spark):
    statistics_df = extract_statistics(
        create_documents_df(
            spark,
            [(n, generate_mixed_quality_text(n)) for n in range(90)],
            partitions=5,
        )
    )
    labels = [(n, int(n % 3 > 0) ^ (n % 10 == 0)) for n in range(90)]
    model = fit_quality_model(
        statistics_df, spark.createDataFrame(labels, LABELS_SCHEMA), ridge=0.5
    )
    statistics = np.array(
        [row.statistics for row in statistics_df.orderBy("doc_id").collect()]
    )
    design = model.features.design(statistics)
    gram = design.T @ design + 0.5 * np.eye(design.shape[1])
    expected = np.linalg.solve(gram, design.T @ [label for _, label in labels])
    assert model.weights == pytest.approx(expected, abs=1e-8)
    assert (np.diff(model.corners) > 0).all() and (
        np.diff(model.probabilities) >= 0
    ).all()


def test_scores_every_row_despite_edge_cases_and_invalid_labels(spark):
    rows = [
        *((n, generate_mixed_quality_text(n)) for n in range(120)),
        *make_edge_case_rows(),
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(90)] + [
        (1, 1),
        (2, None),
        (4, 7),
        (None, 0),
    ]
    scored_rows = classify_quality(
        create_documents_df(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    ).collect()
    rows_by_id = {row.doc_id: row for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert all(rows_by_id[n].kept == (n % 3 > 0) for n in range(90, 120))
    assert rows_by_id[1000].score == pytest.approx(rows_by_id[1001].score)
    assert rows_by_id[1007].score == pytest.approx(rows_by_id[1008].score)


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.5), ([(1, 1)], 1), ([(1, 0), (2, 0)], 0)]
)
def test_empty_or_single_class_labels_give_constant_score(spark, marks, score):
    documents_df = create_documents_df(spark, [(1, "a"), (2, "b c")])
    scored_df = classify_quality(
        documents_df, spark.createDataFrame(marks, LABELS_SCHEMA)
    )
    assert_rows(scored_df, ["score"], [(score,)] * 2)


def test_predicts_held_out_labels_without_leakage(spark, sample_folder, tmp_path):
    labels = dict(read_stored_rows(sample_folder, "labels", ["doc_id", "quality"]))
    flipped_labels = [
        quality ^ is_held_out(doc_id) for doc_id, quality in labels.items()
    ]
    table = pa.table({"doc_id": list(labels), "quality": flipped_labels})
    pq.write_table(table, tmp_path / "labels.parquet")
    shutil.copyfile(
        f"{sample_folder}/documents.parquet", tmp_path / "documents.parquet"
    )

    scored_rows, flipped_rows = (
        queries.quality_scores(spark, input_dir).orderBy("doc_id").collect()
        for input_dir in (sample_folder, tmp_path)
    )
    assert [row.score for row in flipped_rows] == pytest.approx(
        [row.score for row in scored_rows], abs=1e-6
    )
    assert all(row.held_out == is_held_out(row.doc_id) for row in scored_rows)
    assert all(row.predicted == (row.score >= 0.3) for row in scored_rows)
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in labels
    ]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.97
    )
