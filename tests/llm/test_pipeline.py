from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text
from wattledger.llm import queries
from wattledger.llm.__main__ import main
from wattledger.llm.storage import checkpoint_to_parquet

BENCHMARK_ITEM = generate_text("item", 30)
FOOTER_TEMPLATE = "This footer was made up in the year {} for a test"
SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int64()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string()},
}


def write_input_tables(path, **tables):
    for name, fields in SCHEMAS.items():
        rows = [dict(zip(fields, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(fields)), path / f"{name}.parquet"
        )
    return str(path)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input DataFrame followed by the output of each pipeline stage."""
    clean_rows = [
        (n, f"{generate_text(n, 80 + n, 20)}\n{FOOTER_TEMPLATE.format(n)}")
        for n in range(60)
    ]
    low_quality_rows = [
        (n, generate_text(n, n).replace(" ", "### ")) for n in range(60, 90)
    ]
    injected_rows = [
        (100, generate_text("rewrapped", 150, 20)),
        (101, generate_text("rewrapped", 150, 25)),
        (102, f"{generate_text(102, 90, 20)} {BENCHMARK_ITEM}"),
    ]
    labels = [(n, int(n < 60)) for n in range(0, 90, 2)] + [
        (n, 1) for n, _ in make_edge_case_rows()
    ]
    input_dir = write_input_tables(
        tmp_path_factory.mktemp("corpus"),
        labels=labels,
        benchmark=[(1, BENCHMARK_ITEM)],
    )
    documents_df = create_documents_df(
        spark, [*clean_rows, *low_quality_rows, *injected_rows, *make_edge_case_rows()]
    )
    results = [documents_df.selectExpr("*", "bigint(length(text)) AS n_chars")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(checkpoint_to_parquet(stage(spark, results[-1], input_dir)))
    return results


def test_each_stage_drops_expected_documents(stages):
    ids = [{row.doc_id for row in df.collect()} & set(range(200)) for df in stages]
    dropped = [before - after for before, after in zip(ids, ids[1:])]
    assert dropped == [set(range(60, 90)), set(), {101}, {102}, set()]


def test_stages_before_packing_preserve_schema_and_update_n_chars(stages):
    for df in stages[:-1]:
        assert df.dtypes == stages[0].dtypes
        assert df.where("NOT (n_chars <=> length(text) AND kept = 'kept')").isEmpty()
    assert [
        row.doc_id for row in stages[-2].where("text LIKE '%footer%'").collect()
    ] == [0]


def test_deduplicates_identical_rows_and_blank_texts(stages):
    before_df, after_df = stages[2], stages[3]
    for condition in ("doc_id = 1007", r"NOT coalesce(text, '') RLIKE '\\S'"):
        assert before_df.where(condition).count() > 1
        assert after_df.where(condition).count() == 1


def test_empty_tables_return_empty_results(spark, tmp_path):
    input_dir = write_input_tables(tmp_path)
    all_queries = [corpus_pipeline.run, *queries.QUERIES]
    with ThreadPoolExecutor(4) as pool:
        results = list(
            pool.map(lambda query: query(spark, input_dir).collect(), all_queries)
        )
    assert results == [[]] * len(all_queries)


def test_cli_runs_query(spark, tmp_path):
    output_path = str(tmp_path / "verdicts")
    main(
        [
            "quality_verdicts",
            write_input_tables(tmp_path, documents=[(1, generate_text(1, 60))]),
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).select("doc_id", "kept").collect() == [
        (1, True)
    ]
