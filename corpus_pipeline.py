"""Turn raw documents into a packing plan for training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py SOURCE OUTPUT

SOURCE is a directory with `documents.parquet`, `labels.parquet` and `benchmark.parquet`. Each
stage processes the full output of the previous one, and all but the last preserve their input
columns, regardless of column names. Null ids sort last, and empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from wattledger import build_session
from wattledger.llm.decontamination import find_benchmark_items
from wattledger.llm.documents import KEY, without
from wattledger.llm.line_dedup import remove_repeated_lines
from wattledger.llm.packing import plan_packing
from wattledger.llm.quality_classifier import classify_quality
from wattledger.llm.queries import read
from wattledger.llm.simhash import simhash_groups
from wattledger.llm.storage import checkpoint_to_parquet, checkpoint_step_result
from wattledger.llm.tokenizer import Tokenizer


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects.

    Null and empty texts are scored like any other. Without usable labels nothing is dropped.
    """
    scored_df = classify_quality(docs, read(spark, sf_dir, "labels"))
    return without(
        docs, checkpoint_to_parquet(scored_df.where(~col("kept")).select(KEY))
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus and recompute `n_chars` if the column exists.

    No rows are dropped, so a duplicate document ends up with empty text. Null text stays null.
    """
    deduplicated_df = remove_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates.

    All texts with no words form a single group. Exact duplicate rows are also reduced to one.
    """
    groups_df = simhash_groups(docs, shingle_words=3, max_distance=2)
    return without(
        docs,
        checkpoint_to_parquet(groups_df.where(~col("is_first")).select(KEY)),
        once=True,
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that contains a benchmark item. Null and empty texts never match."""
    matches_df = find_benchmark_items(docs, read(spark, sf_dir, "benchmark"))
    return without(docs, checkpoint_to_parquet(matches_df.select(KEY)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a training sequence. A null or empty text is one token."""
    return plan_packing(docs, Tokenizer.load()).drop(*KEY)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each result to Parquet."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_step_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="the folder of input tables")
    parser.add_argument("output", help="a new folder for the packing plan")
    arguments = parser.parse_args()
    run(build_session(), arguments.source).write.parquet(arguments.output)
