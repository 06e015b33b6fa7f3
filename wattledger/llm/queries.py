"""Queries that run each operator with production settings on the full tables in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    sha2,
    size,
    split,
    transform,
)

from wattledger.llm import documents as docs
from wattledger.llm.decontamination import (
    build_contamination_report,
    find_benchmark_items,
)
from wattledger.llm.documents import KEY
from wattledger.llm.language_model import score_with_katz
from wattledger.llm.line_dedup import remove_repeated_lines
from wattledger.llm.packing import plan_packing
from wattledger.llm.personal_data import PII_KINDS, find_personal_data
from wattledger.llm.quality_classifier import classify_quality
from wattledger.llm.quality_rules import apply_quality_rules
from wattledger.llm.simhash import simhash_groups
from wattledger.llm.substring_dedup import remove_repeated_passages
from wattledger.llm.tokenizer import Tokenizer
from wattledger.llm.url_filters import ALLOW, BLOCK, filter_urls, label_by_host_words

URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read `<folder>/<table>.parquet`."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and rule results. `base_failed` flags short or repetitive text."""
    results_df = apply_quality_rules(read(spark, folder, "documents"))
    return results_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("broken_rules", lit(["length", "repetition"])).alias(
            "base_failed"
        ),
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages and return word counts and a digest of each document's kept words."""
    deduped_df = remove_repeated_passages(read(spark, folder, "documents"))
    digest = sha2(concat_ws(" ", docs.words(col("text"))), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII `spans`, plus counts and a digest of the unobfuscated ones."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(plain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    plain_spans = F.filter("spans", lambda span: ~span["disguised"])
    return find_personal_data(read(spark, folder, "documents")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(plain_spans)).cast("long").alias("n_disguised"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines and report each document's original and removed non-blank line counts."""
    lines = split(docs.text_or_empty(), "\n")
    n_lines = size(
        F.filter(lines, lambda line: line.rlike(docs.NON_WHITESPACE_PATTERN))
    ).cast("long")
    documents = read(spark, folder, "documents").select(
        "doc_id", "text", n_lines.alias("n_lines")
    )
    return remove_repeated_lines(documents).withColumn(
        "n_removed", col("n_lines") - n_lines
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on six of seven folds."""
    scored_df = score_with_katz(
        read(spark, folder, "documents"), held_out=docs.fold(7) == 2
    )
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        col("add_one_score").alias("base_score"),
        "score",
        "perplexity",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify pages by `URL_RULES`, falling back to trees trained on hosts with spam keywords."""
    pages = read(spark, folder, "pages")
    results_df = filter_urls(pages, label_by_host_words(pages), URL_RULES)
    return results_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document segment."""
    return plan_packing(read(spark, folder, "documents"), Tokenizer.load()).drop(*KEY)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its group."""
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return simhash_groups(read(spark, folder, "documents")).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains benchmark items, and which item it overlaps most."""
    documents = read(spark, folder, "documents")
    matches = find_benchmark_items(documents, read(spark, folder, "benchmark"))
    return build_contamination_report(documents, matches)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out one fifth of the labels from training."""
    held_out = coalesce(docs.fold(5) == 0, lit(False))
    labels = read(spark, folder, "labels").where(~held_out)
    return classify_quality(read(spark, folder, "documents"), labels).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        col("kept").cast("int").alias("predicted"),
    )


QUERIES = (
    quality_verdicts,
    repeated_passages,
    personal_data_spans,
    deduplicated_lines,
    language_model_scores,
    url_verdicts,
    packed_sequences,
    near_duplicate_groups,
    benchmark_contamination,
    quality_scores,
)
