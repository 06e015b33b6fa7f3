"""URL filtering with explicit allow/block rules, falling back to gradient-boosted trees.

The trees are trained with Spark ML on a bounded sample of labelled URLs and then compiled into CASE
expressions, so parsing, feature extraction and scoring use only built-in SQL functions.
"""

import math
import operator
import re
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    expr,
    greatest,
    isnull,
    length,
    lit,
    log,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from wattledger.llm.skew import salted_join
from wattledger.llm.storage import checkpoint_to_parquet

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, pharmaceuticals, pornography, advertising or link spam.
SPAM_WORDS = (
    "casino poker bets betting lottery pills viagra adult porn xxx escort ads adserver spam warez"
).split()


def filter_urls(
    pages: DataFrame,
    labelled: DataFrame,
    rules: Mapping[str, str] | None = None,
    max_examples: int = 50_000,
    n_trees: int = 15,
    max_depth: int = 4,
) -> DataFrame:
    """Classify each page's `url` with a model trained on `labelled` (`url`, boolean `blocked`).

    Returns one row per input row with `page_id`, `url`, `host`, `path`, the matching `rule` (or
    null), the model's `block_probability` and the `verdict`. A matching rule sets the verdict;
    otherwise it is "block" when the probability exceeds 0.5.

    `rules` maps patterns such as "example.com/en/" to "allow" or "block". A rule matches its host
    and all subdomains by path prefix. The longest rule takes precedence, with ties broken by the
    longer host. The model is trained on at most `max_examples` distinct labelled URLs, sampled by
    hash; suffix statistics are computed over all pages and all labels.

    A URL that is null or lacks "://" gets an empty host and path and is still classified. URLs are
    never truncated. Null labels are ignored, and a URL with conflicting labels counts as blocked.
    With single-class labels the model always predicts that class, and with no labels it predicts
    "allow". Duplicate rows get identical results, extra columns are ignored, and empty input gives
    an empty result.
    """
    urls = _parse_urls(pages, "page_id")
    by_url = labelled.where(col("blocked").isNotNull()).groupBy("url")
    examples = _parse_urls(
        by_url.agg(F.max("blocked").cast("double").alias("label")), "label"
    )
    suffix_stats = checkpoint_to_parquet(_suffix_statistics(urls, examples))

    def add_features(df: DataFrame, *salt_cols: str) -> DataFrame:
        with_stats = salted_join(
            df, suffix_stats, ["suffix"], salt_cols, may_broadcast=True
        )
        return with_stats.withColumns(_lexical_features())

    sample = checkpoint_to_parquet(
        examples.orderBy(xxhash64("url"), "url").limit(max_examples)
    )
    feature_cols = [*_lexical_features(), "suffix_pages", "suffix_block_rate"]
    probability = _fit_classifier(
        checkpoint_to_parquet(add_features(sample, "url")),
        feature_cols,
        n_trees,
        max_depth,
    )

    rule = _best_matching_rule(rules or {})
    prediction = when(col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    return (
        add_features(urls, "page_id", "url")
        .select(
            "page_id", "url", "host", "path", probability.alias("block_probability")
        )
        .withColumns(
            {"rule": rule["name"], "verdict": coalesce(rule["verdict"], prediction)}
        )
    )


def label_by_host_words(
    pages: DataFrame, keywords: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Generate weak labels for an unlabelled crawl: `blocked` if any host word is in `keywords`."""
    blocked = arrays_overlap(split("host", "[^a-z]+"), lit(list(keywords)))
    return _parse_urls(pages).select("url", blocked.alias("blocked"))


def compile_trees(model: GBTClassificationModel, feature_cols: Sequence[str]) -> Column:
    """Compile the model into an expression over `feature_cols` for the probability of label 1."""

    def compile_node(lines: Iterator[str]) -> str:
        line = next(lines).strip()
        if line.startswith("Predict: "):
            return f"{line.removeprefix('Predict: ')}D"
        feature, threshold = re.fullmatch(
            r"If \(feature (\d+) <= (.+)\)", line
        ).groups()
        left = compile_node(lines)
        _ = next(lines)
        right = compile_node(lines)
        return f"CASE WHEN {feature_cols[int(feature)]} <= {threshold}D THEN {left} ELSE {right} END"

    trees = (
        expr(compile_node(iter(tree.toDebugString.splitlines()[1:])))
        for tree in model.trees
    )
    margin = reduce(operator.add, map(operator.mul, trees, model.treeWeights))
    return 1 / (1 + exp(-2 * margin))


def _parse_urls(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    url = coalesce(col("url").cast("string"), lit(""))
    pattern = "://([^/?#]*)([^?#]*)"
    host = translate(regexp_extract(url, pattern, 1), ascii_uppercase, ascii_lowercase)
    return df.select(
        *passthrough_cols,
        "url",
        host.alias("host"),
        regexp_extract(url, pattern, 2).alias("path"),
        regexp_extract(url, r"^[^?#]*\?([^#]*)", 1).alias("query"),
        substring_index(host, ".", -1).alias("suffix"),
    )


def _suffix_statistics(urls: DataFrame, examples: DataFrame) -> DataFrame:
    """Compute the page count and smoothed block rate for each host suffix (top-level domain)."""
    combined = urls.select("suffix").unionByName(
        examples.select("suffix", "label"), True
    )
    return combined.groupBy("suffix").agg(
        count_if(isnull("label")).alias("suffix_pages"),
        ((zeroifnull(F.sum("label")) + 5) / (count("label") + 10)).alias(
            "suffix_block_rate"
        ),
    )


def _lexical_features() -> dict[str, Column]:
    url, host, path, query = coalesce("url", lit("")), *map(
        col, ("host", "path", "query")
    )

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / greatest(length(text), lit(1))

    return {
        "url_length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "suffix_length": length("suffix"),
        "extension_length": length(regexp_extract(path, r"\.([^./]*)$", 1)),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "url_digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "url_entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "n_parameters": count_matches(query, "[^&]+"),
    }


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of the characters, in bits."""

    def add_term(acc: Column, char: Column) -> Column:
        frequency = 1 - length(replace(text, char, lit(""))) / length(text)
        return acc - frequency * log(frequency) / math.log(2)

    return aggregate(
        array_remove(array_distinct(split(text, "")), ""), lit(0.0), add_term
    )


def _fit_classifier(
    examples: DataFrame, feature_cols: Sequence[str], n_trees: int, max_depth: int
) -> Column:
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return lit(max_label or 0.0)
    # A single sorted partition makes training reproducible on any cluster. The sample is bounded.
    sorted_df = examples.coalesce(1).sortWithinPartitions("url")
    train_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(sorted_df)
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=0.3, minInstancesPerNode=2, seed=0
    )
    return compile_trees(classifier.fit(train_df), feature_cols)


def _best_matching_rule(rules: Mapping[str, str]) -> Column:
    """Return the `name` and `verdict` of the most specific matching rule, or null if none match."""
    if any("/" not in name for name in rules) or not set(rules.values()) <= {
        ALLOW,
        BLOCK,
    }:
        raise ValueError("A rule maps 'host/path' to 'allow' or 'block'")

    def match_rule(name: str) -> Column:
        host, slash, path = name.partition("/")
        in_domain = concat(lit("."), "host").endswith(f".{host.lower()}")
        rule = struct(lit(name).alias("name"), lit(rules[name]).alias("verdict"))
        return when(in_domain & col("path").startswith(slash + path), rule)

    by_priority = sorted(
        rules, key=lambda name: (len(name), name.index("/")), reverse=True
    )
    no_rule = lit(None).cast("struct<name: string, verdict: string>")
    return coalesce(*map(match_rule, by_priority), no_rule)
