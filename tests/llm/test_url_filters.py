"""Tests for URL filtering. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import col

from tests.llm.corpora import assert_rows
from wattledger.llm import queries
from wattledger.llm.url_filters import compile_trees, filter_urls

LABELS_SCHEMA = "url string, blocked boolean"


def create_pages_df(spark, urls):
    rows = [(page_id, url, "extra", "extra") for page_id, url in urls]
    return spark.createDataFrame(
        rows, "page_id long, url string, host string, verdict string"
    )


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    cases = [
        (
            "https://WWW.Example.com/en/a?b#c",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        ("http://example.com/en/a", "example.com", "/en/a", "example.com/en/"),
        ("http://myexample.com/en/a", "myexample.com", "/en/a", "com/"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/"),
        ("http://example.com?next=/en/", "example.com", "", None),
        ("http://example.com:80/", "example.com:80", "/", None),
        ("://É.net/fr/a\nb://c.com/", "É.net", "/fr/a\nb://c.com/", "net/fr/"),
        (f"x://net/es/{'a' * 100_000}", "net", f"/es/{'a' * 100_000}", "net/es/"),
        ("example.com/en/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
        (None, "", "", None),
    ]
    pages_df = create_pages_df(spark, [(None, case[0]) for case in cases])
    labels_df = spark.createDataFrame([("a://b", None)], LABELS_SCHEMA)
    expected = [(*case, queries.URL_RULES.get(case[-1], "allow")) for case in cases]
    result_df = filter_urls(pages_df, labels_df, queries.URL_RULES)
    assert_rows(result_df, ["url", "host", "path", "rule", "verdict"], expected)


def test_single_class_labels_give_constant_prediction(spark):
    labels_df = spark.createDataFrame(
        [("a://b", True), ("a://b", False), (None, True)], LABELS_SCHEMA
    )
    assert (
        filter_urls(create_pages_df(spark, [(1, "a://c")]), labels_df).first().verdict
        == "block"
    )


def test_model_trained_on_capped_sample_classifies_unseen_urls(spark):
    rng = random.Random(1)

    def generate_url(is_spam):
        alphabet = (
            "abcxyz0123456789-" if is_spam and rng.random() < 0.6 else "aeioulmnrst"
        )
        host = "".join(rng.choices(alphabet, k=rng.randint(5, 14)))
        tld = rng.choice(["top", "biz", "com"] if is_spam else ["com", "com", "org"])
        query = "&".join(f"p{n}=a" for n in range(rng.randint(0, 6 if is_spam else 1)))
        return f"https://{host}.{tld}{'/page' * rng.randint(1, 3)}?{query}"

    labels_df = spark.createDataFrame(
        [(generate_url(n % 2), bool(n % 2)) for n in range(3000)], LABELS_SCHEMA
    )
    pages_df = create_pages_df(spark, [(n, generate_url(n % 2)) for n in range(1000)])
    classified_df = filter_urls(pages_df, labels_df, max_examples=1000)
    assert classified_df.where("(verdict = 'block') = (page_id % 2 = 1)").count() > 950


def test_compiled_trees_match_model_probabilities(spark):
    training_df = spark.range(300).selectExpr(
        "id % 17 AS a", "sin(id) / 1e5 AS b", "id % 2 AS label"
    )
    features_df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        training_df
    )
    model = GBTClassifier(maxIter=3, maxDepth=3).fit(features_df)
    comparison_df = model.transform(features_df).select(
        "probability", compile_trees(model, ["a", "b"])
    )
    assert all(
        model_probs[1] == pytest.approx(compiled_prob)
        for model_probs, compiled_prob in comparison_df.collect()
    )


def test_blocks_spam_hosts_in_sample_data_without_python_udfs(
    spark, sample_folder, capsys
):
    classified_df = queries.url_verdicts(spark, sample_folder)
    classified_df.explain()
    assert not re.search("Python|Arrow|Pandas|UDF", capsys.readouterr().out)
    is_spam = col("host").rlike("casino|bets|pills|spam|adult|ads")
    predictions_df = (
        classified_df.where("rule IS NULL").select(is_spam, "verdict").distinct()
    )
    assert_rows(predictions_df, ["*"], [(True, "block"), (False, "allow")])
