from collections import Counter

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from wattledger.llm.skew import batch_duplicate_rows, salted_join


@pytest.fixture
def sides(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(30_000).withColumn("key", expr("if(id % 3 = 0, 0, id)"))
    return skewed_df, spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(sides, how):
    skewed_df, lookup_df = sides
    salted_df = salted_join(skewed_df, lookup_df, ["key"], ["id"], how)
    assert sorted(salted_df.collect()) == sorted(
        skewed_df.join(lookup_df, "key", how).collect()
    )


def test_salted_join_spreads_hot_key_across_partitions_without_aqe(sides):
    joined_df = salted_join(*sides, ["key"], ["id"], "left")
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / len(partition_sizes)


def test_splits_duplicate_rows_into_batches_with_distinct_hashes(spark):
    # The last two rows have a hash collision because nulls do not affect the hash.
    rows = [*[(None, None)] * 25, *[(1, 1)] * 10, (2, 2), (3, None), (None, 3)]
    batches = batch_duplicate_rows(
        spark.createDataFrame(rows, "a long, b long"), lot_rows=10
    ).collect()
    assert Counter((batch.a, batch.b, batch.copies) for batch in batches) == {
        (None, None, 10): 2,
        (None, None, 5): 1,
        (1, 1, 10): 1,
        (2, 2, 1): 1,
        (3, None, 1): 1,
        (None, 3, 1): 1,
    }
    assert len({batch.lot_hash for batch in batches if batch[:2] == (None, None)}) == 3
