"""Order-dependent results must not depend on how the rows are partitioned."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, last, lit, row_number

from tests.tables import collect_sorted_tuples
from wattledger.operators.ordering import (
    forward_fill,
    with_row_number,
    with_running_totals,
)


@pytest.fixture(params=[1, 23])
def rows(spark, configure, request):
    configure(
        {
            "spark.sql.shuffle.partitions": request.param,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    return spark.range(2000).selectExpr(
        "id",
        "if(id % 2 = 0, 0, pmod(hash(id), 40)) AS grp",
        "double(pmod(hash(id, 1), 5)) AS amount",
        "if(pmod(hash(id, 2), 150) = 0, id, NULL) AS rare",
        "if(pmod(hash(id, 3), 2) = 0, string(id), NULL) AS common",
    )


def test_running_totals_match_global_window(rows):
    order_by = [desc("amount"), "id"]
    global_window = Window.orderBy(*order_by)
    actual = with_running_totals(rows, order_by, position=lit(1), so_far=col("amount"))
    expected = rows.select(
        "id", row_number().over(global_window), F.sum("amount").over(global_window)
    )
    assert collect_sorted_tuples(
        actual, "id", "position", "so_far"
    ) == collect_sorted_tuples(expected)


def test_forward_fill_crosses_partitions_but_not_groups(rows):
    order_by = ["amount", "id"]
    group_window = Window.partitionBy("grp").orderBy(*order_by)
    expected = rows.withColumns(
        {c: last(c, True).over(group_window) for c in ("rare", "common")}
    )
    assert collect_sorted_tuples(
        forward_fill(rows, "grp", order_by, ["rare", "common"])
    ) == collect_sorted_tuples(expected)


def test_row_number_handles_fewer_rows_than_partitions(rows):
    assert collect_sorted_tuples(
        with_row_number(rows.where("id < 2"), ["id"], "n"), "n"
    ) == [(1,), (2,)]
    assert (
        collect_sorted_tuples(with_row_number(rows.where("id < 0"), ["id"], "n")) == []
    )
