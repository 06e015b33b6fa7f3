"""Tests for reading input tables and writing stored tables safely."""

import uuid
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, input_file_name, lit

from tests.tables import at, facility, create_df, on, reading, collect_sorted_tuples
from wattledger import Namespace, Portfolio
from wattledger.session import run_concurrently
from wattledger.sources import merges
from wattledger.sources.namespace import scratch_namespace
from wattledger.sources.readers import read_stream, read_table
from wattledger.sources.workspace import materialize, get_shared_folder, short_lived

JANUARY = on("2025-01-01")
FEBRUARY = on("2025-02-01")


@pytest.fixture
def rows(spark):
    def build_df(*values):
        values_sql = ", ".join(
            f"(DATE '{month}', '{site}', {n}L)" for month, site, n in values
        )
        return spark.sql(f"SELECT * FROM VALUES {values_sql} AS given (month, site, n)")

    return build_df


def monthly(namespace):
    return namespace.table("monthly", col("month"))


def list_part_files(folder):
    return set(Path(urlparse(str(folder)).path).rglob("part-*"))


@pytest.mark.parametrize("read", [read_table, read_stream])
def test_missing_column_raises(spark, tmp_path, read):
    readings = create_df(spark, "energy_readings", [reading("2025-01-01")])
    readings.drop("gas_kwh").write.parquet(str(tmp_path / "energy_readings.parquet"))
    with pytest.raises(ValueError, match="energy_readings lacks the columns: gas_kwh"):
        read(spark, str(tmp_path), "energy_readings")


def test_casts_columns_and_treats_naive_timestamps_as_utc(spark):
    raw_df = spark.sql(
        "SELECT 1 AS meter_id, 7 AS facility_id, 2 AS gas_kwh, 1.5 AS electricity_kwh, 0 AS extra, "
        "NULL AS source, TIMESTAMP_NTZ '2025-03-09 02:00:00' AS reading_ts"
    )
    assert collect_sorted_tuples(Portfolio.of(energy_readings=raw_df).readings) == [
        (at("2025-03-09 02:00"), "7", 1.5, 2.0, None, "1")
    ]


def test_reads_namespace_by_name_or_location(spark, namespace):
    namespace.table("facilities").overwrite(
        create_df(spark, "facilities", [facility("A")])
    )
    for source in (namespace.name, str(namespace.location)):
        assert collect_sorted_tuples(read_table(spark, source, "facilities")) == [
            facility("A")
        ]


def test_discovers_unregistered_tables_at_namespace_location(spark, tmp_path, rows):
    def create_namespace():
        return Namespace(spark, f"n{uuid.uuid4().hex}", str(tmp_path / "it's here"))

    monthly(create_namespace()).append(rows((JANUARY, "A", 1)))
    assert collect_sorted_tuples(monthly(create_namespace()).read()) == [
        (JANUARY, "A", 1)
    ]


def test_rejects_invalid_namespace_name(spark):
    with pytest.raises(ValueError, match="Not a valid namespace"):
        Namespace(spark, "a; DROP b")


def test_table_at_other_location_rejects_append_but_allows_overwrite(namespace, rows):
    rows((JANUARY, "A", 1)).write.saveAsTable(f"{namespace.name}.monthly")
    with pytest.raises(ValueError, match="is not stored in"):
        monthly(namespace).append(rows((JANUARY, "B", 2)))
    monthly(namespace).overwrite(rows((JANUARY, "B", 2)))
    assert collect_sorted_tuples(namespace.read("monthly")) == [(JANUARY, "B", 2)]


def test_scratch_namespace_is_cleaned_up_on_exit(spark, rows):
    with scratch_namespace(spark) as namespace:
        monthly(namespace).append(rows((JANUARY, "A", 1)))
    assert (
        not spark.catalog.databaseExists(namespace.name)
        and not namespace.location.exists()
    )


def test_overwrite_replaces_schema_and_all_partitions(namespace, rows, configure):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    monthly(namespace).append(rows((JANUARY, "A", 1)))
    monthly(namespace).overwrite(rows((FEBRUARY, "B", 2)).drop("n"))
    assert collect_sorted_tuples(monthly(namespace).read()) == [(FEBRUARY, "B")]


def test_writes_partitioned_input_to_unpartitioned_table(namespace, rows):
    partitioned_df = rows((JANUARY, "A", 1)).withColumn("partition_date", col("month"))
    namespace.table("flat").overwrite(partitioned_df)
    assert collect_sorted_tuples(namespace.read("flat")) == [(JANUARY, "A", 1)]


def test_compacted_files_have_disjoint_key_ranges(spark, namespace, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    table = monthly(namespace)
    table.append(
        spark.range(800).selectExpr(f"DATE '{JANUARY}' AS month", "hash(id) AS key")
    )
    table.compact([JANUARY], ["key"])
    keys_df = table.read().select(input_file_name().alias("file"), "key")
    file_stats = collect_sorted_tuples(
        keys_df.groupBy("file").agg(F.min("key"), F.max("key"), count("*")).drop("file")
    )
    assert len(file_stats) > 1 and sum(n_rows for _, _, n_rows in file_stats) == 800
    assert all(previous[1] < current[0] for previous, current in pairwise(file_stats))


def test_upsert_keeps_latest_version_and_preserves_other_partitions(namespace, rows):
    table = monthly(namespace)
    table.append(rows((JANUARY, "A", 1), (FEBRUARY, "A", 5), (FEBRUARY, "B", 5)))
    january_files = list_part_files(table.folder / f"partition_date={JANUARY}")
    merges.upsert(
        table, rows((FEBRUARY, "A", 4), (FEBRUARY, "B", 6)), ["month", "site"], ["n"]
    )
    assert collect_sorted_tuples(table.read()) == [
        (JANUARY, "A", 1),
        (FEBRUARY, "A", 5),
        (FEBRUARY, "B", 6),
    ]
    assert january_files and january_files <= list_part_files(table.folder)
    assert not list_part_files(table.staging)


def test_upsert_of_new_duplicate_and_stale_rows_rewrites_no_files(namespace, rows):
    table = monthly(namespace)
    table.append(rows((JANUARY, "A", 5), (JANUARY, "B", 5)))
    files_before = list_part_files(table.folder)
    batch_df = rows((JANUARY, "A", 4), (JANUARY, "B", 5), (JANUARY, "C", 1))
    merges.upsert(table, batch_df, ["month", "site"], ["n"])
    assert collect_sorted_tuples(table.read(), "site", "n") == [
        ("A", 5),
        ("B", 5),
        ("C", 1),
    ]
    assert files_before < list_part_files(table.folder)


def test_namespace_keeps_original_partition_granularity(spark, namespace, rows):
    with scratch_namespace(spark, daily=True) as daily_namespace:
        period = Namespace(spark, daily_namespace.name).period_of(lit(on("2025-01-31")))
        assert collect_sorted_tuples(spark.range(1).select(period)) == [
            (on("2025-01-31"),)
        ]
    monthly(namespace).append(rows((JANUARY, "A", 1)))
    with pytest.raises(ValueError, match="partitioned by month"):
        Namespace(spark, namespace.name, daily=True)


def test_rewrite_interrupted_after_deleting_old_files_is_recovered_once(
    namespace, rows, stopping
):
    table = monthly(namespace)
    table.append(rows((JANUARY, "A", 1)))
    with stopping("monthly"):
        table.rewrite(table.read().withColumn("n", col("n") + 1))
    for file in list_part_files(table.folder):
        file.unlink()

    monthly(namespace).append(rows((JANUARY, "B", 7)))
    assert collect_sorted_tuples(monthly(namespace).read()) == [
        (JANUARY, "A", 2),
        (JANUARY, "B", 7),
    ]


def test_accumulate_totals_is_idempotent_on_replay(namespace, rows):
    table = monthly(namespace)
    batches = [[("A", 1)], [("A", 10), ("B", 20)]]
    for batch_id in (0, 0, 1, 1):
        totals = rows(*((JANUARY, *total) for total in batches[batch_id]))
        merges.accumulate_totals(table, totals, ["month", "site"], batch_id)
    assert collect_sorted_tuples(table.read(), "site", "n") == [("A", 11), ("B", 20)]


def test_record_first_seen_deduplicates_keys_and_is_idempotent_on_replay(
    namespace, rows
):
    table = monthly(namespace)
    row_a = (JANUARY, "A", 1)
    row_b = (JANUARY, "B", 1)
    assert collect_sorted_tuples(
        merges.record_first_seen(table, rows(row_a, row_a), ["site"], 0)
    ) == [row_a]
    for _ in range(2):
        assert collect_sorted_tuples(
            merges.record_first_seen(table, rows(row_a, row_b), ["site"], 1)
        ) == [row_b]


def test_materialize_uses_shared_folder_and_cleans_up_short_lived_results(spark):
    retained_df = materialize(spark.range(3))
    with short_lived():
        temp_files = materialize(spark.range(3)).inputFiles()
    assert all(urlparse(get_shared_folder(spark)).path in file for file in temp_files)
    assert temp_files and not any(
        Path(urlparse(file).path).exists() for file in temp_files
    )
    assert retained_df.count() == 3


def test_concurrent_steps_inherit_job_group_and_cleanup_scope(spark):
    sc = spark.sparkContext

    def step():
        return sc.getLocalProperty("group"), materialize(spark.range(3)).inputFiles()

    sc.setLocalProperty("group", "reports")
    with short_lived():
        results = run_concurrently(spark, step, step)
    sc.setLocalProperty("group", None)
    for group, files in results:
        assert group == "reports"
        assert files and not any(Path(urlparse(file).path).exists() for file in files)


def test_failed_step_raises_after_other_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]


def test_cluster_requires_shared_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_rejects_default_warehouse_on_cluster():
    cluster_session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": f"file:{Path.cwd()}/spark-warehouse"},
        sparkContext=SimpleNamespace(master="yarn"),
        catalog=SimpleNamespace(databaseExists=lambda _: False),
    )
    with pytest.raises(ValueError, match="shared location"):
        Namespace(cluster_session, "energy")
