"""Tests for round trips and write atomicity across tables, exports and the database."""

import csv
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import DEFAULT, Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelworks import scratch
from reelworks.plans.drill import SimulatedCrash
from reelworks.schemas import MOVIE_SCHEMA
from reelworks.sources import files
from reelworks.sources.csv import read_csv, write_csv
from reelworks.sources.jdbc import Database, embedded_database_url
from reelworks.sources.snapshot import Snapshot
from reelworks.sources.tables import ensure_clustered_by_month, is_clustered_by_month
from reelworks.sources.warehouse import Warehouse
from tests.awkward import TITLES
from tests.compare import assert_rows_equal, get_physical_plan
from tests.rows import (
    DECEMBER,
    NOVEMBER,
    OCTOBER,
    list_data_files,
    make_film,
    make_table_df,
    local_path,
    make_df,
)


def inject_failure(df):
    return df.withColumn(
        "id",
        F.when(F.col("id") == 7, F.raise_error("made-up failure")).otherwise(
            F.col("id")
        ),
    )


def read_stored_ids(table):
    return table.read().select("partition_month", "id")


def test_table_replace_supports_self_overwrite_and_empty_input(spark, warehouse):
    stored_df = warehouse.replace("numbers", spark.range(5))
    assert_rows_equal(
        warehouse.replace("numbers", stored_df.where("id > 2")), [(3,), (4,)]
    )
    warehouse.replace("numbers", warehouse.read("numbers").where("id > 9"))
    assert (warehouse.read("numbers").dtypes, warehouse.read("numbers").count()) == (
        [("id", "bigint")],
        0,
    )


def test_failed_replace_preserves_existing_table(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    with pytest.raises(PySparkException, match="made-up failure"):
        warehouse.replace("numbers", inject_failure(spark.range(9)))
    assert_rows_equal(warehouse.read("numbers"), [(0,), (1,)])
    assert_rows_equal(warehouse.replace("numbers", spark.range(1)), [(0,)])


@pytest.mark.parametrize("moves_before_the_crash", range(3))
def test_table_swap_recovers_from_crash_at_any_step(
    spark, warehouse, monkeypatch, moves_before_the_crash
):
    warehouse.replace("numbers", spark.range(1))
    files.touch(spark, f"{warehouse.table('numbers').folder}/_about_the_old_rows")
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(
            files,
            "move",
            Mock(
                wraps=files.move,
                side_effect=[*[DEFAULT] * moves_before_the_crash, SimulatedCrash],
            ),
        )
        warehouse.replace("numbers", spark.range(5, 7))
    recovered_table = Warehouse(spark, warehouse.root).table("numbers")
    assert not files.exists(spark, f"{recovered_table.folder}/_about_the_old_rows")
    assert_rows_equal(recovered_table.read(), [(5,), (6,)])


def test_month_partitions_are_replaced_and_cleared_independently(spark, warehouse):
    films = warehouse.films
    films.append(
        make_table_df(
            spark,
            "movie",
            [
                make_film(1, partition_month=month)
                for month in (OCTOBER, NOVEMBER, DECEMBER)
            ],
        )
    )
    films.replace_months(make_table_df(spark, "movie", [make_film(2), make_film(2)]))
    films.clear_months([NOVEMBER])
    assert_rows_equal(
        read_stored_ids(films), [(OCTOBER, 1), (DECEMBER, 2), (DECEMBER, 2)]
    )


def test_failed_write_preserves_existing_partition(spark, warehouse):
    table = warehouse.monthly_table("ids", {"id": "bigint", "partition_month": "date"})
    df = spark.range(9).withColumn("partition_month", F.lit(DECEMBER))
    table.append(df.where("id = 1"))
    with pytest.raises(PySparkException, match="made-up failure"):
        table.replace_months(inject_failure(df))
    assert_rows_equal(read_stored_ids(table), [(DECEMBER, 1)])


@pytest.mark.parametrize("moves_before_the_crash", range(6))
def test_partition_swap_recovers_from_crash_at_any_step(
    spark, warehouse, monkeypatch, moves_before_the_crash
):
    warehouse.films.append(
        make_table_df(
            spark,
            "movie",
            [make_film(1, partition_month=month) for month in (OCTOBER, NOVEMBER)],
        )
    )
    new_df = make_table_df(
        spark,
        "movie",
        [make_film(2, partition_month=month) for month in (NOVEMBER, DECEMBER)],
    )
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(
            files,
            "move",
            Mock(
                wraps=files.move,
                side_effect=[*[DEFAULT] * moves_before_the_crash, SimulatedCrash],
            ),
        )
        warehouse.films.replace_months(new_df, clearing=[OCTOBER])
    assert_rows_equal(
        read_stored_ids(Warehouse(spark, warehouse.root).films),
        [(NOVEMBER, 2), (DECEMBER, 2)],
    )


def test_add_column_is_idempotent_and_rewrites_no_files(spark, warehouse):
    table = warehouse.monthly_table(
        "movie",
        {name: dtype for name, dtype in MOVIE_SCHEMA.items() if name != "revenue"},
    )
    table.append(make_table_df(spark, "movie", [make_film(1)]))
    files_before = list_data_files(table.location)
    assert [table.add_column("revenue", "bigint") for _ in range(2)] == [True, False]
    assert list_data_files(table.location) == files_before
    table.append(make_table_df(spark, "movie", [make_film(2)]))
    assert_rows_equal(table.read().select("id", "revenue"), [(1, None), (2, 1000)])


@pytest.mark.parametrize("name", ["plain", "the team's films, 100% é"])
def test_reopened_warehouse_discovers_existing_partitions(spark, tmp_path, name):
    original_table = Warehouse(spark, str(tmp_path / name)).films
    original_table.append(
        make_table_df(
            spark, "movie", [make_film(1), make_film(2, partition_month=OCTOBER)]
        )
    )
    assert spark.catalog.listTables() == []
    reopened_table = Warehouse(spark, str(tmp_path / name)).films
    reopened_table.clear_months([OCTOBER])
    assert_rows_equal(read_stored_ids(reopened_table), [(DECEMBER, 1)])


def test_restored_warehouse_is_readable_as_snapshot(spark, warehouse, awkward):
    warehouse.restore(Snapshot(spark, awkward))
    for table in ("movie", "genres"):
        assert_rows_equal(
            Snapshot(spark, warehouse.root).read(table),
            Snapshot(spark, awkward).read(table),
        )


def test_is_clustered_by_month_distinguishes_contiguous_from_interleaved_months(spark):
    def make_months_df(num_partitions: int, month_offset_expr: str):
        month = F.add_months(F.lit(DECEMBER), F.expr(month_offset_expr).cast("int"))
        return spark.range(10_000, numPartitions=num_partitions).select(
            month.alias("partition_month")
        )

    parallelism = spark.sparkContext.defaultParallelism
    assert is_clustered_by_month(make_months_df(parallelism, "id div 100"))
    assert not is_clustered_by_month(make_months_df(parallelism + 4, "id % 100"))


def test_write_skips_shuffle_when_tasks_have_many_rows_per_month(spark, warehouse):
    num_partitions = spark.sparkContext.defaultParallelism + 4
    month = F.add_months(F.lit(DECEMBER), F.expr("int(id % 6)")).alias(
        "partition_month"
    )
    source_df = spark.range(
        num_partitions * 6 * 2_500, numPartitions=num_partitions
    ).select("id", month)
    clustered_df = ensure_clustered_by_month(source_df)
    assert "Exchange" not in get_physical_plan(clustered_df)
    table = warehouse.monthly_table(
        "mixed", {"id": "bigint", "partition_month": "date"}
    )
    table.replace_months(clustered_df)
    assert (
        table.read().toArrow().sort_by("id").to_pydict()
        == source_df.toArrow().to_pydict()
    )


def test_only_skewed_month_is_split_across_tasks_even_with_identical_rows(
    spark, as_if_large
):
    month = F.add_months(F.lit(DECEMBER), F.expr("int(if(id % 2 = 0, 0, id % 200))"))
    clustered_df = ensure_clustered_by_month(
        spark.range(10_000, numPartitions=8).select(month.alias("partition_month"))
    )
    task_counts_df = (
        clustered_df.select("partition_month", F.spark_partition_id())
        .distinct()
        .groupBy("partition_month")
        .count()
    )
    assert [
        row.partition_month for row in task_counts_df.where("count > 1").collect()
    ] == [DECEMBER]


def test_export_writes_standard_csv_and_overwrites_previous_export(spark, warehouse):
    titles = [*TITLES, "\\", "#1", "\ufeffmark", "a\rb", '"', "\t", "x" * 100_000]
    df = make_df(
        spark,
        [(title, 0.1 + 0.2, 2**62) for title in titles],
        title="string",
        x="double",
        n="bigint",
    )
    warehouse.export("report", df.unionByName(df))
    path = warehouse.export("report", df)
    assert_rows_equal(
        read_csv(spark, path, df.schema),
        [(title or None, 0.1 + 0.2, 2**62) for title in titles],
    )

    parsed_titles = []
    for part_file in sorted(list_data_files(path)):
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            parsed_titles += [row["title"] for row in csv.DictReader(csv_file)]
    assert parsed_titles == [title or "" for title in titles]


def test_failed_export_preserves_previous_export(spark, warehouse):
    path = warehouse.export("report", spark.range(2))
    with pytest.raises(PySparkException, match="made-up failure"):
        warehouse.export("report", inject_failure(spark.range(9)))
    assert_rows_equal(read_csv(spark, path, "id bigint"), [(0,), (1,)])


def test_export_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_export_round_trips_special_characters(spark, warehouse):
    texts = [
        "".join(chars)
        for length in (1, 2, 3, 4)
        for chars in product('",\\\r\n \0#a', repeat=length)
    ]
    df = make_df(
        spark,
        [(1, text, text) for text in texts],
        id="int",
        title="string",
        last="string",
    )
    assert_rows_equal(read_csv(spark, warehouse.export("report", df), df.schema), df)


@pytest.fixture(scope="module")
def database(spark) -> Database:
    return Database(spark, embedded_database_url(spark), connections=3)


def test_publish_is_idempotent(spark, database):
    titles = [*TITLES, *TITLES, "長" * 40_000]
    df = make_df(
        spark,
        [(title, 2**62 + 1, 0.1 + 0.2) for title in titles],
        title="string",
        n="bigint",
        x="double",
    )
    database.publish("titles", df)
    database.publish("titles", df)
    assert_rows_equal(database.read("titles", df.columns, F.col("n") > 0), df)
    assert database.query("SELECT * FROM titles").columns == df.columns


def test_jdbc_read_balances_partitions_for_external_table_with_skewed_ids(
    spark, database
):
    df = make_df(
        spark,
        [(None, None), *((-7, 3000 * n) for n in range(300))],
        ID="bigint",
        REVENUE="int",
    )
    df.write.jdbc(database.url, "foreign_films")
    result_df = database.read("foreign_films", ["id", "revenue"], F.lit(True))
    assert_rows_equal(result_df, df)
    assert (
        max(
            count
            for _, count in result_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 150
    )


def test_partitioned_jdbc_read_pushes_down_filter(spark, database):
    database.publish("numbers", spark.range(9).withColumn("unread", F.lit(1)))
    result_df = database.read("numbers", ["id"], F.col("id") > 6)
    assert_rows_equal(result_df, [(7,), (8,)])
    assert "*GreaterThan(id,6)" in get_physical_plan(result_df)
    assert "numPartitions=3" in get_physical_plan(result_df)


def test_publish_retries_when_rows_are_duplicated(spark, database, monkeypatch):
    counts = [18, 9]
    monkeypatch.setattr(Database, "count", lambda self, table: counts.pop(0))
    database.publish("doubled", spark.range(9))
    assert not counts


def test_scratch_files_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert local_path(scratch.new_scratch_path(spark, "any")).is_relative_to(
        checkpoint_dir
    )
    files_before = list_data_files(str(checkpoint_dir))
    scratch.materialize(spark.range(3))
    assert list_data_files(str(checkpoint_dir)) > files_before


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
