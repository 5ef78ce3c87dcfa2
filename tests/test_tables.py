"""Tests for merge operators, keyed tables and catalog tables."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from advertmill.operators.merge import keep_first, keep_last
from advertmill.sources import tables
from advertmill.sources.catalog import (
    read_named_table,
    replace_named_table,
    upsert_named_table,
)
from advertmill.sources.folders import HadoopPath
from advertmill.sources.tables import Table
from tests.support import assert_same_rows, list_files, create_df

SCHEMA = "id long, value string"
INITIAL_ROWS = [(1, "a"), (2, "b"), (None, "n")]


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, tmp_path / "table", ["id"])
    table.replace(create_df(spark, SCHEMA, INITIAL_ROWS))
    return table


@pytest.fixture
def batch(spark):
    rows = [(3, "d", 3), (2, None, 1), (3, "c", 2), (None, "m", 4)]
    return create_df(spark, f"{SCHEMA}, seq long", rows)


@pytest.fixture
def failing_batch(spark):
    return spark.range(10).select(
        "id", F.expr("if(id = 9, raise_error('stop'), 'x') AS value")
    )


def test_insert_new_skips_existing_keys(table, batch):
    deduplicated_df = keep_first(batch, ["id"], ["seq"]).drop("seq")
    assert_same_rows(table.insert_new(deduplicated_df), [(3, "c")])
    assert_same_rows(table.insert_new(deduplicated_df), [])
    assert_same_rows(table.read(), [*INITIAL_ROWS, (3, "c")])


def test_upsert_replaces_entire_row_with_latest_record(table, batch):
    for _ in range(2):
        table.upsert(keep_last(batch, ["id"], ["seq"]).drop("seq"))
        assert_same_rows(table.read(), [(1, "a"), (2, None), (3, "d"), (None, "m")])


def test_upsert_adds_new_columns_to_schema(spark, table):
    table.upsert(create_df(spark, "id long, extra int", [(2, 7)]))
    table.insert_new(create_df(spark, SCHEMA, [(4, "e")]))
    expected = [(1, "a", None), (2, None, 7), (4, "e", None), (None, "n", None)]
    assert_same_rows(table.read(), expected)


def test_upsert_cannot_change_existing_column_type(spark, table):
    table.upsert(create_df(spark, "id int, value int", [(1, 7)]))
    with pytest.raises(AnalysisException, match="INVALID_COLUMN_OR_FIELD_DATA_TYPE"):
        table.upsert(create_df(spark, "id string", [("x",)]))
    assert_same_rows(table.read(), [(1, "7"), *INITIAL_ROWS[1:]])


@pytest.fixture
def large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "FOLDER_LIMIT", 4)
    table = Table(spark, tmp_path, ["id"], StructType.fromDDL(SCHEMA))
    table.replace(spark.range(20_000).selectExpr("id", "sha1(string(id)) AS value"))
    return table


def get_active_data_dirs(table: Table) -> set[str]:
    return {path.split("/")[-2] for path in table.read().inputFiles()}


def test_small_upserts_do_not_rewrite_base(spark, large_table):
    for i in range(100):
        large_table.upsert(spark.sql(f"SELECT {i % 10} AS id, '{i}' AS value"))
    assert len(
        get_active_data_dirs(large_table)
    ) <= 4 and "00000001-full" in get_active_data_dirs(large_table)
    assert_same_rows(
        large_table.read().where("id < 10"), [(n, str(90 + n)) for n in range(10)]
    )
    assert large_table.read().count() == 20_000
    stale_dirs = {path.split("/")[-1] for path in large_table.stale_paths()}
    assert len(stale_dirs) > 100 and not stale_dirs & get_active_data_dirs(large_table)


def test_large_patches_are_compacted_into_base(spark, large_table):
    large_table.upsert(
        spark.range(15_000).selectExpr("id", "sha1(string(-id)) AS value")
    )
    assert get_active_data_dirs(large_table) == {"00000003-full"}
    assert len(large_table.stale_paths()) == 2 and large_table.read().count() == 20_000


def test_small_writes_stay_within_folder_limit_without_directory_listing(
    spark, large_table, monkeypatch
):
    monkeypatch.delattr(HadoopPath, "_glob")
    for i in range(1, 13):
        large_table.insert_new(create_df(spark, SCHEMA, [(-i, "new")]))
        if i % 5 == 0:
            large_table.upsert(create_df(spark, SCHEMA, [(1 - i, "changed")]))
        assert len(get_active_data_dirs(large_table)) <= 4
    expected = [(-i, "changed" if i in (4, 9) else "new") for i in range(1, 13)]
    assert_same_rows(large_table.read().where("id < 0"), expected)


def test_upsert_most_rewrites_table_once(spark, table):
    updates_df = create_df(spark, "id long, extra int", [(2, 7), (None, 8)])
    assert_same_rows(
        table.upsert_most(updates_df, updates_df), [(2, None, 7), (None, None, 8)]
    )
    assert_same_rows(table.read(), [(1, "a", None), (2, None, 7), (None, None, 8)])
    assert get_active_data_dirs(table) == {"00000002-full"}


def test_table_without_version_metadata_reads_committed_folders(spark, tmp_path):
    for dir_name, rows in {
        "00000001-full": INITIAL_ROWS,
        "00000002-patch": [(1, "z")],
    }.items():
        create_df(spark, SCHEMA, rows).write.parquet(str(tmp_path / dir_name))
    table = Table(spark, tmp_path, ["id"])
    table.insert_new(create_df(spark, SCHEMA, [(3, "c")]))
    assert_same_rows(table.read(), [(1, "z"), *INITIAL_ROWS[1:], (3, "c")])


def test_failed_write_leaves_table_unchanged(spark, table, failing_batch, tmp_path):
    for write in (table.replace, table.upsert, table.insert_new):
        with pytest.raises(Exception, match="stop"):
            write(failing_batch)
    uncommitted_dir = tmp_path / "table" / "00000009-full"
    create_df(spark, SCHEMA, [(9, "half")]).write.parquet(str(uncommitted_dir))
    (uncommitted_dir / "_SUCCESS").unlink()
    assert_same_rows(table.read(), INITIAL_ROWS)
    table.insert_new(create_df(spark, SCHEMA, [(3, "c")]))
    assert_same_rows(table.read(), [*INITIAL_ROWS, (3, "c")])


def test_read_is_isolated_from_later_writes(spark, table):
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", F.lit("new")))
    assert_same_rows(snapshot_df, INITIAL_ROWS)


def test_missing_table_reads_as_empty_and_empty_upsert_is_noop(spark, tmp_path):
    table = Table(spark, tmp_path, ["id"], StructType.fromDDL(SCHEMA))
    table.upsert(table.read())
    assert not table.exists() and list_files(tmp_path) == []
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path).read()


def test_upsert_does_not_modify_base_files(spark, tmp_path):
    base_dir = tmp_path / "base"
    create_df(spark, SCHEMA, INITIAL_ROWS).write.parquet(str(base_dir))
    original_files = list_files(base_dir)
    table = Table(spark, tmp_path / "changes", ["id"], base=str(base_dir))
    table.upsert(create_df(spark, SCHEMA, [(1, "z")]))
    assert_same_rows(table.read(), [(1, "z"), *INITIAL_ROWS[1:]])
    assert list_files(base_dir) == original_files


def test_named_table_creation_schema_evolution_and_failed_write(
    spark, tmp_path, batch, failing_batch
):
    name, location = "widening_example", str(tmp_path)
    assert read_named_table(spark, name, StructType.fromDDL(SCHEMA)).isEmpty()
    upsert_named_table(create_df(spark, SCHEMA, INITIAL_ROWS), name, ["id"], location)
    with pytest.raises(Exception, match="stop"):
        replace_named_table(failing_batch, name, location)
    assert_same_rows(spark.table(name), INITIAL_ROWS)
    upsert_named_table(
        batch.withColumnRenamed("value", "extra"), name, ["id"], location, ["seq"]
    )
    expected = [(1, "a", None), (2, None, None), (3, None, "d"), (None, None, "m")]
    assert_same_rows(spark.sql(f"SELECT * FROM {name}"), expected)
