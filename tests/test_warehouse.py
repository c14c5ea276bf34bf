"""Tests for stored tables, commits, views and warehouse reset."""

import random
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col

from orderloom.plans.setup import describe_warehouse, reset_warehouse
from orderloom.scratch import ScratchSpace, new_scratch_path
from orderloom.session import create_small_df
from orderloom.sources.files import HadoopPath
from orderloom.sources.stored_table import MAX_FOLDERS
from orderloom.sources.warehouse import CommitConflict, Warehouse
from tests.support import assert_df_equal, collect_sorted, connect_with_models

DDL = "id int, value string"


def create_id_value_df(spark, *rows):
    return create_small_df(spark, rows, DDL)


def test_writes_are_invisible_until_committed(spark, warehouse):
    warehouse.commit(
        warehouse.define("t", DDL, key=("id",)).upsert(
            create_id_value_df(spark, (1, "old"))
        )
    )
    pending = warehouse.table("t").upsert(
        create_id_value_df(spark, (1, None), (2, "new"))
    )
    assert collect_sorted(Warehouse(spark, warehouse.location).read("t")) == [
        (1, "old")
    ]
    warehouse.commit(pending)
    assert collect_sorted(Warehouse(spark, warehouse.location).read("t")) == [
        (1, None),
        (2, "new"),
    ]


@pytest.mark.parametrize(
    ("buckets", "keys"), [(0, [None, *range(9)]), (2, range(-1, 9))]
)
def test_compaction_preserves_upserts_and_deletes(spark, warehouse, buckets, keys):
    rng = random.Random(0)
    expected = {n: rng.randbytes(40).hex() for n in range(2000)}
    table = warehouse.define("t", DDL, key=("id",), buckets=buckets)
    warehouse.commit(table.upsert(create_id_value_df(spark, *expected.items())))
    base_folder = warehouse.table("t").folders[0]
    for step in range(2 * MAX_FOLDERS):
        changes = {key: rng.choice(["drop", str(step)]) for key in rng.sample(keys, 3)}
        changes_df = create_id_value_df(spark, *changes.items())
        warehouse.commit(
            warehouse.table("t").upsert(changes_df, delete=col("value") == "drop")
        )
        expected = {
            key: value for key, value in (expected | changes).items() if value != "drop"
        }
        assert dict(collect_sorted(warehouse.read("t"))) == expected
    assert warehouse.read("t").count() == len(expected)
    lookup_keys_df = create_id_value_df(
        spark, *((key, None) for key in range(9))
    ).select("id")
    result_df = warehouse.table("t").look_up(lookup_keys_df, "value", "stored")
    assert dict(collect_sorted(result_df)) == {
        key: expected.get(key) for key in range(9)
    }
    folders = warehouse.table("t").folders
    assert len(folders) <= MAX_FOLDERS
    assert folders[0] == base_folder, "small changes must not rewrite a large table"


def test_compaction_preserves_appends(spark, warehouse):
    for _ in range(MAX_FOLDERS + 2):
        warehouse.commit(
            warehouse.open("t", DDL).append(create_id_value_df(spark, (1, "same")))
        )
    assert warehouse.read("t").count() == MAX_FOLDERS + 2
    assert len(warehouse.folders_in_use()) < MAX_FOLDERS


def test_replaced_and_uncommitted_folders_are_listed_as_unused(spark, warehouse):
    warehouse.store("t", create_id_value_df(spark, (1, "old")))
    (replaced,) = warehouse.folders_in_use()
    warehouse.store("t", create_id_value_df(spark, (1, "new")))
    uncommitted = (
        warehouse.table("t")
        .append(create_id_value_df(spark, (2, "never committed")))
        .folders[-1]
    )
    assert set(warehouse.unused_folders()) == {
        replaced,
        f"{warehouse.location}/{uncommitted}",
    }


def test_stale_table_version_aborts_entire_commit(spark, warehouse):
    stale_table = warehouse.define("t", DDL)
    other_table = warehouse.define("u", DDL)
    concurrent_writer = Warehouse(spark, warehouse.location)
    concurrent_writer.commit(
        concurrent_writer.define("t", DDL).replace(
            create_id_value_df(spark, (1, "rival"))
        )
    )
    with pytest.raises(CommitConflict):
        warehouse.commit(other_table, stale_table, notes={"job": "done"})
    assert (warehouse.table_names(), warehouse.note("job")) == (["t"], None)


def test_new_reader_sees_latest_commit(spark, warehouse):
    for number in range(20):
        warehouse.commit(notes={"number": number})
        assert Warehouse(spark, warehouse.location).note("number") == number


def test_schema_mismatch_is_rejected(spark, warehouse):
    warehouse.commit(
        warehouse.define("t", DDL).replace(create_id_value_df(spark, (1, "a")))
    )
    with pytest.raises(ValueError, match="lack these columns"):
        warehouse.table("t").append(spark.range(1))
    with pytest.raises(ValueError, match="Reset the warehouse"):
        warehouse.open("t", "id string")


def test_reset_drops_tables_and_views_and_creates_eight_empty_tables(
    spark, warehouse, folders
):
    old_tables = (
        warehouse.define(name, DDL).replace(create_id_value_df(spark, (1, "a")))
        for name in ("orders", "t")
    )
    warehouse.commit(*old_tables)
    warehouse.create_views({"old_view": "SELECT id FROM {orders}"})
    assert spark.table("old_view").count() == 1
    expected = connect_with_models(folders["empty"], "table_columns").sql(
        """SELECT table_name, column_name, position,
               coalesce(MAP {'VARCHAR': 'string', 'INTEGER': 'int', 'TIMESTAMP': 'timestamp_ntz'}
                   [data_type], lower(data_type)) AS data_type,
               if(is_state, 2, NULL) AS max_length, is_key, parent_table, 0::BIGINT AS row_count
           FROM table_columns"""
    )
    expected = expected.to_arrow_table()
    assert expected.num_rows == 47
    for _ in range(2):
        assert_df_equal(
            describe_warehouse(reset_warehouse(spark, warehouse.location)), expected
        )
    assert not spark.catalog.tableExists("old_view")


def test_scratch_space_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    retained_df = ScratchSpace(spark).store(spark.range(3))
    with ScratchSpace(spark) as scratch:
        deleted_df = scratch.store(spark.range(3))
    assert retained_df.count() == 3
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        deleted_df.collect()


def test_exactly_one_concurrent_writer_publishes_each_commit(spark, tmp_path):
    folder = HadoopPath(spark, str(tmp_path / "commits 100%"))
    barrier = threading.Barrier(8)

    def publish(name, text):
        barrier.wait(60)
        return folder.publish_text(name, text)

    names = [f"{n:02}.json" for n in range(30)]
    texts = "abcdefgh"
    with ThreadPoolExecutor(len(texts)) as pool:
        for name in names:
            results = pool.map(publish, [name] * len(texts), texts)
            assert [text for text, published in zip(texts, results) if published] == [
                folder.read_text(name)
            ]
    assert folder.find("*") == names
