"""Table writes are atomic and rewrite only the affected data."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from martwright.session import get_shared_dir
from martwright.sources.database import JdbcSource
from tests.tables import with_read_failure, create_df, tuples

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def create_orders_df(*rows):
    return create_df("id int, month date, state string", *rows)


@pytest.fixture
def table(warehouse):
    rows = create_orders_df(
        (1, JANUARY, "open"), (2, FEBRUARY, "open"), (3, None, "open")
    )
    return warehouse.table("orders", partition_by="month").replace(rows, {"mark": 1})


def test_upsert_rewrites_only_directories_with_matching_keys(table):
    dirs_before = set(table.current_folders())
    table.upsert(create_orders_df((2, JANUARY, "moved"), (4, JANUARY, "new")), ["id"])
    states = tuples(table.read(), "id", "state")
    assert states == [(1, "open"), (2, "moved"), (3, "open"), (4, "new")]
    assert [path[-10:] for path in dirs_before - set(table.current_folders())] == [
        "2024-02-01"
    ]


def test_readers_have_snapshot_isolation(table):
    snapshot_df = table.read()
    table.replace(create_orders_df())
    assert (snapshot_df.count(), table.read().count(), table.progress()) == (3, 0, {})
    assert table.read().dtypes == snapshot_df.dtypes


def test_failed_write_leaves_rows_and_progress_unchanged(table):
    rows_before = tuples(table.read())
    with pytest.raises(Exception, match="stopped"):
        table.append(
            with_read_failure(create_orders_df((9, JANUARY, "new")).repartition(2)),
            {"mark": 2},
        )
    assert (tuples(table.read()), table.progress()) == (rows_before, {"mark": 1})


def test_failed_audit_prevents_commit(table):
    def fail_audit(staged_df):
        raise ValueError(f"{staged_df.count()} bad rows")

    with pytest.raises(ValueError, match="1 bad rows"):
        table.replace(create_orders_df((9, JANUARY, "new")), audit=fail_audit)
    assert table.read().count() == 3


def test_specified_partitions_are_dropped_even_without_replacement_rows(table):
    table.replace_partitions(create_orders_df((5, JANUARY, "new")), [JANUARY, None])
    assert tuples(table.read(), "id") == [(2,), (5,)]
    assert table.expire_before(FEBRUARY).partitions() == [FEBRUARY]


def test_replace_where_keeps_rows_when_predicate_is_null(table):
    table.replace_where(F.col("month") < FEBRUARY, create_orders_df())
    assert tuples(table.read(), "id") == [(2,), (3,)]


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(table):
    table.append(
        create_orders_df((4, JANUARY, "new")).withColumn("note", F.lit("hello"))
    )
    assert tuples(table.read().filter("id > 2"), "id", "note") == [
        (3, None),
        (4, "hello"),
    ]
    with pytest.raises(TypeError, match="id"):
        table.append(create_orders_df().withColumn("id", F.lit("text")))


def test_missing_table_has_no_max_and_raises_on_read(warehouse):
    assert warehouse.table("absent").greatest("id") is None
    with pytest.raises(FileNotFoundError):
        warehouse.table("absent").read()


def test_concurrent_writer_cannot_overwrite_commit(table):
    def commit_concurrent_write(staged_df):
        table.append(create_orders_df((8, JANUARY, "other writer")))

    with pytest.raises(FileExistsError):
        table.append(
            create_orders_df((9, JANUARY, "new")), audit=commit_concurrent_write
        )
    assert table.greatest("id") == 8


def test_shared_dir_uses_session_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_dir(spark)


def test_shared_dir_has_no_local_fallback_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_jdbc_read_partitioning_respects_connection_limit(spark):
    source = JdbcSource(
        spark, "jdbc:example://replica/app", {"builds": "id"}, max_connections=4
    )
    assert (
        source.split_options("id", None, None)
        == source.split_options("id", "a", "z")
        == {}
    )
    assert source.split_options("id", 1, 1_000_000)["numPartitions"] == "2"
    assert source.split_options("id", 1, 2**50)["numPartitions"] == "4"
