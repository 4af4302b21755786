"""Tests for exports, backups and sampling."""

import csv
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import functions as F

from martwright.exports.backup import get_backup_table, table_backup, write_backup
from martwright.exports.sample import at_most
from martwright.exports.unload import export_window
from tests.tables import create_df, tuples

EXPORT_WINDOW = (datetime(2024, 1, 31), datetime(2024, 2, 1))


def read_exported_names(export_dir: Path) -> list[str]:
    files = [path.read_text().splitlines() for path in export_dir.glob("*.csv")]
    return sorted(row["name"] for lines in files for row in csv.DictReader(lines))


def create_contacts_df(*names):
    rows = [(name, EXPORT_WINDOW[index % 2]) for index, name in enumerate(names)]
    return create_df(
        "name string, changed timestamp_ntz", *rows, ("old", datetime(2024, 1, 30))
    )


def test_single_file_export_is_overwritten_on_rerun(tmp_path):
    for names in (["a", "b"], ["c"]):
        export_window(
            create_contacts_df(*names),
            "changed",
            EXPORT_WINDOW,
            str(tmp_path),
            single_file=True,
        )
    visible_files = [
        path.name for path in tmp_path.iterdir() if not path.name.startswith(".")
    ]
    assert (visible_files, read_exported_names(tmp_path)) == (
        ["2024_02_01__000000.csv"],
        ["c"],
    )


def test_smaller_rerun_removes_stale_part_files(tmp_path):
    assert (
        len(
            export_window(
                create_contacts_df(*"abcdef"), "changed", EXPORT_WINDOW, str(tmp_path)
            )
        )
        > 1
    )
    export_window(
        create_contacts_df("z").coalesce(1), "changed", EXPORT_WINDOW, str(tmp_path)
    )
    assert read_exported_names(tmp_path) == ["z"]


def test_backups_restore_exactly_and_overwrite_only_their_own_date(
    spark, warehouse, hostile_dir, empty_dir
):
    earlier = date(2024, 1, 1)
    later = date(2024, 2, 1)
    for row in table_backup(spark, hostile_dir, earlier, warehouse.path).collect():
        assert row.source_rows == row.restored_rows > 0 == row.differing_rows
    for data_dir in (hostile_dir, empty_dir):
        table_backup(spark, data_dir, later, warehouse.path, manifest=["crm_accounts"])
    restored_dfs = [
        get_backup_table(warehouse, "crm_accounts", day).read()
        for day in (earlier, later)
    ]
    source_df = spark.read.parquet(f"{hostile_dir}/crm_accounts.parquet")
    assert list(map(tuples, restored_dfs)) == [tuples(source_df), []]


def test_backup_files_do_not_exceed_max_file_bytes(spark, warehouse):
    df = spark.range(0, 4000, 1, 1).select(
        F.sha2(F.col("id").cast("string"), 256).alias("text")
    )
    backup = warehouse.table("backup")
    assert write_backup(df, backup, max_file_bytes=50_000) > 1
    (backup_dir,) = backup.current_folders()
    assert max(path.stat().st_size for path in Path(backup_dir).iterdir()) <= 50_000
    assert backup.read().count() == 4000


def test_capped_sample_has_exact_row_count_with_skewed_key(spark):
    df = spark.range(3000).withColumn("key", F.greatest("id", F.lit(1000)))
    for max_rows in (10, 1500, 2999, 5000):
        counts = (
            at_most(df, max_rows, "key")
            .agg(F.count("id"), F.count_distinct("id"))
            .first()
        )
        assert counts == (min(max_rows, 3000),) * 2
