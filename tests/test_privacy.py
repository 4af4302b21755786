"""Tests that erasure and pseudonymization remove PII from data files. All personal data is synthetic."""

import hashlib
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from martwright.privacy.erasure import REDACTED, erase_from_tables
from martwright.privacy.protection import pseudonymize_users, salted_hash
from martwright.sources.tables import Warehouse
from tests.tables import create_df, tuples

EMAIL_HASH = hashlib.sha256(b"kim@firm.example").hexdigest()
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def read_parquet_as_text(directory: str) -> str:
    files = Path(directory).rglob("*.parquet")
    return " ".join(
        str(pq.ParquetFile(file).read().to_pylist()) for file in files
    ).lower()


@pytest.fixture
def stocked(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "with space"))
    users_df = create_df(
        "id int, month date, work_email string, name string, Backup_Email string",
        (1, JANUARY, " Kim@firm.example", "Kim", None),
        (2, FEBRUARY, "lee@firm.example", None, "kim@firm.example"),
        (3, FEBRUARY, "sam@firm.example", "Sam", None),
    )
    warehouse.table("current", partition_by="month").replace(users_df).replace(users_df)
    warehouse.table("history").replace(users_df)
    return warehouse


def run_erasure(warehouse, **options):
    requests_df = create_df("digest string", (EMAIL_HASH,), (EMAIL_HASH,), (None,))
    report_df = erase_from_tables(
        warehouse, ["current"], ["history"], requests_df, **options
    )
    return tuples(report_df, "table_name", "affected_rows")


def test_dry_run_counts_affected_rows_without_modifying_data(stocked):
    before = read_parquet_as_text(stocked.path)
    assert run_erasure(stocked, dry_run=True) == [("current", 2), ("history", 2)]
    assert read_parquet_as_text(stocked.path) == before


def test_erasure_removes_pii_from_all_files_and_is_idempotent(stocked):
    assert run_erasure(stocked) == [("current", 2), ("history", 2)]
    assert run_erasure(stocked) == [("current", 0), ("history", 0)]
    assert "kim" not in read_parquet_as_text(stocked.path)
    assert tuples(stocked.table("current").read(), "id", "month") == [(3, FEBRUARY)]
    assert tuples(stocked.table("history").read()) == [
        (1, JANUARY, EMAIL_HASH, REDACTED, EMAIL_HASH),
        (2, FEBRUARY, EMAIL_HASH, REDACTED, EMAIL_HASH),
        (3, FEBRUARY, "sam@firm.example", "Sam", None),
    ]


def test_raw_pii_is_stored_only_in_restricted_table(spark, warehouse, hostile_dir):
    public_df = pseudonymize_users(spark, hostile_dir, warehouse.path)
    restricted_df = warehouse.table("restricted/users").read()
    assert "@" not in read_parquet_as_text(f"{warehouse.path}/public")
    assert "@" in read_parquet_as_text(f"{warehouse.path}/restricted")
    assert tuples(public_df, "email_hash") == tuples(restricted_df, "email_hash")


def test_salted_hash_raises_when_column_has_no_salt():
    with pytest.raises(ValueError, match="phone"):
        salted_hash("phone", {"email": "made-up salt"})
