"""Publish tables with their sensitive columns hashed or masked."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from martwright.functions.text import lower_trim
from martwright.session import run_concurrently
from martwright.sources.raw import RawTables
from martwright.sources.tables import Warehouse
from martwright.staging import billing
from martwright.staging.application import current_rows

SENSITIVE_USER_COLUMNS = (
    "username",
    "full_name",
    "email",
    "notification_email",
    "last_sign_in_ip",
)
# Salts keyed by column name substring. For development only; production salts are secrets.
DEVELOPMENT_SALTS = {"name": "name-salt", "email": "email-salt", "ip": "ip-salt"}
SENSITIVE_CHARGE_COLUMNS = (
    "subscription_name",
    "quantity",
    "mrr",
    "effective_start_date",
    "created_at",
    "is_recurring",
)
TEXT_MASK = "***MASKED***"


def salted_hash(column: str, salts: Mapping[str, str]) -> Column:
    """Hash a column as ``COLUMN_hash``. Columns of one PII type share a salt to stay joinable."""
    for pii_type, salt in salts.items():
        if pii_type in column:
            return F.sha2(lower_trim(F.concat(column, F.lit(salt))), 256).alias(
                f"{column}_hash"
            )
    raise ValueError(f"No salt applies to the sensitive column {column}.")


def pseudonymize(
    rows: DataFrame, sensitive_columns: Collection[str], salts: Mapping[str, str]
) -> DataFrame:
    """Replace each sensitive column with its salted hash."""
    return rows.select(
        *[salted_hash(c, salts) if c in sensitive_columns else c for c in rows.columns]
    )


def get_mask_for_type(dtype: DataType) -> Column:
    """Return the mask for unauthorized readers. It depends only on type, so nulls don't leak."""
    if isinstance(dtype, StringType):
        return F.lit(TEXT_MASK)
    return F.lit(0 if isinstance(dtype, NumericType) else None).cast(dtype)


def mask_unless(
    is_authorized: Column, rows: DataFrame, sensitive_columns: Collection[str]
) -> DataFrame:
    """Mask the sensitive columns unless ``is_authorized``, e.g. a check on ``current_user()``."""
    return rows.withColumns(
        {
            name: F.when(is_authorized, F.col(name)).otherwise(
                get_mask_for_type(rows.schema[name].dataType)
            )
            for name in sensitive_columns
        }
    )


def pseudonymize_users(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    salts: Mapping[str, str] = DEVELOPMENT_SALTS,
) -> DataFrame:
    """Publish the users with salted hashes, and keep the raw values in a restricted table."""
    users = current_rows(RawTables(spark, data_dir)["app_users"]).select(
        "id", *SENSITIVE_USER_COLUMNS, "user_state", "created_at"
    )
    outputs = {
        "public/users": pseudonymize(users, SENSITIVE_USER_COLUMNS, salts),
        "restricted/users": users.select(
            salted_hash("email", salts), *SENSITIVE_USER_COLUMNS
        ),
    }
    tables = Warehouse(spark, warehouse)
    public_table, _ = run_concurrently(
        spark, lambda name: tables.table(name).replace(outputs[name]), outputs
    )
    return public_table.read()


def mask_columns_by_role(
    spark: SparkSession,
    data_dir: str,
    roles: Sequence[str] = ("finance", "analyst"),
    authorized: Sequence[str] = ("finance",),
) -> DataFrame:
    """Return the billing charges once per reader role, masked for unauthorized roles."""
    charges = RawTables(spark, data_dir)["subscription_charges"]
    charges_by_role = charges.withColumn("is_recurring", billing.is_recurring()).select(
        F.explode(F.lit(list(roles))).alias("reader_role"),
        "charge_id",
        "product_tier",
        *SENSITIVE_CHARGE_COLUMNS,
    )
    return mask_unless(
        F.col("reader_role").isin(*authorized),
        charges_by_role,
        SENSITIVE_CHARGE_COLUMNS,
    )
