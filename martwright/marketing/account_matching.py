"""Match namespaces to customer accounts by their members' email domains."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.numbers import safe_divide, divide_or_zero
from martwright.functions.text import email_domain, lower_trim
from martwright.marketing.mailing_list import is_free_mail
from martwright.operators.joins import lookup
from martwright.session import materialize
from martwright.sources.raw import RawTables
from martwright.staging.application import current_rows

ROLES = ("creator", "owner", "user")


def match_users_to_accounts(users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Map each ``user_id`` to the lowest non-deleted ``account_id`` matching its email domain."""
    account_domains = (
        accounts.filter(~F.col("is_deleted"))
        .groupBy(lower_trim("web_domain").alias("domain"))
        .agg(F.min("account_id").alias("account_id"))
    )
    user_domains = users.select(
        F.col("id").alias("user_id"), email_domain("email").alias("domain")
    )
    return lookup(user_domains, account_domains, "domain", "inner").drop("domain")


def match_namespaces_to_accounts(
    memberships: DataFrame, user_accounts: DataFrame
) -> DataFrame:
    """Return the highest-scoring account for each namespace with at least one match.

    ``memberships`` has ``namespace_id``, ``user_id`` and a ``role`` from ``ROLES``.
    ``account_score`` is the account's membership count divided by the namespace's member count.
    ``user_score`` is its mean share of each role, so the single creator has the same weight as all
    users combined.
    """
    members = memberships.groupBy("namespace_id", "user_id").agg(
        *[F.bool_or(F.col("role") == role).alias(role) for role in ROLES]
    )
    account_counts = materialize(
        lookup(members, user_accounts, "user_id")
        .groupBy("namespace_id", "account_id")
        .agg(
            F.count("*").alias("members"),
            *[F.count_if(role).alias(role) for role in ROLES],
        )
    )
    totals = account_counts.groupBy("namespace_id").agg(
        F.count("account_id").alias("account_count"),
        *[F.sum(name).alias(f"all_{name}") for name in ("members", *ROLES)],
    )
    account_score = safe_divide(sum(map(F.col, ROLES)), "all_members")
    user_score = sum(divide_or_zero(role, f"all_{role}") for role in ROLES) / len(ROLES)
    combined_score = (account_score + user_score) * 50
    candidate = F.struct(
        "account_id",
        account_score.alias("account_score"),
        user_score.alias("user_score"),
        combined_score.alias("combined_score"),
        "account_count",
    )
    return (
        lookup(
            account_counts.filter(F.col("account_id").isNotNull()),
            totals,
            "namespace_id",
            "inner",
        )
        .groupBy("namespace_id")
        .agg(
            F.min_by(
                candidate, F.struct(-F.round(combined_score, 6), "account_id")
            ).alias("best")
        )
        .select("namespace_id", "best.*")
    )


def get_top_domains(users: DataFrame, accounts: DataFrame, top: int) -> DataFrame:
    """Return each corporate family's top business domains by user count, with one account each."""
    user_counts = users.groupBy(email_domain("email").alias("email_domain")).agg(
        F.count("*").alias("user_count")
    )
    rank_window = Window.partitionBy("parent_id").orderBy(
        F.desc("user_count"), "email_domain"
    )
    return (
        accounts.filter(
            ~F.col("is_deleted") & F.col("ultimate_parent_account_id").isNotNull()
        )
        .groupBy(
            F.col("ultimate_parent_account_id").alias("parent_id"),
            lower_trim("web_domain").alias("email_domain"),
        )
        .agg(F.min("account_id").alias("account_id"))
        .filter(~is_free_mail(F.col("email_domain")))
        .transform(lookup, user_counts, "email_domain", "inner")
        .withColumn("domain_rank", F.row_number().over(rank_window))
        .filter(F.col("domain_rank") <= top)
    )


def family_top_domains(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Find the top email domains that identify each corporate family's users."""
    raw = RawTables(spark, data_dir)
    return get_top_domains(current_rows(raw["app_users"]), raw["crm_accounts"], top)
