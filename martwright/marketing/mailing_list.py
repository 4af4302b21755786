"""Mailing list of deduplicated email addresses, each assigned to its highest-priority audience."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.rules import any_of, decode, first_match
from martwright.functions.text import lower_trim
from martwright.operators.dedupe import deduplicate_by_key
from martwright.sources.raw import RawTables
from martwright.staging.application import FREE_PLAN, PAID_PLANS, current_rows

# Audiences in order of precedence.
AUDIENCES = ("Free Owner", "Paid Owner", "Member")
# Substrings of the local part (before the '@') that indicate an alias or non-personal mailbox.
NON_PERSONAL_EMAIL_MARKERS = ("-", "+", "~", "admin", "test")
# Free email providers, matched by exact domain and by substring.
PERSONAL_DOMAINS = ("postbox.example", "inbox.example")
PERSONAL_DOMAIN_PARTS = ("freemail.",)
# IT roles in order of seniority, each with a regex for lowercased job titles.
IT_ROLE_PATTERNS = {
    "IT Decision Maker": r"(?s)(\A|[ ,])(cio|cto|cfo)([ ,]|\z)|vp.*engineer",
    "IT Manager": r"(?s)engineer.*manager",
    "IT Individual Contributor": "engineer|developer",
}


def with_contact_email(users: DataFrame) -> DataFrame:
    """Add a normalized ``contact_email`` and keep users whose address has exactly one '@'."""
    email = lower_trim(F.coalesce("notification_email", "email"))
    return users.withColumn("contact_email", email).filter(
        email.rlike(r"\A[^@]*@[^@]*\z")
    )


def is_mailable() -> Column:
    """Check whether ``contact_email`` is likely to belong to an individual."""
    local_part = F.substring_index("contact_email", "@", 1)
    return ~any_of(local_part.contains(marker) for marker in NON_PERSONAL_EMAIL_MARKERS)


def is_free_mail(domain: Column) -> Column:
    """Check whether a domain belongs to a free email provider rather than a business."""
    return any_of(
        [domain.isin(*PERSONAL_DOMAINS), *map(domain.contains, PERSONAL_DOMAIN_PARTS)]
    )


def classify_contact() -> list[Column]:
    """Return the ``domain_type`` and ``it_role`` columns for a contact."""
    is_free = is_free_mail(F.substring_index("contact_email", "@", -1))
    title = F.lower("job_title")
    domain_type = F.when(is_free, "Personal email domain").otherwise(
        "Business email domain"
    )
    it_role = first_match(
        (title.rlike(pattern), role) for role, pattern in IT_ROLE_PATTERNS.items()
    )
    return [domain_type.alias("domain_type"), it_role.alias("it_role")]


def mailing_list(users: DataFrame, copies: DataFrame) -> DataFrame:
    """Deduplicate mailable users by email, keeping the one with the highest-priority audience."""
    owner_rank = decode("plan_name", {FREE_PLAN: 0} | dict.fromkeys(PAID_PLANS, 1))
    owners = copies.groupBy(F.col("owner_id").alias("id")).agg(
        F.min(owner_rank).alias("precedence")
    )
    candidates = (
        with_contact_email(users)
        .filter(is_mailable())
        .join(owners, "id", "left")
        .fillna({"precedence": AUDIENCES.index("Member")})
    )
    order_by = ["precedence", F.asc_nulls_last("user_state"), "id"]
    return deduplicate_by_key(candidates, ["contact_email"], order_by).select(
        "contact_email",
        F.col("id").alias("user_id"),
        F.get(F.lit(list(AUDIENCES)), "precedence").alias("audience"),
        *classify_contact(),
    )


def marketing_contact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping audiences into one classified mailing list."""
    raw = RawTables(spark, data_dir)
    return mailing_list(current_rows(raw["app_users"]), raw["namespace_copies"])
