"""Allocation of cloud costs to the internal services that incur them."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import date_of
from martwright.functions.numbers import safe_divide
from martwright.functions.rules import decode, matching_labels, first_match
from martwright.functions.text import join_array, null_if_empty
from martwright.ingest.cloud_billing import billing_lines
from martwright.sources.raw import RawTables

# Rules whose cost is shared among several services, in order of precedence.
ALLOCATION_SHARES = {
    "network": {"repository network": Decimal("0.76"), "proxy": Decimal("0.24")},
    "storage": {"packages": Decimal("0.50"), "registry": Decimal("0.50")},
}
UNALLOCATED = "unallocated"
# Usage types in order of precedence, each with a regex matched against the SKU description.
USAGE_TYPE_PATTERNS = {
    "Data Transfer": "egress",
    "Storage": "storage|disk",
    "Compute": "instance",
    "Requests": "operations",
    "Logging": r"\blog\b",
}
# Maps each usage unit to (pricing unit, usage units per pricing unit).
PRICING_UNITS = {
    "bytes": ("GiB", 2**30),
    "byte-seconds": ("GiB-hours", 2**30 * 3600),
    "seconds": ("hours", 3600),
}


def build_cost_rules() -> dict[str, Column]:
    """Return a billing line predicate per rule. Rules are case-insensitive and may overlap."""
    project = F.lower("project_id")
    role_labels = F.filter(
        "resource_labels", lambda label: F.lower(label["label_key"]) == "role"
    )
    roles = F.transform(role_labels, lambda label: F.lower(label["label_value"]))
    return {
        "network": F.lower("sku.description").contains("egress")
        & (project == "prod-main"),
        "storage": F.lower("service.description") == "object storage",
        "database": F.exists(roles, lambda role: role.startswith("db-")),
        "runners": (project == "prod-runners") | F.array_contains(roles, "runner"),
    }


def allocate_costs(lines_df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Compute net cost per day, project and service, allocating each line in full exactly once.

    A line is split by its first matching rule in ``ALLOCATION_SHARES``. Otherwise, its full cost
    goes to the concatenated names of its matching rules, or to ``UNALLOCATED`` if there are none.
    Lines are aggregated per combination of rules before they are split.
    """

    def to_map_literal(mapping: dict) -> Column:
        return F.create_map(*[F.lit(item) for pair in mapping.items() for item in pair])

    default_service = F.coalesce(
        null_if_empty(join_array(F.col("rules"), "+")), F.lit(UNALLOCATED)
    )
    shares = first_match(
        [
            (F.array_contains("rules", rule), to_map_literal(split))
            for rule, split in ALLOCATION_SHARES.items()
        ],
        default=F.create_map(default_service, F.lit(Decimal("1.00"))),
    )
    matched_rules = matching_labels(
        (predicate, rule) for rule, predicate in rules.items()
    )
    # Reduce the sum's precision so that multiplying it by a share keeps all eight decimal places.
    return (
        lines_df.withColumns(
            {"usage_date": date_of("usage_start_time"), "rules": matched_rules}
        )
        .groupBy("usage_date", "project_id", "rules")
        .agg(F.sum("total_cost").cast("decimal(32,6)").alias("cost"))
        .select("*", F.explode(shares).alias("allocated_service", "share"))
        .groupBy("usage_date", "project_id", "allocated_service")
        .agg(
            F.sum(F.col("cost") * F.col("share"))
            .cast("decimal(38,8)")
            .alias("net_cost")
        )
    )


def compute_unit_costs(lines_df: DataFrame) -> DataFrame:
    """Compute usage in pricing units, net cost and unit cost per day and usage type."""
    sku_description = F.lower("sku.description")
    usage_type = first_match(
        [
            (sku_description.rlike(pattern), name)
            for name, pattern in USAGE_TYPE_PATTERNS.items()
        ],
        "Other",
    )
    unit_names = {unit: name for unit, (name, _) in PRICING_UNITS.items()}
    conversion_factors = {unit: factor for unit, (_, factor) in PRICING_UNITS.items()}
    converted_usage = (
        F.col("usage_amount")
        * F.col("occurrences")
        / decode("usage_unit", conversion_factors, 1)
    )
    return (
        lines_df.groupBy(
            date_of("usage_start_time").alias("usage_date"),
            usage_type.alias("usage_kind"),
            decode("usage_unit", unit_names, F.col("usage_unit")).alias("pricing_unit"),
        )
        .agg(
            F.sum(converted_usage).alias("usage_amount"),
            F.sum("total_cost").alias("net_cost"),
        )
        .withColumn("cost_per_unit", safe_divide("net_cost", "usage_amount"))
    )


def cloud_unit_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily usage and unit costs for data transfer, storage, compute and other usage."""
    return compute_unit_costs(
        billing_lines(RawTables(spark, data_dir)["cloud_billing"])
    )


def cloud_cost_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate net cloud costs to internal services."""
    return allocate_costs(
        billing_lines(RawTables(spark, data_dir)["cloud_billing"]), build_cost_rules()
    )
