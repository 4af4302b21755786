"""Model definitions for the daily run."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from martwright.finance.income_statement import LEDGER_MODELS
from martwright.issues.labels import current_labels
from martwright.marketing.mailing_list import mailing_list
from martwright.namespaces.lineage import current_lineage
from martwright.namespaces.quota import quota_usage
from martwright.pings.instances import describe_pings
from martwright.pings.metrics import monthly_metrics
from martwright.plans.activity import ACTIVITY_MODELS
from martwright.plans.models import Model
from martwright.product.cohorts import retention_cohorts
from martwright.product.runners import daily_runner_activity, runner_fact
from martwright.revenue.movement import compute_arr_deltas
from martwright.revenue.mrr import account_arr, charge_months
from martwright.revenue.retention import family_retention
from martwright.sales.movement import quarter_movement, stage_dates
from martwright.staging.application import THREAD_KEY, newest_copy
from martwright.staging.pings import INSTALLATION_KEY
from martwright.web.sessions import page_views, sessions

BILLING_SOURCES = ["subscription_charges", "crm_accounts"]

PRODUCT_MODELS = (
    Model("namespaces", ["namespace_copies"], newest_copy, ["id"], ["staging"]),
    Model(
        "namespace_lineage",
        ["namespaces"],
        current_lineage,
        ["namespace_id"],
        ["product"],
    ),
    Model(
        "runner_builds",
        ["builds", "namespaces", "users"],
        runner_fact,
        ["build_id"],
        ["product"],
        partition_by="started_month",
    ),
    Model(
        "runner_days",
        ["runner_builds"],
        daily_runner_activity,
        ["report_date", "dim_namespace_id", "is_shared_runner"],
        ["product"],
    ),
    Model(
        "minutes_quota",
        ["builds", "namespace_copies"],
        quota_usage,
        ["snapshot_month", "namespace_id"],
        ["product"],
    ),
    Model(
        "cohorts",
        ["users"],
        retention_cohorts,
        ["cohort_month", "period_number"],
        ["product"],
    ),
    Model(
        "labels",
        ["issue_notes"],
        current_labels,
        [*THREAD_KEY, "label_name"],
        ["product"],
    ),
    Model("page_views", ["web_events"], page_views, ["web_page_id"], ["web"]),
    Model("sessions", ["web_events"], sessions, ["domain_sessionid"], ["web"]),
    Model("pings", ["usage_pings"], describe_pings, ["ping_id"], ["pings"]),
    Model(
        "ping_months",
        ["usage_pings"],
        monthly_metrics,
        [*INSTALLATION_KEY, "ping_month", "metrics_path"],
        ["pings"],
        partition_by="ping_month",
    ),
)


def get_commercial_models(as_of: date) -> tuple[Model, ...]:
    """Return the revenue, sales and marketing models, reporting up to ``as_of``."""

    def compute_parent_arr_deltas(charges: DataFrame, accounts: DataFrame) -> DataFrame:
        return compute_arr_deltas(charges, accounts, "parent", as_of)

    return (
        Model(
            "charge_months",
            ["subscription_charges"],
            partial(charge_months, as_of=as_of),
            ["mrr_id"],
            ["revenue"],
            partition_by="mrr_month",
            preclustered=True,
        ),
        Model(
            "account_arr",
            BILLING_SOURCES,
            partial(account_arr, as_of=as_of),
            ["account_id", "arr_month"],
            ["revenue"],
        ),
        Model(
            "family_deltas",
            BILLING_SOURCES,
            compute_parent_arr_deltas,
            ["parent_id", "arr_month"],
            ["revenue"],
        ),
        Model(
            "family_retention",
            BILLING_SOURCES,
            partial(family_retention, as_of=as_of),
            ["parent_id", "retention_month"],
            ["revenue"],
        ),
        Model(
            "deal_stages",
            ["opportunity_versions"],
            stage_dates,
            ["opportunity_id"],
            ["sales"],
        ),
        Model(
            "deal_quarters",
            ["opportunity_versions"],
            partial(quarter_movement, as_of=as_of),
            ["opportunity_id", "quarter_start"],
            ["sales"],
        ),
        Model(
            "mailing_list",
            ["users", "namespace_copies"],
            mailing_list,
            ["contact_email"],
            ["marketing"],
        ),
    )


def get_daily_models(as_of: date) -> tuple[Model, ...]:
    """Return all models in the daily run."""
    return (
        *ACTIVITY_MODELS,
        *PRODUCT_MODELS,
        *get_commercial_models(as_of),
        *LEDGER_MODELS,
    )
