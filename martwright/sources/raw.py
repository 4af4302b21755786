"""The raw landing tables and their declared schemas."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import to_epoch

SCHEMAS = {
    "app_users": """
        id bigint, username string, full_name string, email string, notification_email string,
        job_title string, user_state string, is_admin boolean, sign_in_count int,
        last_sign_in_ip string, created_at timestamp_ntz, last_activity_on date,
        updated_at timestamp_ntz, _uploaded_at bigint""",
    "ci_builds": """
        id bigint, namespace_id bigint, user_id bigint, is_shared_runner boolean,
        build_name string, build_status string, failure_reason int, build_options string,
        created_at timestamp_ntz, started_at timestamp_ntz, finished_at timestamp_ntz,
        updated_at timestamp_ntz, _uploaded_at bigint""",
    "cloud_billing": """
        billing_account_id string, service struct<id: string, description: string>,
        sku struct<id: string, description: string>, project_id string,
        resource_labels array<struct<label_key: string, label_value: string>>,
        usage_start_time timestamp_ntz, usage_amount double, usage_unit string,
        gross_cost decimal(18,6),
        credits array<struct<credit_name: string, amount: decimal(18,6)>>,
        invoice_month string, exported_at timestamp_ntz""",
    "crm_accounts": """
        account_id string, account_name string, ultimate_parent_account_id string,
        master_record_id string, is_deleted boolean, sales_segment string, geo string,
        industry string, employee_count int, web_domain string, account_notes string,
        created_at timestamp_ntz, system_modstamp timestamp_ntz""",
    "crm_people": """
        person_id bigint, account_id string, lead_source string, created_at timestamp_ntz,
        qualified_at timestamp_ntz""",
    "ip_ranges": """
        first_ip bigint, last_ip bigint, cidr_block string, country_code string,
        cloud_scope string""",
    "issue_notes": """
        id bigint, noteable_type string, noteable_id bigint, namespace_id bigint,
        author_id bigint, is_system boolean, created_at timestamp_ntz, note_text string""",
    "ledger_lines": """
        line_id bigint, transaction_id bigint, transaction_type string, transaction_date date,
        period_month date, subsidiary string, account_number string, department_id bigint,
        amount decimal(18,2), is_deleted boolean, budget_category string""",
    "ledger_setup": """
        record_key string, record_type string, record_name string, account_number string,
        cost_category string, department_id bigint, parent_department_id bigint, sales_geo string,
        period_month date, from_subsidiary string, to_subsidiary string,
        average_rate decimal(18,6), current_rate decimal(18,6)""",
    "marketing_touchpoints": """
        touchpoint_id bigint, person_id bigint, opportunity_id string, campaign_id bigint,
        marketing_channel string, touched_at timestamp_ntz, is_deleted boolean""",
    "namespace_copies": """
        id bigint, parent_id bigint, owner_id bigint, namespace_path string,
        visibility_level string, plan_name string, minutes_limit int, extra_minutes_limit int,
        created_at timestamp_ntz, updated_at timestamp_ntz, _uploaded_at bigint,
        _task_instance string""",
    "opportunity_versions": """
        opportunity_id string, system_modstamp timestamp_ntz, account_id string, owner_id string,
        opportunity_name string, stage_name string, order_type string, net_arr decimal(18,2),
        amount decimal(18,2), created_date date, close_date date, is_web_purchase boolean,
        invoice_number string, is_deleted boolean""",
    "registry_logs": "dt date, log_line string",
    "subscription_charges": """
        charge_id string, subscription_name string, subscription_version int,
        subscription_status string, renewal_names string, term_start_date date,
        term_end_date date, account_id string, namespace_id bigint, license_md5 string,
        license_sha256 string, rate_plan_name string, product_tier string, charge_type string,
        quantity int, list_price decimal(18,2), mrr decimal(18,2), tcv decimal(18,2),
        effective_start_date date, effective_end_date date, invoice_number string,
        created_at timestamp_ntz""",
    "usage_pings": """
        id bigint, uuid string, host_id bigint, created_at timestamp_ntz, source_ip string,
        app_version string, edition string, license_md5 string, license_sha256 string,
        license_expires_on date, payload string""",
    "web_events": """
        event_id string, app_id string, v_tracker string, event_type string, event_name string,
        collector_tstamp timestamp_ntz, derived_tstamp string, domain_userid string,
        domain_sessionid string, user_id bigint, page_urlhost string, page_urlpath string,
        page_urlquery string, refr_urlhost string, se_category string, se_action string,
        se_label string, br_family string, os_family string, contexts string,
        unstruct_event string, uploaded_at timestamp_ntz""",
}
# Metadata that the load adds to every extracted row; never part of the source data.
LOAD_METADATA_COLUMNS = ("_uploaded_at", "_task_instance")


def with_load_time(rows: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add ``_uploaded_at``, the load time in epoch seconds, to extracted rows."""
    return rows.withColumn("_uploaded_at", F.lit(to_epoch(loaded_at)).cast("bigint"))


@dataclass(frozen=True)
class RawTables:
    """A landing directory with one Parquet file or directory, ``NAME.parquet``, per raw table."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its declared schema, if any, to skip schema inference from footers."""
        if name not in SCHEMAS:
            return self.as_landed(name)
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def as_landed(self, name: str) -> DataFrame:
        """Read a table with its inferred schema, for checks, backups and schema drift."""
        return self.spark.read.parquet(self.path(name))

    def path(self, name: str) -> str:
        """Return a table's path."""
        return f"{self.folder}/{name}.parquet"
