"""Registry of jobs that run on a directory of raw tables, as ``job(spark, data_dir, ...)``."""

from martwright.exports.backup import table_backup
from martwright.exports.contacts import changed_contact_export
from martwright.exports.sample import web_event_dev_sample
from martwright.finance.budgets import budget_against_actuals
from martwright.finance.cloud_costs import cloud_cost_allocation, cloud_unit_costs
from martwright.finance.fiscal_calendar import fiscal_date_dimension
from martwright.finance.income_statement import income_statement_run
from martwright.ingest.builds import build_dedupe_merge, build_options_pivot
from martwright.ingest.cloud_billing import cloud_billing_load
from martwright.ingest.crm_snapshots import crm_validate_and_snapshot
from martwright.ingest.full_copies import full_copy_load
from martwright.issues.assignments import assignment_events
from martwright.issues.backlog import open_issue_daily
from martwright.issues.labels import label_states
from martwright.issues.redirects import issue_redirect_map
from martwright.issues.service_levels import support_first_reply_sla
from martwright.marketing.account_matching import family_top_domains
from martwright.marketing.channels import web_channel_attribution
from martwright.marketing.contact_mart import marketing_contact_mart
from martwright.marketing.feature_requests import user_request_priority
from martwright.marketing.leads import lead_to_revenue
from martwright.marketing.mailing_list import marketing_contact_list
from martwright.marketing.touchpoints import touchpoint_attribution_models
from martwright.namespaces.health import hosted_subscription_health
from martwright.namespaces.history import (
    namespace_check_snapshot,
    namespace_plan_periods,
    namespace_scd2_from_copies,
    namespace_trials,
)
from martwright.namespaces.lineage import namespace_lineage, namespace_lineage_history
from martwright.namespaces.quota import ci_minutes_quota
from martwright.namespaces.subscriptions import namespace_subscription_bridge
from martwright.pings.configuration import (
    ping_settings_history,
    ping_settings_wide,
    ping_topology_services,
)
from martwright.pings.counters import ping_counter_smoothing, ping_stage_adoption
from martwright.pings.customers import (
    account_stage_usage,
    ping_active_subscription_map,
    subscription_health_metrics,
)
from martwright.pings.flattened import ping_metric_flatten
from martwright.pings.fleet import (
    installation_subscription_months,
    ping_fleet_estimates,
    ping_opt_in_rates,
)
from martwright.pings.instances import ip_country_map, ping_instance_dimension
from martwright.pings.metrics import ping_metric_monthly, ping_metric_versions
from martwright.pings.rolling import ping_metric_rolling_facts
from martwright.pings.uncharged import uncharged_subscription_pings
from martwright.plans.namespace_counters import namespace_metric_backfill
from martwright.privacy.protection import mask_columns_by_role, pseudonymize_users
from martwright.privacy.scanning import sensitive_column_scan
from martwright.product.active_users import (
    approx_active_users,
    monthly_active_users,
    stage_user_months,
)
from martwright.product.cohorts import user_retention_cohorts
from martwright.product.free_usage import free_usage_monthly
from martwright.product.registry_costs import container_download_costs
from martwright.product.runners import ci_runner_activity_daily, runner_cost_monthly
from martwright.product.usage_events import usage_daily_rollups, usage_event_fact
from martwright.quality.freshness import source_freshness, source_rows_per_day
from martwright.quality.scorecard import data_test_scorecard
from martwright.quality.volume import row_volume_checks
from martwright.revenue.deal_matching import subscription_opportunity_match
from martwright.revenue.discounts import discount_mart
from martwright.revenue.lineage import subscription_renewal_lineage
from martwright.revenue.movement import arr_change_reasons, arr_delta_parent_month
from martwright.revenue.mrr import arr_mart, mrr_fact
from martwright.revenue.renewals import available_to_renew
from martwright.revenue.restatements import arr_restatements
from martwright.revenue.retention import (
    account_retention_reasons,
    parent_account_retention,
    subscription_lineage_retention,
)
from martwright.revenue.segmentation import arr_segmentation
from martwright.sales.accounts import merged_account_map, sales_account_year_summary
from martwright.sales.coverage import (
    open_deals_per_quarter_day,
    sales_coverage_curves,
    sales_velocity_daily,
)
from martwright.sales.deal_fact import opportunity_star_fact
from martwright.sales.movement import (
    deal_movement_daily,
    deal_quarter_movement,
    deal_stage_dates,
    open_deal_deltas,
)
from martwright.sales.snapshots import opportunity_daily_snapshot
from martwright.sales.velocity import sales_velocity_against_targets
from martwright.science.account_features import expansion_features
from martwright.science.account_propensity import (
    propensity_to_contract,
    propensity_to_expand,
)
from martwright.science.segmentation import namespace_segmentation
from martwright.science.trial_propensity import trial_purchase_propensity
from martwright.web.behavior import behavior_event_fact
from martwright.web.funnels import checkout_step_funnel, purchase_session_funnel
from martwright.web.lookback import structured_events_lookback
from martwright.web.monthly_events import web_event_month_build
from martwright.web.pages import page_stage_events, web_page_dimension
from martwright.web.payloads import experiment_contexts, unstructured_event_unpack
from martwright.web.sessions import web_page_views, web_sessions

JOBS = (
    # Model and counter runs
    namespace_metric_backfill,
    # Ingestion
    build_dedupe_merge,
    build_options_pivot,
    cloud_billing_load,
    crm_validate_and_snapshot,
    full_copy_load,
    # Exports
    changed_contact_export,
    table_backup,
    web_event_dev_sample,
    # Clickstream
    behavior_event_fact,
    checkout_step_funnel,
    experiment_contexts,
    page_stage_events,
    purchase_session_funnel,
    structured_events_lookback,
    unstructured_event_unpack,
    web_event_month_build,
    web_page_dimension,
    web_page_views,
    web_sessions,
    # Namespaces
    ci_minutes_quota,
    hosted_subscription_health,
    namespace_check_snapshot,
    namespace_lineage,
    namespace_lineage_history,
    namespace_plan_periods,
    namespace_scd2_from_copies,
    namespace_subscription_bridge,
    namespace_trials,
    # Product usage
    approx_active_users,
    ci_runner_activity_daily,
    container_download_costs,
    free_usage_monthly,
    monthly_active_users,
    runner_cost_monthly,
    stage_user_months,
    usage_daily_rollups,
    usage_event_fact,
    user_retention_cohorts,
    # Issues
    assignment_events,
    issue_redirect_map,
    label_states,
    open_issue_daily,
    support_first_reply_sla,
    # Usage pings
    account_stage_usage,
    installation_subscription_months,
    ip_country_map,
    ping_active_subscription_map,
    ping_counter_smoothing,
    ping_fleet_estimates,
    ping_instance_dimension,
    ping_metric_flatten,
    ping_metric_monthly,
    ping_metric_rolling_facts,
    ping_metric_versions,
    ping_opt_in_rates,
    ping_settings_history,
    ping_settings_wide,
    ping_stage_adoption,
    ping_topology_services,
    subscription_health_metrics,
    uncharged_subscription_pings,
    # Recurring revenue
    account_retention_reasons,
    arr_change_reasons,
    arr_delta_parent_month,
    arr_mart,
    arr_restatements,
    arr_segmentation,
    available_to_renew,
    discount_mart,
    mrr_fact,
    parent_account_retention,
    subscription_lineage_retention,
    subscription_opportunity_match,
    subscription_renewal_lineage,
    # Sales
    deal_movement_daily,
    deal_quarter_movement,
    deal_stage_dates,
    merged_account_map,
    open_deal_deltas,
    open_deals_per_quarter_day,
    opportunity_daily_snapshot,
    opportunity_star_fact,
    sales_account_year_summary,
    sales_coverage_curves,
    sales_velocity_against_targets,
    sales_velocity_daily,
    # Marketing
    family_top_domains,
    lead_to_revenue,
    marketing_contact_list,
    marketing_contact_mart,
    touchpoint_attribution_models,
    user_request_priority,
    web_channel_attribution,
    # Finance
    cloud_cost_allocation,
    cloud_unit_costs,
    fiscal_date_dimension,
    budget_against_actuals,
    income_statement_run,
    # Data science
    expansion_features,
    namespace_segmentation,
    propensity_to_contract,
    propensity_to_expand,
    trial_purchase_propensity,
    # Data quality
    data_test_scorecard,
    row_volume_checks,
    source_freshness,
    source_rows_per_day,
    # Privacy
    mask_columns_by_role,
    pseudonymize_users,
    sensitive_column_scan,
)
