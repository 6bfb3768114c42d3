"""Registry of named queries. Each takes a SparkSession and an input directory, and returns a DataFrame.

Queries that depend on the run date or the reference currency also take a `config`.
"""

from headroom.analysis.advice import (
    recommendation_adoption,
    recommendation_lifetimes,
    recommendation_week_over_week,
)
from headroom.analysis.allocation import (
    extra_budget_allocation,
    unused_budget_redistribution,
)
from headroom.analysis.budget_advice import advice_by_budget, budget_option_returns
from headroom.analysis.budget_use import budget_change_effect, daily_budget_utilization
from headroom.analysis.changes import (
    budget_history,
    campaign_changes,
    target_change_counts,
)
from headroom.analysis.currencies import (
    spend_at_daily_rates,
    spend_in_reference_currencies,
)
from headroom.analysis.demand import budget_limited_streaks, missed_demand_estimate
from headroom.analysis.history import opportunity_history
from headroom.analysis.links import budget_move_chains, linked_campaign_groups
from headroom.analysis.performance import (
    approx_active_campaigns,
    approx_roas_quantiles,
    performance_cube,
    portfolio_performance,
)
from headroom.analysis.pooled import (
    budget_move_efficiency,
    month_end_pacing,
    shared_budget_use,
)
from headroom.analysis.targets import target_limited_campaigns
from headroom.analysis.trends import spend_anomalies, trailing_metrics_by_day
from headroom.audits.funnel import recommendation_funnel
from headroom.audits.loads import load_gap_audit
from headroom.audits.rates import rate_coverage_audit
from headroom.audits.references import broken_reference_audit
from headroom.audits.results import restatement_audit, shard_overlap_audit
from headroom.audits.values import unreadable_value_audit
from headroom.jobs.backfill import reports_first_backfill
from headroom.jobs.daily import daily_run
from headroom.jobs.dashboard import published_dashboard
from headroom.jobs.publish import custom_range_instances
from headroom.jobs.rate_sync import fx_daily_sync, fx_first_backfill
from headroom.jobs.readiness import input_readiness
from headroom.jobs.refresh import delivery_validation, stats_refresh_load
from headroom.models.backtest import uplift_backtest
from headroom.models.budget_plan import optimal_budget_plan
from headroom.models.curves import spend_response_curves
from headroom.models.forecast import weekly_spend_forecast
from headroom.models.limits import budget_limit_classifier, campaign_segments
from headroom.plans.accounts import latest_accounts
from headroom.plans.budgets import latest_budgets
from headroom.plans.campaigns import (
    active_campaigns,
    campaign_names_by_budget,
    campaign_setting_flags,
)
from headroom.plans.metrics import campaign_metric_windows, latest_campaign_targets
from headroom.plans.rates import fx_feed_parse, latest_fx_rates
from headroom.plans.recommendations import (
    current_recommendations,
    embedded_id_decode,
    recommendation_impacts,
    recommendation_proposals,
)
from headroom.plans.results import latest_complete_day, rolling_metrics
from headroom.plans.strategies import portfolio_strategies
from headroom.report.build import (
    opportunity_report,
    report_bidding_targets,
    report_budget_use,
    report_campaign_profile,
    report_converted_amounts,
    report_move_sources,
    report_results_30_days,
    report_results_custom_range,
    report_rows,
    report_uplift,
)
from headroom.report.pages import (
    page_account_rollup,
    page_budget_reallocation,
    page_currency_totals,
    page_limited_by_budget,
    page_spend_vs_budget,
    page_target_adjustment,
    top_opportunities,
)
from headroom.streaming.advice import stream_current_recommendations
from headroom.streaming.deliveries import stream_refresh_apply
from headroom.streaming.pairing import stream_stats_metrics_join
from headroom.streaming.rates import stream_fx_sync
from headroom.streaming.spend import stream_daily_spend, stream_overspend_alerts

QUERIES = {
    query.__name__: query
    for query in (
        latest_accounts,
        latest_budgets,
        campaign_setting_flags,
        active_campaigns,
        campaign_names_by_budget,
        latest_campaign_targets,
        campaign_metric_windows,
        fx_feed_parse,
        latest_fx_rates,
        current_recommendations,
        recommendation_impacts,
        recommendation_proposals,
        embedded_id_decode,
        latest_complete_day,
        rolling_metrics,
        portfolio_strategies,
        opportunity_report,
        report_rows,
        report_campaign_profile,
        report_budget_use,
        report_bidding_targets,
        report_results_30_days,
        report_results_custom_range,
        report_uplift,
        report_converted_amounts,
        report_move_sources,
        page_limited_by_budget,
        page_spend_vs_budget,
        page_budget_reallocation,
        page_target_adjustment,
        page_account_rollup,
        page_currency_totals,
        top_opportunities,
        reports_first_backfill,
        daily_run,
        custom_range_instances,
        published_dashboard,
        fx_daily_sync,
        fx_first_backfill,
        input_readiness,
        stats_refresh_load,
        delivery_validation,
        recommendation_week_over_week,
        recommendation_lifetimes,
        recommendation_adoption,
        opportunity_history,
        advice_by_budget,
        budget_option_returns,
        extra_budget_allocation,
        unused_budget_redistribution,
        daily_budget_utilization,
        budget_change_effect,
        budget_history,
        campaign_changes,
        target_change_counts,
        spend_at_daily_rates,
        spend_in_reference_currencies,
        budget_limited_streaks,
        missed_demand_estimate,
        linked_campaign_groups,
        budget_move_chains,
        performance_cube,
        portfolio_performance,
        approx_active_campaigns,
        approx_roas_quantiles,
        shared_budget_use,
        budget_move_efficiency,
        month_end_pacing,
        target_limited_campaigns,
        trailing_metrics_by_day,
        spend_anomalies,
        recommendation_funnel,
        load_gap_audit,
        rate_coverage_audit,
        broken_reference_audit,
        restatement_audit,
        shard_overlap_audit,
        unreadable_value_audit,
        stream_current_recommendations,
        stream_refresh_apply,
        stream_stats_metrics_join,
        stream_fx_sync,
        stream_daily_spend,
        stream_overspend_alerts,
        uplift_backtest,
        optimal_budget_plan,
        spend_response_curves,
        weekly_spend_forecast,
        campaign_segments,
        budget_limit_classifier,
    )
}
