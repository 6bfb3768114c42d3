"""Budget utilization over time and the effects of budget changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from headroom.analysis.changes import amount_periods
from headroom.cluster import materialize
from headroom.config import WEEK_DAYS, RunConfig, defaults_to_today
from headroom.functions.literals import literal
from headroom.functions.numbers import ratio, total, micros_to_units
from headroom.functions.paths import resource_id
from headroom.operators.frames import project, aggregate_by
from headroom.operators.joins import as_of_join, lookup_join
from headroom.operators.spans import state_spans
from headroom.plans.budgets import get_amount_spans
from headroom.plans.campaigns import get_current_campaigns
from headroom.plans.keys import BUDGET, CAMPAIGN, CAMPAIGN_DAY_KEYS
from headroom.plans.results import aggregate_campaign_days
from headroom.sources.tables import InputFolder, Inputs


def _filter_since(stats: DataFrame, start_date: DataFrame) -> DataFrame:
    """Filter `stats` to rows on or after the single date in `start_date`, before any shuffle."""
    return stats.filter(col("segments_date") >= start_date.scalar())


def _spans_to_dated_rows(spans: DataFrame) -> DataFrame:
    return spans.withColumnRenamed("first_day", "segments_date").drop("last_day")


def budget_days(inputs: Inputs) -> DataFrame:
    """Compute daily cost and utilization per budget from point-in-time assignments and amounts."""
    budget_path_col = "campaign_campaign_budget"
    campaigns = inputs["campaigns"].select(
        *CAMPAIGN, "shard", "ingest_date", budget_path_col
    )
    spans = _spans_to_dated_rows(state_spans(campaigns, CAMPAIGN, "ingest_date"))
    assignments = project(
        spans, *CAMPAIGN_DAY_KEYS, budget_id=resource_id(budget_path_col)
    )
    daily_stats = aggregate_campaign_days(
        _filter_since(
            inputs["campaign_stats"], campaigns.selectExpr("min(ingest_date)")
        )
    )
    spend = aggregate_by(
        as_of_join(daily_stats, assignments, CAMPAIGN, "segments_date").filter(
            "budget_id IS NOT NULL"
        ),
        ["customer_id", "budget_id", "segments_date"],
        campaign_count="count(*)",
        cost=micros_to_units("sum(cost_micros)"),
    )
    return project(
        as_of_join(
            spend,
            _spans_to_dated_rows(get_amount_spans(inputs["budgets"])),
            BUDGET,
            "segments_date",
        ),
        *spend.columns,
        amount=micros_to_units("amount_micros"),
        utilization=ratio("cost", "amount"),
    )


def change_effects(inputs: Inputs, config: RunConfig) -> DataFrame:
    """Sum metrics for the week before and after each budget change that is at least a week old.

    Metrics cover the campaigns currently assigned to the budget. The change date counts as the
    first day of the week after.
    """
    has_full_week = f"valid_from <= {literal(config.days_ago(WEEK_DAYS))}"
    changes = materialize(
        amount_periods(inputs["budgets"])
        .filter(f"previous_amount IS NOT NULL AND {has_full_week}")
        .select("customer_id", "budget_id", "valid_from", "previous_amount", "amount")
        .withColumnRenamed("valid_from", "changed_on")
    )
    change_keys = [*BUDGET, "changed_on"]
    campaigns = get_current_campaigns(inputs["campaigns"], "budget_id")
    affected_campaigns = lookup_join(
        campaigns, changes.select(*BUDGET), BUDGET, "left_semi"
    )

    start_date = changes.selectExpr(f"date_sub(min(changed_on), {WEEK_DAYS})")
    daily_stats = aggregate_campaign_days(
        _filter_since(inputs["campaign_stats"], start_date)
    )
    budget_day_keys = [*BUDGET, "segments_date"]
    budget_stats = aggregate_by(
        lookup_join(daily_stats, affected_campaigns, CAMPAIGN, "inner"),
        budget_day_keys,
        cost_micros="sum(cost_micros)",
        conversions="sum(conversions)",
    )
    # Include the date in the join key so each change matches 14 days, not the budget's full history.
    dates_expr = (
        f"explode(sequence(changed_on - {WEEK_DAYS}, changed_on + {WEEK_DAYS - 1}))"
    )
    change_stats = project(changes, *change_keys, segments_date=dates_expr).join(
        budget_stats, budget_day_keys
    )
    week_filters = {
        "before": "segments_date < changed_on",
        "after": "segments_date >= changed_on",
    }
    agg_exprs = {
        f"cost_{week}": micros_to_units(total("cost_micros", condition))
        for week, condition in week_filters.items()
    }
    agg_exprs |= {
        f"conversions_{week}": total("conversions", condition)
        for week, condition in week_filters.items()
    }
    effects = changes.join(
        aggregate_by(change_stats, change_keys, **agg_exprs), change_keys, "left"
    )
    return effects.fillna(0.0, list(agg_exprs)).select(*changes.columns, *agg_exprs)


def daily_budget_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each budget's daily utilization, using its campaigns and amount as of that day."""
    return budget_days(InputFolder(spark, data_dir))


@defaults_to_today
def budget_change_effect(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    """Return spend and conversions for the week before and the week after each budget change."""
    effects = change_effects(InputFolder(spark, data_dir), config)
    return effects.withColumnRenamed("budget_id", "campaign_budget_id")
