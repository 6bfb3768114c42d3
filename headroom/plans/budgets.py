"""Current state of budgets."""

from pyspark.sql import DataFrame, SparkSession

from headroom.functions.numbers import micros, micros_to_units
from headroom.operators.frames import project
from headroom.operators.joins import lookup_join
from headroom.operators.newest import get_latest_snapshots
from headroom.operators.spans import state_spans
from headroom.plans.keys import BUDGET, rename_keys_for_report
from headroom.sources.tables import read_table

# Below this utilization, a budget is not the limiting factor for its campaigns.
HIGH_UTILIZATION_THRESHOLD = 0.7

_AMOUNT_COLUMN = "campaign_budget_amount_micros"


def _with_budget_id(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumnRenamed("campaign_budget_id", "budget_id")


def _select_amount_snapshots(snapshots: DataFrame) -> DataFrame:
    return _with_budget_id(snapshots).select(
        *BUDGET, "shard", "ingest_date", _AMOUNT_COLUMN
    )


def get_current_budgets(snapshots: DataFrame) -> DataFrame:
    """Return one row per account and budget. An invalid amount is null, never an older value."""
    return project(
        get_latest_snapshots(_with_budget_id(snapshots), BUDGET),
        "customer_id",
        "budget_id",
        campaignBudgetName="campaign_budget_name",
        campaignBudgetAmount=micros_to_units(micros(_AMOUNT_COLUMN)),
        campaignBudgetTotalAmount=micros_to_units(
            micros("campaign_budget_total_amount_micros")
        ),
        campaignBudgetDeliveryMethod="campaign_budget_delivery_method",
        campaignBudgetIsShared="campaign_budget_explicitly_shared",
    )


def get_current_amounts(snapshots: DataFrame) -> DataFrame:
    """Return only the current daily amount of each budget, as `amount_micros` and `amount`."""
    latest = get_latest_snapshots(_select_amount_snapshots(snapshots), BUDGET)
    return project(
        latest,
        *BUDGET,
        amount_micros=micros(_AMOUNT_COLUMN),
        amount=micros_to_units("amount_micros")
    )


def get_amount_spans(snapshots: DataFrame) -> DataFrame:
    """Return each budget's `amount_micros` history as spans from `first_day` to `last_day`."""
    amounts = project(
        _select_amount_snapshots(snapshots), "*", amount_micros=micros(_AMOUNT_COLUMN)
    )
    return state_spans(amounts.drop(_AMOUNT_COLUMN), BUDGET, "ingest_date")


def get_budget_periods(settings: DataFrame) -> DataFrame:
    """Return the period type (daily or custom) of each budget id."""
    latest = get_latest_snapshots(_with_budget_id(settings), ["budget_id"])
    return project(latest, "budget_id", campaignBudgetType="campaign_budget_period")


def get_budgets_with_periods(snapshots: DataFrame, settings: DataFrame) -> DataFrame:
    budgets = get_current_budgets(snapshots)
    with_periods = lookup_join(budgets, get_budget_periods(settings), ["budget_id"])
    return with_periods.select(*budgets.columns, "campaignBudgetType")


def latest_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current budgets, with amounts in currency units and the budget period."""
    snapshots = read_table(spark, data_dir, "budgets")
    settings = read_table(spark, data_dir, "budget_settings")
    return rename_keys_for_report(get_budgets_with_periods(snapshots, settings))
