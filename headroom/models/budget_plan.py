"""Daily budget allocation that maximises each manager's conversions at constant total spend.

Multiplying a campaign's spend by m is assumed to multiply its conversions by m^elasticity.
Campaigns on a shared budget are scaled together. At the optimum, all budgets that are not at a
bound have the same marginal return, so the optimiser searches for one value per manager and
never needs to collect a manager's budgets into a single partition.
"""

from pyspark.sql import DataFrame, SparkSession

from headroom.cluster import materialize
from headroom.config import RECENT_DAYS, Period, RunConfig, defaults_to_today
from headroom.functions.literals import literal
from headroom.functions.numbers import ratio, total, micros_to_units
from headroom.functions.targets import effective_target
from headroom.models.curves import LOG_MOMENTS, with_log_columns
from headroom.operators.frames import project, aggregate_by
from headroom.operators.joins import lookup_join
from headroom.plans.budgets import HIGH_UTILIZATION_THRESHOLD, get_current_amounts
from headroom.plans.campaigns import get_current_campaigns
from headroom.plans.keys import ACCOUNT, BUDGET, CAMPAIGN
from headroom.plans.metrics import BUDGET_LIMITED_THRESHOLD
from headroom.plans.rates import get_accounts_with_rates
from headroom.plans.results import aggregate_deduplicated_campaign_days
from headroom.plans.strategies import with_bidding
from headroom.sources.tables import InputFolder, Inputs

# Limit extrapolation of the curves to between half and twice the current spend.
MIN_MULTIPLIER = 0.5
MAX_MULTIPLIER = 2.0
# The range enforces positive, diminishing returns. A campaign's own slope outweighs the pooled
# slope once its sum of squared deviations in ln(cost) exceeds PRIOR_WEIGHT.
ELASTICITY_RANGE = (0.05, 0.95)
DEFAULT_ELASTICITY = 0.5
PRIOR_WEIGHT = 5.0

# Each pass narrows the bracket on a manager's marginal return to one of this many subintervals.
SEARCH_PARTS = 32
SEARCH_PASSES = 3
_ROUNDING_TOLERANCE = 1e-9


def _clamp(value: str, low: str, high: str) -> str:
    return f"least(greatest({value}, {low}), {high})"


def campaign_curves(stats: DataFrame, config: RunConfig) -> DataFrame:
    """Return daily averages and `elasticity` per campaign with spend in the last 30 full days.

    The elasticity is fitted on the campaign's entire history of full days.
    """
    daily_stats = with_log_columns(
        aggregate_deduplicated_campaign_days(
            stats.filter(f"segments_date < {literal(config.as_of)}")
        )
    )
    is_recent = Period(config.recent.first, config.yesterday).covers("segments_date")
    averages = {
        "spend": f"{micros_to_units(total('cost_micros', is_recent))} / {RECENT_DAYS}",
        "conversions": f"greatest({total('conversions', is_recent)}, 0) / {RECENT_DAYS}",
        "conversion_value": f"{total('conversion_value', is_recent)} / {RECENT_DAYS}",
    }
    moments = materialize(
        aggregate_by(daily_stats, CAMPAIGN, **averages, **LOG_MOMENTS).filter(
            "spend > 0"
        )
    )

    def shrink_slope(xy: str, xx: str, prior: str) -> str:
        weight = literal(PRIOR_WEIGHT)
        return (
            f"(coalesce({xy}, 0) + {weight} * {prior}) / (coalesce({xx}, 0) + {weight})"
        )

    xy, xx = "cov_xy * day_count", "var_x * day_count"
    pooled_slope = moments.selectExpr(
        shrink_slope(f"sum({xy})", f"sum({xx})", literal(DEFAULT_ELASTICITY))
    )
    return project(
        moments.withColumn("pooled", pooled_slope.scalar()),
        *CAMPAIGN,
        *averages,
        elasticity=_clamp(
            shrink_slope(xy, xx, "pooled"), *map(literal, ELASTICITY_RANGE)
        ),
    )


def budget_curves(inputs: Inputs, config: RunConfig) -> DataFrame:
    """Return each current budget's combined response curve and multiplier `ceiling`.

    Cost per conversion rises with spend, so a budget may grow only until one of its campaigns
    would miss its CPA or ROAS target, and not at all if one already does. A budget that is neither
    highly utilised nor limiting a campaign cannot grow either, as the increase would go unspent.
    """
    current_campaigns = get_current_campaigns(
        inputs["campaigns"], "budget_id", "strategy_id"
    )
    active_campaigns = current_campaigns.join(
        campaign_curves(inputs["campaign_stats"], config), CAMPAIGN
    )
    campaigns = with_bidding(active_campaigns, inputs, config)

    cpa_slack = ratio(f"{effective_target('Cpa')} * conversions", "spend")
    roas_slack = ratio("conversion_value", f"spend * {effective_target('Roas')}")
    weighted_elasticity = ratio("sum(elasticity * conversions)", "sum(conversions)")
    combined_curves = aggregate_by(
        project(campaigns, "*", slack=f"least({cpa_slack}, {roas_slack})"),
        BUDGET,
        local_spend="sum(spend)",
        daily_conversions="sum(conversions)",
        elasticity=f"coalesce({weighted_elasticity}, avg(elasticity))",
        target_room="min(if(slack < 1, 1, pow(slack, 1 / (1 - elasticity))))",
        is_limited=f"max(searchBudgetLostImpressionShare) >= {literal(BUDGET_LIMITED_THRESHOLD)}",
    )
    budgets = get_current_amounts(inputs["budgets"]).join(
        combined_curves, BUDGET, "left"
    )
    has_demand = (
        f"is_limited OR local_spend >= {literal(HIGH_UTILIZATION_THRESHOLD)} * amount"
    )
    return project(
        lookup_join(budgets, get_accounts_with_rates(inputs, config.currency), ACCOUNT),
        "mccId",
        "customer_id",
        "budget_id",
        "amount",
        "elasticity",
        "local_spend",
        daily_spend=ratio("coalesce(local_spend, 0)", "rate"),
        daily_conversions="coalesce(daily_conversions, 0)",
        ceiling=f"if({has_demand}, least(target_room, {literal(MAX_MULTIPLIER)}), 1)",
        status="""CASE WHEN (amount > 0) IS NOT TRUE THEN 'no_amount'
                       WHEN (local_spend > 0) IS NOT TRUE THEN 'no_spend'
                       WHEN (rate > 0) IS NOT TRUE THEN 'no_rate' ELSE 'planned' END""",
    )


def _multiplier(log_price: str) -> str:
    """Return SQL for the clamped multiplier at which the log marginal return is `log_price`."""
    unconstrained = f"exp((log_marginal - ({log_price})) / (1 - elasticity))"
    return _clamp(unconstrained, literal(MIN_MULTIPLIER), "ceiling")


def _narrow_brackets(adjustable_budgets: DataFrame, brackets: DataFrame) -> DataFrame:
    """Narrow each manager's bracket to the interval where planned spend crosses current spend."""
    search_grid = project(
        lookup_join(adjustable_budgets, brackets, ["mccId"]),
        "*",
        step=f"explode(sequence(0, {SEARCH_PARTS}))",
    )
    excess_spend = aggregate_by(
        project(search_grid, "*", price=f"low + (high - low) * step / {SEARCH_PARTS}"),
        ["mccId", "step", "price"],
        excess=total(f"daily_spend * ({_multiplier('price')} - 1)"),
    )
    # Pin each endpoint to its side, since rounding can flip the sign of a near-zero excess.
    is_low = f"(step = 0 OR (excess > 0 AND step < {SEARCH_PARTS}))"
    return aggregate_by(
        excess_spend,
        ["mccId"],
        low=f"max(price) FILTER (WHERE {is_low})",
        high=f"min(price) FILTER (WHERE NOT {is_low})",
        low_excess=f"min(excess) FILTER (WHERE {is_low})",
        high_excess=f"max(excess) FILTER (WHERE NOT {is_low})",
    )


def optimise(curves: DataFrame) -> DataFrame:
    """Add the optimal `multiplier` to each row of `curves`; it is 1 unless the status is 'planned'.

    Interpolates between the plans at the final bracket's endpoints to preserve total spend exactly.
    A budget without conversions gets a tiny marginal return, so it only receives leftover spend.
    """
    marginal_return = ratio(
        "greatest(daily_conversions, 1e-9) * elasticity", "daily_spend"
    )
    curves = materialize(project(curves, "*", log_marginal=f"ln({marginal_return})"))
    adjustable_budgets = curves.filter("status = 'planned'")
    brackets = aggregate_by(
        adjustable_budgets, ["mccId"], low="min(log_marginal)", high="max(log_marginal)"
    )
    for _ in range(SEARCH_PASSES):
        brackets = _narrow_brackets(adjustable_budgets, brackets)

    weight = _clamp(ratio("low_excess", "low_excess - high_excess"), "0", "1")
    optimal_multiplier = (
        f"(1 - {weight}) * {_multiplier('low')} + {weight} * {_multiplier('high')}"
    )
    return project(
        lookup_join(curves, brackets, ["mccId"]),
        *curves.drop("log_marginal").columns,
        multiplier=f"if(status = 'planned', {optimal_multiplier}, 1)",
    )


def budget_plan(inputs: Inputs, config: RunConfig) -> DataFrame:
    """Return one row per current budget, with its proposed amount and expected daily results.

    Amounts are in the account's currency and spend in the reference currency. A budget that
    cannot be planned keeps its amount, and its `status` says why. Lowering a budget saves nothing
    until it falls below actual spend, so cuts apply to the lesser of amount and spend.
    """
    is_cut = f"multiplier < {literal(1 - _ROUNDING_TOLERANCE)}"
    return project(
        optimise(budget_curves(inputs, config)),
        "mccId",
        "customer_id",
        "budget_id",
        "status",
        "elasticity",
        "multiplier",
        "amount",
        proposed_amount=f"if({is_cut}, least(amount, local_spend), amount) * multiplier",
        **{
            config.converted("daily_spend"): "daily_spend",
            config.converted("planned_spend"): "daily_spend * multiplier",
        },
        daily_conversions="daily_conversions",
        planned_conversions="daily_conversions * pow(multiplier, coalesce(elasticity, 0))",
    )


@defaults_to_today
def optimal_budget_plan(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    """Return daily budgets that maximise each manager's conversions at constant total spend."""
    return budget_plan(InputFolder(spark, data_dir), config)
