"""Diminishing-returns curves: each campaign's conversions as a power law of its spend."""

from pyspark.sql import DataFrame, SparkSession

from headroom.functions.literals import literal
from headroom.functions.numbers import ratio, micros_to_units
from headroom.operators.frames import project, aggregate_by
from headroom.plans.keys import CAMPAIGN
from headroom.plans.results import aggregate_campaign_days
from headroom.sources.tables import read_table

MIN_DAYS = 14
# A measure is treated as constant unless its daily max/min ratio exceeds this value.
MIN_SPREAD = 1.0001

# The moments of x = ln(cost) and y = ln(conversions). They are mergeable aggregates, so a single
# groupBy fits the regressions for all campaigns.
LOG_MOMENTS = {
    "day_count": "count(x)",
    "mean_x": "avg(x)",
    "mean_y": "avg(y)",
    "var_x": "var_pop(x)",
    "var_y": "var_pop(y)",
    "cov_xy": "covar_pop(x, y)",
}
_IS_USABLE = "cost_micros > 0 AND conversions > 0"


def with_log_columns(daily_stats: DataFrame) -> DataFrame:
    """Add `x` = ln(cost) and `y` = ln(conversions), both null unless both inputs are positive."""
    logs = {"x": f"ln({micros_to_units('cost_micros')})", "y": "ln(conversions)"}
    return project(
        daily_stats,
        "*",
        **{axis: f"if({_IS_USABLE}, {logs[axis]}, NULL)" for axis in logs},
    )


def response_curves(daily_stats: DataFrame) -> DataFrame:
    """Regress ln(conversions) on ln(cost) by least squares for each campaign with enough data."""
    has_variation = " AND ".join(
        f"max({name}) > {literal(MIN_SPREAD)} * min({name})"
        for name in ("cost_micros", "conversions")
    )
    moments = aggregate_by(
        with_log_columns(daily_stats.filter(_IS_USABLE)),
        CAMPAIGN,
        **LOG_MOMENTS,
        varies=has_variation,
    )
    return project(
        moments.filter(f"day_count >= {MIN_DAYS} AND varies"),
        "customer_id",
        "campaign_id",
        "day_count",
        elasticity=ratio("cov_xy", "var_x"),
        intercept="mean_y - elasticity * mean_x",
        r_squared=ratio("cov_xy * cov_xy", "var_x * var_y"),
        gain_at_20_percent="pow(1.2D, elasticity) - 1",
    )


def spend_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each campaign's spend response curve, as a cross-check on predicted uplift."""
    return response_curves(
        aggregate_campaign_days(read_table(spark, data_dir, "campaign_stats"))
    )
