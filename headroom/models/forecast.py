"""Weekly campaign spend forecasts based on the previous four weeks.

The forecast is an exponentially weighted mean of those weeks, times a drift factor. Spend differs
by orders of magnitude between campaigns and currencies, so decay and drift are chosen to minimise
relative error over all earlier weeks of all campaigns. Campaigns active in all four weeks behave
differently from new or sporadic ones, so parameters are fitted per number of active weeks.
"""

from datetime import date, timedelta
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from headroom.cluster import materialize
from headroom.config import WEEK_DAYS, RunConfig, defaults_to_today
from headroom.functions.literals import literal
from headroom.functions.numbers import ratio, total, micros_to_units
from headroom.operators.frames import over_clause, project, aggregate_by
from headroom.plans.keys import CAMPAIGN
from headroom.plans.results import with_measures
from headroom.sources.tables import read_table

LAGS = 4
# Grid search values. Ties go to the earlier value.
DECAYS = (0.0, 0.3, 0.6, 0.9)
DRIFTS = (1.0, 0.95, 1.05, 0.8, 1.25)
# Weight of the pooled error when fitting one campaign group, as an equivalent number of examples.
POOLED_WEIGHT = 20

# Forecasts read the `weeks` array: the target week, then the earlier weeks, most recent first.
# A week without rows is null.
_ACTIVE_WEEKS = f"array_size(array_compact(slice(weeks, 2, {LAGS})))"
_ACTUAL = "coalesce(weeks[0], 0)"


class Smoother(NamedTuple):
    decay: float
    drift: float

    def forecast(self) -> str:
        weights = [self.decay**lag for lag in range(LAGS)]
        terms = (
            f"{literal(self.drift * weight / sum(weights))} * coalesce(weeks[{lag + 1}], 0)"
            for lag, weight in enumerate(weights)
        )
        return f"greatest({' + '.join(terms)}, 0D)"

    def total_error(self) -> str:
        error = ratio(
            f"abs({self.forecast()} - {_ACTUAL})", f"{self.forecast()} + abs({_ACTUAL})"
        )
        return f"sum(coalesce({error}, 0))"


CANDIDATES = [Smoother(*pair) for pair in product(DECAYS, DRIFTS)]


def build_weekly_cost_history(stats: DataFrame, cutoff: date) -> DataFrame:
    """Return one row per campaign and active week, with the `weeks` array for the next forecast.

    The week ending on `cutoff` has `age` 1.
    """
    last_day = literal(cutoff + timedelta(weeks=1))
    stats_with_age = project(
        with_measures(stats.filter(f"segments_date <= {last_day}")),
        "*",
        age=f"datediff({last_day}, segments_date) DIV {WEEK_DAYS}",
    )
    weekly = aggregate_by(
        stats_with_age, [*CAMPAIGN, "age"], cost=micros_to_units(total("cost_micros"))
    )
    frame_bounds = ["1 PRECEDING", *(f"{n} FOLLOWING" for n in range(LAGS))]
    costs = (
        f"max(cost) {over_clause(CAMPAIGN, 'age', f'RANGE BETWEEN {bound} AND {bound}')}"
        for bound in frame_bounds
    )
    return project(weekly, *CAMPAIGN, "age", weeks=f"array({', '.join(costs)})").filter(
        "age > 0"
    )


def fit_smoothers(history: DataFrame) -> dict[int, Smoother]:
    """Select the best smoother per number of active weeks, scoring all candidates in one pass.

    Each group's errors are shrunk towards the pooled errors, so small groups follow the pooled fit.
    """
    scores = aggregate_by(
        project(history.filter("age > 1"), "weeks", active_weeks=_ACTIVE_WEEKS),
        ["active_weeks"],
        example_count="count(*)",
        errors=f"array({', '.join(candidate.total_error() for candidate in CANDIDATES)})",
    ).collect()
    group_errors = {row.active_weeks: np.array(row.errors) for row in scores}
    pooled_errors = sum(group_errors.values()) / max(
        sum(row.example_count for row in scores), 1
    )
    return {
        n_active: CANDIDATES[
            np.argmin(group_errors.get(n_active, 0) + POOLED_WEIGHT * pooled_errors)
        ]
        for n_active in range(1, LAGS + 1)
    }


def forecast_next_week(stats: DataFrame, cutoff: date) -> DataFrame:
    """Forecast the week after `cutoff` for each campaign active in the week ending on `cutoff`.

    Rows after `cutoff` only populate `actual_cost` and never affect the forecast.
    """
    history = materialize(build_weekly_cost_history(stats, cutoff))
    smoothers = fit_smoothers(history)
    group_forecasts = (
        smoothers[n_active].forecast() for n_active in range(1, LAGS + 1)
    )
    return project(
        history.filter("age = 1"),
        "customer_id",
        "campaign_id",
        previous_cost="weeks[1]",
        actual_cost=_ACTUAL,
        forecast_cost=f"element_at(array({', '.join(group_forecasts)}), {_ACTIVE_WEEKS})",
    )


@defaults_to_today
def weekly_spend_forecast(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    """Return each campaign's forecast and actual spend for the last full week."""
    stats = read_table(spark, data_dir, "campaign_stats")
    return forecast_next_week(stats, cutoff=config.days_ago(WEEK_DAYS + 1))
