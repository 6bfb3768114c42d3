"""Convert spend at historical daily exchange rates, unlike the report, which uses the latest rate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from headroom.config import RunConfig, defaults_to_today
from headroom.functions.literals import literal
from headroom.functions.numbers import ratio, total, micros_to_units
from headroom.operators.frames import project, aggregate_by
from headroom.operators.joins import as_of_join, lookup_join
from headroom.plans.accounts import get_current_accounts
from headroom.plans.keys import ACCOUNT
from headroom.plans.rates import build_rate_history, filter_by_target_currency
from headroom.plans.results import aggregate_measures
from headroom.sources.tables import InputFolder, Inputs

# The reference currencies that a dashboard can choose from.
REFERENCE_CURRENCIES = ("EUR", "USD", "GBP")

_CURRENCY_PAIR = ["currency", "reference_currency"]


def _daily_account_costs(inputs: Inputs) -> DataFrame:
    daily_stats = aggregate_measures(
        inputs["campaign_stats"], [*ACCOUNT, "segments_date"]
    )
    return project(
        lookup_join(daily_stats, get_current_accounts(inputs["ad_accounts"]), ACCOUNT),
        "customer_id",
        "segments_date",
        currency="currencyCode",
        cost=micros_to_units("cost_micros"),
    )


def _forward_fill_rates(rates: DataFrame, stats: DataFrame) -> DataFrame:
    """Forward-fill each currency pair's rate to every date in `stats`.

    Accounts can be heavily skewed toward one currency, so the as-of join runs on distinct dates
    only, and the spend rows need just an equi-join.
    """
    quotes = project(
        rates,
        "rate_date",
        "rate",
        currency="base_currency",
        reference_currency="target_currency",
        segments_date="rate_date",
    )
    dates = (
        stats.select("segments_date")
        .distinct()
        .selectExpr("collect_list(segments_date)")
    )
    pairs = quotes.select(*_CURRENCY_PAIR).distinct().withColumn("days", dates.scalar())
    date_spine = project(pairs, *_CURRENCY_PAIR, segments_date="explode(days)")
    return as_of_join(date_spine, quotes, _CURRENCY_PAIR, "segments_date")


def daily_converted_spend(inputs: Inputs, config: RunConfig) -> DataFrame:
    """Convert each account's daily cost at the latest stored rate on or before that day."""
    stored_rates = filter_by_target_currency(inputs["fx_rates"], config.currency)
    rates = _forward_fill_rates(stored_rates, inputs["campaign_stats"])
    daily_costs = _daily_account_costs(inputs)
    return project(
        lookup_join(daily_costs, rates, ["currency", "segments_date"]),
        *daily_costs.columns,
        "rate_date",
        "rate",
        **{config.converted("cost"): ratio("cost", "rate")},
    )


def monthly_converted_spend(
    inputs: Inputs, currencies: Sequence[str] = REFERENCE_CURRENCIES
) -> DataFrame:
    """Return each account's monthly cost in each of `currencies`, at the feed's daily rates.

    Cost on days without a usable rate is reported separately, in the account's own currency.
    """
    rates = _forward_fill_rates(
        build_rate_history(inputs["fx_feed"]), inputs["campaign_stats"]
    )
    currencies_expr = f"explode(array({', '.join(map(literal, currencies))}))"
    daily_costs = project(
        _daily_account_costs(inputs),
        "*",
        month_start="trunc(segments_date, 'month')",
        reference_currency=currencies_expr,
    )
    return aggregate_by(
        lookup_join(daily_costs, rates, [*_CURRENCY_PAIR, "segments_date"]),
        ["customer_id", "month_start", "reference_currency"],
        cost_converted=total(ratio("cost", "rate")),
        cost_unconverted=total("cost", "coalesce(rate, 0) = 0"),
    )


@defaults_to_today
def spend_at_daily_rates(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    """Return each account's daily spend, converted at the exchange rate in effect that day."""
    return daily_converted_spend(InputFolder(spark, data_dir), config)


def spend_in_reference_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's monthly spend in each of the selectable reference currencies."""
    return monthly_converted_spend(InputFolder(spark, data_dir))
