"""Exchange rates. A rate is local units per reference unit, so amounts are divided by it."""

from pyspark.sql import DataFrame, SparkSession

from headroom.functions.literals import literal
from headroom.functions.numbers import number
from headroom.functions.payloads import json_objects
from headroom.operators.frames import project, aggregate_by
from headroom.operators.joins import lookup_join
from headroom.plans.accounts import get_current_accounts
from headroom.sources.tables import Inputs, read_table

_ENTRY_SCHEMA = "struct<date: string, quote: variant, rate: string>"
_DATE_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_SENTINEL_POSITION = 2**31 - 1


def parse_feed(responses: DataFrame) -> DataFrame:
    """Parse each successful response into one rate per day and currency.

    Incomplete entries are dropped (a rate of 0 is valid), and the last duplicate is kept. Every
    day also gets a rate of 1 for the reference currency, overriding any value in the response.
    """
    entries = responses.filter("http_status = 200").selectExpr(
        "*", f"posexplode({json_objects('body', _ENTRY_SCHEMA)}) AS (position, entry)"
    )
    parsed = project(
        entries,
        "response_id",
        "fetched_at",
        "position",
        target_currency="requested_base",
        rate_date=f"CASE WHEN entry.date RLIKE '{_DATE_PATTERN}' THEN try_cast(entry.date AS DATE) END",
        quote="if(schema_of_variant(entry.quote) = 'STRING', CAST(entry.quote AS STRING), NULL)",
        quoted_rate=number("entry.rate"),
    )
    # Emit the day's identity rate with each complete entry, so bodies are parsed only once.
    is_complete = "rate_date IS NOT NULL AND quote != '' AND quoted_rate IS NOT NULL"
    rate_rows_expr = f"""array(
        (quote AS base_currency, quoted_rate AS rate, position AS precedence),
        (target_currency AS base_currency, 1D AS rate, {_SENTINEL_POSITION} AS precedence))"""
    candidates = parsed.selectExpr(
        "*", f"inline(if({is_complete}, {rate_rows_expr}, NULL))"
    )
    keys = [
        "response_id",
        "fetched_at",
        "rate_date",
        "base_currency",
        "target_currency",
    ]
    return aggregate_by(candidates, keys, rate="max_by(rate, precedence)")


def build_rate_history(responses: DataFrame) -> DataFrame:
    """Return one rate per day and currency pair, from the latest response that contains it."""
    keys = ["rate_date", "base_currency", "target_currency"]
    return aggregate_by(parse_feed(responses), keys, rate="max_by(rate, response_id)")


def get_current_rates(rates: DataFrame) -> DataFrame:
    """Return the latest rate for each currency pair, even if it is stale or 0."""
    pairs = project(
        rates, "*", currencyCode="base_currency", currencyCodeGlobal="target_currency"
    )
    return aggregate_by(
        pairs,
        ["currencyCode", "currencyCodeGlobal"],
        rateDate="max(rate_date)",
        rate="max_by(rate, rate_date)",
    )


def filter_by_target_currency(rates: DataFrame, currency: str) -> DataFrame:
    """Keep rates that convert into `currency`; the table may also hold former target currencies."""
    return rates.filter(f"target_currency = {literal(currency)}")


def get_accounts_with_rates(inputs: Inputs, currency: str) -> DataFrame:
    """Return each current account with the latest rate from its own currency into `currency`."""
    latest_rates = get_current_rates(
        filter_by_target_currency(inputs["fx_rates"], currency)
    )
    return lookup_join(
        get_current_accounts(inputs["ad_accounts"]), latest_rates, ["currencyCode"]
    )


def fx_feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each ingested rate response into cleaned rows, one per day and currency."""
    return parse_feed(read_table(spark, data_dir, "fx_feed")).drop("fetched_at")


def latest_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored exchange rate for each currency pair."""
    return get_current_rates(read_table(spark, data_dir, "fx_rates"))
