"""Audit the coverage and freshness of stored exchange rates for account currencies."""

from pyspark.sql import DataFrame, SparkSession

from headroom.config import RunConfig, defaults_to_today
from headroom.functions.literals import literal
from headroom.functions.numbers import total, micros_to_units
from headroom.operators.frames import project, aggregate_by
from headroom.plans.keys import ACCOUNT
from headroom.plans.rates import get_accounts_with_rates
from headroom.plans.results import aggregate_measures
from headroom.sources.tables import InputFolder, Inputs

# Rates are quoted on weekdays, so a valid rate can be this many days old after a long weekend.
MAX_RATE_AGE_DAYS = 4


def rate_coverage(inputs: Inputs, config: RunConfig) -> DataFrame:
    """Return the status of the report's rate per currency, with the accounts and spend affected.

    The report uses the latest rate regardless of age, so stale rates are only visible here.
    As in the report, spend is counted twice for an account under two managers.
    """
    recent_stats = inputs["campaign_stats"].filter(
        config.recent.covers("segments_date")
    )
    accounts = project(
        get_accounts_with_rates(inputs, config.currency),
        *ACCOUNT,
        "rate",
        currency="coalesce(currencyCode, 'UNKNOWN')",
        age_days=f"CAST(datediff({literal(config.as_of)}, rateDate) AS BIGINT)",
    )
    return aggregate_by(
        accounts.join(aggregate_measures(recent_stats, ACCOUNT), ACCOUNT, "left"),
        ["currency", "rate", "age_days"],
        status=f"""CASE WHEN rate IS NULL THEN 'missing' WHEN rate = 0 THEN 'zero'
                        WHEN age_days > {MAX_RATE_AGE_DAYS} THEN 'stale' ELSE 'fresh' END""",
        account_count="count(*)",
        cost_30_days=micros_to_units(total("cost_micros")),
    )


@defaults_to_today
def rate_coverage_audit(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    """Classify each account currency's rate as fresh, stale, zero or missing, with its spend."""
    return rate_coverage(InputFolder(spark, data_dir), config)
