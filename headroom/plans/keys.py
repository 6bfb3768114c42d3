"""Join keys and their column names in the report."""

from pyspark.sql import DataFrame

# The more selective id comes first, since Spark's sorts compare a prefix of the first key.
ACCOUNT = ["customer_id"]
CAMPAIGN = ["campaign_id", "customer_id"]
BUDGET = ["budget_id", "customer_id"]
CAMPAIGN_DAY_KEYS = [*CAMPAIGN, "segments_date"]

_REPORT_KEY_NAMES = {
    "customer_id": "customerId",
    "campaign_id": "campaignId",
    "budget_id": "budgetId",
    "strategy_id": "strategyId",
}


def rename_keys_for_report(df: DataFrame) -> DataFrame:
    """Rename the id columns to the report's camelCase names."""
    return df.withColumnsRenamed(_REPORT_KEY_NAMES)
