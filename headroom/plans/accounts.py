"""Current state of advertising accounts."""

from pyspark.sql import DataFrame, SparkSession

from headroom.operators.frames import project
from headroom.operators.newest import get_latest_snapshots
from headroom.plans.keys import ACCOUNT, rename_keys_for_report
from headroom.sources.tables import read_table


def get_current_accounts(snapshots: DataFrame) -> DataFrame:
    """Return each account's manager, name and currency. Ties go to the smallest manager id."""
    return project(
        get_latest_snapshots(snapshots, ACCOUNT),
        "customer_id",
        mccId="shard",
        accountName="customer_descriptive_name",
        currencyCode="customer_currency_code",
    )


def latest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current name, currency and manager of each account."""
    return rename_keys_for_report(
        get_current_accounts(read_table(spark, data_dir, "ad_accounts"))
    )
