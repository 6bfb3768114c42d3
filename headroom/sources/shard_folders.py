"""Read and write landing zone reports, with one folder per manager account and ingest date::

    <root>/<family>_<shard>/ingest_date=<yyyy-mm-dd>/<files>

Files are JSON Lines by default. The shard and ingest date are stored only in the path.
"""

import uuid
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from headroom.operators.frames import project, union_by_name
from headroom.sources.files import HIVE_DEFAULT_PARTITION, Folder, escape_glob
from headroom.sources.schemas import BID_STRATEGIES, TABLES, Table, to_ddl
from headroom.sources.tables import Inputs, create_empty_df

# The family (folder prefix) of each report. Bid strategies have two: an account-level family and
# an optional manager-level family whose column names are prefixed with "accessible_".
REPORT_FAMILIES = {
    "ad_accounts": "Customer",
    "campaigns": "Campaign",
    "budgets": "Budget",
    "budget_settings": "BudgetSettings",
    "campaign_settings": "CampaignSettings",
    "recommendations": "Recommendations",
    "campaign_metrics": "CampaignMetrics",
    "campaign_stats": "CampaignBasicStats",
}
OWN_STRATEGIES = "BiddingStrategies"
MANAGER_STRATEGIES = "AccessibleBiddingStrategies"

_PARTITION_COLUMNS = ("shard", "ingest_date")


def _url_decode_expr(expr: str) -> str:
    return f"if(contains({expr}, '%'), url_decode(replace({expr}, '+', '%2B')), {expr})"


def read_shard_folders(
    spark: SparkSession,
    root: str,
    family: str,
    table: Table,
    optional: bool = False,
    file_format: str = "json",
) -> DataFrame:
    """Read all shards of a report family into one DataFrame, discovering them by folder name.

    Columns missing from a shard's files are null, and malformed JSON fails the read.
    If no folder matches, return an empty DataFrame when `optional` is set and raise otherwise.
    """
    pattern = f"{escape_glob(family)}_*"
    if not Folder(spark, root).glob(pattern):
        if optional:
            return create_empty_df(spark, table.columns)
        raise FileNotFoundError(f"no {family}_<shard> folder in {root}")

    df = spark.read.load(
        f"{escape_glob(root)}/{pattern}/ingest_date=*",
        format=file_format,
        schema=to_ddl(
            {
                name: dtype
                for name, dtype in table.columns.items()
                if name not in _PARTITION_COLUMNS
            }
        ),
        mode="FAILFAST",
        recursiveFileLookup=True,
    )
    # Decode the shard twice: Spark escapes it in the folder name, and the path is URL-encoded.
    return project(
        df,
        "*",
        _folders="substring_index(_metadata.file_path, '/', -3)",
        _shard_folder=_url_decode_expr("substring_index(_folders, '/', 1)"),
        shard=_url_decode_expr(f"substr(_shard_folder, {len(family) + 2})"),
        ingest_date="CAST(substring_index(split_part(_folders, '/', 2), '=', -1) AS DATE)",
    ).select(*table.columns)


def read_landed_reports(
    spark: SparkSession, root: str, file_format: str = "json"
) -> Inputs:
    """Read all nine reports from their shard folders, unioning the two bid strategy families."""
    read_family = partial(read_shard_folders, spark, root, file_format=file_format)

    def read_strategies(family: str, from_manager: bool) -> DataFrame:
        prefix = "accessible_" if from_manager else ""
        source_columns = {
            (prefix + name if name.startswith("bidding_") else name): dtype
            for name, dtype in BID_STRATEGIES.columns.items()
        }
        raw_df = read_family(
            family,
            replace(BID_STRATEGIES, columns=source_columns),
            optional=from_manager,
        )
        renamed_df = raw_df.toDF(*BID_STRATEGIES.columns).drop("from_manager_report")
        return project(renamed_df, "*", from_manager_report=str(from_manager))

    strategies_df = union_by_name(
        [
            read_strategies(OWN_STRATEGIES, False),
            read_strategies(MANAGER_STRATEGIES, True),
        ]
    )
    reports = {
        name: read_family(family, TABLES[name])
        for name, family in REPORT_FAMILIES.items()
    }
    return {**reports, BID_STRATEGIES.name: BID_STRATEGIES.conform(strategies_df)}


def write_shard_folders(
    rows: DataFrame, root: str, family: str, file_format: str = "json"
) -> None:
    """Write `rows` in one distributed job. Fail if a (shard, date) partition already exists."""
    landing_folder = Folder(rows.sparkSession, root)
    staging_dir = f"_staged/{uuid.uuid4().hex}"
    rebalanced_df = rows.hint("rebalance", *_PARTITION_COLUMNS)
    rebalanced_df.write.partitionBy(*_PARTITION_COLUMNS).save(
        f"{root}/{staging_dir}", file_format
    )

    for source in landing_folder.glob(f"{staging_dir}/shard=*"):
        target = f"{family}_{source.partition('=')[2]}".removesuffix(
            HIVE_DEFAULT_PARTITION
        )
        if not landing_folder.exists(target):
            landing_folder.rename(source, target)
            continue
        for date_dir in landing_folder.glob(f"{escape_glob(source)}/ingest_date=*"):
            landing_folder.rename(date_dir, f"{target}/{date_dir.rpartition('/')[2]}")
