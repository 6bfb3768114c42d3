"""Audit unparseable numeric strings, which the report silently treats as missing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from headroom.functions.literals import literal
from headroom.functions.numbers import micros, number
from headroom.functions.targets import target_columns
from headroom.operators.frames import project, union_by_name, aggregate_by
from headroom.sources.tables import InputFolder, Inputs

# String columns expected to hold numeric values, by table.
NUMERIC_STRING_COLUMNS = {
    "budgets": ["campaign_budget_amount_micros", "campaign_budget_total_amount_micros"],
    "bid_strategies": target_columns("bidding_strategy"),
    "campaign_metrics": [
        *target_columns("campaign"),
        "metrics_average_target_cpa_micros",
        "metrics_average_target_roas",
        "metrics_search_rank_lost_impression_share",
        "metrics_search_budget_lost_impression_share",
        "metrics_video_trueview_views",
    ],
    "campaign_stats": ["metrics_cost_micros"],
}


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count null, unparseable, zero and nonzero values per column and shard.

    All columns are counted in one pass, and only the aggregated counts are unpivoted.
    """
    parse_exprs = {
        f"{c}_value": micros(c) if c.endswith("_micros") else number(c) for c in columns
    }
    count_structs = ", ".join(f"""named_struct(
            'column_name', {literal(column)},
            'null_count', count(*) - count({column}),
            'unreadable_count', count({column}) - count({column}_value),
            'zero_count', count_if({column}_value = 0),
            'nonzero_count', count_if({column}_value != 0))""" for column in columns)
    shard_counts = aggregate_by(
        project(df, "*", **parse_exprs), ["shard"], tallies=f"array({count_structs})"
    )
    return shard_counts.selectExpr("shard", "inline(tallies)")


def unreadable_values(inputs: Inputs) -> DataFrame:
    counts = union_by_name(
        project(value_counts(inputs[name], columns), "*", table_name=literal(name))
        for name, columns in NUMERIC_STRING_COLUMNS.items()
    )
    count_columns = (
        f"{category}_count" for category in ("null", "unreadable", "zero", "nonzero")
    )
    return counts.select("table_name", "column_name", "shard", *count_columns)


def unreadable_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, unparseable, zero and nonzero values in each numeric string column, by shard."""
    return unreadable_values(InputFolder(spark, data_dir))
