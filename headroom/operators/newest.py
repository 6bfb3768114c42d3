"""Deduplication by key: keep the first row in a sort order, or the latest snapshot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from headroom.operators.frames import over_clause, project, aggregate_by


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `limit` rows per key by `order_by`, numbered from 1 in `rank_col`.

    Spark applies the limit within each task before the shuffle, so even a skewed key shuffles
    at most `limit` rows per task.
    """
    ranked = project(
        df, "*", **{rank_col: f"row_number() {over_clause(keys, order_by)}"}
    )
    return ranked.filter(f"{rank_col} <= {limit}")


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def deduplicate_snapshots(snapshots: DataFrame, date_col: str) -> DataFrame:
    """Deduplicate rows that differ only in `date_col`, keeping the latest."""
    state_cols = [name for name in snapshots.columns if name != date_col]
    return aggregate_by(snapshots, state_cols, **{date_col: f"max({date_col})"})


def get_latest_snapshots(
    snapshots: DataFrame,
    keys: Sequence[str],
    date_col: str = "ingest_date",
    ties: str = "shard",
) -> DataFrame:
    """Return the latest row per key by `date_col`, using `ties` as the tie-breaker.

    Entities rarely change between days, so a hash aggregate removes most rows before the sort.
    It compares all columns, so select only the required ones first.
    """
    # Each downstream join would infer a subset of these null filters. Applying them all up front
    # gives every use of a table the same plan, so the scan is reused.
    valid_snapshots = snapshots.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in keys)
    )
    return first_per_key(
        deduplicate_snapshots(valid_snapshots, date_col),
        keys,
        f"{date_col} DESC, {ties}",
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], date_col: str, ties: str
) -> DataFrame:
    """Return the latest row per key, without pre-aggregation.

    Use this for rows that change daily, where `get_latest_snapshots` would shuffle all of them.
    """
    valid_records = df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    return first_per_key(valid_records, keys, f"{date_col} DESC, {ties}")


def summarize_states(snapshots: DataFrame, date_col: str = "ingest_date") -> DataFrame:
    """Return each distinct state in `snapshots` with its `first_seen` and `last_seen` dates."""
    state_cols = [name for name in snapshots.columns if name != date_col]
    return aggregate_by(
        snapshots,
        state_cols,
        first_seen=f"min({date_col})",
        last_seen=f"max({date_col})",
    )


def merge_state_summaries(
    summaries: DataFrame, keys: Sequence[str], ties: Sequence[str]
) -> DataFrame:
    """Return each key's latest state with the key's overall `first_seen` and `last_seen` dates.

    Ties go to the smallest values in `ties`. The merge is idempotent and order-independent, so
    the result can be merged again with further summaries.
    """
    state_cols = [
        name
        for name in summaries.columns
        if name not in (*keys, "first_seen", "last_seen")
    ]
    sort_key = f"struct(-unix_date(last_seen), {', '.join(ties)})"
    return aggregate_by(
        summaries,
        keys,
        newest=f"min_by(struct({', '.join(state_cols)}), {sort_key})",
        first_seen="min(first_seen)",
        last_seen="max(last_seen)",
    ).select(*keys, "newest.*", "first_seen", "last_seen")
