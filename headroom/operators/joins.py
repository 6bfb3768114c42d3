"""Joins that tolerate skewed join keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from headroom.cluster import broadcast_limit, materialize
from headroom.operators.frames import (
    CUMULATIVE_FRAME,
    over_clause,
    project,
    union_by_name,
)

# Upper bound on the size of an id, number or date in a broadcast row.
_BYTES_PER_VALUE = 24


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, whose join keys may be skewed or null, to a `lookup` with few rows per key.

    Spark broadcasts the lookup if it is small enough, and otherwise splits skewed partitions
    across tasks. That skew-join optimization applies only when both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning; grouping the lookup or the
    result by the join keys silently disables it. Joining on a copy of the first key that is
    opaque to the optimizer gives the join its own partitioning and keeps the optimization on.
    """
    first_key, *other_keys = keys
    left, right = (
        project(side, "*", _key=f"greatest({first_key}, {first_key})")
        for side in (df, lookup)
    )
    return left.join(right.drop(first_key), ["_key", *other_keys], how).drop("_key")


def max_broadcast_rows(spark: SparkSession, columns: int) -> int:
    """Return the broadcast row limit for id, number and date columns; negative if disabled."""
    return broadcast_limit(spark) // (columns * _BYTES_PER_VALUE)


class SizedLookup(NamedTuple):
    rows: DataFrame
    is_broadcast: bool


def build_sized_lookup(summary: DataFrame) -> SizedLookup:
    """Materialize and count a `summary` of ids, numbers and dates for joining to a fact table.

    Spark estimates an aggregate to be about as large as its input, and would shuffle the fact
    table before knowing the actual size. The summary gets a broadcast hint if it fits the
    session's threshold; otherwise, callers should reduce the fact table as much as possible
    before joining.
    """
    df = materialize(summary)
    can_broadcast = df.count() <= max_broadcast_rows(df.sparkSession, len(df.columns))
    return SizedLookup(broadcast(df) if can_broadcast else df, can_broadcast)


def as_of_join(
    df: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    date_col: str,
    until: str | None = None,
) -> DataFrame:
    """Join each row to the latest state for its key on or before its `date_col`.

    Both sides are unioned into one timeline per key, which avoids join fan-out. Each must have
    at most one row per key and day, so the date range bounds a timeline's size. Nulls in a state
    are forward-filled like any other value; rows before the first state get nulls.

    With `until`, each row is a span from `date_col` to the date in that column, and is split at
    every state change. A key may then have one row per day and span length.
    """
    value_cols = [name for name in states.columns if name not in (*keys, date_col)]
    timeline = union_by_name(
        [
            df,
            project(states, *keys, date_col, _state=f"struct({', '.join(value_cols)})"),
        ]
    )
    if until:
        timeline = _split_spans_at_state_changes(timeline, keys, date_col, until)
    states_first_window = over_clause(
        keys, f"{date_col}, _state IS NULL", CUMULATIVE_FRAME
    )
    return (
        project(timeline, "*", _in_force=f"last(_state, true) {states_first_window}")
        .filter("_state IS NULL")
        .selectExpr(*df.columns, "_in_force.*")
    )


def _split_spans_at_state_changes(
    timeline: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Split each span in `timeline` at the dates on which a new state takes effect."""
    state_dates_expr = (
        f"collect_list(if(_state IS NULL, NULL, {start_col})) {over_clause(keys)}"
    )
    with_split_dates = project(
        project(timeline, "*", _state_days=state_dates_expr),
        *timeline.columns,
        _cuts=f"sort_array(filter(_state_days, cut -> cut > {start_col} AND cut <= {end_col}))",
    )
    return project(
        with_split_dates.selectExpr(
            "*", f"posexplode(array_prepend(_cuts, {start_col})) AS (_piece, _start)"
        ),
        *timeline.drop(start_col, end_col).columns,
        **{
            start_col: "_start",
            end_col: f"coalesce(get(_cuts, _piece) - 1, {end_col})",
        },
    )
