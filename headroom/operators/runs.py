"""Gaps-and-islands operations on the dates of each key.

Inputs have at most one row per key and day, so the date range bounds every window's size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from headroom.operators.frames import (
    CUMULATIVE_FRAME,
    over_clause,
    project,
    union_by_name,
)


def with_run_start(
    spans: DataFrame, keys: Sequence[str], max_step_days: int = 1
) -> DataFrame:
    """Group consecutive spans into runs and add each run's first day as `run_start`.

    A span continues a run if its `first_day` is at most `max_step_days` days after the previous
    span's `last_day`.
    """
    previous_end = f"lag(last_day) {over_clause(keys, 'first_day')}"
    flagged = project(
        spans, "*", _continues=f"datediff(first_day, {previous_end}) <= {max_step_days}"
    )
    run_start_expr = f"max(if(_continues, NULL, first_day)) {over_clause(keys, 'first_day', CUMULATIVE_FRAME)}"
    return project(flagged, *spans.columns, run_start=run_start_expr)


def find_missing_date_ranges(
    dates: DataFrame, spans: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Return each key's maximal date ranges, `first_day` to `last_day`, missing from `dates`.

    `spans` gives each key's expected `first_day` and `last_day`, and `dates` must lie within
    them. Sentinel dates on both sides of a span make leading and trailing gaps ordinary gaps.
    """
    sentinel_dates = "explode(array(date_sub(first_day, 1), date_add(last_day, 1)))"
    padded_dates = union_by_name(
        [
            dates.select(*keys, date_col),
            project(spans, *keys, **{date_col: sentinel_dates}),
        ]
    )
    gaps = project(
        padded_dates,
        *keys,
        first_day=f"date_add({date_col}, 1)",
        last_day=f"date_sub(lead({date_col}) {over_clause(keys, date_col)}, 1)",
    )
    return gaps.filter("first_day <= last_day")
