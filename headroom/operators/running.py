"""Running totals over groups of any size, and fair-share allocation built on them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from headroom.cluster import materialize
from headroom.functions.numbers import ratio
from headroom.operators.frames import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    over_clause,
    project,
    aggregate_by,
)
from headroom.operators.joins import lookup_join


def with_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    /,
    **measures: str,
) -> DataFrame:
    """Add a running total of each measure within its group, including the current row.

    `order_cols` sort ascending; with no `group_cols`, all rows form one group. Measures must not
    be null. A plain window would process a whole group in one task. Instead, the rows are
    range-partitioned evenly, and each partition is summed independently and then offset by the
    totals of the preceding partitions. The only window over a whole group processes one row per
    partition.
    """
    # Range boundaries are sampled, so materialize to keep the partitions stable across reads.
    repartitioned = rows.repartitionByRange(*group_cols, *order_cols)
    with_partition_id = materialize(
        project(repartitioned, "*", _slice="spark_partition_id()")
    )
    partition_keys = [*group_cols, "_slice"]

    partition_totals = aggregate_by(
        with_partition_id,
        partition_keys,
        **{name: f"sum({expr})" for name, expr in measures.items()},
    )
    preceding_window = over_clause(group_cols, "_slice", PRECEDING_ROWS_FRAME)
    offsets = {
        f"_carried_{name}": f"coalesce(sum({name}) {preceding_window}, 0)"
        for name in measures
    }

    partition_window = over_clause(
        partition_keys, ", ".join(order_cols), CUMULATIVE_FRAME
    )
    return project(
        with_partition_id.join(
            project(partition_totals, *partition_keys, **offsets), partition_keys
        ),
        *rows.columns,
        **{
            name: f"_carried_{name} + sum({expr}) {partition_window}"
            for name, expr in measures.items()
        },
    )


def allocate_fair_share(
    rows: DataFrame, group_cols: Sequence[str], demand_col: str, supply_col: str
) -> DataFrame:
    """Add `granted`: each row's max-min fair share of its group's supply, capped at its demand.

    Unused shares are redistributed, so each row gets either its full demand or a group-wide cap.
    If the k smallest demands are met in full and the remainder is split evenly, the candidate
    cap is (supply - those demands) / (rows - k). The actual cap is the maximum over all k, so a
    single running total replaces iterative redistribution.
    """
    rows = materialize(rows)
    group_totals = aggregate_by(
        rows,
        group_cols,
        _pool=f"sum({supply_col})",
        _needy=f"count_if({demand_col} > 0)",
    )
    demands = rows.filter(f"{demand_col} > 0").select(*group_cols, demand_col)
    cumulative_demands = with_running_totals(
        demands, group_cols, [demand_col], _place="1L", _met=demand_col
    )
    candidate_cap = ratio(
        f"_pool - if(_place = 1, 0, _met - {demand_col})", "_needy - _place + 1"
    )
    caps = aggregate_by(
        lookup_join(cumulative_demands, group_totals, group_cols),
        group_cols,
        _level=f"max({candidate_cap})",
    )
    return project(
        lookup_join(rows, caps, group_cols),
        *rows.columns,
        granted=f"least({demand_col}, coalesce(_level, 0))",
    )
