"""Skew-aware distribution of rows across the tasks that write a partitioned table."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from headroom.cluster import get_shuffle_partitions
from headroom.operators.frames import project, aggregate_by

# A partition is hot if it exceeds both this fraction of all rows and the target rows per task.
HOT_PARTITION_FRACTION = 0.1
MIN_ROWS_PER_TASK = 10_000

# Skip the shuffle if files would average more than MIN_ROWS_PER_FILE rows and no task would hold
# more than MAX_TASK_SKEW_FACTOR times an even share of the rows.
MIN_ROWS_PER_FILE = 10_000
MAX_TASK_SKEW_FACTOR = 3


def rebalance_partitions(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Co-locate each table partition's rows, spreading hot partitions across multiple tasks.

    Adaptive query execution splits partitions by compressed size, so it misses skew caused by
    duplicate rows. This uses row counts instead and repartitions the hot partitions (at most ten)
    round-robin. Input that is already well partitioned, as large loads often are, is not shuffled.
    """
    sizes = {row[:-1]: row[-1] for row in df.groupBy(*partition_by).count().collect()}
    total_rows = sum(sizes.values())
    if total_rows > MIN_ROWS_PER_FILE * len(sizes) and _is_well_partitioned(
        df, partition_by
    ):
        return df
    rows_per_task = max(
        total_rows / get_shuffle_partitions(df.sparkSession), MIN_ROWS_PER_TASK
    )
    hot_keys = [
        key
        for key, size in sizes.items()
        if size > max(rows_per_task, HOT_PARTITION_FRACTION * total_rows)
    ]
    if not hot_keys:
        return df.hint("rebalance", *partition_by)

    def matches_partition(key: tuple):
        return reduce(
            and_, (col(name).eqNullSafe(v) for name, v in zip(partition_by, key))
        )

    is_hot = reduce(or_, map(matches_partition, hot_keys))
    hot_df = df.filter(is_hot).repartition(
        math.ceil(sum(map(sizes.get, hot_keys)) / rows_per_task)
    )
    return df.filter(~is_hot).hint("rebalance", *partition_by).union(hot_df)


def _is_well_partitioned(df: DataFrame, partition_by: Sequence[str]) -> bool:
    """Return whether writing `df` without a shuffle would give large files and balanced tasks."""
    with_task_id = project(df, *partition_by, _task="spark_partition_id()")
    file_sizes = aggregate_by(with_task_id, ["_task", *partition_by], _size="count(*)")
    task_stats = aggregate_by(
        file_sizes, ["_task"], files="count(*)", size="sum(_size)"
    )
    summary = task_stats.selectExpr("count(*)", "sum(files)", "sum(size)", "max(size)")
    task_count, file_count, total_rows, max_task_rows = summary.first()
    even_share = total_rows / max(
        task_count, df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        total_rows > MIN_ROWS_PER_FILE * file_count
        and max_task_rows <= MAX_TASK_SKEW_FACTOR * even_share
    )
