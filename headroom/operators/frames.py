"""Helpers for building DataFrames from named SQL expressions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_aliased_columns(**exprs: str) -> list[Column]:
    return [F.expr(f"{expr} AS `{name}`") for name, expr in exprs.items()]


def project(rows: DataFrame, /, *kept: str, **exprs: str) -> DataFrame:
    """Select the `kept` columns, then the named `exprs`, which may reference earlier aliases."""
    return rows.selectExpr(
        *kept, *(f"{expr} AS `{name}`" for name, expr in exprs.items())
    )


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by `keys` and compute one column per named aggregate."""
    return rows.groupBy(*keys).agg(*to_aliased_columns(**aggregates))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def over_clause(
    keys: Sequence[str], order_by: str | None = None, frame: str = ""
) -> str:
    """Build the OVER clause of a window function."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return f"OVER ({partition_clause} {f'ORDER BY {order_by}' if order_by else ''} {frame})"


PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
