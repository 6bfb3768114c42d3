"""Detect missing daily loads in each manager's reports."""

from pyspark.sql import DataFrame, SparkSession

from headroom.cluster import materialize
from headroom.config import RunConfig, defaults_to_today
from headroom.functions.literals import literal
from headroom.operators.frames import project, union_by_name, aggregate_by
from headroom.operators.runs import find_missing_date_ranges
from headroom.operators.spans import SPAN_DAYS
from headroom.sources.schemas import REPORT_TABLES, Table
from headroom.sources.tables import InputFolder, Inputs


def _get_loaded_days(df: DataFrame, table: Table) -> DataFrame:
    days = project(df, "shard", day=table.day).distinct()
    return project(days, "*", report=literal(table.name))


def load_gaps(inputs: Inputs, config: RunConfig) -> DataFrame:
    """Return the date ranges to backfill, per report and shard.

    A shard that appears in any report is expected in all of them, on every day from the report's
    earliest day to yesterday. Each report is scanned once, reading only two columns.
    """
    loads = materialize(
        union_by_name(
            _get_loaded_days(inputs[table.name], table) for table in REPORT_TABLES
        )
    )
    past_loads = loads.filter(f"day <= {literal(config.yesterday)}")

    report_names = ", ".join(literal(table.name) for table in REPORT_TABLES)
    expected = project(
        loads.select("shard").distinct(),
        "shard",
        report=f"explode(array({report_names}))",
    )
    date_bounds = aggregate_by(
        past_loads, ["report"], first_day="min(day)", last_day=literal(config.yesterday)
    )
    gaps = find_missing_date_ranges(
        past_loads, expected.join(date_bounds, "report"), ["report", "shard"], "day"
    )
    return project(gaps, "*", day_count=SPAN_DAYS)


@defaults_to_today
def load_gap_audit(spark: SparkSession, data_dir: str, config: RunConfig) -> DataFrame:
    """Return the date ranges missing from each manager's reports."""
    return load_gaps(InputFolder(spark, data_dir), config)
