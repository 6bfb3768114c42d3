"""Load landed reports into the store: one table per report, partitioned by day and shard."""

from pyspark.sql import DataFrame, SparkSession

from headroom.cluster import run_concurrently, scratch_path
from headroom.config import Period, RunConfig, defaults_to_today
from headroom.functions.literals import literal
from headroom.jobs.refresh import replace_shard_days
from headroom.operators.frames import project, union_by_name, aggregate_by
from headroom.sources.schemas import REPORT_TABLES, Table
from headroom.sources.tables import Inputs, table_path
from headroom.sources.versioned import VersionedTable


def landed_reports(spark: SparkSession, data_dir: str) -> Inputs:
    """Read the landed reports with their actual file schemas, ready for schema validation."""
    names = [report.name for report in REPORT_TABLES]
    dfs = run_concurrently(
        spark, lambda name: spark.read.parquet(table_path(data_dir, name)), names
    )
    return dict(zip(names, dfs))


def load_reports(
    spark: SparkSession,
    inputs: Inputs,
    store_path: str,
    period: Period,
    run_id: str | None = None,
) -> None:
    """Load the reports for `period`, overwriting each (day, shard) partition present in `inputs`.

    All reports are validated against their declared schemas before any is written. Loads are
    idempotent, and rerunning with the same `run_id` skips reports that are already loaded.
    """
    validated_dfs = {
        report.name: report.conform(inputs[report.name]) for report in REPORT_TABLES
    }
    label = run_id and f"load {run_id}"

    def load_report(report: Table) -> None:
        table = VersionedTable(spark, f"{store_path}/{report.name}")
        partition_columns = [report.day, "shard"]
        if not table.create(report.columns, partition_columns).written_by(label):
            df = validated_dfs[report.name].filter(period.covers(report.day))
            replace_shard_days(
                table, df, df.select(*partition_columns).distinct(), label
            )

    run_concurrently(spark, load_report, REPORT_TABLES)


def stored_reports(spark: SparkSession, store_path: str) -> Inputs:
    """Read the stored reports as inputs for other jobs."""
    names = [report.name for report in REPORT_TABLES]
    dfs = run_concurrently(
        spark, lambda n: VersionedTable(spark, f"{store_path}/{n}").read(), names
    )
    return dict(zip(names, dfs))


def inventory(reports: Inputs) -> DataFrame:
    """Count rows and distinct entities per report, shard and day."""

    def count_by_partition(report: Table) -> DataFrame:
        counts_df = aggregate_by(
            reports[report.name],
            ["shard", report.day],
            row_count="count(*)",
            entity_count=f"count(DISTINCT {report.entity})",
        )
        return project(
            counts_df, "*", report=literal(report.name), load_day=report.day
        ).select("report", "shard", "load_day", "row_count", "entity_count")

    return union_by_name(map(count_by_partition, REPORT_TABLES))


@defaults_to_today
def reports_first_backfill(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    """Backfill 31 days of every report into a new store and return its per-partition counts."""
    store_path = scratch_path(spark, "store")
    load_reports(
        spark, landed_reports(spark, data_dir), store_path, config.backfill_window
    )
    return inventory(stored_reports(spark, store_path))
