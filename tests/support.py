"""Helpers for building small test tables and comparing results."""

import json
import math
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from headroom.config import RunConfig
from headroom.sources.schemas import TABLES

Rows = list[dict]

# The run configuration that the sample tables were generated for.
EXAMPLE_CONFIG = RunConfig(as_of=date(2025, 6, 26), currency="EUR")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def date_days_ago(days: int) -> date:
    return EXAMPLE_CONFIG.days_ago(days)


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an input table. Omitted IDs, shards and dates get defaults; other columns are null."""
    columns = TABLES[name].columns
    defaults = {"customer_id": 1, "campaign_id": 1, "shard": "m1"}
    defaults |= {"ingest_date": date_days_ago(1), "segments_date": date_days_ago(1)}
    rows = list(rows)
    assert all(
        row.keys() <= columns.keys() for row in rows
    ), f"unknown column for {name}"
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()]
    )
    return pa.Table.from_pylist([defaults | row for row in rows], schema)


def make_input_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_inputs(spark: SparkSession, **tables: Rows) -> dict[str, DataFrame]:
    """Build a DataFrame for every input table. Omitted tables are empty."""
    return {name: make_input_df(spark, name, tables.get(name, [])) for name in TABLES}


def write_tables(data_dir: Path, tables: Mapping[str, Rows]) -> str:
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def result_row(days_ago: int, cost: float | None = 1, **columns) -> dict:
    """Build a campaign stats row, converting `cost` from currency units to micros."""
    cost_micros = None if cost is None else f"{cost * 1e6:.0f}"
    return {
        "segments_date": date_days_ago(days_ago),
        "metrics_cost_micros": cost_micros,
    } | columns


def campaign_row(
    campaign: int, budget: int | None = None, strategy: int | None = None, **columns
):
    return {
        "campaign_id": campaign,
        "campaign_campaign_budget": budget and f"customers/1/campaignBudgets/{budget}",
        "campaign_bidding_strategy": strategy
        and f"customers/1/biddingStrategies/{strategy}",
    } | columns


def budget_row(budget: int, amount: float, **columns) -> dict:
    amount_micros = f"{amount * 1e6:.0f}"
    return {
        "campaign_budget_id": budget,
        "campaign_budget_amount_micros": amount_micros,
    } | columns


def recommendation_row(
    name: str, campaign, kind="CAMPAIGN_BUDGET", days_ago=1, impact=None, **payloads
):
    """Build a recommendation row. Payload keys map to `recommendation_<key>_recommendation`."""
    return {
        "recommendation_resource_name": name,
        "recommendation_type": kind,
        "recommendation_campaign": f"customers/1/campaigns/{campaign}",
        "recommendation_impact": impact and json.dumps(impact),
        "ingest_date": date_days_ago(days_ago),
    } | {
        f"recommendation_{key}_recommendation": json.dumps(payload)
        for key, payload in payloads.items()
    }


def rate_row(days_ago: int, currency: str, rate: float, into: str = "EUR") -> dict:
    return dict(
        zip(TABLES["fx_rates"].columns, (date_days_ago(days_ago), currency, into, rate))
    )


def response_row(response_id: int, *quotes: tuple[int, str, float], **columns) -> dict:
    """Build a successful FX feed response with one entry per (days ago, currency, rate)."""
    entries = [
        {"date": str(date_days_ago(age)), "quote": quote, "rate": rate}
        for age, quote, rate in quotes
    ]
    return {
        "response_id": response_id,
        "fetched_at": datetime.combine(date_days_ago(0), datetime.min.time()),
        "requested_base": "EUR",
        "http_status": 200,
        "body": json.dumps(entries),
    } | columns


def rows_of(result: DataFrame) -> Rows:
    return result.toArrow().to_pylist()


def count_rows_by_file(table_path: str) -> dict[Path, int]:
    """Return the row count of each data file across all versions of a versioned table."""
    files = Path(table_path).glob("version=*/**/*.parquet")
    return {path: pq.read_metadata(path).num_rows for path in files}


def values(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, result.select(*columns or ["*"]).collect()), key=_sort_key)


def run_sql(data_dir: str, statement: str) -> Rows:
    """Run a DuckDB SQL statement against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _sort_key(row: tuple) -> list:
    non_float_key = [(v is None, str(v)) for v in row if not isinstance(v, float)]
    return [non_float_key, [float(f"{v:.6g}") for v in row if isinstance(v, float)]]


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert rows are equal, ignoring row and column order and comparing floats to nine digits."""
    assert len(actual) == len(expected)
    if not actual:
        return
    columns = list(actual[0])
    assert sorted(columns) == sorted(expected[0])

    def normalize_rows(rows: Rows) -> list[tuple]:
        return sorted(
            (tuple(_strip_timezone(row[name]) for name in columns) for row in rows),
            key=_sort_key,
        )

    for actual_row, expected_row in zip(
        normalize_rows(actual), normalize_rows(expected)
    ):
        mismatches = {
            n: (a, b)
            for n, a, b in zip(columns, actual_row, expected_row)
            if not _values_equal(a, b)
        }
        assert not mismatches, f"(actual, expected) {mismatches} in row {actual_row}"


def get_executed_plan(result: DataFrame) -> str:
    """Execute `result` and return the final physical plan after adaptive query execution."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(result: DataFrame) -> int:
    """Execute `result` and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    result.collect()
    return sum_shuffle_records(result._jdf.queryExecution().executedPlan())
