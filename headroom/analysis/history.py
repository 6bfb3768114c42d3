"""Reconstruct the report as of every past day, in one pass rather than one run per day."""

from pyspark.sql import DataFrame, SparkSession

from headroom.config import RECENT_DAYS, RunConfig, defaults_to_today
from headroom.functions.literals import literal
from headroom.functions.numbers import ratio
from headroom.operators.frames import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    over_clause,
    project,
    aggregate_by,
)
from headroom.operators.joins import as_of_join, lookup_join
from headroom.operators.newest import first_per_key
from headroom.operators.spans import state_spans
from headroom.plans.keys import ACCOUNT, CAMPAIGN
from headroom.plans.rates import filter_by_target_currency
from headroom.plans.recommendations import (
    IMPACT_PAYLOAD,
    RESOURCE_NAME_COLUMN,
    REPORTED_TYPES,
    extract_campaign_reference,
    filter_by_type,
    parse_payloads,
    with_campaign_id,
)
from headroom.sources.tables import InputFolder, Inputs

_DAY = "report_day"
_TYPE = "recommendation_type"
_ADVICE_KEYS = ["campaign_id", _TYPE]
_ACCOUNT_TYPE_KEYS = [*ACCOUNT, _TYPE]
# Maximum floating-point error left when gains and losses cancel out.
_ROUNDING_TOLERANCE = "1e-9"


def _current_advice_spans(snapshots: DataFrame) -> DataFrame:
    """Return current recommendations per campaign and type as `report_day` to `last_day` spans."""
    reported = with_campaign_id(
        extract_campaign_reference(filter_by_type(snapshots, *REPORTED_TYPES))
    )
    dated = reported.filter("ingest_date IS NOT NULL")
    snapshot_cols = [*_ADVICE_KEYS, RESOURCE_NAME_COLUMN, "shard", "ingest_date"]
    # Parse first to avoid shuffling JSON. A row is kept for every day, so little parsing is wasted.
    uplifts = project(
        parse_payloads(
            dated.select(*snapshot_cols, IMPACT_PAYLOAD),
            *("baseCost", "potentialCost", "baseConversions", "potentialConversions"),
        ),
        *snapshot_cols,
        conversions="potentialConversions - baseConversions",
        cost="potentialCost - baseCost",
    )
    return _merge_into_spans(
        first_per_key(
            uplifts, [*_ADVICE_KEYS, "ingest_date"], f"{RESOURCE_NAME_COLUMN}, shard"
        )
    )


def _merge_into_spans(daily_snapshots: DataFrame) -> DataFrame:
    """Merge unchanged snapshots into spans, which last until they are superseded or expire.

    Only snapshots in the same `RECENT_DAYS` block are merged. A recommendation cannot expire
    between two such snapshots, and span length stays bounded regardless of history length.
    """
    date_window = over_clause(_ADVICE_KEYS, "ingest_date")

    def same_state_expr(offset_func: str) -> str:
        state_cols = (RESOURCE_NAME_COLUMN, "conversions", "cost", "block")
        return " AND ".join(
            f"{name} <=> {offset_func}({name}) {date_window}" for name in state_cols
        )

    flagged = project(
        project(
            daily_snapshots, "*", block=f"floor(unix_date(ingest_date) / {RECENT_DAYS})"
        ),
        "*",
        repeats=same_state_expr("lag"),
        goes_on=same_state_expr("lead"),
        last_day=f"least(lead(ingest_date) {date_window} - 1, ingest_date + {RECENT_DAYS})",
    )
    span_start = f"max(if(repeats, NULL, ingest_date)) {over_clause(_ADVICE_KEYS, 'ingest_date', CUMULATIVE_FRAME)}"
    spans = project(flagged, "*", **{_DAY: span_start}).filter("NOT goes_on")
    return spans.select(
        *_ADVICE_KEYS, RESOURCE_NAME_COLUMN, _DAY, "last_day", "conversions", "cost"
    )


def _min_account_history(campaigns: DataFrame) -> DataFrame:
    """Return each campaign's running minimum account id on each date it appears in a new account."""
    first_seen = aggregate_by(campaigns, CAMPAIGN, **{_DAY: "min(ingest_date)"})
    daily_min = aggregate_by(
        first_seen, ["campaign_id", _DAY], smallest="min(customer_id)"
    )
    cumulative_window = over_clause(["campaign_id"], _DAY, CUMULATIVE_FRAME)
    return project(
        daily_min, "campaign_id", _DAY, customer_id=f"min(smallest) {cumulative_window}"
    )


def _deduplicate_by_name(spans: DataFrame) -> DataFrame:
    """Deduplicate by resource name and day, keeping the first row by account, campaign and type.

    Identical date ranges are deduplicated first, so the calendar bounds a hot key's span count.
    Of the remaining spans, only those overlapping another of the same name are exploded into days.
    """
    order_by = f"customer_id, campaign_id, {_TYPE}"
    deduplicated = first_per_key(
        spans, [RESOURCE_NAME_COLUMN, _DAY, "last_day"], order_by
    )
    max_previous_end = f"max(last_day) {over_clause([RESOURCE_NAME_COLUMN], _DAY, PRECEDING_ROWS_FRAME)}"
    next_start = f"lead({_DAY}) {over_clause([RESOURCE_NAME_COLUMN], _DAY)}"
    flagged = project(
        deduplicated,
        "*",
        contested=f"{max_previous_end} >= {_DAY} OR {next_start} <= last_day",
    )
    start_dates_expr = f"explode(sequence({_DAY}, if(contested, last_day, {_DAY})))"
    split_spans = project(
        project(flagged, "*", first_day=start_dates_expr),
        *spans.drop(_DAY, "last_day").columns,
        **{_DAY: "first_day"},
        last_day="if(contested, first_day, last_day)",
    )
    return first_per_key(split_spans, [RESOURCE_NAME_COLUMN, _DAY], order_by)


def _account_history(accounts: DataFrame) -> DataFrame:
    """Return each account's manager and currency, with a row for each date that either changed."""
    attributes = project(
        accounts,
        *ACCOUNT,
        "shard",
        "ingest_date",
        manager="shard",
        currency="customer_currency_code",
    )
    spans = state_spans(attributes, ACCOUNT, "ingest_date")
    previous_state = f"lag((manager, currency)) {over_clause(ACCOUNT, 'first_day')}"
    changes = project(
        spans, "*", is_new=f"NOT (manager, currency) <=> {previous_state}"
    ).filter("is_new")
    return project(changes, *ACCOUNT, "manager", "currency", **{_DAY: "first_day"})


def _explode_spans_with_accounts(spans: DataFrame, accounts: DataFrame) -> DataFrame:
    """Explode spans into daily rows with the account's manager and currency as of that day.

    `is_first` flags exactly one row per account, type and day, so summing it counts the accounts.
    """
    types_expr = f"explode(array({', '.join(map(literal, REPORTED_TYPES))}))"
    account_states = project(_account_history(accounts), "*", **{_TYPE: types_expr})
    enriched = project(
        as_of_join(spans, account_states, _ACCOUNT_TYPE_KEYS, _DAY, until="last_day"),
        "*",
        earlier_end=f"max(last_day) {over_clause(_ACCOUNT_TYPE_KEYS, _DAY, PRECEDING_ROWS_FRAME)}",
    ).withColumnRenamed(_DAY, "first_day")
    daily_rows = project(
        enriched, "*", **{_DAY: "explode(sequence(first_day, last_day))"}
    )
    return project(
        daily_rows, "*", is_first=f"earlier_end IS NULL OR earlier_end < {_DAY}"
    )


def _filter_to_load_days(daily_rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    # Spark builds a much smaller hash table for integer join keys than for dates.
    load_days = project(snapshots, day_number="unix_date(ingest_date)").distinct()
    with_day_number = project(daily_rows, "*", day_number=f"unix_date({_DAY})")
    return lookup_join(with_day_number, load_days, ["day_number"], "left_semi").drop(
        "day_number"
    )


def report_history(inputs: Inputs, config: RunConfig) -> DataFrame:
    """Reconstruct the report's recommendation counts and uplift per load day, manager and type.

    Each day uses only the rows loaded by then. Recommendations are shuffled as date spans and
    exploded into daily rows only just before the aggregation by currency. Spans are aggregated by
    account before joining account history, and daily rows by currency before joining rates, so the
    calendar bounds the number of rows per as-of join key.
    """
    snapshots = inputs["recommendations"]
    current_spans = _current_advice_spans(snapshots)
    owners = _min_account_history(inputs["campaigns"])
    with_owner = as_of_join(
        current_spans, owners, ["campaign_id"], _DAY, until="last_day"
    )
    deduplicated = _deduplicate_by_name(with_owner.filter("customer_id IS NOT NULL"))
    agg_exprs = {"conversions": "sum(conversions)", "cost": "sum(cost)"}
    by_account = aggregate_by(
        deduplicated,
        [*_ACCOUNT_TYPE_KEYS, _DAY, "last_day"],
        rows="count(*)",
        with_cost="count(cost)",
        **agg_exprs,
    )
    daily_rows = _explode_spans_with_accounts(by_account, inputs["ad_accounts"])
    by_currency = aggregate_by(
        _filter_to_load_days(daily_rows, snapshots).fillna("UNKNOWN", ["manager"]),
        ["currency", _DAY, "manager", _TYPE],
        rows="sum(rows)",
        accounts="count_if(is_first)",
        with_cost="sum(with_cost)",
        **agg_exprs,
    )
    rates = filter_by_target_currency(inputs["fx_rates"], config.currency)
    rate_history = project(
        rates, "rate", currency="base_currency", **{_DAY: "rate_date"}
    )

    def net_sum_expr(expr: str) -> str:
        return f"if(abs(sum({expr})) <= {_ROUNDING_TOLERANCE}, 0, sum({expr}))"

    return aggregate_by(
        as_of_join(by_currency, rate_history, ["currency"], _DAY),
        [_DAY, "manager", _TYPE],
        recommendation_count="sum(rows)",
        account_count="sum(accounts)",
        extra_conversions=net_sum_expr("conversions"),
        **{config.converted("extra_cost"): net_sum_expr(ratio("cost", "rate"))},
        unconverted_count="sum(if(rate != 0, 0, with_cost))",
    ).withColumnRenamed(_TYPE, "recommendationType")


@defaults_to_today
def opportunity_history(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    """Return each manager's open recommendations and predicted uplift as of every past day."""
    return report_history(InputFolder(spark, data_dir), config)
