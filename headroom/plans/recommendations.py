"""Current recommendations, and the proposals and predicted impacts in their JSON payloads.

JSON parsing is the expensive step, so rows are selected before they are parsed.
"""

from pyspark.sql import DataFrame, SparkSession

from headroom.config import WEEK_DAYS, Period, RunConfig, defaults_to_today
from headroom.functions.literals import is_in
from headroom.functions.numbers import micros, number, micros_to_units
from headroom.functions.paths import (
    account_segment,
    parse_canonical_id,
    id_segment,
    link_id,
    resource_id,
)
from headroom.functions.payloads import json_object, string_struct_type
from headroom.operators.frames import project, aggregate_by
from headroom.operators.newest import first_per_key
from headroom.sources.tables import read_table

# Recommendation types included in the report.
BUDGET_TYPES = (
    "CAMPAIGN_BUDGET",
    "FORECASTING_CAMPAIGN_BUDGET",
    "MARGINAL_ROI_CAMPAIGN_BUDGET",
)
MOVE_TYPE = "MOVE_UNUSED_BUDGET"
TARGET_TYPES = ("RAISE_TARGET_CPA", "LOWER_TARGET_ROAS")
REPORTED_TYPES = (*BUDGET_TYPES, MOVE_TYPE, *TARGET_TYPES)

RESOURCE_NAME_COLUMN = "recommendation_resource_name"
SOURCE_BUDGET_ID_COLUMN = "moveBudgetSourceBudgetId"
RECOMMENDATION_KEYS = ["campaign", "recommendation_type"]
LATEST_FIRST_ORDER = f"ingest_date DESC, {RESOURCE_NAME_COLUMN}, shard"

# JSON payload columns to parse.
IMPACT_PAYLOAD = "recommendation_impact"
_CAMPAIGN_BUDGET_PAYLOAD = "recommendation_campaign_budget_recommendation"
_FORECAST_PAYLOAD = "recommendation_forecasting_campaign_budget_recommendation"
MOVE_PAYLOAD = "recommendation_move_unused_budget_recommendation"
_MARGINAL_ROI_PAYLOAD = "recommendation_marginal_roi_campaign_budget_recommendation"
_RAISE_CPA_PAYLOAD = "recommendation_raise_target_cpa_recommendation"
_LOWER_ROAS_PAYLOAD = "recommendation_lower_target_roas_recommendation"
PAYLOAD_COLUMNS = (
    IMPACT_PAYLOAD,
    _CAMPAIGN_BUDGET_PAYLOAD,
    _FORECAST_PAYLOAD,
    MOVE_PAYLOAD,
    _RAISE_CPA_PAYLOAD,
    _LOWER_ROAS_PAYLOAD,
)
BUDGET_PAYLOADS = dict(
    zip(
        BUDGET_TYPES,
        (_CAMPAIGN_BUDGET_PAYLOAD, _FORECAST_PAYLOAD, _MARGINAL_ROI_PAYLOAD),
    )
) | {MOVE_TYPE: MOVE_PAYLOAD}

# An impact payload has current (base) and projected (potential) values of these weekly metrics.
IMPACT_SCENARIOS = ("base", "potential")
IMPACT_FIELDS = {
    "Cost": "costMicros",
    "Conversions": "conversions",
    "ConversionsValue": "conversionsValue",
    "Clicks": "clicks",
    "Impressions": "impressions",
    "VideoViews": "videoViews",
}
IMPACT_COLUMNS = [
    scenario + metric for metric in IMPACT_FIELDS for scenario in IMPACT_SCENARIOS
]

_METRICS_SCHEMA = string_struct_type(*IMPACT_FIELDS.values())
_AMOUNTS_SCHEMA = string_struct_type(
    "currentBudgetAmountMicros", "recommendedBudgetAmountMicros"
)
_MULTIPLIER_SCHEMA = string_struct_type("recommendedTargetMultiplier")
IMPACT_SCHEMA = (
    f"struct<baseMetrics: {_METRICS_SCHEMA}, potentialMetrics: {_METRICS_SCHEMA}>"
)
_PAYLOAD_SCHEMAS = {
    IMPACT_PAYLOAD: IMPACT_SCHEMA,
    _CAMPAIGN_BUDGET_PAYLOAD: _AMOUNTS_SCHEMA,
    _FORECAST_PAYLOAD: _AMOUNTS_SCHEMA,
    MOVE_PAYLOAD: f"struct<excessCampaignBudget: string, budgetRecommendation: {_AMOUNTS_SCHEMA}>",
    _RAISE_CPA_PAYLOAD: _MULTIPLIER_SCHEMA,
    _LOWER_ROAS_PAYLOAD: _MULTIPLIER_SCHEMA,
}


def weekly_metric_expr(
    scenario: str, metric: str, impact_col: str = IMPACT_PAYLOAD
) -> str:
    """Return a SQL expression for one weekly metric in the parsed `impact_col`."""
    field = f"{impact_col}.{scenario}Metrics.{IMPACT_FIELDS[metric]}"
    return micros_to_units(micros(field)) if metric == "Cost" else number(field)


def _daily_budget_expr(field: str, scenario: str) -> str:
    """Return SQL for the first non-null payload amount, falling back to average daily cost."""
    payload_paths = (
        _CAMPAIGN_BUDGET_PAYLOAD,
        _FORECAST_PAYLOAD,
        f"{MOVE_PAYLOAD}.budgetRecommendation",
    )
    payload_amounts = ", ".join(micros(f"{path}.{field}") for path in payload_paths)
    weekly_cost = micros(f"{IMPACT_PAYLOAD}.{scenario}Metrics.costMicros")
    return micros_to_units(f"coalesce({payload_amounts}, {weekly_cost} / {WEEK_DAYS})")


_PROPOSAL_EXPRS = {
    "recommendationCurrentBudgetAmount": _daily_budget_expr(
        "currentBudgetAmountMicros", "base"
    ),
    "recommendationNewBudgetAmount": _daily_budget_expr(
        "recommendedBudgetAmountMicros", "potential"
    ),
    "targetCpaMultiplier": number(f"{_RAISE_CPA_PAYLOAD}.recommendedTargetMultiplier"),
    "targetRoasMultiplier": number(
        f"{_LOWER_ROAS_PAYLOAD}.recommendedTargetMultiplier"
    ),
    SOURCE_BUDGET_ID_COLUMN: resource_id(f"{MOVE_PAYLOAD}.excessCampaignBudget"),
}
_PAYLOAD_FIELD_EXPRS = _PROPOSAL_EXPRS | {
    scenario + metric: weekly_metric_expr(scenario, metric)
    for metric in IMPACT_FIELDS
    for scenario in IMPACT_SCENARIOS
}


def parse_payloads(df: DataFrame, *fields: str) -> DataFrame:
    """Replace the JSON columns of `df` with the requested `fields` (all fields by default).

    Each payload is parsed once. Missing or malformed fields become null.
    """
    input_cols = df.columns
    passthrough_cols = [name for name in input_cols if name not in PAYLOAD_COLUMNS]
    parse_exprs = {
        name: json_object(name, schema)
        for name, schema in _PAYLOAD_SCHEMAS.items()
        if name in input_cols
    }
    parsed = project(df, *passthrough_cols, **parse_exprs)
    return project(
        parsed,
        *passthrough_cols,
        **{name: _PAYLOAD_FIELD_EXPRS[name] for name in fields or _PAYLOAD_FIELD_EXPRS},
    )


def extract_campaign_reference(snapshots: DataFrame) -> DataFrame:
    """Keep rows that reference one campaign, adding its id as the string column `campaign`."""
    with_campaign = project(
        snapshots, "*", campaign=id_segment("recommendation_campaign")
    )
    return with_campaign.filter("campaign IS NOT NULL")


def with_campaign_id(recommendations: DataFrame) -> DataFrame:
    """Add `campaign_id` parsed from the `campaign` string, dropping rows without a valid id."""
    return project(
        recommendations, "*", campaign_id=parse_canonical_id("campaign")
    ).filter("campaign_id IS NOT NULL")


def filter_by_type(snapshots: DataFrame, *types: str) -> DataFrame:
    return snapshots.filter(is_in("recommendation_type", types))


def get_current_recommendations(snapshots: DataFrame, period: Period) -> DataFrame:
    """Return the latest snapshot row ingested in `period` for each campaign and reported type."""
    period_snapshots = filter_by_type(snapshots, *REPORTED_TYPES).filter(
        period.covers("ingest_date")
    )
    return first_per_key(
        extract_campaign_reference(period_snapshots),
        RECOMMENDATION_KEYS,
        LATEST_FIRST_ORDER,
    )


def parse_payload_history(
    snapshots: DataFrame, payload_cols: tuple[str, ...], *fields: str
) -> DataFrame:
    """Return each recommendation's parsed `fields` for every day and shard it appears in.

    Recommendations repeat unchanged across daily snapshots, so each distinct state is parsed
    only once. The number of occurrences collected per state is bounded by days times shards.
    """
    states = aggregate_by(
        snapshots,
        [RESOURCE_NAME_COLUMN, *payload_cols],
        sightings="collect_set(struct(shard, ingest_date))",
    )
    return parse_payloads(states, *fields).selectExpr(
        f"{RESOURCE_NAME_COLUMN} AS recommendationId",
        "inline(sightings) AS (shard, recommendationDate)",
        *fields,
    )


def get_console_link_ids(snapshots: DataFrame) -> DataFrame:
    """Extract the account id and console link id from each recommendation resource name."""
    return project(
        snapshots.select(RESOURCE_NAME_COLUMN).distinct(),
        recommendationId=RESOURCE_NAME_COLUMN,
        ownId=account_segment(RESOURCE_NAME_COLUMN),
        parsedOcid=link_id(RESOURCE_NAME_COLUMN),
    )


@defaults_to_today
def current_recommendations(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    """Return the latest budget or target recommendation per campaign and type (last 30 days)."""
    return project(
        get_current_recommendations(
            read_table(spark, data_dir, "recommendations"), config.recent
        ),
        targetCampaignId="campaign",
        recommendationType="recommendation_type",
        recommendationId=RESOURCE_NAME_COLUMN,
        recommendationDate="ingest_date",
        shard="shard",
    )


def recommendation_impacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly base and potential metrics of every recommendation snapshot."""
    snapshots = read_table(spark, data_dir, "recommendations")
    return parse_payload_history(snapshots, (IMPACT_PAYLOAD,), *IMPACT_COLUMNS)


def recommendation_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the budgets, target multipliers and source budget of every recommendation snapshot."""
    return parse_payload_history(
        read_table(spark, data_dir, "recommendations"),
        PAYLOAD_COLUMNS,
        *_PROPOSAL_EXPRS,
    )


def embedded_id_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the account's link id from the last token of each recommendation resource name."""
    return get_console_link_ids(read_table(spark, data_dir, "recommendations"))
