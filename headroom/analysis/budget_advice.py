"""Budget recommendation details that the report omits: affected budgets and alternative options."""

from pyspark.sql import DataFrame, SparkSession

from headroom.cluster import materialize
from headroom.config import RunConfig, defaults_to_today
from headroom.functions.numbers import micros, micros_to_units
from headroom.functions.paths import id_segment
from headroom.functions.payloads import json_object
from headroom.operators.frames import over_clause, project, aggregate_by
from headroom.operators.joins import lookup_join
from headroom.operators.newest import first_per_key, deduplicate_snapshots
from headroom.plans.campaigns import get_current_campaigns
from headroom.plans.keys import BUDGET
from headroom.plans.recommendations import (
    BUDGET_PAYLOADS,
    IMPACT_SCHEMA,
    MOVE_TYPE,
    RESOURCE_NAME_COLUMN,
    LATEST_FIRST_ORDER,
    PAYLOAD_COLUMNS,
    IMPACT_SCENARIOS,
    get_current_recommendations,
    filter_by_type,
    parse_payloads,
    weekly_metric_expr,
    with_campaign_id,
)
from headroom.report.rows import match_recommendations_to_campaigns
from headroom.sources.tables import InputFolder, Inputs, read_table

_SNAPSHOT_KEYS = [RESOURCE_NAME_COLUMN, "shard", "ingest_date"]
_TYPE = "recommendation_type"
_OPTIONS_FIELD = "budgetOptions: array<string>"
_OPTION_SCHEMA = f"struct<budgetAmountMicros: string, impact: {IMPACT_SCHEMA}>"
_METRICS = ("Cost", "Conversions")


def budget_advice(inputs: Inputs, config: RunConfig) -> DataFrame:
    """Return, per budget and type, the latest recent recommendation for any of its campaigns.

    A recommendation for a shared budget lists its campaigns. The report counts it once per campaign
    that has a copy, and omits it if it targets no individual campaign; here it is counted once.
    """
    campaigns = materialize(get_current_campaigns(inputs["campaigns"], "budget_id"))
    budgeted_campaigns = campaigns.filter("budget_id IS NOT NULL")
    snapshots = inputs["recommendations"]
    recent = filter_by_type(snapshots, *BUDGET_PAYLOADS).filter(
        config.recent.covers("ingest_date")
    )
    paths_expr = "array_append(coalesce(recommendation_campaigns, array()), recommendation_campaign)"
    with_paths = project(
        recent, *_SNAPSHOT_KEYS, _TYPE, *PAYLOAD_COLUMNS, paths=paths_expr
    )
    deduplicated = materialize(deduplicate_snapshots(with_paths, "ingest_date"))

    campaign_ids_expr = (
        f"explode(array_distinct(transform(paths, path -> {id_segment('path')})))"
    )
    campaign_refs = with_campaign_id(
        project(deduplicated, *_SNAPSHOT_KEYS, _TYPE, campaign=campaign_ids_expr)
    )
    by_budget = aggregate_by(
        lookup_join(campaign_refs, budgeted_campaigns, ["campaign_id"], "inner"),
        [*BUDGET, _TYPE, *_SNAPSHOT_KEYS],
        named_count="count(*)",
    )
    latest = first_per_key(by_budget, [*BUDGET, _TYPE], LATEST_FIRST_ORDER)
    with_counts = latest.join(
        aggregate_by(budgeted_campaigns, BUDGET, campaign_count="count(*)"), BUDGET
    )

    matched = match_recommendations_to_campaigns(
        get_current_recommendations(snapshots, config.recent), campaigns
    )
    reported = project(matched, RESOURCE_NAME_COLUMN, is_reported="true").distinct()
    metrics = parse_payloads(deduplicated.select(*_SNAPSHOT_KEYS, *PAYLOAD_COLUMNS))
    return project(
        lookup_join(
            lookup_join(with_counts, metrics, _SNAPSHOT_KEYS),
            reported,
            [RESOURCE_NAME_COLUMN],
        ),
        customerId="customer_id",
        budgetId="budget_id",
        recommendationType=_TYPE,
        recommendationId=RESOURCE_NAME_COLUMN,
        recommendationDate="ingest_date",
        campaign_count="campaign_count",
        named_count="named_count",
        recommendationNewBudgetAmount="recommendationNewBudgetAmount",
        weeklyCostIncrease="potentialCost - baseCost",
        newWeeklyConversions="potentialConversions - baseConversions",
        in_report="is_reported IS TRUE",
    )


def _parse_budget_options(snapshots: DataFrame) -> DataFrame:
    """Parse the options of each distinct recommendation `payload`; `sightings` lists its snapshots."""
    when_clauses = " ".join(
        f"WHEN '{rec_type}' THEN {column}"
        for rec_type, column in BUDGET_PAYLOADS.items()
    )
    with_payload = project(
        filter_by_type(snapshots, *BUDGET_PAYLOADS),
        "*",
        text=f"CASE {_TYPE} {when_clauses} END",
    )
    distinct_payloads = aggregate_by(
        with_payload,
        [RESOURCE_NAME_COLUMN, _TYPE, "text"],
        sightings="collect_set(struct(shard, ingest_date))",
    )
    payload_schema = (
        f"struct<{_OPTIONS_FIELD}, budgetRecommendation: struct<{_OPTIONS_FIELD}>>"
    )
    parsed = project(distinct_payloads, "*", held=json_object("text", payload_schema))
    move_options_field = "held.budgetRecommendation.budgetOptions"
    exploded = parsed.selectExpr(
        RESOURCE_NAME_COLUMN,
        "sightings",
        # A resource name has one payload per (shard, ingest_date), so any such pair identifies it.
        "array_min(sightings) AS payload",
        f"posexplode(if({_TYPE} = '{MOVE_TYPE}', {move_options_field}, held.budgetOptions)) (position, text)",
    )
    metric_exprs = {
        s + m: weekly_metric_expr(s, m, "option.impact")
        for s in IMPACT_SCENARIOS
        for m in _METRICS
    }
    return project(
        project(exploded, "*", option=json_object("text", _OPTION_SCHEMA)),
        *exploded.drop("text").columns,
        amount_micros=micros("option.budgetAmountMicros"),
        **metric_exprs,
    )


def option_returns(snapshots: DataFrame) -> DataFrame:
    """Rank each snapshot's budget options by ascending amount and compare each with the previous."""
    payload_keys = [RESOURCE_NAME_COLUMN, "payload"]
    options = (
        _parse_budget_options(snapshots)
        .filter("amount_micros IS NOT NULL")
        .repartition(*payload_keys)
    )
    window = over_clause(payload_keys, "amount_micros")

    def delta_expr(metric: str) -> str:
        previous = f"if(row_number() {window} = 1, base{metric}, lag(potential{metric}) {window})"
        return f"potential{metric} - {previous}"

    deltas = project(
        first_per_key(options, [*payload_keys, "amount_micros"], "position"),
        RESOURCE_NAME_COLUMN,
        "sightings",
        option_number=f"bigint(row_number() {window})",
        daily_budget=micros_to_units("amount_micros"),
        weekly_cost="potentialCost",
        weekly_conversions="potentialConversions",
        extra_cost=delta_expr("Cost"),
        extra_conversions=delta_expr("Conversions"),
    )
    return project(
        deltas,
        f"{RESOURCE_NAME_COLUMN} AS recommendationId",
        "inline(sightings) AS (shard, recommendationDate)",
        *deltas.columns[2:],
        marginal_cpa="if(extra_conversions > 0, extra_cost / extra_conversions, NULL)",
    )


@defaults_to_today
def advice_by_budget(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    """Return the latest recommendation per budget and type, including those the report drops."""
    return budget_advice(InputFolder(spark, data_dir), config)


def budget_option_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recommendation's budget options with their marginal cost per conversion."""
    return option_returns(read_table(spark, data_dir, "recommendations"))
