"""Check that malformed input does not propagate to results. The corrupted JSON is synthetic."""

import json
from collections import ChainMap

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit

from headroom.analysis.allocation import redistribute
from headroom.plans.campaigns import get_automation_flags
from headroom.plans.rates import parse_feed
from headroom.plans.recommendations import IMPACT_PAYLOAD, parse_payloads
from headroom.sources.tables import InputFolder
from tests.support import EXAMPLE_CONFIG, make_input_df, response_row, values

# Each function takes valid JSON in which a field after the parsed fields has the value "later".
JSON_CORRUPTIONS = {
    "an extra closing bracket": lambda text: text + text[-1],
    "two values in a row": lambda text: text + text,
    "two values and a comma": lambda text: f"{text},{text}",
    "a bad nested token": lambda text: text.replace('"later"', '{"a": n/a}'),
    "nested single quotes": lambda text: text.replace('"later"', "{'a': 1}"),
    "a closed outer list": lambda text: f"{text},0]{text[-1]}",
}


@pytest.fixture(params=JSON_CORRUPTIONS)
def sound_and_broken(request):
    return lambda value: (
        text := json.dumps(value),
        JSON_CORRUPTIONS[request.param](text),
    )


def test_invalid_json_yields_null_impact_and_recommended_budget(
    spark, sound_and_broken
):
    impacts = sound_and_broken(
        {"baseMetrics": {"costMicros": 5e6}, "potentialMetrics": "later"}
    )
    budgets = sound_and_broken({"recommendedBudgetAmountMicros": 9e6, "more": "later"})
    rows = [
        {
            IMPACT_PAYLOAD: impact,
            "recommendation_campaign_budget_recommendation": budget,
        }
        for impact, budget in zip(impacts, budgets)
    ]
    parsed_df = parse_payloads(make_input_df(spark, "recommendations", rows))
    actual = values(parsed_df, "baseCost", "recommendationNewBudgetAmount")
    assert set(actual) == {(5, 9), (None, None)}


def test_invalid_json_yields_false_automation_flag(spark, sound_and_broken):
    settings = [
        {"type": "TEXT_ASSET_AUTOMATION", "status": "OPTED_IN"},
        {"more": "later"},
    ]
    rows = [
        {"campaign_id": n, "campaign_asset_automation_settings": text}
        for n, text in enumerate(sound_and_broken(settings))
    ]
    flags_df = get_automation_flags(make_input_df(spark, "campaign_settings", rows))
    assert values(flags_df, "campaign_id", "campaignAiMaxTextCustomizationEnabled") == [
        (0, True),
        (1, False),
    ]


def test_invalid_json_yields_no_rates(spark, sound_and_broken):
    entries = [{"date": "2025-06-25", "quote": "JPY", "rate": 160}, {"rate": "later"}]
    rows = [
        response_row(n, body=text) for n, text in enumerate(sound_and_broken(entries))
    ]
    rates_df = parse_feed(make_input_df(spark, "fx_feed", rows))
    assert values(rates_df, "response_id", "base_currency") == [(0, "EUR"), (0, "JPY")]


@pytest.fixture(scope="module")
def once_and_twice(spark, sample_dir):
    """Return the sample inputs and a copy with all stats duplicated under another manager shard."""
    inputs = InputFolder(spark, sample_dir)
    stats_df = inputs["campaign_stats"]
    duplicated_df = stats_df.union(
        stats_df.withColumn("shard", concat("shard", lit("-again")))
    )
    return inputs, ChainMap({"campaign_stats": duplicated_df}, inputs)


def test_redistribution_counts_all_manager_shards_like_the_report(once_and_twice):
    spare_dfs = (
        redistribute(inputs, EXAMPLE_CONFIG).agg(F.sum("spare"))
        for inputs in once_and_twice
    )
    baseline_spare, spare_with_duplicates = (df.first()[0] for df in spare_dfs)
    assert spare_with_duplicates < baseline_spare
