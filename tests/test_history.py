"""Test report history with synthetic recommendations that stay open while dimensions change."""

import random

from headroom.analysis.history import _deduplicate_by_name, report_history
from headroom.crosscheck import duckdb_sql
from headroom.sources.tables import InputFolder
from tests.support import (
    EXAMPLE_CONFIG,
    recommendation_row,
    date_days_ago,
    assert_same_rows,
    campaign_row,
    rate_row,
    rows_of,
    run_sql,
    count_shuffled_rows,
    values,
    write_tables,
)


def make_uplift_impact(amount: int) -> dict:
    return {
        "baseMetrics": {"costMicros": 0, "conversions": 0},
        "potentialMetrics": {"costMicros": amount * 1_000_000, "conversions": amount},
    }


def build_history(spark, data_dir, **tables):
    return report_history(
        InputFolder(spark, write_tables(data_dir, tables)), EXAMPLE_CONFIG
    )


def test_unchanged_recommendations_are_not_shuffled_per_day(spark, tmp_path):
    recommendations = [
        recommendation_row(f"r{n}", n, days_ago=age)
        for n in range(200)
        for age in range(30, 40)
    ]
    daily_loads = [recommendation_row("other", 1, "KEYWORD", age) for age in range(40)]
    campaigns = [
        campaign_row(n, customer_id=n, ingest_date=date_days_ago(50))
        for n in range(200)
    ]
    history_df = build_history(
        spark,
        tmp_path,
        recommendations=recommendations + daily_loads,
        campaigns=campaigns,
    )
    assert count_shuffled_rows(history_df) < 4 * len(recommendations)
    assert (
        values(history_df, "recommendation_count", "account_count") == [(200, 200)] * 40
    )


def test_hot_key_intervals_are_reduced_before_shuffle(spark):
    intervals_df = spark.range(0, 5000, numPartitions=2).selectExpr(
        "'hot' AS recommendation_resource_name",
        "'CAMPAIGN_BUDGET' AS recommendation_type",
        "id AS campaign_id",
        "1 AS customer_id",
        f"DATE '{date_days_ago(9)}' AS report_day",
        "report_day + int(id % 2) AS last_day",
    )
    deduplicated_df = _deduplicate_by_name(intervals_df)
    assert count_shuffled_rows(deduplicated_df) < 10
    assert values(deduplicated_df, "campaign_id", "report_day", "last_day") == [
        (0, date_days_ago(9), date_days_ago(9)),
        (1, date_days_ago(8), date_days_ago(8)),
    ]


def test_history_matches_sql_with_changing_accounts_managers_and_duplicate_names(
    spark, tmp_path
):
    rng = random.Random(0)
    recommendations_by_key = {}
    for _ in range(150):
        name, campaign_id, shard = (
            f"r{rng.randrange(60)}",
            rng.randrange(25),
            rng.choice("ab"),
        )
        rec_type = rng.choice(["CAMPAIGN_BUDGET", "RAISE_TARGET_CPA"])
        impact = rng.choice([None, make_uplift_impact(-2), make_uplift_impact(3)])
        min_age = rng.randrange(120)
        step = rng.choice([1, 1, 2, 29, 30, 31, 32])
        for age in range(min_age, min_age + step * rng.randint(1, 4), step):
            row = recommendation_row(name, campaign_id, rec_type, age, impact)
            recommendations_by_key[name, age, shard] = row | {"shard": shard}
    history_df = build_history(
        spark,
        tmp_path,
        recommendations=[*recommendations_by_key.values()] * 2,
        campaigns=[
            campaign_row(
                n % 24, customer_id=rng.randrange(8), ingest_date=date_days_ago(age)
            )
            for n, age in enumerate(rng.choices(range(220), k=70))
        ],
        ad_accounts=[
            {
                "customer_id": account_id,
                "shard": shard,
                "ingest_date": date_days_ago(age),
            }
            | {"customer_currency_code": rng.choice(["USD", "USD", "GBP", None])}
            for account_id in range(7)
            for shard in "ab"
            for age in rng.sample(range(200), 12)
        ],
        fx_rates=[
            rate_row(100, "USD", 2),
            rate_row(40, "USD", 4),
            rate_row(60, "GBP", 0),
        ],
    )
    expected = run_sql(str(tmp_path), duckdb_sql("opportunity_history"))
    assert len(expected) > 400
    assert_same_rows(rows_of(history_df), expected)


def test_history_handles_null_name_date_account_and_manager(spark, tmp_path):
    history_df = build_history(
        spark,
        tmp_path,
        recommendations=[
            # Null resource names are deduplicated as one key, keeping the lowest campaign ID.
            *(
                recommendation_row(None, 2, days_ago=age, impact=make_uplift_impact(1))
                for age in (9, 8, 8)
            ),
            recommendation_row(None, 1, days_ago=7, impact=make_uplift_impact(2)),
            recommendation_row("undated", 1, impact=make_uplift_impact(4))
            | {"ingest_date": None},
            recommendation_row("unowned", 3, days_ago=6, impact=make_uplift_impact(8)),
        ],
        campaigns=[
            campaign_row(1, ingest_date=date_days_ago(20)),
            campaign_row(2, ingest_date=None),
            campaign_row(3, customer_id=None, ingest_date=date_days_ago(20)),
            campaign_row(None),
        ],
        ad_accounts=[
            {"ingest_date": None},
            {"ingest_date": date_days_ago(8)},
            {"ingest_date": date_days_ago(6), "shard": None},
        ],
    )
    assert values(
        history_df, "report_day", "manager", "account_count", "extra_conversions"
    ) == [
        (date_days_ago(9), "UNKNOWN", 1, 1),
        (date_days_ago(8), "m1", 1, 1),
        (date_days_ago(7), "m1", 1, 2),
        (date_days_ago(6), "UNKNOWN", 1, 2),
    ]
