"""Daily campaign trends: rolling sums and spend outliers.

Inputs have one row per campaign and day, so the number of days bounds each window's size.
"""

from pyspark.sql import DataFrame, SparkSession

from headroom.config import RECENT_DAYS, WEEK_DAYS
from headroom.functions.literals import literal
from headroom.functions.numbers import ratio, micros_to_units
from headroom.operators.frames import over_clause, project
from headroom.plans.keys import CAMPAIGN
from headroom.plans.results import aggregate_campaign_days
from headroom.sources.tables import read_table

# Scale factor and outlier threshold for the modified z-score (Iglewicz and Hoaglin, 1993).
MODIFIED_Z_SCALE = 0.6745
OUTLIER_THRESHOLD = 3.5
MIN_DAYS = 14


def trailing_sums(daily_stats: DataFrame) -> DataFrame:
    """Compute the report's 7-day and 30-day metrics as of each campaign day in `daily_stats`."""

    def rolling_sum(measure: str, lookback_days: int) -> str:
        frame = f"RANGE BETWEEN {lookback_days} PRECEDING AND CURRENT ROW"
        return f"sum({measure}) {over_clause(CAMPAIGN, 'segments_date', frame)}"

    sums = project(
        daily_stats,
        "customer_id",
        "campaign_id",
        "segments_date",
        day_cost=micros_to_units("cost_micros"),
        cost_7_days=micros_to_units(rolling_sum("cost_micros", WEEK_DAYS)),
        cost_30_days=micros_to_units(rolling_sum("cost_micros", RECENT_DAYS)),
        conversions_30_days=rolling_sum("conversions", RECENT_DAYS),
        value_30_days=rolling_sum("conversion_value", RECENT_DAYS),
    )
    return project(
        sums,
        "*",
        roas_30_days=ratio("value_30_days", "cost_30_days"),
        cpa_30_days=ratio("cost_30_days", "conversions_30_days"),
    )


def unusual_days(daily_stats: DataFrame) -> DataFrame:
    """Find daily cost outliers using each campaign's exact median and median absolute deviation.

    Medians are used because a spike would skew the mean and mask the outlier. Campaigns with too
    few days or zero deviation have no usable baseline and are excluded.
    """
    window = over_clause(CAMPAIGN)
    with_median = project(
        daily_stats,
        "*",
        usual=f"median(cost_micros) {window}",
        day_count=f"count(*) {window}",
    )
    with_deviation = project(
        with_median, "*", spread=f"median(abs(cost_micros - usual)) {window}"
    )
    return project(
        with_deviation.filter(f"day_count >= {MIN_DAYS}"),
        "customer_id",
        "campaign_id",
        "segments_date",
        cost=micros_to_units("cost_micros"),
        median_cost=micros_to_units("usual"),
        deviation=micros_to_units("spread"),
        score=ratio(f"{literal(MODIFIED_Z_SCALE)} * (cost_micros - usual)", "spread"),
    ).filter(f"abs(score) > {literal(OUTLIER_THRESHOLD)}")


def trailing_metrics_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 7-day and 30-day metrics per campaign and day, for trend charts."""
    return trailing_sums(
        aggregate_campaign_days(read_table(spark, data_dir, "campaign_stats"))
    )


def spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaign days with outlier spend that would distort budget metrics."""
    return unusual_days(
        aggregate_campaign_days(read_table(spark, data_dir, "campaign_stats"))
    )
