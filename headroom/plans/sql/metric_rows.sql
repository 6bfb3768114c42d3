-- Every campaign metrics row with its text read as numbers.
WITH parsed AS (
    SELECT campaign_id, segments_date, shard,
        try_cast(regexp_extract(COLUMNS('_micros$|_roas$|_share$'), '^\s*([-+.\deE]+)\s*$', 1)
            AS DOUBLE),
        try_cast(regexp_extract(metrics_video_trueview_views, '^\s*([-+]?\d+)\s*$', 1) AS BIGINT)
            AS video_views
    FROM campaign_metrics
)
SELECT campaign_id, segments_date, shard, video_views,
    list_filter(
        [campaign_target_cpa_target_cpa_micros, campaign_maximize_conversions_target_cpa_micros],
        lambda x: x <> 0)[1] / 1e6 AS cpa,
    list_filter(
        [campaign_target_roas_target_roas, campaign_maximize_conversion_value_target_roas],
        lambda x: x <> 0)[1] AS roas,
    metrics_average_target_cpa_micros / 1e6 AS mean_cpa,
    metrics_average_target_roas AS mean_roas,
    metrics_search_rank_lost_impression_share AS rank_lost,
    metrics_search_budget_lost_impression_share AS budget_lost
FROM parsed
