-- uses: metric_rows, date_windows
-- Mean shares and targets, and video views, per campaign and window.
SELECT campaign_id AS campaignId, span,
    avg(rank_lost) FILTER (inside) AS rank_lost, avg(budget_lost) FILTER (inside) AS budget_lost,
    avg(mean_cpa) FILTER (inside AND mean_cpa <> 0) AS mean_cpa,
    avg(mean_roas) FILTER (inside AND mean_roas <> 0) AS mean_roas,
    sum(if(inside, video_views, 0))::BIGINT AS video_views
FROM (
    SELECT *, segments_date BETWEEN first_day AND last_day AS inside
    FROM metric_rows JOIN date_windows ON segments_date >= '2025-03-18'
)
GROUP BY ALL
