-- uses: result_days, metric_days
SELECT customer_id, campaign_id, count(*) AS day_count, sum(impressions)::BIGINT AS impressions,
    sum(conversions) AS conversions, sum(impressions * budget_lost / won) AS missed_impressions,
    sum(conversions * budget_lost / won) AS missed_conversions
FROM result_days
JOIN (SELECT *, 1 - budget_lost - rank_lost AS won FROM metric_days)
    USING (campaign_id, segments_date)
WHERE won > 0.0001
GROUP BY ALL
