-- uses: result_rows
-- Results per campaign and day, with missing measures as 0.
SELECT customer_id, campaign_id, segments_date,
    coalesce(sum(micros), 0) AS micros, coalesce(sum(micros), 0) / 1e6 AS cost,
    coalesce(sum(conversions), 0) AS conversions, coalesce(sum(worth), 0) AS worth,
    coalesce(sum(impressions), 0)::BIGINT AS impressions
FROM result_rows
GROUP BY ALL
