-- uses: result_rows
-- Results per campaign and day from the smallest shard that reports it, missing measures as 0.
SELECT customer_id, campaign_id, segments_date,
    coalesce(sum(micros), 0) AS micros, coalesce(sum(micros), 0) / 1e6 AS cost,
    coalesce(sum(conversions), 0) AS conversions, coalesce(sum(worth), 0) AS worth
FROM (
    FROM result_rows
    QUALIFY shard = min(shard) OVER (PARTITION BY customer_id, campaign_id, segments_date)
)
GROUP BY ALL
