-- uses: judged_deliveries
SELECT shard, segments_date, customer_id, delivered_at, count(*) AS row_count,
    ifnull(sum(micros), 0) / 1e6 AS cost, ifnull(sum(metrics_conversions), 0) AS conversions
FROM (
    SELECT * FROM judged_deliveries
    WHERE outcome <> 'missing_key'
    QUALIFY rank() OVER (PARTITION BY shard, segments_date ORDER BY delivered_at DESC) = 1
)
GROUP BY ALL
