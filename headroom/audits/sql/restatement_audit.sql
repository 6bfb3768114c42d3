-- uses: judged_deliveries, result_rows
WITH delivered AS (
    SELECT segments_date, shard, customer_id, campaign_id,
        ifnull(sum(micros), 0) AS new_micros, sum(metrics_conversions) AS new_count
    FROM judged_deliveries
    WHERE outcome = 'applied'
    GROUP BY ALL
), replaced AS (
    SELECT segments_date, shard, customer_id, campaign_id,
        ifnull(sum(micros), 0) AS old_micros, sum(conversions) AS old_count
    FROM result_rows SEMI JOIN delivered USING (segments_date, shard)
    GROUP BY ALL
)
SELECT segments_date, DATE '2025-06-26' - segments_date AS age_days,
    count(DISTINCT shard) AS shard_count,
    ifnull(sum(old_micros), 0) / 1e6 AS old_cost, sum(new_micros) / 1e6 AS new_cost,
    ifnull(sum(old_count), 0) AS old_conversions, ifnull(sum(new_count), 0) AS new_conversions,
    count(*) - count(old_micros) AS campaigns_added,
    count(*) - count(new_micros) AS campaigns_removed
FROM delivered NATURAL FULL JOIN replaced
GROUP BY ALL
