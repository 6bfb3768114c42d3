-- uses: result_rows
SELECT customer_id, string_agg(DISTINCT shard, ',' ORDER BY shard) AS shards,
    count(DISTINCT segments_date) FILTER (is_copy) AS overlap_days,
    ifnull(sum(micros), 0) / 1e6 AS reported_cost,
    ifnull(sum(micros) FILTER (NOT is_copy), 0) / 1e6 AS single_cost,
    ifnull(sum(micros) FILTER (is_copy), 0) / 1e6 AS surplus_cost
FROM (
    SELECT *, shard > min(shard) OVER (PARTITION BY customer_id, segments_date) AS is_copy
    FROM result_rows
)
GROUP BY customer_id
HAVING overlap_days > 0
