-- uses: judged_deliveries
SELECT shard, outcome, count(*) AS row_count, count(DISTINCT segments_date) AS day_count,
    count(*) - count(micros) AS bad_cost_rows
FROM judged_deliveries
GROUP BY ALL
