-- Every delivered row with its cost as a number and its outcome.
WITH checked AS (
    SELECT *,
        try_cast(regexp_extract(metrics_cost_micros, '^\s*([-+.\deE]+)\s*$', 1) AS DOUBLE)
            AS micros,
        CASE
            WHEN customer_id IS NULL OR campaign_id IS NULL OR segments_date IS NULL
                THEN 'missing_key'
            WHEN segments_date NOT BETWEEN '2025-05-27' AND '2025-06-25' THEN 'outside_window'
        END AS fault
    FROM stats_deliveries
), last_arrivals AS (
    SELECT shard, segments_date, max(delivered_at) AS last_arrival
    FROM checked WHERE fault IS NULL GROUP BY ALL
)
SELECT checked.*,
    coalesce(fault, if(delivered_at < last_arrival, 'superseded', 'applied')) AS outcome
FROM checked LEFT JOIN last_arrivals USING (shard, segments_date)
