WITH days AS (
    SELECT DISTINCT ON (customer_id, campaign_id, ingest_date) * FROM campaigns ORDER BY shard
)
SELECT customer_id, campaign_id, ingest_date AS changed_on, field,
    lag(ingest_date) OVER in_time AS previous_day,
    lag(new_value) OVER in_time AS old_value, new_value
FROM days UNPIVOT INCLUDE NULLS (new_value FOR field IN (
    campaign_name, campaign_bidding_strategy_type, campaign_campaign_budget,
    campaign_bidding_strategy))
WINDOW in_time AS (PARTITION BY customer_id, campaign_id, field ORDER BY ingest_date)
QUALIFY previous_day IS NOT NULL AND old_value IS DISTINCT FROM new_value
