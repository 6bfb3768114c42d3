-- uses: budget_rows
WITH days AS (
    SELECT DISTINCT ON (customer_id, campaign_budget_id, ingest_date) * FROM budget_rows
    ORDER BY shard
), islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY customer_id, campaign_budget_id ORDER BY ingest_date)
        - row_number() OVER (
            PARTITION BY customer_id, campaign_budget_id, amount_micros ORDER BY ingest_date)
                AS island
    FROM days
    WHERE amount_micros IS NOT NULL
), periods AS (
    SELECT customer_id, campaign_budget_id, island, amount_micros / 1e6 AS amount,
        min(ingest_date) AS valid_from, count(*) AS snapshot_days
    FROM islands
    GROUP BY ALL
)
SELECT customer_id, campaign_budget_id, valid_from, lead(valid_from) OVER in_time AS valid_to,
    amount, lag(amount) OVER in_time AS previous_amount, snapshot_days
FROM periods
WINDOW in_time AS (PARTITION BY customer_id, campaign_budget_id ORDER BY valid_from)
