-- uses: result_days, campaign_rows, budget_rows
WITH assignments AS (
    SELECT DISTINCT ON (customer_id, campaign_id, ingest_date)
        customer_id, campaign_id, ingest_date AS segments_date, budget_id
    FROM campaign_rows ORDER BY shard
), amounts AS (
    SELECT DISTINCT ON (customer_id, campaign_budget_id, ingest_date) customer_id,
        campaign_budget_id AS budget_id, ingest_date AS segments_date, amount_micros / 1e6 AS amount
    FROM budget_rows ORDER BY shard
), spend AS (
    SELECT customer_id, budget_id, segments_date, count(DISTINCT campaign_id) AS campaign_count,
        sum(micros) / 1e6 AS cost
    FROM result_days ASOF JOIN assignments USING (customer_id, campaign_id, segments_date)
    GROUP BY ALL
    HAVING count(budget_id) > 0
)
SELECT spend.*, amount, cost / nullif(amount, 0) AS utilization
FROM spend ASOF LEFT JOIN amounts USING (customer_id, budget_id, segments_date)
