-- uses: result_rows, active_campaigns, budget_rows
WITH limits AS (
    SELECT DISTINCT ON (customer_id, campaign_budget_id)
        customer_id AS customerId, campaign_budget_id AS budgetId, amount_micros
    FROM budget_rows
    ORDER BY ingest_date DESC, shard
)
SELECT customer_id, budgetId AS budget_id, shard, segments_date, amount_micros / 1e6 AS amount,
    sum(micros) / 1e6 AS cost
FROM result_rows
JOIN active_campaigns ON customerId = customer_id AND campaignId = campaign_id
JOIN limits USING (customerId, budgetId)
WHERE amount_micros > 0
GROUP BY customer_id, budgetId, shard, segments_date, amount_micros
HAVING sum(micros) > 2 * amount_micros
