-- uses: latest_budgets, active_campaigns, rolling_metrics, chosen_advice
WITH spent AS (
    SELECT customerId, budgetId, sum(cost30Days) / 30 AS per_day
    FROM active_campaigns JOIN rolling_metrics USING (customerId, campaignId)
    GROUP BY ALL
), asked AS (
    SELECT customerId, budgetId, max(recommendationNewBudgetAmount) AS proposed
    FROM chosen_advice
    WHERE ends_with(recommendationType, 'BUDGET')
    GROUP BY ALL
), balances AS (
    SELECT customerId, budgetId, campaignBudgetAmount AS amount, ifnull(per_day, 0) AS daily_spend,
        if(proposed > amount, proposed - amount, 0) AS need,
        if(need = 0 AND amount > daily_spend, amount - daily_spend, 0) AS spare
    FROM latest_budgets NATURAL LEFT JOIN spent NATURAL LEFT JOIN asked
    WHERE amount > 0
), judged AS (
    -- A need is met in full if the spare could give every budget as much, or all that it needs.
    SELECT *, (
        SELECT sum(least(other.need, own.need)) <= sum(other.spare)
        FROM balances AS other WHERE other.customerId = own.customerId) AS is_met
    FROM balances AS own
)
SELECT * EXCLUDE (is_met),
    if(is_met, need,
        sum(spare - if(is_met, need, 0)) OVER account / count(*) FILTER (NOT is_met) OVER account)
        AS granted
FROM judged
WINDOW account AS (PARTITION BY customerId)
