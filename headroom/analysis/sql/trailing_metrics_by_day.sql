-- uses: result_days
SELECT today.customer_id, today.campaign_id, today.segments_date, today.cost AS day_cost,
    sum(past.micros) FILTER (past.segments_date >= today.segments_date - 7) / 1e6 AS cost_7_days,
    sum(past.micros) / 1e6 AS cost_30_days, sum(past.conversions) AS conversions_30_days,
    sum(past.worth) AS value_30_days,
    value_30_days / nullif(cost_30_days, 0) AS roas_30_days,
    cost_30_days / nullif(conversions_30_days, 0) AS cpa_30_days
FROM result_days AS today JOIN result_days AS past USING (customer_id, campaign_id)
WHERE today.segments_date - past.segments_date BETWEEN 0 AND 30
GROUP BY 1, 2, 3, 4
