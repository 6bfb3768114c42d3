-- uses: account_rates, result_days
SELECT ifnull(currencyCode, 'UNKNOWN') AS currency, rate, DATE '2025-06-26' - rateDate AS age_days,
    CASE
        WHEN rate IS NULL THEN 'missing'
        WHEN rate = 0 THEN 'zero'
        WHEN rateDate < '2025-06-22' THEN 'stale'
        ELSE 'fresh'
    END AS status,
    count(DISTINCT customerId) AS account_count, ifnull(sum(micros), 0) / 1e6 AS cost_30_days
FROM account_rates
LEFT JOIN result_days ON customer_id = customerId AND segments_date >= '2025-05-27'
GROUP BY ALL
