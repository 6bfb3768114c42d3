-- uses: account_days, fx_feed_parse
WITH rates AS (
    SELECT DISTINCT ON (target_currency, base_currency, rate_date) *
    FROM fx_feed_parse
    ORDER BY response_id DESC
)
SELECT customer_id, date_trunc('month', segments_date)::DATE AS month_start, reference_currency,
    sum(if(rate <> 0, cost / rate, 0)) AS cost_converted,
    sum(if(rate <> 0, 0, cost)) AS cost_unconverted
FROM (SELECT *, unnest(['EUR', 'USD', 'GBP']) AS reference_currency FROM account_days)
ASOF LEFT JOIN rates
    ON currency = base_currency AND reference_currency = target_currency
    AND segments_date >= rate_date
GROUP BY ALL
