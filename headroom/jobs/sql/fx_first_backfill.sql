-- uses: fx_feed_parse
SELECT rate_date, base_currency, target_currency, arg_max(rate, response_id) AS rate
FROM fx_feed_parse
WHERE target_currency = 'EUR' AND rate_date >= '2025-05-27'
GROUP BY ALL
