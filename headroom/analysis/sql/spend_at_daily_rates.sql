-- uses: account_days
SELECT account_days.*, rate_date, rate, cost / nullif(rate, 0) AS cost_eur
FROM account_days
ASOF LEFT JOIN (SELECT * FROM fx_rates WHERE target_currency = 'EUR')
    ON currency = base_currency AND segments_date >= rate_date
