-- uses: result_days, latest_accounts
-- Cost per account and day, with the account's currency.
SELECT customer_id, segments_date, currencyCode AS currency, sum(micros) / 1e6 AS cost
FROM result_days LEFT JOIN latest_accounts ON customerId = customer_id
GROUP BY ALL
