-- uses: latest_accounts, latest_fx_rates
-- Every account with the newest rate into the reference currency.
SELECT *
FROM latest_accounts
LEFT JOIN (SELECT * FROM latest_fx_rates WHERE currencyCodeGlobal = 'EUR') USING (currencyCode)
