SELECT DISTINCT ON (base_currency, target_currency)
    base_currency AS currencyCode, target_currency AS currencyCodeGlobal,
    rate_date AS rateDate, rate
FROM fx_rates
ORDER BY rate_date DESC
