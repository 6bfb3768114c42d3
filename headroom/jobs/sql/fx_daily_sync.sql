-- uses: fx_first_backfill
WITH fresh AS (
    SELECT * FROM fx_first_backfill WHERE rate_date >= '2025-06-23' OR NOT EXISTS (FROM fx_rates)
)
SELECT rate_date, base_currency, held.target_currency, ifnull(fresh.rate, held.rate) AS rate
FROM fx_rates AS held LEFT JOIN fresh USING (rate_date, base_currency)
WHERE rate_date >= '2025-05-27' OR NOT EXISTS (FROM fresh)
UNION ALL
SELECT * FROM fresh ANTI JOIN fx_rates USING (rate_date, base_currency)
