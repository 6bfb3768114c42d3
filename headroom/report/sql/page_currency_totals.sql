-- uses: page_rows, report_results_30_days, latest_fx_rates
WITH totals AS (
    SELECT ifnull(currencyCode, 'UNKNOWN') AS currency, count(*) AS campaign_count,
        sum(campaign30DaysCost) AS cost_30_days, sum(weeklyCostIncrease) AS weekly_increase
    FROM page_rows NATURAL JOIN report_results_30_days
    WHERE leads
    GROUP BY ALL
)
SELECT currency, campaign_count, rate, cost_30_days, weekly_increase,
    cost_30_days / nullif(rate, 0) AS cost_30_days_eur,
    weekly_increase / nullif(rate, 0) AS weekly_increase_eur
FROM totals LEFT JOIN latest_fx_rates ON currencyCode = currency AND currencyCodeGlobal = 'EUR'
