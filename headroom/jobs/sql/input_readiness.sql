-- uses: landed_rows
WITH expected AS (
    SELECT unnest(['ad_accounts', 'campaigns', 'budgets', 'budget_settings', 'campaign_settings',
        'recommendations', 'bid_strategies', 'campaign_metrics', 'campaign_stats']) AS report
), states AS (
    SELECT report AS input_name, count(day) AS row_count, count(DISTINCT shard) AS shard_count,
        max(day) AS newest_day
    FROM expected LEFT JOIN landed_rows USING (report)
    GROUP BY ALL
    UNION ALL
    SELECT 'fx_rates', count(*), NULL, max(rate_date) FROM fx_rates
)
SELECT *, input_name IN ('recommendations', 'fx_rates') AS is_gate,
    EXISTS (FROM recommendations) AND EXISTS (FROM fx_rates) AS report_may_run
FROM states
