-- uses: portfolio_strategies, active_campaigns, latest_accounts, rolling_metrics
SELECT *, cost / nullif(conversions, 0) - targetCpa AS cpa_gap,
    conversion_value / nullif(cost, 0) - targetRoas AS roas_gap
FROM (
    SELECT strategyId, ifnull(currencyCode, 'UNKNOWN') AS currency,
        ownership, targetCpa, targetRoas,
        count(*) AS campaign_count, count(DISTINCT customerId) AS account_count,
        ifnull(sum(cost30Days), 0) AS cost, ifnull(sum(conversions30Days), 0) AS conversions,
        ifnull(sum(conversionsValue30Days), 0) AS conversion_value
    FROM portfolio_strategies
    JOIN active_campaigns USING (strategyId)
    LEFT JOIN latest_accounts USING (customerId)
    LEFT JOIN rolling_metrics USING (customerId, campaignId)
    GROUP BY ALL
)
