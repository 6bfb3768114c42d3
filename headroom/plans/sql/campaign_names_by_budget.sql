-- uses: active_campaigns
SELECT customerId, budgetId, count(*) AS campaignCount,
    string_agg(campaignName, ', ' ORDER BY campaignName) AS sourceCampaignNames
FROM active_campaigns
WHERE budgetId IS NOT NULL
GROUP BY ALL
