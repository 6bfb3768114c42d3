-- uses: active_campaigns, recommendation_proposals, recommendation_impacts, report_rows
WITH paths AS (
    SELECT recommendation_resource_name AS recommendationId, shard,
        ingest_date AS recommendationDate, recommendation_type AS recommendationType,
        unnest(list_concat([recommendation_campaign], recommendation_campaigns)) AS path
    FROM recommendations
    WHERE ingest_date >= '2025-05-27' AND recommendation_type IN ('CAMPAIGN_BUDGET',
        'FORECASTING_CAMPAIGN_BUDGET', 'MARGINAL_ROI_CAMPAIGN_BUDGET', 'MOVE_UNUSED_BUDGET')
), named AS (
    SELECT customerId, budgetId, recommendationType, recommendationId, recommendationDate, shard,
        count(DISTINCT campaignId) AS named_count
    FROM paths JOIN active_campaigns ON campaignId::VARCHAR = string_split(path, '/')[4]
    GROUP BY ALL
), sizes AS (
    SELECT customerId, budgetId, count(*) AS campaign_count FROM active_campaigns GROUP BY ALL
)
SELECT DISTINCT ON (customerId, budgetId, recommendationType)
    customerId, budgetId, recommendationType, recommendationId, recommendationDate,
    campaign_count, named_count, recommendationNewBudgetAmount,
    potentialCost - baseCost AS weeklyCostIncrease,
    potentialConversions - baseConversions AS newWeeklyConversions,
    recommendationId IN (SELECT recommendationId FROM report_rows) AS in_report
FROM named
JOIN sizes USING (customerId, budgetId)
JOIN recommendation_proposals USING (recommendationId, shard, recommendationDate)
JOIN recommendation_impacts USING (recommendationId, shard, recommendationDate)
ORDER BY recommendationDate DESC, recommendationId, shard
