-- uses: result_rows, latest_complete_day, windowed_results
WITH latest AS (
    SELECT customer_id AS customerId, campaign_id AS campaignId,
        sum(if(segments_date = yesterdayDate, cost, 0)) AS yesterdayCost,
        sum(if(segments_date >= '2025-06-19', cost, 0)) AS cost7Days
    FROM result_rows LEFT JOIN latest_complete_day AS account ON account.customerId = customer_id
    WHERE segments_date >= '2025-03-18'
    GROUP BY ALL
)
SELECT latest.*,
    recent.cost AS cost30Days, recent.conversions AS conversions30Days,
    recent.worth AS conversionsValue30Days, recent.impressions AS impressions30Days,
    custom.cost AS costCustomRange, custom.conversions AS conversionsCustomRange,
    custom.worth AS conversionsValueCustomRange, custom.impressions AS impressionsCustomRange
FROM latest
JOIN windowed_results AS recent USING (customerId, campaignId)
JOIN windowed_results AS custom USING (customerId, campaignId)
WHERE recent.span = 'recent' AND custom.span = 'main'
