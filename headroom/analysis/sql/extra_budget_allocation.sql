-- uses: page_rows
WITH increases AS (
    SELECT DISTINCT ON (campaignId) recommendationId, campaignId,
        weeklyCostIncreaseGlobal AS extra_cost_eur, newWeeklyConversions AS extra_conversions,
        newWeeklyConversions / weeklyCostIncreaseGlobal AS conversions_per_eur
    FROM page_rows
    WHERE ends_with(recommendationType, 'CAMPAIGN_BUDGET')
        AND weeklyCostIncreaseGlobal > 0 AND newWeeklyConversions > 0
    ORDER BY recommendationNumber
)
SELECT recommendationId, campaignId, row_number() OVER queue AS place,
    extra_cost_eur, extra_conversions, conversions_per_eur,
    sum(extra_cost_eur) OVER queue AS running_cost_eur,
    sum(extra_conversions) OVER queue AS running_conversions,
    running_cost_eur <= sum(extra_cost_eur) OVER () / 2 AS funded
FROM increases
WINDOW queue AS (ORDER BY conversions_per_eur DESC, recommendationId)
