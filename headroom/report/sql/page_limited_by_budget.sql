-- uses: page_rows
SELECT mccId, accountId, accountName, count(*) AS campaign_count,
    sum(newWeeklyConversions) AS extra_conversions, sum(extra_value) AS extra_value_eur,
    sum(weeklyCostIncreaseGlobal) AS extra_cost_eur
FROM (
    SELECT DISTINCT ON (campaignId) * FROM page_rows
    WHERE ends_with(recommendationType, 'CAMPAIGN_BUDGET')
    ORDER BY recommendationNumber
)
GROUP BY ALL
