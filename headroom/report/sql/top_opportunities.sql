-- uses: page_rows
SELECT mccId,
    row_number() OVER (PARTITION BY mccId ORDER BY extra_value DESC, recommendationId) AS place,
    recommendationId, recommendationType, accountId, campaignId, extra_value AS extra_value_eur,
    weeklyCostIncreaseGlobal
FROM (
    SELECT DISTINCT ON (campaignId) * FROM page_rows
    WHERE extra_value > 0 AND mccId IS NOT NULL
    ORDER BY extra_value DESC, recommendationId
)
QUALIFY place <= 10
