-- uses: advice_rows
WITH fields AS (
    SELECT DISTINCT recommendationId, shard, recommendationDate, [
        [try_cast(regexp_extract(impact -> side ->> field, '^\s*([-+.\deE]+)\s*$', 1) AS DOUBLE)
            FOR side IN ['baseMetrics', 'potentialMetrics']]
        FOR field IN
            ['costMicros', 'conversions', 'conversionsValue', 'clicks', 'impressions', 'videoViews']
    ] AS pairs
    FROM advice_rows
)
SELECT recommendationId, shard, recommendationDate,
    pairs[1][1] / 1e6 AS baseCost, pairs[1][2] / 1e6 AS potentialCost,
    pairs[2][1] AS baseConversions, pairs[2][2] AS potentialConversions,
    pairs[3][1] AS baseConversionsValue, pairs[3][2] AS potentialConversionsValue,
    pairs[4][1] AS baseClicks, pairs[4][2] AS potentialClicks,
    pairs[5][1] AS baseImpressions, pairs[5][2] AS potentialImpressions,
    pairs[6][1] AS baseVideoViews, pairs[6][2] AS potentialVideoViews
FROM fields
