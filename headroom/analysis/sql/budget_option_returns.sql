-- uses: advice_rows
WITH offers AS (
    SELECT DISTINCT recommendationId, shard, recommendationDate, json_extract(
        CASE recommendationType
            WHEN 'CAMPAIGN_BUDGET' THEN campaign_budget
            WHEN 'FORECASTING_CAMPAIGN_BUDGET' THEN forecasting_campaign_budget
            WHEN 'MARGINAL_ROI_CAMPAIGN_BUDGET' THEN marginal_roi_campaign_budget
            WHEN 'MOVE_UNUSED_BUDGET' THEN move_unused_budget -> 'budgetRecommendation'
        END, '$.budgetOptions[*]') AS options
    FROM advice_rows
), listed AS (
    SELECT * EXCLUDE options, unnest(options) AS choice, generate_subscripts(options, 1) AS place
    FROM offers
), figures AS (
    SELECT *, [
        try_cast(regexp_extract(choice ->> path, '^\s*([-+.\deE]+)\s*$', 1) AS DOUBLE)
        FOR path IN ['$.budgetAmountMicros',
            '$.impact.baseMetrics.costMicros', '$.impact.baseMetrics.conversions',
            '$.impact.potentialMetrics.costMicros', '$.impact.potentialMetrics.conversions']
    ] AS n
    FROM listed
), usable AS (
    SELECT DISTINCT ON (recommendationId, shard, recommendationDate, n[1]) *
    FROM figures WHERE n[1] IS NOT NULL ORDER BY place
)
SELECT recommendationId, shard, recommendationDate, row_number() OVER rising AS option_number,
    n[1] / 1e6 AS daily_budget, n[4] / 1e6 AS weekly_cost, n[5] AS weekly_conversions,
    weekly_cost - lag(n[4], 1, n[2]) OVER rising / 1e6 AS extra_cost,
    weekly_conversions - lag(n[5], 1, n[3]) OVER rising AS extra_conversions,
    if(extra_conversions > 0, extra_cost / extra_conversions, NULL) AS marginal_cpa
FROM usable
WINDOW rising AS (PARTITION BY recommendationId, shard, recommendationDate ORDER BY n[1])
