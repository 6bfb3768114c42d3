-- uses: advice_rows
WITH texts AS (
    SELECT DISTINCT recommendationId, shard, recommendationDate,
        [campaign_budget, forecasting_campaign_budget,
            (move_unused_budget -> 'budgetRecommendation')]
            AS holders,
        [(holder ->> 'currentBudgetAmountMicros') FOR holder IN holders]
            || [impact ->> '$.baseMetrics.costMicros'] AS present_list,
        [(holder ->> 'recommendedBudgetAmountMicros') FOR holder IN holders]
            || [impact ->> '$.potentialMetrics.costMicros'] AS proposed_list,
        [(target ->> 'recommendedTargetMultiplier')
            FOR target IN [raise_target_cpa, lower_target_roas]]
            AS factor_list,
        move_unused_budget ->> 'excessCampaignBudget' AS source_path
    FROM advice_rows
), numbers AS (
    SELECT recommendationId, shard, recommendationDate, source_path,
        list_transform(COLUMNS('(.*)_list'),
            lambda x: try_cast(regexp_extract(x, '^\s*([-+.\deE]+)\s*$', 1) AS DOUBLE)) AS "\1"
    FROM texts
)
SELECT recommendationId, shard, recommendationDate,
    coalesce(list_any_value(present[:3]), present[4] / 7) / 1e6
        AS recommendationCurrentBudgetAmount,
    coalesce(list_any_value(proposed[:3]), proposed[4] / 7) / 1e6 AS recommendationNewBudgetAmount,
    factor[1] AS targetCpaMultiplier, factor[2] AS targetRoasMultiplier,
    try_cast(regexp_extract(source_path, '^([^/]*/){3}\s*([-+]?\d+)\s*(/|$)', 2) AS BIGINT)
        AS moveBudgetSourceBudgetId
FROM numbers
