-- uses: page_rows, report_move_sources, chosen_advice
WITH moves AS (
    SELECT recommendationId, accountId, campaignId, campaignName, source_budget_id,
        moveBudgetSourceBudgetName, moveBudgetSourceCampaigns, moveBudgetSourceBudgetAmount,
        newWeeklyConversions,
        recommendationNewBudgetAmount - recommendationCurrentBudgetAmount AS daily_move,
        recommendationNewBudgetAmountGlobal - recommendationCurrentBudgetAmountGlobal
            AS daily_move_eur
    FROM page_rows
    NATURAL JOIN report_move_sources
    NATURAL JOIN (
        SELECT recommendationId, moveBudgetSourceBudgetId AS source_budget_id FROM chosen_advice
    )
    WHERE recommendationType = 'MOVE_UNUSED_BUDGET'
)
SELECT *,
    sum(daily_move) FILTER (source_budget_id IS NOT NULL)
        OVER (PARTITION BY accountId, source_budget_id) AS source_total_move,
    source_total_move > moveBudgetSourceBudgetAmount AS source_overdrawn
FROM moves
