-- uses: advice_rows, recommendation_proposals, active_campaigns
WITH RECURSIVE moves AS (
    SELECT DISTINCT moveBudgetSourceBudgetId AS giver, budgetId AS taker
    FROM advice_rows
    NATURAL JOIN recommendation_proposals
    JOIN active_campaigns ON campaignId::VARCHAR = campaign
    WHERE recommendationType = 'MOVE_UNUSED_BUDGET' AND giver <> taker
), ends AS (
    SELECT budget_id, count(*) FILTER (side = 'taker') AS moves_in,
        count(*) FILTER (side = 'giver') AS moves_out
    FROM moves UNPIVOT (budget_id FOR side IN (giver, taker))
    GROUP BY ALL
), routes (budget_id, hops, origin_id) USING KEY (budget_id) AS (
    SELECT budget_id, 0::BIGINT, budget_id FROM ends WHERE moves_in = 0
    UNION ALL
    SELECT taker, min(hops) + 1, min(origin_id)
    FROM routes JOIN moves ON giver = budget_id
    WHERE taker NOT IN (SELECT budget_id FROM recurring.routes)
    GROUP BY taker
)
SELECT * FROM ends LEFT JOIN routes USING (budget_id)
