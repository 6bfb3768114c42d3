-- uses: reportable_advice, recommendation_proposals
WITH priced AS (
    SELECT campaign AS targetCampaignId, recommendationType, recommendationDate AS day, shard,
        recommendationId AS id, recommendationNewBudgetAmount AS budget
    FROM reportable_advice NATURAL JOIN recommendation_proposals
), earlier AS (
    SELECT DISTINCT ON (targetCampaignId, recommendationType) * FROM priced
    WHERE day BETWEEN '2025-05-20' AND '2025-06-19' ORDER BY day DESC, id, shard
), present AS (
    SELECT DISTINCT ON (targetCampaignId, recommendationType) * FROM priced
    WHERE day >= '2025-05-27' ORDER BY day DESC, id, shard
)
SELECT targetCampaignId, recommendationType,
    CASE
        WHEN earlier.id IS NULL THEN 'new'
        WHEN present.id IS NULL THEN 'dropped'
        WHEN earlier.id <> present.id OR earlier.budget IS DISTINCT FROM present.budget
            THEN 'changed'
        ELSE 'unchanged'
    END AS status,
    earlier.id AS earlier_id, present.id AS present_id,
    earlier.budget AS earlier_budget, present.budget AS present_budget
FROM earlier FULL JOIN present USING (targetCampaignId, recommendationType)
