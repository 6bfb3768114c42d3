-- uses: current_recommendations, active_campaigns, recommendation_proposals, recommendation_impacts
-- The reported recommendations with their figures and their campaign.
WITH pairs AS (
    SELECT *, row_number() OVER (
        PARTITION BY campaignId
        ORDER BY recommendationNewBudgetAmount IS NULL, recommendationDate DESC, recommendationType,
            customerId) AS recommendationNumber
    FROM current_recommendations
    JOIN recommendation_proposals USING (recommendationId, shard, recommendationDate)
    JOIN recommendation_impacts USING (recommendationId, shard, recommendationDate)
    JOIN active_campaigns ON campaignId::VARCHAR = targetCampaignId
)
SELECT DISTINCT ON (recommendationId) * FROM pairs
ORDER BY customerId, campaignId, recommendationType
