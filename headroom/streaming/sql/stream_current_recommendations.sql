-- uses: reportable_advice, recommendation_impacts
SELECT DISTINCT ON (campaign, recommendationType)
    campaign, recommendationType AS recommendation_type, recommendationId AS recommendation_id,
    min(recommendationDate) OVER (PARTITION BY campaign, recommendationType) AS first_seen,
    recommendationDate AS last_seen, potentialCost - baseCost AS weekly_cost_increase
FROM reportable_advice NATURAL JOIN recommendation_impacts
ORDER BY recommendationDate DESC, recommendationId, shard
