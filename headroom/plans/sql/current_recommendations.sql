-- uses: reportable_advice
SELECT DISTINCT ON (campaign, recommendationType)
    campaign AS targetCampaignId, recommendationType, recommendationId, recommendationDate, shard
FROM reportable_advice
WHERE recommendationDate >= '2025-05-27'
ORDER BY recommendationDate DESC, recommendationId, shard
