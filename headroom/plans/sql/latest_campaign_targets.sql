-- uses: metric_rows
SELECT DISTINCT ON (campaign_id) campaign_id AS campaignId, segments_date AS targetDate,
    cpa AS campaignTargetCpa, roas AS campaignTargetRoas
FROM metric_rows
WHERE cpa IS NOT NULL OR roas IS NOT NULL
ORDER BY segments_date DESC, shard
