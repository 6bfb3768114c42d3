-- uses: windowed_metrics, latest_campaign_targets
SELECT campaignId, campaignTargetCpa, campaignTargetRoas,
    recent.rank_lost AS searchRankLostImpressionShare30Days,
    recent.budget_lost AS searchBudgetLostImpressionShare30Days,
    custom.rank_lost AS searchRankLostImpressionShareCustom,
    custom.budget_lost AS searchBudgetLostImpressionShareCustom,
    recent.video_views AS videoViews30Days, custom.video_views AS videoViewsCustomRange,
    recent.mean_cpa AS avgTargetCpa30Days, recent.mean_roas AS avgTargetRoas30Days,
    custom.mean_cpa AS avgTargetCpaCustom, custom.mean_roas AS avgTargetRoasCustom
FROM windowed_metrics AS recent
JOIN windowed_metrics AS custom USING (campaignId)
LEFT JOIN latest_campaign_targets USING (campaignId)
WHERE recent.span = 'recent' AND custom.span = 'main'
