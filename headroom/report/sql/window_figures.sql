-- uses: chosen_advice, report_bidding_targets, date_windows, windowed_results, windowed_metrics
-- The results of every report row in every window.
SELECT recommendationId, span, first_day, last_day,
    cost AS _Cost, worth AS _ConversionsValue, conversions AS _Conversions,
    worth / nullif(cost, 0) AS _Roas, cost / nullif(conversions, 0) AS _Cpa,
    1000 * cost / nullif(impressions, 0) AS _AvgCpm, cost / nullif(video_views, 0) AS _AvgCpv,
    NULL::BIGINT AS _UniqueUsers,
    ifnull(mean_roas, campaignBiddingTargetRoas) AS _AvgTargetRoas,
    ifnull(mean_cpa, campaignBiddingTargetCpa) AS _AvgTargetCpa,
    rank_lost AS _SearchRankLostImpressionShare, budget_lost AS _SearchBudgetLostImpressionShare,
    worth / nullif(conversions, 0) * potentialConversions * scale_days / 7 AS projected
FROM chosen_advice
JOIN report_bidding_targets USING (recommendationId)
JOIN date_windows ON true
LEFT JOIN windowed_results USING (customerId, campaignId, span)
LEFT JOIN windowed_metrics USING (campaignId, span)
