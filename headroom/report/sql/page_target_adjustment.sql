-- uses: page_rows, report_bidding_targets, report_results_30_days
SELECT recommendationId, recommendationType, accountId, campaignId, campaignName,
    campaignPortfolioBiddingStrategyName,
    if(on_cpa, campaignBiddingTargetCpa, campaignBiddingTargetRoas) AS current_target,
    if(on_cpa, recommendationNewTargetCpa, recommendationNewTargetRoas) AS new_target,
    new_target - current_target AS target_change,
    if(on_cpa, campaign30DaysCpa, campaign30DaysRoas) AS actual_30_days,
    if(on_cpa, targetCpaDelta, targetRoasDelta) AS gap_to_target,
    newWeeklyConversions, weeklyCostIncreaseGlobal
FROM (SELECT *, recommendationType = 'RAISE_TARGET_CPA' AS on_cpa FROM page_rows)
NATURAL JOIN report_bidding_targets
NATURAL JOIN report_results_30_days
WHERE on_cpa OR recommendationType = 'LOWER_TARGET_ROAS'
