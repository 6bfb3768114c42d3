-- uses: chosen_advice, portfolio_strategies, campaign_metric_windows
SELECT recommendationId, portfolioResourceName IS NOT NULL AS campaignIsPortfolioBiddingStrategy,
    strategyName AS campaignPortfolioBiddingStrategyName,
    portfolioResourceName AS portfolioStrategyResourceName, ownership AS portfolioOwnerId,
    (ownership = 'LOCAL') IS TRUE AS isLocallyOwnedPortfolio,
    (ownership = 'MANAGER') IS TRUE AS campaignPortfolioIsManagerOwned, campaignBiddingStrategyType,
    ifnull(targetRoas, campaignTargetRoas) AS campaignBiddingTargetRoas,
    ifnull(targetCpa, campaignTargetCpa) AS campaignBiddingTargetCpa,
    campaignBiddingTargetCpa * targetCpaMultiplier AS recommendationNewTargetCpa,
    campaignBiddingTargetRoas * targetRoasMultiplier AS recommendationNewTargetRoas
FROM chosen_advice
LEFT JOIN portfolio_strategies USING (strategyId)
LEFT JOIN campaign_metric_windows USING (campaignId)
