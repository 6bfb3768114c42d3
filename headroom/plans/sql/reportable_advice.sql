-- uses: advice_rows
-- The snapshots of budget and target advice that name a campaign.
SELECT * FROM advice_rows
WHERE campaign IS NOT NULL AND recommendationType IN (
    'CAMPAIGN_BUDGET', 'FORECASTING_CAMPAIGN_BUDGET', 'MARGINAL_ROI_CAMPAIGN_BUDGET',
    'MOVE_UNUSED_BUDGET', 'RAISE_TARGET_CPA', 'LOWER_TARGET_ROAS')
