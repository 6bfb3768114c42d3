-- uses: report_rows, report_campaign_profile, report_budget_use, report_bidding_targets
-- uses: report_results_30_days, report_results_custom_range, report_uplift
-- uses: report_converted_amounts, report_move_sources
SELECT *, TIMESTAMP '2025-06-26' AS timestamp
FROM report_rows
NATURAL JOIN report_campaign_profile
NATURAL JOIN report_budget_use
NATURAL JOIN report_bidding_targets
NATURAL JOIN report_results_30_days
NATURAL JOIN report_results_custom_range
NATURAL JOIN report_uplift
NATURAL JOIN report_converted_amounts
NATURAL JOIN report_move_sources
