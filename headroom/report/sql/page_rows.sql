-- uses: report_rows, report_campaign_profile, report_uplift, report_converted_amounts
-- The part of the report that most pages read.
SELECT *,
    recommendationPotentialConversionsValueGlobal - recommendationBaseConversionsValueGlobal
        AS extra_value,
    recommendationNumber = min(recommendationNumber) OVER (PARTITION BY campaignId) AS leads
FROM report_rows
NATURAL JOIN report_campaign_profile
NATURAL JOIN report_uplift
NATURAL JOIN report_converted_amounts
