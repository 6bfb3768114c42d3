-- uses: window_figures
-- The custom-range columns of every report row in every instance.
SELECT span AS instance, recommendationId, COLUMNS('^_([^S].*)') AS "campaignCustomRange\1",
    first_day AS campaignCustomRangeStartDate, last_day AS campaignCustomRangeEndDate,
    COLUMNS('^_(Search.*)') AS "campaignCustomRange\1",
    projected AS campaignCalculatedCustomRangePotentialConversionValue
FROM window_figures
WHERE span <> 'recent'
