-- uses: window_figures
SELECT recommendationId, COLUMNS('^_(.*)') AS "campaign30Days\1",
    NULL::BIGINT AS campaign30DaysTargetChangesCount,
    projected AS campaignCalculated30DaysPotentialConversionValue,
    _Roas - _AvgTargetRoas AS targetRoasDelta, _Cpa - _AvgTargetCpa AS targetCpaDelta
FROM window_figures
WHERE span = 'recent'
