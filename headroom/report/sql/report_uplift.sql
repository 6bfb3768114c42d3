-- uses: chosen_advice
SELECT recommendationId, COLUMNS('^recommendation.*BudgetAmount$'),
    COLUMNS('^base(.*)') AS "recommendationBase\1",
    COLUMNS('^potential(.*)') AS "recommendationPotential\1",
    potentialCost - baseCost AS weeklyCostIncrease,
    potentialConversions - baseConversions AS newWeeklyConversions,
    baseCpa - potentialCpa AS recommendationCpaDelta,
    baseRoas - potentialRoas AS recommendationRoasDelta
FROM (
    SELECT *,
        baseCost / nullif(baseConversions, 0) AS baseCpa,
        baseConversionsValue / nullif(baseCost, 0) AS baseRoas,
        potentialCost / nullif(potentialConversions, 0) AS potentialCpa,
        potentialConversionsValue / nullif(potentialCost, 0) AS potentialRoas
    FROM chosen_advice
)
