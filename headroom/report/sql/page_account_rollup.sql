-- uses: page_rows
WITH labelled AS (SELECT *, ifnull(mccId, 'UNKNOWN') AS mcc FROM page_rows), levels AS (
    SELECT 'account' AS rollup_level, mcc AS manager, accountId::VARCHAR AS account, * FROM labelled
    UNION ALL SELECT 'manager', mcc, 'ALL', * FROM labelled
    UNION ALL SELECT 'total', 'ALL', 'ALL', * FROM labelled
)
SELECT rollup_level, manager, account, count(*) AS recommendation_count,
    count(*) FILTER (leads) AS campaign_count,
    sum(newWeeklyConversions) FILTER (leads) AS extra_conversions,
    sum(weeklyCostIncreaseGlobal) FILTER (leads) AS extra_cost_eur
FROM levels
GROUP BY ALL
