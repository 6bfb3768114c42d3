-- uses: reportable_advice, recommendation_impacts
WITH days AS (
    SELECT DISTINCT ingest_date AS report_day FROM recommendations
), current AS (
    SELECT DISTINCT ON (report_day, campaign, recommendationType)
        report_day, campaign, recommendationType, recommendationId, shard, recommendationDate
    FROM days JOIN reportable_advice ON recommendationDate BETWEEN report_day - 30 AND report_day
    ORDER BY recommendationDate DESC, recommendationId, shard
), shown AS (
    SELECT DISTINCT ON (report_day, recommendationId) report_day, recommendationType, customer_id,
        potentialConversions - baseConversions AS conversions, potentialCost - baseCost AS cost
    FROM current
    JOIN recommendation_impacts USING (recommendationId, shard, recommendationDate)
    JOIN campaigns ON campaign_id::VARCHAR = campaign AND ingest_date <= report_day
    ORDER BY customer_id, campaign_id, recommendationType
), accounts AS (
    SELECT DISTINCT ON (report_day, customer_id)
        report_day, customer_id, shard, customer_currency_code AS base_currency
    FROM days JOIN ad_accounts ON ingest_date <= report_day
    ORDER BY ingest_date DESC, shard
), rates AS (
    SELECT report_day, base_currency, nullif(arg_max(rate, rate_date), 0) AS rate
    FROM days JOIN fx_rates ON rate_date <= report_day AND target_currency = 'EUR'
    GROUP BY ALL
)
SELECT report_day, ifnull(shard, 'UNKNOWN') AS manager, recommendationType,
    count(*) AS recommendation_count, count(DISTINCT customer_id) AS account_count,
    if(abs(sum(conversions)) <= 1e-9, 0, sum(conversions)) AS extra_conversions,
    if(abs(sum(cost / rate)) <= 1e-9, 0, sum(cost / rate)) AS extra_cost_eur,
    count(cost) - count(cost / rate) AS unconverted_count
FROM shown
LEFT JOIN accounts USING (report_day, customer_id)
LEFT JOIN rates USING (report_day, base_currency)
GROUP BY ALL
