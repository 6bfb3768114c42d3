-- uses: result_days
SELECT customer_id, campaign_id, count(*) AS day_count,
    regr_slope(ln(conversions), ln(cost)) AS elasticity,
    regr_intercept(ln(conversions), ln(cost)) AS intercept,
    pow(corr(ln(conversions), ln(cost)), 2) AS r_squared,
    pow(1.2, elasticity) - 1 AS gain_at_20_percent
FROM result_days
WHERE cost > 0 AND conversions > 0
GROUP BY customer_id, campaign_id
HAVING day_count >= 14
    AND max(cost) > 1.0001 * min(cost) AND max(conversions) > 1.0001 * min(conversions)
