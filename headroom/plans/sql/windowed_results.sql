-- uses: result_rows, date_windows
-- Result sums per campaign and window.
SELECT customer_id AS customerId, campaign_id AS campaignId, span,
    sum(if(inside, micros, 0)) / 1e6 AS cost, sum(if(inside, conversions, 0)) AS conversions,
    sum(if(inside, worth, 0)) AS worth, sum(if(inside, impressions, 0))::BIGINT AS impressions
FROM (
    SELECT *, segments_date BETWEEN first_day AND last_day AS inside
    FROM result_rows JOIN date_windows ON segments_date >= '2025-03-18'
)
GROUP BY ALL
