-- uses: result_days
WITH levels AS (
    SELECT customer_id, campaign_id, median(micros) AS usual, mad(micros) AS spread
    FROM result_days
    GROUP BY ALL
    HAVING count(*) >= 14 AND spread > 0
)
SELECT customer_id, campaign_id, segments_date, cost, usual / 1e6 AS median_cost,
    spread / 1e6 AS deviation, 0.6745 * (micros - usual) / spread AS score
FROM result_days NATURAL JOIN levels
WHERE abs(score) > 3.5
