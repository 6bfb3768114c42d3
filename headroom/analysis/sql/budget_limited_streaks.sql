-- uses: metric_days
SELECT campaign_id, min(segments_date) AS first_day, max(segments_date) AS last_day,
    count(*) AS day_count, avg(budget_lost) AS mean_lost_share, max(budget_lost) AS peak_lost_share
FROM (
    SELECT *, segments_date
        - row_number() OVER (PARTITION BY campaign_id ORDER BY segments_date)::INT AS streak
    FROM metric_days
    WHERE budget_lost >= 0.1
)
GROUP BY campaign_id, streak
HAVING day_count >= 3
