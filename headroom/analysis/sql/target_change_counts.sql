-- uses: metric_days
WITH changes AS (
    SELECT campaign_id, segments_date, kind
    FROM metric_days UNPIVOT (target FOR kind IN (cpa, roas))
    QUALIFY target <> lag(target) OVER (PARTITION BY campaign_id, kind ORDER BY segments_date)
)
SELECT campaign_id,
    count(*) FILTER (kind = 'cpa' AND segments_date >= '2025-05-27') AS cpa_changes,
    count(*) FILTER (kind = 'roas' AND segments_date >= '2025-05-27') AS roas_changes,
    max(segments_date) AS last_change_day
FROM (SELECT DISTINCT campaign_id FROM campaign_metrics) LEFT JOIN changes USING (campaign_id)
GROUP BY ALL
