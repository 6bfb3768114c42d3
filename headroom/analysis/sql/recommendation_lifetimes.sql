-- uses: advice_rows
WITH steps AS (
    SELECT campaign, recommendationType AS recommendation_type, recommendationId,
        recommendationDate AS day,
        day - lag(day) OVER (PARTITION BY campaign, recommendationType ORDER BY day) AS step
    FROM advice_rows
    WHERE campaign IS NOT NULL
), spells AS (
    SELECT *, count(*) FILTER (step > 2)
        OVER (PARTITION BY campaign, recommendation_type ORDER BY day) AS spell
    FROM steps
)
SELECT campaign, recommendation_type, min(day) AS first_day, max(day) AS last_day,
    count(DISTINCT day) AS days_seen, count(DISTINCT recommendationId) AS name_count,
    last_day >= '2025-06-25' AS still_open
FROM spells
GROUP BY campaign, recommendation_type, spell
