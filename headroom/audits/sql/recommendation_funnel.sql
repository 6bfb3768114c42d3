-- uses: advice_rows, current_recommendations, report_rows
WITH landed AS (
    SELECT recommendationType, count(*) AS raw_rows,
        count(*) FILTER (recommendationDate >= '2025-05-27') AS recent_rows,
        count(campaign) FILTER (recommendationDate >= '2025-05-27') AS addressed_rows
    FROM advice_rows GROUP BY ALL
), chosen AS (
    SELECT recommendationType, count(*) AS current_rows,
        count(*) FILTER (targetCampaignId IN (SELECT campaign_id::VARCHAR FROM campaigns))
            AS matched_rows
    FROM current_recommendations GROUP BY ALL
), shown AS (
    SELECT recommendationType, count(*) AS reported_rows FROM report_rows GROUP BY ALL
)
SELECT recommendationType AS recommendation_type, ifnull(COLUMNS('_rows$'), 0)
FROM landed NATURAL LEFT JOIN chosen NATURAL LEFT JOIN shown
