-- Every result row with its measures as numbers.
SELECT *, micros / 1e6 AS cost
FROM (
    SELECT *, metrics_conversions AS conversions, metrics_conversions_value AS worth,
        metrics_impressions AS impressions,
        try_cast(regexp_extract(metrics_cost_micros, '^\s*([-+.\deE]+)\s*$', 1) AS DOUBLE) AS micros
    FROM campaign_stats
)
