-- uses: result_rows
SELECT customer_id, segments_date, count(*) AS row_count, ifnull(sum(micros), 0) / 1e6 AS cost,
    ifnull(sum(conversions), 0) AS conversions, ifnull(sum(impressions), 0)::BIGINT AS impressions,
    count(*) FILTER (ingest_date > segments_date + 1) AS late_rows
FROM result_rows
GROUP BY ALL
