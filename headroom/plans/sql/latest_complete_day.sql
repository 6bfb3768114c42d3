SELECT customer_id AS customerId, max(segments_date) AS yesterdayDate,
    DATE '2025-06-25' - max(segments_date) AS daysBehind
FROM campaign_stats
WHERE segments_date <= '2025-06-25'
GROUP BY ALL
