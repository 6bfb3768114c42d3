-- uses: landed_rows
SELECT report, shard, day AS load_day, count(*) AS row_count, count(DISTINCT entity) AS entity_count
FROM landed_rows
WHERE day BETWEEN '2025-05-26' AND '2025-06-25'
GROUP BY ALL
