-- uses: landed_rows
WITH due AS (
    SELECT report, unnest(generate_series(min(day), DATE '2025-06-25', INTERVAL 1 DAY))::DATE AS day
    FROM landed_rows
    GROUP BY report
), missing AS (
    SELECT report, day, unnest((SELECT list(DISTINCT shard) FROM landed_rows)) AS shard FROM due
    EXCEPT
    SELECT report, day, shard FROM landed_rows
), runs AS (
    SELECT *, day - row_number() OVER (PARTITION BY report, shard ORDER BY day)::INT AS run
    FROM missing
)
SELECT report, shard, min(day) AS first_day, max(day) AS last_day, count(*) AS day_count
FROM runs
GROUP BY report, shard, run
