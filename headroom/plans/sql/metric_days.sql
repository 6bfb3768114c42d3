-- uses: metric_rows
-- Campaign metrics once per campaign and day.
SELECT DISTINCT ON (campaign_id, segments_date) * FROM metric_rows ORDER BY shard
