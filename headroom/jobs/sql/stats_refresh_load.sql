-- uses: judged_deliveries
WITH applied AS (
    SELECT * EXCLUDE (delivered_at, micros, fault, outcome)
    FROM judged_deliveries WHERE outcome = 'applied'
)
SELECT * FROM applied
UNION ALL BY NAME
SELECT * EXCLUDE (ingest_date) FROM campaign_stats ANTI JOIN applied USING (shard, segments_date)
