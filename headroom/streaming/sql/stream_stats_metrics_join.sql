-- uses: result_rows, metric_rows
SELECT shard, campaign_id, segments_date, count(*) AS stat_rows,
    ifnull(sum(micros), 0) / 1e6 AS cost,
    ifnull(sum(impressions), 0)::BIGINT AS impressions,
    budget_lost AS budget_lost_share, rank_lost AS rank_lost_share
FROM result_rows JOIN (SELECT DISTINCT * FROM metric_rows) USING (shard, campaign_id, segments_date)
GROUP BY ALL
