WITH cells AS (
    SELECT 'budgets' AS table_name, column_name, shard, cell
    FROM budgets UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('_micros$')))
    UNION ALL
    SELECT 'bid_strategies', column_name, shard, cell
    FROM bid_strategies UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('target')))
    UNION ALL
    SELECT 'campaign_metrics', column_name, shard, cell
    FROM campaign_metrics
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('target|^metrics')))
    UNION ALL
    SELECT 'campaign_stats', 'metrics_cost_micros', shard, metrics_cost_micros FROM campaign_stats
), judged AS (
    SELECT *, regexp_full_match(cell, '\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*') AS readable,
        regexp_matches(cell, '^[^eE]*[1-9]') AS has_value
    FROM cells
)
SELECT table_name, column_name, shard, count(*) FILTER (cell IS NULL) AS null_count,
    count(*) FILTER (NOT readable) AS unreadable_count,
    count(*) FILTER (readable AND NOT has_value) AS zero_count,
    count(*) FILTER (readable AND has_value) AS nonzero_count
FROM judged
GROUP BY ALL
