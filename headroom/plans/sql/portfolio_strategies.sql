WITH newest AS (
    SELECT DISTINCT ON (bidding_strategy_id)
        COLUMNS('^bidding_strategy_(id|name|type)$') AS "\1", from_manager_report,
        try_cast(regexp_extract(COLUMNS('^bidding_strategy_(.*target.*)'),
            '^\s*([-+.\deE]+)\s*$', 1)
            AS DOUBLE) AS "\1"
    FROM bid_strategies
    ORDER BY segments_date DESC, from_manager_report, shard
)
SELECT id AS strategyId, name AS strategyName, type AS strategyType,
    list_filter([target_cpa_target_cpa_micros, maximize_conversions_target_cpa_micros],
        lambda x: x <> 0)[1] / 1e6 AS targetCpa,
    list_filter([target_roas_target_roas, maximize_conversion_value_target_roas],
        lambda x: x <> 0)[1] AS targetRoas,
    if(from_manager_report, 'MANAGER', 'LOCAL') AS ownership
FROM newest
