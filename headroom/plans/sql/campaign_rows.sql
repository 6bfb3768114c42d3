-- Every campaign snapshot with the ids of its budget and strategy.
SELECT *,
    try_cast(regexp_extract(campaign_campaign_budget, '^([^/]*/){3}\s*([-+]?\d+)\s*(/|$)', 2)
        AS BIGINT) AS budget_id,
    try_cast(regexp_extract(campaign_bidding_strategy, '^([^/]*/){3}\s*([-+]?\d+)\s*(/|$)', 2)
        AS BIGINT) AS strategy_id
FROM campaigns
