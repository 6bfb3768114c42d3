-- uses: result_rows, active_campaigns, account_rates
WITH facts AS (
    SELECT campaign_id, conversions, impressions, cost / nullif(rate, 0) AS converted,
        strftime(segments_date, '%Y-%m') AS in_month, ifnull(campaignType, 'UNKNOWN') AS in_channel,
        ifnull(segments_device, 'UNKNOWN') AS on_device
    FROM result_rows
    LEFT JOIN active_campaigns AS campaign
        ON campaign.customerId = customer_id AND campaignId = campaign_id
    LEFT JOIN account_rates AS account ON account.customerId = customer_id
)
SELECT grouping(in_month, in_channel, on_device) AS left_out, ifnull(in_month, 'ALL') AS stat_month,
    ifnull(in_channel, 'ALL') AS channel, ifnull(on_device, 'ALL') AS device,
    count(DISTINCT campaign_id) AS campaign_count, ifnull(sum(converted), 0) AS cost_eur,
    ifnull(sum(conversions), 0) AS conversions, ifnull(sum(impressions), 0)::BIGINT AS impressions,
    count(*) - count(converted) AS unconverted_rows
FROM facts
GROUP BY CUBE (in_month, in_channel, on_device)
HAVING count(*) > 0
