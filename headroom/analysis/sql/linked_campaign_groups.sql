-- uses: campaign_rows
WITH RECURSIVE uses AS (
    SELECT campaign_id, customer_id || ':' || budget_id AS resource FROM campaign_rows
    UNION SELECT campaign_id, strategy_id::VARCHAR FROM campaign_rows
), reach (resource, start_id) AS (
    SELECT resource, min(campaign_id) FROM uses WHERE resource IS NOT NULL GROUP BY resource
    UNION
    SELECT onward.resource, start_id
    FROM reach JOIN uses USING (resource) JOIN uses AS onward USING (campaign_id)
    WHERE start_id <= campaign_id
), members AS (
    SELECT campaign_id, ifnull(min(start_id), campaign_id) AS group_id
    FROM uses LEFT JOIN reach USING (resource)
    GROUP BY campaign_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM members
