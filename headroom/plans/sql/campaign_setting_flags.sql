WITH newest AS (
    SELECT DISTINCT ON (campaign_id) campaign_id,
        lower(campaign_ai_max_setting_enable_ai_max) AS word,
        json_extract(try_cast(campaign_asset_automation_settings AS JSON), '$[*]')::VARCHAR[]
            AS items
    FROM campaign_settings
    ORDER BY ingest_date DESC, shard
), deciding AS (
    SELECT *,
        [item FOR item IN items IF 'FINAL_URL_EXPANSION_TEXT_ASSET_AUTOMATION' IN item][1]
            AS on_urls,
        [item FOR item IN items IF 'TEXT_ASSET_AUTOMATION' IN item][1] AS on_texts
    FROM newest
)
SELECT campaign_id AS campaignId,
    if(word IN ('true', 'false'), word = 'true', NULL) AS campaignIsAiMax,
    contains(on_urls, 'OPTED_IN') IS NOT FALSE AS campaignAiMaxFinalUrlExpansionEnabled,
    contains(on_texts, 'OPTED_IN') IS TRUE AS campaignAiMaxTextCustomizationEnabled
FROM deciding
