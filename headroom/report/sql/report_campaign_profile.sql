-- uses: chosen_advice, latest_accounts, embedded_id_decode
SELECT recommendationId, mccId, accountName,
    printf('https://ads.example/aw/recommendations?ocid=%s&opp=100', parsedOcid)
        AS recommendationsDetailsUrl,
    printf('https://ads.example/aw/overview?campaignId=%d&ocid=%s', campaignId, parsedOcid)
        AS campaignUrl,
    campaignName, campaignType, campaignSubType, campaignIsAiMax,
    campaignAiMaxTextCustomizationEnabled, campaignAiMaxFinalUrlExpansionEnabled, currencyCode
FROM chosen_advice
JOIN embedded_id_decode USING (recommendationId)
LEFT JOIN latest_accounts USING (customerId)
