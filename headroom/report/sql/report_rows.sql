-- uses: chosen_advice
SELECT recommendationId, recommendationNumber, customerId AS accountId,
    recommendationType, campaignId
FROM chosen_advice
