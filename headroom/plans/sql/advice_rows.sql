-- Every recommendation snapshot with short names, its campaign, and invalid JSON as null.
SELECT recommendation_resource_name AS recommendationId, shard, ingest_date AS recommendationDate,
    recommendation_type AS recommendationType,
    string_split(recommendation_campaign, '/')[4] AS campaign,
    try_cast(COLUMNS('^recommendation_(.*)_recommendation$') AS JSON) AS "\1",
    try_cast(recommendation_impact AS JSON) AS impact
FROM recommendations
