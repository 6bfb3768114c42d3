-- uses: fx_feed_parse
WITH last_set AS (
    SELECT DISTINCT ON (target_currency, rate_date, base_currency) *
    FROM fx_feed_parse
    ORDER BY response_id DESC
), applied AS (
    SELECT * FROM fx_feed SEMI JOIN fx_feed_parse USING (response_id)
)
SELECT target_currency, rate_date, base_currency, rate
FROM last_set
WHERE NOT EXISTS (
    FROM applied
    WHERE requested_base = target_currency AND applied.response_id > last_set.response_id
        AND fetched_at::DATE - rate_date > 30)
