WITH listed AS (
    SELECT response_id, requested_base, json_extract(try_cast(body AS JSON), '$[*]') AS entries
    FROM fx_feed
    WHERE http_status = 200
), entries AS (
    SELECT response_id, requested_base, unnest(entries) AS entry,
        generate_subscripts(entries, 1) AS place
    FROM listed
), counting AS (
    SELECT response_id, requested_base, place, entry ->> 'quote' AS quote,
        try_cast(regexp_extract(entry ->> 'date', '^\d{4}-\d\d-\d\d$') AS DATE) AS rate_date,
        try_cast(regexp_extract(entry ->> 'rate', '^\s*([-+.\deE]+)\s*$', 1) AS DOUBLE) AS rate
    FROM entries
    WHERE json_type(entry, '$.quote') = 'VARCHAR' AND quote <> ''
        AND rate_date IS NOT NULL AND rate IS NOT NULL
)
SELECT response_id, rate_date, quote AS base_currency, requested_base AS target_currency,
    arg_max(rate, place) AS rate
FROM counting
WHERE quote <> requested_base
GROUP BY ALL
UNION
SELECT response_id, rate_date, requested_base, requested_base, 1 FROM counting
